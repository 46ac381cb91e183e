"""Estimates against exact answers, within the stated error bounds."""

import math

from pyspark.sql import functions as F

from callboard.plans.estimates import (
    approx_distinct_companies_per_country,
    approx_heavy_products,
    approx_quantity_quantiles_per_product,
    sample_deals_per_country,
)
from callboard.sources.tables import Tables
from sample_data import data_dir


def _deals(spark):
    return Tables(spark, data_dir("sf0.01")).deals


def test_distinct_companies_within_bounds(spark):
    deals = _deals(spark)
    exact = {r.country: r.n for r in deals.groupBy("country").agg(F.count_distinct("company").alias("n")).collect()}
    got = {r.country: r.companies for r in approx_distinct_companies_per_country(deals).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= (2 if n < 40 else 0.05 * n), (c, n, got[c])


def test_quantiles_within_rank_bounds(spark):
    deals = _deals(spark)
    values = {}
    for r in deals.where(F.col("quantity").isNotNull()).select("product_sold", "quantity").collect():
        values.setdefault(r.product_sold, []).append(r.quantity)
    got = {r.product_sold: (r.median_quantity, r.p90_quantity) for r in approx_quantity_quantiles_per_product(deals).collect()}
    assert set(got) == set(values)
    for p, vs in values.items():
        vs.sort()
        n = len(vs)
        for value, q in zip(got[p], (0.5, 0.9)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == value]
            assert positions and min(abs(i - target) for i in positions) <= 0.01 * n + 1


def test_heavy_products(spark):
    deals = _deals(spark)
    n = deals.count()
    exact = {r.product_sold: r["count"] for r in deals.groupBy("product_sold").count().collect()}
    got = {r.product_sold: r.deals for r in approx_heavy_products(deals).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n + 1


def test_sample_rate_per_country_and_repeatable(spark):
    deals = _deals(spark)
    s1 = sample_deals_per_country(deals, seed=5)
    s2 = sample_deals_per_country(deals, seed=5)
    assert sorted(map(tuple, s1.collect()), key=str) == sorted(map(tuple, s2.collect()), key=str)
    totals = {r.country: r["count"] for r in deals.groupBy("country").count().collect()}
    kept = {r.country: r["count"] for r in s1.groupBy("country").count().collect()}
    for c, n in totals.items():
        assert abs(kept.get(c, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_sample_does_not_depend_on_file_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    kept = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        kept.append(sorted((r.id or -1 for r in sample_deals_per_country(_deals(spark)).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert kept[0] == kept[1] != []
