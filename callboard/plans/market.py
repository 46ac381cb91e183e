"""What companies buy over time and together: retention by the week of the first
purchase, products that sell to the same companies, and what to offer next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.functions.numbers import safe_ratio
from callboard.functions.text import spelling_key
from callboard.plans.anomalies import SPELLING_KEY_SQL
from callboard.plans.landing_jobs import FIRST_DELIVERY_DEALS_SQL
from callboard.session import reliable_checkpoint, scratch_path
from callboard.sources.landing import first_delivery_only, parse_landed
from callboard.sources.tables import Tables, TableSpec

PRIOR_BUYERS = 10
# The chances of all pairs of so many products take 8 MB.
MAX_PRODUCTS_IN_MEMORY = 1000


def company_retention(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Of the companies that first bought in a week, how many bought in each later one.

    Purchases are the well-formed lines of each file's first delivery with a company
    and a positive quantity; weeks start on Monday.  Columns: cohort_week,
    weeks_later, cohort_size, active, retention.
    """
    first = first_delivery_only(landing.where(F.col("dataset") == spec.dataset))
    bought = parse_landed(first, spec, well_formed_only=True, keep=["batch_date"]).where(
        "company is not null and quantity > 0"
    )
    week = F.trunc("batch_date", "week")
    weeks = bought.select(spelling_key("company").alias("company_key"), week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("company_key"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = (
        weeks.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", later.alias("weeks_later"))
        .agg(F.count("*").alias("active"))
    )
    # Every company of a cohort is active in week 0, and retention never exceeds it.
    size = F.max("active").over(Window.partitionBy("cohort_week"))
    return active.select(
        "cohort_week", "weeks_later", size.alias("cohort_size"), "active", (F.col("active") / size).alias("retention")
    )


def baskets(deals: DataFrame) -> DataFrame:
    """The different products each company bought, in any spelling of either."""
    return (
        deals.where("quantity > 0 and company is not null and product_sold is not null")
        .select(spelling_key("company").alias("company_key"), spelling_key("product_sold").alias("product"))
        .distinct()
    )


def cross_sell_pairs(deals: DataFrame, min_percent: float = 1) -> DataFrame:
    """Pairs of products that at least ``min_percent`` of the buying companies both buy,
    in both orders.

    Products below that share can't be in such a pair and leave first.  Companies
    that buy the same products are counted together, and only then are the pairs
    of their products listed.  Columns: product, with_product, companies,
    confidence (share of the buyers of product) and lift.
    """
    return bought_together(reliable_checkpoint(baskets(deals)), min_percent)


def bought_together(bought: DataFrame, min_percent: float) -> DataFrame:
    """The pairs of ``cross_sell_pairs``, from ``baskets``."""
    buyers = bought.select("company_key").distinct().count()
    enough = F.col("companies") * 100 >= min_percent * buyers
    popular = bought.groupBy("product").agg(F.count("*").alias("companies")).where(enough)
    same = (
        bought.join(popular.select("product"), "product", "left_semi")
        .groupBy("company_key")
        .agg(F.array_sort(F.collect_set("product")).alias("products"))
        .groupBy("products")
        .agg(F.count("*").alias("n"))
    )
    pairs = (
        same.select("products", "n", F.explode("products").alias("product"))
        .select("product", "n", F.explode("products").alias("with_product"))
        .where("product != with_product")
        .groupBy("product", "with_product")
        .agg(F.sum("n").alias("companies"))
        .where(enough)
    )
    own = popular.select("product", F.col("companies").alias("own"))
    other = popular.select(F.col("product").alias("with_product"), F.col("companies").alias("other"))
    confidence = F.col("companies") / F.col("own")
    return pairs.join(own, "product").join(other, "with_product").select(
        "product", "with_product", "companies", confidence.alias("confidence"),
        (confidence * buyers / F.col("other")).alias("lift"),
    )


def next_offers(
    bought: DataFrame, offers: int = 5, related: bool = True, max_products_in_memory: int = MAX_PRODUCTS_IN_MEMORY
) -> DataFrame:
    """The products each company doesn't buy yet but most likely would, from ``baskets``.

    A product's score is the chance that a company buys it, given one product that the
    company buys, on average over those.  All pairs of products that any company buys
    count; without ``related`` none do, and only overall popularity is left.
    The most widely bought products fill up the list.
    Companies with the same products are scored once.  Up to ``max_products_in_memory``
    products, tasks look the pairs up in memory; more are joined.  Columns: company_key,
    rank, product, score.
    """
    buyers = bought.select("company_key").distinct().count()
    companies = bought.groupBy("company_key").agg(F.array_sort(F.collect_list("product")).alias("products"))
    alike = companies.groupBy("products").agg(F.count("*").alias("companies"))
    same = reliable_checkpoint(alike.withColumn("basket", F.monotonically_increasing_id()))
    # Few buyers say little, so each product counts as if PRIOR_BUYERS more had bought
    # like everyone.
    popularity = reliable_checkpoint(
        bought.groupBy("product")
        .agg(F.count("*").alias("buyers"))
        .select("product", "buyers", (F.col("buyers") / buyers).alias("share"), (PRIOR_BUYERS / (F.col("buyers") + PRIOR_BUYERS)).alias("doubt"))
    )
    if popularity.count() <= max_products_in_memory:
        scored = scored_in_memory(same, popularity, offers, related)
    else:
        pairs = bought_together(bought, min_percent=0).where(F.lit(related))
        scored = scored_by_joins(same, pairs, popularity, offers)
    return companies.join(same.select("products", "basket"), "products").join(scored, "basket").select(
        "company_key", "rank", "product", "score"
    )


def scored_in_memory(same: DataFrame, popularity: DataFrame, offers: int, related: bool = True) -> DataFrame:
    """The best products of each basket, for so few products that a task can hold the
    chances of all pairs.  Columns: basket, rank, product, score."""
    spark = same.sparkSession
    known = popularity.orderBy("product").toPandas()
    place = {product: i for i, product in enumerate(known["product"])}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together = np.zeros((len(place), len(place)), np.int64)
        for frame in frames:
            for products, companies in zip(frame["products"], frame["companies"]):
                own = [place[p] for p in products]
                together[np.ix_(own, own)] += companies
        own, other = together.nonzero()
        yield pd.DataFrame({"own": own, "other": other, "n": together[own, other]})

    chances = np.zeros((len(known), len(known)))
    if related:
        counted = same.mapInPandas(count, "own int, other int, n bigint").groupBy("own", "other").agg(F.sum("n").alias("n"))
        pairs = counted.where("own != other").toPandas()
        chances[pairs["own"], pairs["other"]] = pairs["n"]
        chances /= known["buyers"].to_numpy()[:, None] + PRIOR_BUYERS
    held = spark.sparkContext.broadcast((known, place, chances))

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, place, chances = held.value
        names, share, doubt = (known[c].to_numpy() for c in ("product", "share", "doubt"))
        for frame in frames:
            rows = []
            for basket, products in zip(frame["basket"], frame["products"]):
                own = [place[p] for p in products]
                scores = chances[own].sum(axis=0) / len(own) + share * doubt[own].mean()
                scores[own] = -1
                order = np.argsort(-scores, kind="stable")[: min(offers, len(names) - len(own))]
                rows += [(basket, rank, names[i], scores[i]) for rank, i in enumerate(order, 1)]
            yield pd.DataFrame(rows, columns=["basket", "rank", "product", "score"])

    return same.mapInPandas(best, "basket bigint, rank int, product string, score double")


def scored_by_joins(same: DataFrame, pairs: DataFrame, popularity: DataFrame, offers: int) -> DataFrame:
    """As ``scored_in_memory``, for any number of products, from ``bought_together``."""
    own = same.select("basket", F.explode("products").alias("own"))
    chance = F.col("companies") / (F.col("companies") / F.col("confidence") + PRIOR_BUYERS)
    chances = pairs.select(F.col("product").alias("own"), F.col("with_product").alias("product"), chance.alias("chance"))
    liked = own.join(chances, "own").select("basket", "product", "chance")
    doubts = popularity.select(F.col("product").alias("own"), "doubt")
    doubt = own.join(doubts, "own").groupBy("basket").agg(F.count("*").alias("size"), F.avg("doubt").alias("doubt"))
    # A company's products can't fill more places of the popularity list than it has.
    longest = same.agg(F.coalesce(F.max(F.size("products")), F.lit(0))).first()[0] + offers
    shares = popularity.select("product", "share")
    by_share = Window.orderBy(F.desc("share"), "product")
    popular = shares.orderBy(F.desc("share"), "product").limit(longest).select("product", F.row_number().over(by_share).alias("place"))
    fill = same.select("basket", F.explode(F.sequence(F.lit(1), F.size("products") + offers)).alias("place"))
    candidates = liked.union(fill.join(popular, "place").select("basket", "product", F.lit(0.0)))

    best = Window.partitionBy("basket").orderBy(F.desc("score"), "product")
    return (
        candidates.groupBy("basket", "product")
        .agg(F.sum("chance").alias("chance"))
        .join(own.withColumnRenamed("own", "product"), ["basket", "product"], "left_anti")
        .join(shares, "product")
        .join(doubt, "basket")
        .select("basket", "product", (F.col("chance") / F.col("size") + F.col("share") * F.col("doubt")).alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= offers)
        .select("basket", "rank", "product", "score")
    )


def offer_hit_shares(bought: DataFrame, offers: int = 5) -> DataFrame:
    """How often ``next_offers`` finds a purchase that was kept out of learning.

    One product of each company that buys several is kept out.  One row: companies,
    hit_share, and popular_hit_share, that of offering every company the most widely
    bought products that it doesn't buy.  Both are null if no company buys several.
    """
    some = F.max_by("product", F.xxhash64("company_key", "product"))
    kept_out = reliable_checkpoint(
        bought.groupBy("company_key").agg(some.alias("product"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    learned = reliable_checkpoint(bought.join(kept_out, ["company_key", "product"], "left_anti"))

    def hits(found: DataFrame, name: str) -> DataFrame:
        return found.select("company_key", "product", F.lit(1).alias(name))

    return (
        kept_out.join(hits(next_offers(learned, offers), "hit"), ["company_key", "product"], "left")
        .join(hits(next_offers(learned, offers, related=False), "popular"), ["company_key", "product"], "left")
        .agg(
            F.count("*").alias("companies"),
            safe_ratio(F.count("hit"), F.count("*")).alias("hit_share"),
            safe_ratio(F.count("popular"), F.count("*")).alias("popular_hit_share"),
        )
    )


def company_retention_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return company_retention(t.csv_landing, t.specs()["deals"])


def cross_sell_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    return cross_sell_pairs(Tables(spark, base).deals)


def next_offers_job(spark: SparkSession, base: str) -> DataFrame:
    """Five offers per company; their hit shares are written as a table
    ``next-offers-hit-shares-*`` below the checkpoint folder."""
    bought = reliable_checkpoint(baskets(Tables(spark, base).deals))
    offer_hit_shares(bought).write.parquet(scratch_path(spark, "next-offers-hit-shares"))
    return next_offers(bought)


COMPANY_RETENTION_SQL = f"""
WITH p AS (
  SELECT DISTINCT {SPELLING_KEY_SQL.format("company")} AS k, CAST(date_trunc('week', batch_date) AS DATE) AS week
  FROM ({FIRST_DELIVERY_DEALS_SQL}) WHERE company IS NOT NULL AND quantity > 0
),
c AS (SELECT k, min(week) AS cohort_week FROM p GROUP BY k),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS active,
       count(*) / cohort_size AS retention
FROM p JOIN c USING (k) JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

CROSS_SELL_PAIRS_SQL = f"""
WITH b AS (
  SELECT DISTINCT {SPELLING_KEY_SQL.format("company")} AS k, {SPELLING_KEY_SQL.format("product_sold")} AS p
  FROM deals WHERE company IS NOT NULL AND product_sold IS NOT NULL AND quantity > 0
),
n AS (SELECT count(DISTINCT k) AS n FROM b),
f AS (SELECT p, count(*) AS c FROM b GROUP BY p),
x AS (SELECT a.p, b.p AS q, count(*) AS c FROM b a JOIN b ON a.k = b.k AND a.p <> b.p GROUP BY ALL)
SELECT x.p AS product, x.q AS with_product, x.c AS companies, x.c / f.c AS confidence, (x.c / f.c) / (g.c / n) AS lift
FROM x JOIN f ON f.p = x.p JOIN f g ON g.p = x.q, n WHERE x.c * 100 >= n
"""
