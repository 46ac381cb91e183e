"""The daily refresh and the column profile, on rows made up for the tests."""

import math

import pytest

from callboard.plans import job, landing_jobs
from callboard.plans.profile import column_profile
from callboard.plans.reports import top_products
from callboard.sources.tables import Tables
from sample_data import data_dir


def test_refresh_reports_from_the_loaded_tables(spark, tmp_out):
    tables = Tables(spark, data_dir())
    rows = {r.report: r for r in job.refresh_reports(spark, tables, tmp_out).collect()}
    assert len(rows) == 6 and all(r.written for r in rows.values())
    merged = landing_jobs.upsert_landed_deals(tables.deals, tables.csv_landing, tables.specs()["deals"])
    assert rows["top_products"].total == sum(r.amount for r in top_products(merged).collect())
    assert rows["mailing_list"].total is None and rows["mailing_list"].rows > 0
    blocked = {r.report: r for r in job.refresh_reports(spark, tables, f"{tmp_out}/blocked", blocking=True).collect()}
    assert not any(r.written for r in blocked.values())
    for name, row in rows.items():
        assert blocked[name].rows == row.rows and blocked[name].total == pytest.approx(row.total)


def test_column_profile(spark):
    table = spark.createDataFrame(
        [(1, "a", 0.0), (1, "", -0.0), (None, "A ", math.nan), (7, None, None), (7, "é", 2.5), (7, "a", 2.5)],
        "id bigint, word string, amount double",
    )
    specs = spark.createDataFrame(
        [("t", ["id", "word", "amount"]), ("none", ["id"])], "dataset string, column_names array<string>"
    )
    got = {(r.dataset, r.column_name): tuple(r)[2:] for r in column_profile({"t": table, "none": table.select("id").limit(0)}, specs).collect()}
    assert got["t", "id"] == (6, 1, 2, 1.0, 7.0, None, None, "7", 3)
    assert got["t", "word"] == (6, 1, 4, None, None, 0, 2, "a", 2)
    rows, nulls, distinct, low, high, _, _, _, top = got["t", "amount"]
    assert (rows, nulls, distinct, low, top) == (6, 1, 3, 0.0, 2) and math.isnan(high)
    assert got["none", "id"] == (0, 0, 0, None, None, None, None, None, 0)
