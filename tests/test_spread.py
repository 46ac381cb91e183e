"""Groupings of large tables take more tasks the more rows there are."""

from pyspark.sql import functions as F

from callboard.operators import aggregates
from callboard.plans.anomalies import exact_dedup_deals
from callboard.plans.classifier import deal_features


def _deals(spark):
    # Made-up deals, each there twice.
    rows = [(i % 2000, i % 1000, f"country {i % 5}", i % 10) for i in range(4000)]
    return spark.createDataFrame(rows, "id bigint, caller_id bigint, country string, quantity int")


def _tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_dedup_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 100, raising=False)
    found = exact_dedup_deals(_deals(spark))
    assert found.count() == 2000
    assert _tasks(found) == 40


def test_features_take_more_tasks_for_more_deals(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 100, raising=False)
    deals = _deals(spark).selectExpr("*", "'p' AS product_sold", "40 AS age")
    found = deal_features(deals)
    assert found.count() == 1000
    assert _tasks(found) == 40
