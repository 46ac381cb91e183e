"""Alarms for missing files, over made-up deliveries read in several runs."""

import datetime as dt

from callboard.streaming.landing import LANDING_SCHEMA, landing_stream
from callboard.streaming.overdue import OverdueFiles

MONDAY = dt.date(2026, 1, 5)


def at(day, hour):
    return dt.datetime(2026, 1, day, hour)


def land(spark, folder, number, *deliveries):
    """One file of landed lines; each delivery is (dataset, day of January, time)."""
    rows = [
        (f"{dataset}_{day}", dataset, dt.date(2026, 1, day), landed, line, "x")
        for dataset, day, landed in deliveries
        for line in (1, 2)
    ]
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/{number}")


def test_each_alarm_is_raised_once_over_restarts(spark, tmp_out):
    source = f"{tmp_out}/lines"

    def run():
        job = OverdueFiles(f"{tmp_out}/job", MONDAY, dt.date(2026, 1, 7))
        found = job.run(landing_stream(spark, f"{source}/*"))
        return sorted((r.dataset, r.batch_date.day, r.alarm_at, r.arrived_at) for r in found.collect())

    land(spark, source, 1, ("deals", 5, at(5, 20)), ("deals", 6, at(7, 0)))
    assert run() == []  # a deadline has passed only after something landed behind it
    land(spark, source, 2, ("deals", 7, at(7, 1)))
    first = ("call_areas", 5, at(7, 0), None)
    assert run() == [first]
    land(spark, source, 3, ("call_areas", 6, at(8, 0)), ("call_areas", 5, at(9, 3)))
    land(spark, source, 4, ("call_areas", 5, at(9, 5)), ("other", 7, at(10, 0)))
    late = ("call_areas", 5, at(7, 0), at(9, 3))
    missing = ("call_areas", 7, at(9, 0), None)
    assert run() == [late, missing]
    assert run() == [late, missing]
    news = spark.read.parquet(f"{tmp_out}/job/news")
    assert news.where("arrived_at is null").groupBy("dataset", "batch_date").count().where("count > 1").isEmpty()
    assert news.count() == 3  # two alarms and one late arrival


def test_a_file_read_late_withdraws_its_alarm(spark, tmp_out):
    source = f"{tmp_out}/lines"
    job = OverdueFiles(f"{tmp_out}/job", MONDAY, MONDAY, ["deals"])
    land(spark, source, 1, ("other", 5, at(20, 0)))
    assert job.run(landing_stream(spark, f"{source}/*")).count() == 1
    land(spark, source, 2, ("deals", 5, at(6, 0)))
    assert job.run(landing_stream(spark, f"{source}/*")).count() == 0
