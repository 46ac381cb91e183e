"""Deals and call counts joined as streams, over made-up files read in several runs."""

import datetime as dt
import itertools

import pytest

from callboard.sources.tables import Tables
from callboard.streaming.landing import LANDING_SCHEMA, landing_stream
from callboard.streaming.pairing import DealsAndCalls
from sample_data import data_dir

# Made-up deliveries: file, dataset, day of January, hour of landing, data lines.
DELIVERIES = [
    ("deals_5", "deals", 5, 30, ["1,7,A,B,30,France,phone,2", "2,7,A,B,30,France,phone,3", "3,8,A,B,,France,phone,", "4,,A,B,1,France,x,9"]),
    ("deals_5", "deals", 5, 40, ["1,7,A,B,30,France,phone,2"]),  # delivered again, so it doesn't count
    ("calls_5", "call_areas", 5, 60, ["7,IT,10,5", "7,HR,0,0", "8,IT,4,1", "9,IT,3,3", ",IT,1,1", "7,IT,x,1"]),
    ("calls_6", "call_areas", 6, 50, ["7,IT,20,10"]),
    ("deals_6", "deals", 6, 90, ["5,7,A,B,30,France,phone,-1"]),
]
WANT = [
    (5, 7, "HR", 0, 0, None, 2, 5),
    (5, 7, "IT", 10, 5, 0.5, 2, 5),
    (5, 8, "IT", 4, 1, 0.25, 1, None),
    (6, 7, "IT", 20, 10, 0.5, 1, -1),
]


def land(spark, folder, number, delivery):
    name, dataset, day, hours, lines = delivery
    landed = dt.datetime(2026, 1, 5) + dt.timedelta(hours=hours)
    rows = [(name, dataset, dt.date(2026, 1, day), landed, i + 1, line) for i, line in enumerate(["header", *lines])]
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/{number}")


def rows_of(found):
    rows = [(r.batch_date.day, *r[1:]) for r in found.collect()]
    return sorted(rows, key=lambda r: r[:3])


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 3, 2, 1, 0), (2, 4, 1, 0, 3)])
def test_every_reading_order_gives_the_same_pairs(spark, tmp_out, order):
    specs = Tables(spark, data_dir("sf0.001")).specs()
    for number, at in itertools.islice(enumerate(order), 3):
        land(spark, f"{tmp_out}/lines", number, DELIVERIES[at])
    run = lambda: DealsAndCalls(specs, f"{tmp_out}/job").run(landing_stream(spark, f"{tmp_out}/lines/*", max_files_per_trigger=1))
    run()
    for number, at in itertools.islice(enumerate(order), 3, None):
        land(spark, f"{tmp_out}/lines", number, DELIVERIES[at])
    assert rows_of(run()) == WANT
    assert rows_of(run()) == WANT


def test_days_leave_the_state(spark, tmp_out):
    specs = Tables(spark, data_dir("sf0.001")).specs()
    late = ("deals_1", "deals", 1, 400, ["9,7,A,B,30,France,phone,4"])
    files = [("calls_1", "call_areas", 1, 0, ["7,IT,2,1"]), ("calls_9", "call_areas", 9, 200, ["7,IT,2,1"]), late]
    for kept_days, found in ((3, 0), (21, 1)):
        for number, delivery in enumerate(files):
            land(spark, f"{tmp_out}/{kept_days}", number, delivery)
            job = DealsAndCalls(specs, f"{tmp_out}/job{kept_days}", kept_days)
            pairs = job.run(landing_stream(spark, f"{tmp_out}/{kept_days}/*"))
        assert pairs.count() == found
