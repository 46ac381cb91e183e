"""Stream jobs over landed lines: split the lines into files in landing
order, run the stream in two runs with a stop in between, and compare with
the same rules applied to the whole table at once."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import landing_rules as ref
from callboard.plans.landing_jobs import upsert_landed_deals
from callboard.sources.landing import quarantine
from callboard.sources.tables import Tables
from callboard.streaming.landing import (
    LANDING_SCHEMA,
    DailyUnits,
    LandingIngest,
    TopProducts,
    UnitsPerCountry,
    first_arrivals,
    hourly_arrivals,
    landing_stream,
)
from sample_data import data_dir


def _key(t):
    return tuple((x is None, x) for x in t)


@pytest.fixture(scope="module")
def staged(spark):
    """Landed lines of the odd sample written as three Parquet folders in
    landed_at order; the first run sees the first two, the second all."""
    t = Tables(spark, data_dir("odd"))
    landing = t.csv_landing
    cuts = sorted(r[0] for r in landing.select("landed_at").distinct().collect())
    a, b = cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3]
    root = tempfile.mkdtemp(prefix="landing-stream-")
    parts = [
        landing.where(F.col("landed_at") < a),
        landing.where((F.col("landed_at") >= a) & (F.col("landed_at") < b)),
        landing.where(F.col("landed_at") >= b),
    ]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(root, "all", f"part{i}"))
    return t, root


def _run_twice(spark, staged, go):
    """Run ``go(stream)`` over the first two folders, then again (resuming)
    over all three, one file per micro-batch; return the last result."""
    t, root = staged
    first = landing_stream(spark, os.path.join(root, "all", "part[01]"), max_files_per_trigger=1)
    go(first)
    second = landing_stream(spark, os.path.join(root, "all", "part*"), max_files_per_trigger=1)
    return go(second)


def _first_delivery_rows(t, spec):
    lines = [r.asDict() for r in t.csv_landing.collect()]
    first = ref.first_landed([r for r in lines if r["dataset"] == spec.dataset])
    by_key = {(r["file_name"], r["landed_at"], r["line_no"]): r for r in lines}
    out = []
    for p in ref.parse(lines, spec, well_formed_only=True):
        if first[p[0]] != p[1]:
            continue
        row = dict(zip(["file_name", "landed_at", "line_no", *spec.column_names], p))
        row["batch_date"] = by_key[(p[0], p[1], p[2])]["batch_date"]
        out.append(row)
    return out


def test_units_per_country_survives_restart(spark, staged):
    t, _ = staged
    spec = t.specs()["deals"]
    job = UnitsPerCountry(spec, tempfile.mkdtemp(prefix="units-"))
    got = _run_twice(spark, staged, job.run).collect()
    want = {}
    for r in _first_delivery_rows(t, spec):
        lines, units = want.get(r["country"], (0, None))
        q = r["quantity"]
        want[r["country"]] = (lines + 1, units if q is None else (units or 0) + q)
    assert {r.country: (r.lines, r.units) for r in got} == want


def test_daily_units_drop_late_files(spark, staged):
    t, _ = staged
    spec = t.specs()["deals"]
    job = DailyUnits(spec, tempfile.mkdtemp(prefix="daily-"))
    got = {(r.batch_date, r.country): r.units for r in _run_twice(spark, staged, job.run).collect()}
    want = {}
    for r in _first_delivery_rows(t, spec):
        if ref.late(r["landed_at"], r["batch_date"]):
            continue
        k = (r["batch_date"], r["country"])
        q, prev = r["quantity"], want.get(k)
        want[k] = prev if q is None else (prev or 0) + q
    assert got == want


def test_top_products_over_stream(spark, staged):
    t, _ = staged
    spec = t.specs()["deals"]
    job = TopProducts(spec, tempfile.mkdtemp(prefix="top-"))
    got = [(r.product_sold, r.amount) for r in _run_twice(spark, staged, job.run).collect()]
    sums = {}
    for r in _first_delivery_rows(t, spec):
        if r["country"] == "Netherlands":
            q, prev = r["quantity"], sums.get(r["product_sold"])
            sums[r["product_sold"]] = prev if q is None else (prev or 0) + q
    order = sorted(sums.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0] is None, kv[0] or ""))
    assert got == order[:3]


def test_dedup_keeps_first_arrival(spark, staged):
    t, _ = staged
    spec = t.specs()["deals"]
    folder = tempfile.mkdtemp(prefix="dedup-")
    got = _run_twice(spark, staged, lambda s: first_arrivals(s, spec, folder))
    lines = [r.asDict() for r in t.csv_landing.collect()]
    best = {}
    for p in ref.parse(lines, spec, well_formed_only=True):
        row = dict(zip(["file_name", "landed_at", "line_no", *spec.column_names], p))
        if row["id"] is None:
            continue
        order = (row["landed_at"], row["file_name"], row["line_no"])
        if row["id"] not in best or order < best[row["id"]][0]:
            best[row["id"]] = (order, row)
    want = sorted(
        (tuple(row[c] for c in spec.column_names) + (row["landed_at"],) for _, row in best.values()), key=_key
    )
    assert sorted(map(tuple, got.collect()), key=_key) == want


def test_hourly_arrivals(spark, staged):
    t, _ = staged
    folder = tempfile.mkdtemp(prefix="hourly-")
    got = {(r.dataset, r.window_start): (r.deliveries, r.data_lines)
           for r in _run_twice(spark, staged, lambda s: hourly_arrivals(s, folder)).collect()}
    want = {}
    seen = set()
    for r in t.csv_landing.collect():
        k = (r.dataset, r.landed_at.replace(minute=0, second=0, microsecond=0))
        d, n = want.get(k, (0, 0))
        if (r.file_name, r.landed_at) not in seen:
            seen.add((r.file_name, r.landed_at))
            d += 1
        want[k] = (d, n + (r.line_no > 1 and r.line != ""))
    assert got == want


def test_ingest_equals_batch_merge(spark, staged):
    t, _ = staged
    spec = t.specs()["deals"]
    ingest = LandingIngest(t.specs(), tempfile.mkdtemp(prefix="ingest-"))
    got = _run_twice(spark, staged, lambda s: ingest.run(s, t.deals))
    want = upsert_landed_deals(t.deals, t.csv_landing, spec)
    assert sorted(map(tuple, got.collect()), key=_key) == sorted(map(tuple, want.collect()), key=_key)
    q = sorted(map(tuple, ingest.quarantined(spark).collect()))
    assert q == sorted(map(tuple, quarantine(t.csv_landing, t.specs()).collect()))


def test_hourly_arrivals_with_generous_watermark(spark, staged):
    t, _ = staged
    folder = tempfile.mkdtemp(prefix="hourly-wm-")
    got = {(r.dataset, r.window_start): (r.deliveries, r.data_lines)
           for r in _run_twice(spark, staged, lambda s: hourly_arrivals(s, folder, watermark="3650 days")).collect()}
    plain = tempfile.mkdtemp(prefix="hourly-plain-")
    want = {(r.dataset, r.window_start): (r.deliveries, r.data_lines)
            for r in hourly_arrivals(landing_stream(spark, os.path.join(staged[1], "all", "part*")), plain).collect()}
    assert got == want


def test_a_late_repeat_read_first_counts_once(spark, tmp_path):
    # Made-up deliveries: the repeat of a file lies in the folder that is read
    # first, and the on-time delivery arrives in a later run.
    day = datetime.date(2026, 1, 5)
    spec = Tables(spark, data_dir("odd")).specs()["deals"]
    job = DailyUnits(spec, str(tmp_path / "job"))
    for part, landed in (("a", datetime.datetime(2026, 1, 12)), ("b", datetime.datetime(2026, 1, 5, 9))):
        rows = [("deals_y.csv", "deals", day, landed, 2, "1,1,Shop,r,40,Spain,tent,5")]
        lines = spark.createDataFrame(rows, LANDING_SCHEMA)
        lines.coalesce(1).write.parquet(str(tmp_path / "landed" / part))
        got = job.run(landing_stream(spark, str(tmp_path / "landed" / "*")))
        assert [tuple(r) for r in got.collect()] == ([] if part == "a" else [(day, "Spain", 5)])
