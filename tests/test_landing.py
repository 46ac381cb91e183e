"""Parsing, quarantine, audit and loads of landed CSV lines, checked
against a plain-Python statement of the rules over whole sample tables."""

import datetime

import pytest
from pyspark.sql import functions as F

import landing_rules as ref
from callboard.plans.landing_jobs import (
    append_landed_call_areas,
    landed_file_audit,
    load_landed_deals,
    split_landed_lines,
    latest_landed_call_counts,
    upsert_landed_deals,
)
from callboard.sources.landing import parse_landed, quarantine
from callboard.sources.tables import Tables
from sample_data import data_dir

FOLDERS = ["sf0.001", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _key(t):
    return tuple((x is None, x) for x in t)


@pytest.fixture(scope="module", params=FOLDERS)
def landed(request, spark):
    t = Tables(spark, data_dir(request.param))
    return t, t.specs(), _rows(t.csv_landing)


@pytest.mark.parametrize("dataset", ["deals", "call_areas"])
def test_parse_matches_rules(landed, dataset):
    t, specs, lines = landed
    got = [tuple(r) for r in parse_landed(t.csv_landing, specs[dataset]).collect()]
    want = ref.parse(lines, specs[dataset])
    assert sorted(got, key=_key) == sorted(want, key=_key)
    assert len(got) > 0


def test_quarantine_matches_rules(landed):
    t, specs, lines = landed
    got = sorted(
        (r.file_name, r.landed_at, r.line_no, r.line, r.reason) for r in quarantine(t.csv_landing, specs).collect()
    )
    want = sorted(
        (r["file_name"], r["landed_at"], r["line_no"], r["line"], ref.reason(r, specs[r["dataset"]]))
        for r in lines
        if r["dataset"] in specs and ref.is_data(r) and ref.reason(r, specs[r["dataset"]])
    )
    assert got == want and len(got) > 0


def test_file_audit_matches_rules(landed):
    t, specs, lines = landed
    got = {(r.file_name, r.landed_at): r for r in landed_file_audit(t.csv_landing, specs).collect()}
    first = ref.first_landed(lines)
    deliveries = {}
    for r in lines:
        deliveries.setdefault((r["file_name"], r["landed_at"]), []).append(r)
    assert set(got) == set(deliveries)
    for key, rows in deliveries.items():
        spec = specs[rows[0]["dataset"]]
        header = [r["line"] for r in rows if r["line_no"] == 1]
        head_ok = bool(header) and header[0].removeprefix("﻿") == ",".join(spec.column_names)
        a = got[key]
        assert a.header_ok == head_ok
        assert a.data_lines == sum(ref.is_data(r) for r in rows)
        assert a.blank_lines == sum(r["line_no"] > 1 and r["line"] == "" for r in rows)
        assert a.malformed_lines == sum(ref.is_data(r) and ref.reason(r, spec) is not None for r in rows)
        assert a.late == ref.late(key[1], rows[0]["batch_date"])
        assert a.repeat == (first[key[0]] < key[1])


def _winners(lines, spec, keys):
    best = {}
    for p in ref.parse(lines, spec, well_formed_only=True):
        row = dict(zip(["file_name", "landed_at", "line_no", *spec.column_names], p))
        if row["id"] is None:
            continue
        k = tuple(row[c] for c in keys)
        order = (row["landed_at"], row["file_name"], row["line_no"])
        if k not in best or order > best[k][0]:
            best[k] = (order, row)
    return {k: v[1] for k, v in best.items()}


def test_upsert_matches_rules(landed):
    t, specs, lines = landed
    spec = specs["deals"]
    got = [tuple(r) for r in upsert_landed_deals(t.deals, t.csv_landing, spec).collect()]
    winners = _winners(lines, spec, ["id"])
    want = [tuple(r) for r in t.deals.collect() if (r.id,) not in winners]
    want += [tuple(w[c] for c in spec.column_names) for w in winners.values()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_upsert_is_idempotent(spark, landed):
    t, specs, _ = landed
    spec = specs["deals"]
    once = upsert_landed_deals(t.deals, t.csv_landing, spec)
    twice = upsert_landed_deals(once, t.csv_landing, spec)
    assert sorted(map(tuple, once.collect()), key=_key) == sorted(map(tuple, twice.collect()), key=_key)


def test_append_applies_each_file_once(landed):
    t, specs, lines = landed
    spec = specs["call_areas"]
    got = [tuple(r) for r in append_landed_call_areas(t.call_areas, t.csv_landing, spec).collect()]
    first = ref.first_landed([r for r in lines if r["dataset"] == "call_areas"])
    new = [p[3:] for p in ref.parse(lines, spec, well_formed_only=True) if first[p[0]] == p[1]]
    want = [tuple(r) for r in t.call_areas.collect()] + new
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_latest_call_counts(landed):
    t, specs, lines = landed
    spec = specs["call_areas"]
    got = {(r.id, r.area): (r.calls_made, r.calls_successful, r.landed_at)
           for r in latest_landed_call_counts(t.csv_landing, spec).collect()}
    winners = _winners(lines, spec, ["id", "area"])
    want = {k: (w["calls_made"], w["calls_successful"], w["landed_at"]) for k, w in winners.items()}
    assert got == want


def test_parse_edge_lines(spark):
    # Lines made up for the test: quoting, short and long rows, bad numbers.
    from callboard.sources.tables import DEALS

    ts = datetime.datetime(2026, 1, 5, 3, 0)
    lines = [
        ("f", "deals", datetime.date(2026, 1, 5), ts, 1, "﻿id,caller_id,company,recipient,age,country,product_sold,quantity"),
        ("f", "deals", datetime.date(2026, 1, 5), ts, 2, '1,2,"A, B",R,30,NL,p,5'),
        ("f", "deals", datetime.date(2026, 1, 5), ts, 3, "2,zz,C,R,7e2,NL,p,3000000000"),
        ("f", "deals", datetime.date(2026, 1, 5), ts, 4, "3,4,C,R"),
        ("f", "deals", datetime.date(2026, 1, 5), ts, 5, "4,4,C,R,1,NL,p,1,extra"),
        ("f", "deals", datetime.date(2026, 1, 5), ts, 6, ""),
        ("f", "deals", datetime.date(2026, 1, 5), ts, 7, "5,,,,,,,"),
        ("f", "deals", datetime.date(2026, 1, 5), ts, 8, "+6,-7, x ,,12.5,,,007"),
    ]
    landing = spark.createDataFrame(
        lines, "file_name string, dataset string, batch_date date, landed_at timestamp, line_no int, line string"
    )
    parsed = {r.line_no: tuple(r)[3:] for r in parse_landed(landing, DEALS).collect()}
    assert parsed == {
        2: (1, 2, "A, B", "R", 30, "NL", "p", 5),
        3: (2, None, "C", "R", None, "NL", "p", None),
        4: (3, 4, "C", "R", None, None, None, None),
        5: (4, 4, "C", "R", 1, "NL", "p", 1),
        7: (5, None, None, None, None, None, None, None),
        8: (None, -7, " x ", None, None, None, None, 7),
    }
    reasons = {r.line_no: r.reason for r in quarantine(landing, {"deals": DEALS}).collect()}
    assert reasons == {3: "bad_number", 4: "field_count", 5: "field_count", 8: "bad_number"}


def test_quarantine_summary(landed):
    from callboard.plans.landing_jobs import quarantine_summary

    t, specs, lines = landed
    got = {(r.file_name, r.dataset, r.reason): (r.lines, r.deliveries, r.first_line_no)
           for r in quarantine_summary(t.csv_landing, specs).collect()}
    want = {}
    for r in lines:
        if r["dataset"] in specs and ref.is_data(r):
            why = ref.reason(r, specs[r["dataset"]])
            if why:
                k = (r["file_name"], r["dataset"], why)
                n, d, first = want.get(k, (0, set(), None))
                d = d | {r["landed_at"]}
                want[k] = (n + 1, d, r["line_no"] if first is None else min(first, r["line_no"]))
    assert got == {k: (n, len(d), f) for k, (n, d, f) in want.items()}


def test_caller_activity_trend(landed):
    from callboard.plans.landing_jobs import caller_activity_trend

    t, specs, lines = landed
    spec = specs["deals"]
    first = ref.first_landed([r for r in lines if r["dataset"] == "deals"])
    dates = {(r["file_name"], r["landed_at"], r["line_no"]): r["batch_date"] for r in lines}
    daily = {}
    for p in ref.parse(lines, spec, well_formed_only=True):
        row = dict(zip(["file_name", "landed_at", "line_no", *spec.column_names], p))
        if first[row["file_name"]] != row["landed_at"] or row["caller_id"] is None:
            continue
        k = (row["caller_id"], dates[(p[0], p[1], p[2])])
        n, u = daily.get(k, (0, None))
        q = row["quantity"]
        daily[k] = (n + 1, u if q is None else (u or 0) + q)
    got = {(r.caller_id, r.batch_date): (r.lines, r.units, r.units_change)
           for r in caller_activity_trend(t.csv_landing, spec).collect()}
    want = {}
    for caller in {c for c, _ in daily}:
        prev = None
        for day in sorted(d for c, d in daily if c == caller):
            n, u = daily[(caller, day)]
            change = None if (u is None or prev is None) else u - prev
            want[(caller, day)] = (n, u, change)
            prev = u
    assert got == want


LANDING = "file_name string, dataset string, batch_date date, landed_at timestamp, line_no int, line string"


class _Landed:
    """Tables of the sample with other landed lines."""

    def __init__(self, tables, lines):
        self.deals, self.specs, self.csv_landing = tables.deals, tables.specs, lines


def _deal_lines(spark, *lines):
    at = datetime.datetime(2026, 1, 5, 8)
    rows = [("deals_x.csv", "deals", at.date(), at, n, line) for n, line in enumerate(lines, 2)]
    return spark.createDataFrame(rows, LANDING)


def test_a_line_may_hold_very_many_quotes(spark, landed):
    _, specs, _ = landed
    line = "900001,1," + '""' * 100_000 + ",r,40,Netherlands,tent,3"
    row = parse_landed(_deal_lines(spark, line), specs["deals"]).first()
    assert (row.id, row.quantity, len(row.company)) == (900001, 3, 199_998)


def test_each_landed_deal_line_is_merged_superseded_or_quarantined(spark, landed, tmp_path):
    t, specs, _ = landed
    lines = _deal_lines(
        spark,
        "7000000000001,1,Shop,r,40,Netherlands,tent,3",
        "7000000000001,1,Shop,r,40,Netherlands,tent,4",
        ",1,Shop,r,40,Netherlands,tent,5",
        "7000000000002,1,Shop,r,40,Netherlands,tent,many",
    )
    merged = load_landed_deals(spark, _Landed(t, lines), str(tmp_path / "load"))
    assert [r.quantity for r in merged.where("id >= 7000000000001").collect()] == [4]
    aside = spark.read.parquet(str(tmp_path / "load" / "quarantine"))
    assert {(r.line_no, r.reason) for r in aside.collect()} == {(4, "missing_id"), (5, "bad_number")}


def test_well_formed_lines_are_passed_on(spark, landed, tmp_path):
    t, _, lines = landed
    aside = split_landed_lines(t, str(tmp_path / "split"))
    passed = spark.read.parquet(str(tmp_path / "split" / "well_formed"))
    data = t.csv_landing.where((F.col("line_no") > 1) & (F.col("line") != ""))
    assert passed.columns == t.csv_landing.columns
    assert passed.count() + aside.count() == data.count()
