"""Quality checks: the cross-table cases and the per-table rules."""

# Names, addresses, companies and figures below are made up for the tests.

import pytest

from callboard.operators.quality import cross_table_verdict, table_checks, validation_results
from callboard.sources.tables import TableSpec

CALLS = "id bigint, area string, calls_made bigint, calls_successful bigint"
SALES = "id bigint, caller_id bigint"
PEOPLE = "id bigint, address string"


def _failing(spark, addresses=("Laan, 5, 2033 GT",), calls=((70, 9, 9), (71, 6, 0)), callers=(70, 70, 71)):
    staff = spark.createDataFrame(list(enumerate(addresses)), PEOPLE)
    call_areas = spark.createDataFrame([(i, "HR", made, ok) for i, made, ok in calls], CALLS)
    deals = spark.createDataFrame(list(enumerate(callers)), SALES)
    found = {r.check_name: r.violations for r in validation_results(staff, call_areas, deals).collect() if not r.passed}
    verdict = cross_table_verdict(staff, call_areas, deals).collect()[0]
    assert (verdict.valid, verdict.failed_checks) == (not found, len(found))
    return found


def test_sound_tables_pass(spark):
    assert _failing(spark) == {}


def test_repeated_call_row_multiplies_its_deals(spark):
    assert set(_failing(spark, calls=((70, 9, 9), (70, 2, 1), (71, 6, 0)))) == {"fan_out"}


def test_deals_of_unknown_callers_fail_references(spark):
    assert set(_failing(spark, callers=(70, 71, 72, 72))) == {"references"}


def test_more_successes_than_calls_fail(spark):
    assert set(_failing(spark, calls=((70, 9, 10), (71, 6, 0)))) == {"column_order"}


@pytest.mark.parametrize("address", ["Laan 5, 2033 GT", "Laan, 5b, 2033 GT"])
def test_house_number_must_be_a_number(spark, address):
    assert "address_house_number" in _failing(spark, addresses=("Laan, 5, 2033 GT", address))


def test_empty_tables_pass(spark):
    staff = spark.createDataFrame([], "id bigint, address string")
    calls = spark.createDataFrame([], CALLS)
    deals = spark.createDataFrame([], SALES)
    rows = validation_results(staff, calls, deals).collect()
    assert len(rows) == 6 and all(r.violations == 0 and r.passed for r in rows)
    v = cross_table_verdict(staff, calls, deals).collect()[0]
    assert (v.valid, v.failed_checks) == (True, 0)


def test_fan_out_ignores_unused_duplicates_and_counts_null_callers(spark):
    calls = spark.createDataFrame([(1, "IT", 1, 1), (1, "HR", 1, 1), (2, "IT", 1, 1)], CALLS)
    deals = spark.createDataFrame([(10, 2), (11, None), (12, 2)], SALES)
    staff = spark.createDataFrame([(1, "a, 1, 1000 AA")], PEOPLE)
    r = {x.check_name: x.violations for x in validation_results(staff, calls, deals).collect()}
    assert r["fan_out"] == 0 and r["references"] == 1


def test_column_order_equal_and_null_pass(spark):
    calls = spark.createDataFrame([(1, "IT", 2, 2), (2, "IT", None, 5), (3, "IT", 1, 2)], CALLS)
    deals = spark.createDataFrame([], SALES)
    staff = spark.createDataFrame([], PEOPLE)
    r = {x.check_name: x.violations for x in validation_results(staff, calls, deals).collect()}
    assert r["column_order"] == 1


SPEC = TableSpec(
    dataset="t",
    file_name="t.csv",
    column_names=("id", "v", "s"),
    column_types=("bigint", "double", "string"),
    expected_rows=2,
    not_null_columns=("id",),
    distinct_columns=("id", "s"),
)


def _check(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, v double, s string")
    return {(r.check_name, r.column_name): (r.violations, r.passed, r.severity) for r in table_checks(df, SPEC).collect()}


def test_per_table_rules(spark):
    got = _check(spark, [(1, -1.0, "a"), (None, 0.0, "a"), (None, None, None)])
    assert got[("row_count", None)] == (1, False, "warn")
    assert got[("not_null", "id")] == (2, False, "warn")
    assert got[("unique", "id")] == (1, False, "warn")
    assert got[("unique", "s")] == (1, False, "warn")
    assert got[("non_negative", "v")] == (1, False, "warn")
    assert got[("non_negative", "id")] == (0, True, "warn")
    assert ("non_negative", "s") not in got


def test_one_null_passes_uniqueness_and_empty_gives_zero(spark):
    got = _check(spark, [(1, 0.0, "x"), (None, 1.0, None)])
    assert got[("unique", "id")][0] == 0 and got[("unique", "s")][0] == 0
    empty = _check(spark, [])
    assert empty[("row_count", None)][0] == 2
    assert all(v[0] == 0 for k, v in empty.items() if k[0] != "row_count")
