"""Data-quality checks compiled to aggregate expressions.

Every check yields rows of ``dataset, check_name, column_name, severity,
violations, passed``.  The per-table rules of one table (row count,
not-null, one uniqueness column, non-negative) share one aggregation; each
further uniqueness column gets its own grouped count.  The cross-table
checks reduce each table to one row per key before joining, so a key
repeated many times (or a caller holding a large share of the deals) never
multiplies rows.  The whole suite is one small DataFrame, computed by a
single action when collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.addresses import PART_NAMES, PART_PATTERNS, address_parts, part_fails
from callboard.sources.tables import TableSpec

def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def _results(dataset: str, severity: str, checks: list[tuple[str, str | None, Column]], source: DataFrame) -> DataFrame:
    """One aggregation over ``source`` giving a result row per check."""
    values = source.agg(*[_zero(expr).alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                F.lit(column).cast("string").alias("column_name"),
                F.col(f"v{i}").alias("violations"),
            )
            for i, (name, column, _) in enumerate(checks)
        ]
    )
    out = values.select(F.inline(rows))
    return out.select(
        F.lit(dataset).alias("dataset"),
        "check_name",
        "column_name",
        F.lit(severity).alias("severity"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def unique_check(df: DataFrame, dataset: str, column: str, severity: str = "warn") -> DataFrame:
    """Rows minus distinct values of one column, null counting as one value.

    Computed as a grouped count (partial aggregation collapses repeats
    map-side), then the sum of each group's surplus.
    """
    groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return _results(dataset, severity, [("unique", column, F.sum(F.col("n") - 1))], groups)


def table_checks(df: DataFrame, spec: TableSpec, severity: str = "warn") -> DataFrame:
    """The per-table suite of one declaration: row count, not-null for each
    listed column, uniqueness for each listed column on its own, and
    non-negative for each numeric column (zero and null pass).

    With at most one uniqueness column everything is one aggregation (the
    distinct count is planned as a grouped pre-aggregation on that column);
    each further uniqueness column gets its own grouped count rather than
    making Spark expand every row once per distinct column.
    """
    checks: list[tuple[str, str | None, Column]] = []
    expected = spec.expected_rows if spec.expected_rows is not None else 0
    rows = F.count(F.lit(1))
    checks.append(("row_count", None, F.abs(rows - F.lit(expected))))
    for c in spec.not_null_columns:
        checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    distinct = list(spec.distinct_columns)
    if distinct:
        first = distinct.pop(0)
        checks.append(("unique", first, rows - F.count_distinct(F.struct(F.col(first)))))
    for c in spec.numeric_columns():
        checks.append(("non_negative", c, F.count_if(F.col(c) < 0)))
    parts = [_results(spec.dataset, severity, checks, df)]
    parts += [unique_check(df, spec.dataset, c, severity) for c in distinct]
    return reduce(DataFrame.unionByName, parts)


def table_quality(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Per-table quality suite for every declared table, as warnings."""
    parts = [table_checks(tables[name], spec) for name, spec in specs.items()]
    return reduce(DataFrame.unionByName, parts)


def _calls_per_id(call_areas: DataFrame) -> DataFrame:
    return (
        call_areas.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("call_id"))
        .agg(F.count(F.lit(1)).alias("calls_rows"))
    )


def deals_against_calls(deals: DataFrame, call_areas: DataFrame) -> DataFrame:
    """Per deal caller (null included): deals rows and call rows of that id.

    Both sides are reduced to one row per key before the join.
    """
    per_caller = deals.groupBy("caller_id").agg(F.count(F.lit(1)).alias("deals"))
    return per_caller.join(
        _calls_per_id(call_areas), per_caller["caller_id"] == F.col("call_id"), "left"
    )


def validation_results(staff: DataFrame, call_areas: DataFrame, deals: DataFrame) -> DataFrame:
    """The six cross-table checks as error rows.

    fan_out: rows added when deals join every call row of their caller.
    references: deals whose caller is null or has no call row.
    column_order: call rows with more successes than calls.
    address_street / address_house_number / address_postcode: staff rows
    whose address part exists and breaks its format (a missing part passes).
    """
    linked = deals_against_calls(deals, call_areas)
    deal_checks = _results(
        "deals",
        "error",
        [
            ("fan_out", "caller_id", F.sum(F.col("deals") * (F.col("calls_rows") - 1))),
            ("references", "caller_id", F.sum(F.when(F.col("calls_rows").isNull(), F.col("deals")))),
        ],
        linked,
    )
    order_check = _results(
        "call_areas",
        "error",
        [("column_order", "calls_successful", F.count_if(F.col("calls_made") < F.col("calls_successful")))],
        call_areas,
    )
    parts = address_parts("address")
    address_checks = _results(
        "staff",
        "error",
        [
            (f"address_{label}", "address", F.count_if(part_fails(parts[p], PART_PATTERNS[p])))
            for label, p in zip(("street", "house_number", "postcode"), PART_NAMES)
        ],
        staff,
    )
    return deal_checks.unionByName(order_check).unionByName(address_checks)


def verdict(results: DataFrame) -> DataFrame:
    """One row: valid (every error check passed) and failed_checks."""
    errors = results.where(F.col("severity") == "error")
    return errors.agg(
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("valid"),
        _zero(F.count_if(~F.col("passed"))).alias("failed_checks"),
    )


def cross_table_verdict(staff: DataFrame, call_areas: DataFrame, deals: DataFrame) -> DataFrame:
    """Whether the three tables pass every cross-table check."""
    return verdict(validation_results(staff, call_areas, deals))
