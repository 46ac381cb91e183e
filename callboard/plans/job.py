"""The quality-gated report job.

Steps: run the per-table quality suite (warnings only), run the cross-table
validation, and unless the validation failed and the run is blocking, write
the six reports, each as one CSV file with a header into its own folder,
replacing what was there.  Both check suites are one small DataFrame
collected by a single action; no table rows reach the driver.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.operators.quality import table_quality, validation_results
from callboard.plans import reports
from callboard.plans.checks import CROSS_TABLE_VERDICT_SQL
from callboard.plans.landing_jobs import load_landed_call_areas, load_landed_deals
from callboard.plans.reports import REPORTS, build_report
from callboard.session import scratch_path
from callboard.sources.sinks import write_single_csv
from callboard.sources.tables import TableSpec, Tables

log = logging.getLogger(__name__)

# Ranked reports keep their order inside the output file: (measure, tie keys).
REPORT_FILE_ORDER = {
    "top_callers": ("sum_calls_successful", ["id", "name"]),
    "top_products": ("amount", ["product_sold"]),
}

# What the control total of a report sums.
REPORT_MEASURES = {
    "top_callers": "sum_calls_successful",
    "department_summary": "sum_sales",
    "top_performers": "sales_amount",
    "top_products": "amount",
    "best_sellers": "items_sold",
}


def _file_order(name: str):
    if name not in REPORT_FILE_ORDER:
        return None
    measure, ties = REPORT_FILE_ORDER[name]
    return [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties]


class ValidationFailed(RuntimeError):
    """Raised by ``require_valid`` with the failing check rows attached."""

    def __init__(self, failed: list):
        super().__init__(f"{len(failed)} cross-table checks failed: {[r['check_name'] for r in failed]}")
        self.failed = failed


def run_checks(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> list:
    """Both suites as rows: per-table warnings and cross-table errors."""
    suite = table_quality(tables, specs).unionByName(
        validation_results(tables["staff"], tables["call_areas"], tables["deals"])
    )
    return suite.collect()


def gated_report_job(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    specs: dict[str, TableSpec],
    output: str,
    blocking: bool = True,
) -> DataFrame:
    """Validate the tables and write the six reports below ``output``.

    Returns one row per report: report, written (by this run) and rows (the
    report's row count whether written or not).  A blocked run writes
    nothing and still returns normally.
    """
    return checked_reports(spark, tables, specs, output, blocking).drop("total")


def checked_reports(
    spark: SparkSession, tables: dict[str, DataFrame], specs: dict[str, TableSpec], output: str, blocking: bool
) -> DataFrame:
    """``gated_report_job`` with the control ``total`` of each report: the sum of its
    measure over its rows, null where it has none."""
    checks = run_checks(tables, specs)
    for r in checks:
        if r["severity"] == "warn" and not r["passed"]:
            log.warning("quality %s.%s(%s): %s violations", r["dataset"], r["check_name"], r["column_name"], r["violations"])
    errors = [r for r in checks if r["severity"] == "error"]
    valid = all(r["passed"] for r in errors)
    if not valid:
        log.warning("validation failed: %s", [r["check_name"] for r in errors if not r["passed"]])
    write = valid or not blocking
    result = []
    for name in REPORTS:
        df = build_report(name, tables)
        if write:
            # The report is computed once, in parallel, then written by one
            # task and counted from the stored copy.
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                write_single_csv(df, f"{output.rstrip('/')}/{name}", _file_order(name))
                rows, total = _control_totals(df, name)
            finally:
                df.unpersist()
        else:
            rows, total = _control_totals(df, name)
        result.append((name, write, rows, total))
    return spark.createDataFrame(result, "report string, written boolean, rows bigint, total double")


def _control_totals(report: DataFrame, name: str) -> tuple:
    measure = F.col(REPORT_MEASURES[name]) if name in REPORT_MEASURES else F.lit(None)
    return tuple(report.agg(F.count("*"), F.sum(measure.cast("double"))).first())


def refresh_reports(spark: SparkSession, tables: Tables, output: str, blocking: bool = False) -> DataFrame:
    """The daily job: load the landed files, validate the refreshed tables and write
    the six reports from them, all below ``output``.

    deals and call_areas are written with the lines that could not be loaded beside
    them.  A failed validation warns, or with ``blocking`` keeps every report from
    being written.  Columns: report, written, rows, total.
    """
    refreshed = {
        "staff": tables.staff,
        "call_areas": load_landed_call_areas(spark, tables, f"{output}/calls"),
        "deals": load_landed_deals(spark, tables, f"{output}/sales"),
    }
    return checked_reports(spark, refreshed, tables.specs(), f"{output}/reports", blocking)


def refresh_reports_job(spark: SparkSession, base: str) -> DataFrame:
    return refresh_reports(spark, Tables(spark, base), scratch_path(spark, "refresh"))


def require_valid(tables: dict[str, DataFrame]) -> None:
    """Raise ``ValidationFailed`` unless every cross-table check passes."""
    rows = validation_results(tables["staff"], tables["call_areas"], tables["deals"]).collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise ValidationFailed(failed)


def gated_report_job_run(spark: SparkSession, base: str, blocking: bool = True) -> DataFrame:
    """The job over the Parquet tables of ``base``, writing below the
    checkpoint folder."""
    t = Tables(spark, base)
    tables = {"staff": t.staff, "call_areas": t.call_areas, "deals": t.deals}
    return gated_report_job(spark, tables, t.specs(), scratch_path(spark, "reports"), blocking)


def _gated_report_job_sql() -> str:
    report_sql = {
        "top_callers": reports.TOP_CALLERS_SQL,
        "mailing_list": reports.MAILING_LIST_SQL,
        "department_summary": reports.DEPARTMENT_SUMMARY_SQL,
        "top_performers": reports.TOP_PERFORMERS_SQL,
        "top_products": reports.TOP_PRODUCTS_SQL,
        "best_sellers": reports.BEST_SELLERS_SQL,
    }
    counts = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows" for name, sql in report_sql.items()
    )
    return f"""
WITH v AS ({CROSS_TABLE_VERDICT_SQL}),
c AS ({counts})
SELECT c.report, (SELECT valid FROM v) AS written, c.rows FROM c
"""


# DuckDB statement of the blocking run's result: every report is written
# exactly when the tables pass validation; rows are the reports' row counts.
GATED_REPORT_JOB_SQL = _gated_report_job_sql()
