"""The quality-gated report job."""

# Names, addresses, companies and figures below are made up for the tests.

import os

from callboard.plans.job import gated_report_job
from callboard.plans.reports import REPORTS, build_report
from callboard.sources.tables import DEFAULT_SPECS, Tables
from sample_data import data_dir


def _small(spark, valid: bool):
    staff = spark.createDataFrame(
        [(1, "Ann", "Main, 1, 1000 AA", 10.0), (2, "Bo", "Side, 2, 2000 BB", 20.0)],
        "id bigint, name string, address string, sales_amount double",
    )
    calls = spark.createDataFrame(
        [(1, "IT", 10, 9), (2, "Marketing", 10, 8 if valid else 11)],
        "id bigint, area string, calls_made int, calls_successful int",
    )
    deals = spark.createDataFrame(
        [(10, 1, "C", "R", 30, "Netherlands", "p", 5), (11, 2, "D", "S", 40, "Germany", "q", 3)],
        "id bigint, caller_id bigint, company string, recipient string, age int, country string, product_sold string, quantity int",
    )
    return {"staff": staff, "call_areas": calls, "deals": deals}


def test_blocked_run_writes_nothing(spark, tmp_out):
    out = os.path.join(tmp_out, "reports")
    rows = gated_report_job(spark, _small(spark, False), DEFAULT_SPECS, out, blocking=True).collect()
    assert {r.report for r in rows} == set(REPORTS)
    assert not any(r.written for r in rows)
    assert not os.path.exists(out)


def test_warning_run_writes_six_single_file_reports(spark, tmp_out):
    out = os.path.join(tmp_out, "reports")
    tables = _small(spark, False)
    os.makedirs(os.path.join(out, "top_products"))
    with open(os.path.join(out, "top_products", "stale.csv"), "w") as fh:
        fh.write("old\n")
    rows = {r.report: r for r in gated_report_job(spark, tables, DEFAULT_SPECS, out, blocking=False).collect()}
    for name in REPORTS:
        files = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv")]
        assert len(files) == 1, (name, files)
        assert rows[name].written
        assert rows[name].rows == build_report(name, tables).count()


def test_valid_run_writes_when_blocking(spark, tmp_out):
    out = os.path.join(tmp_out, "reports")
    rows = gated_report_job(spark, _small(spark, True), DEFAULT_SPECS, out, blocking=True).collect()
    assert all(r.written for r in rows)


def test_sample_tables_block(spark, tmp_out):
    t = Tables(spark, data_dir("sf0.001"))
    tables = {"staff": t.staff, "call_areas": t.call_areas, "deals": t.deals}
    rows = gated_report_job(spark, tables, t.specs(), os.path.join(tmp_out, "r"), blocking=True).collect()
    assert not any(r.written for r in rows)
    assert {r.report: r.rows for r in rows}["department_summary"] == build_report("department_summary", tables).count()


def test_require_valid_raises_with_failed_checks(spark):
    import pytest

    from callboard.plans.job import ValidationFailed, require_valid

    with pytest.raises(ValidationFailed) as err:
        require_valid(_small(spark, False))
    assert [r["check_name"] for r in err.value.failed] == ["column_order"]
    require_valid(_small(spark, True))


def test_quality_warnings_are_logged(spark, tmp_out, caplog):
    import logging

    caplog.set_level(logging.WARNING, logger="callboard.plans.job")
    gated_report_job(spark, _small(spark, True), DEFAULT_SPECS, os.path.join(tmp_out, "r"), blocking=True)
    assert any("row_count" in m for m in caplog.messages)
