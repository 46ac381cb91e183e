"""Replayed report figures against a refresh with the deliveries up to that day."""

import pytest

from callboard.plans.job import refresh_reports
from callboard.plans.replay import as_of, report_totals_by_load
from callboard.sources.tables import Tables
from sample_data import data_dir


class _UpTo(Tables):
    def __init__(self, spark, base, day):
        super().__init__(spark, base)
        self.day = day

    @property
    def csv_landing(self):
        return as_of(super().csv_landing, self.day)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_refresh_of_every_day(spark, folder, tmp_out):
    t = Tables(spark, data_dir(folder))
    found = {}
    for r in report_totals_by_load(t.staff, t.call_areas, t.deals, t.csv_landing, t.specs()).collect():
        found.setdefault(r.load_day, {})[r.report] = (r.rows, r.total and pytest.approx(r.total))
    days = sorted(found)
    assert len(days) == t.csv_landing.selectExpr("cast(landed_at as date)").distinct().count()
    for day in (days[0], days[len(days) // 2], days[-1]):
        tables = _UpTo(spark, data_dir(folder), day)
        refreshed = refresh_reports(spark, tables, f"{tmp_out}/{day}").collect()
        assert {r.report: (r.rows, r.total) for r in refreshed} == found[day], day


def test_nothing_landed(spark):
    t = Tables(spark, data_dir("sf0.001"))
    found = report_totals_by_load(t.staff, t.call_areas, t.deals, t.csv_landing.limit(0), t.specs())
    assert found.count() == 0
