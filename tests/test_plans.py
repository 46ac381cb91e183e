"""Physical plan shape: top-k and rank limits are planned as such, filters
and column pruning reach the scan, and no Python evaluation sits in the
report plans."""

from pyspark.sql import functions as F

from callboard.plans import activity, reports
from callboard.sources.tables import Tables
from sample_data import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def test_top_k_is_take_ordered(spark):
    t = _tables(spark)
    assert "TakeOrderedAndProject" in _plan(reports.top_products(t.deals))
    assert "TakeOrderedAndProject" in _plan(reports.top_callers(t.call_areas, t.staff))


def test_rank_filters_use_window_group_limit(spark):
    t = _tables(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "WindowGroupLimit" in _plan(reports.top_performers(t.call_areas, t.staff))
        assert "WindowGroupLimit" in _plan(reports.best_sellers(t.deals, t.staff))
        assert "WindowGroupLimit" in _plan(activity.top_products_per_country(t.deals))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_filters_and_pruning_reach_the_scan(spark):
    t = _tables(spark)
    plan = _plan(reports.top_products(t.deals))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Netherlands)]" in plan
    assert "ReadSchema: struct<country:string,product_sold:string,quantity:int>" in plan


def test_no_python_in_report_plans(spark):
    t = _tables(spark)
    for name in reports.REPORTS:
        df = reports.build_report(name, {"staff": t.staff, "call_areas": t.call_areas, "deals": t.deals})
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_results_do_not_depend_on_partitioning(spark):
    t = _tables(spark)
    base = sorted(map(tuple, activity.caller_scorecard(t.staff, t.call_areas, t.deals).collect()), key=str)
    shuffled = activity.caller_scorecard(
        t.staff.repartition(7), t.call_areas.repartition(3), t.deals.repartition(11)
    )
    assert sorted(map(tuple, shuffled.collect()), key=str) == base


def test_reports_do_not_depend_on_row_order(spark):
    t = _tables(spark)
    plain = {"staff": t.staff, "call_areas": t.call_areas, "deals": t.deals}
    shuffled = {k: v.orderBy(F.rand(3)).repartition(5) for k, v in plain.items()}
    def rows(df):
        # Double sums depend on addition order only in the last bits.
        return sorted(
            (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr
        )

    for name in reports.REPORTS:
        a = rows(reports.build_report(name, plain))
        b = rows(reports.build_report(name, shuffled))
        assert a == b, name
