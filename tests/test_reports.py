"""The six reports on small hand-built tables, including ties and nulls."""

# Names, addresses, companies and figures below are made up for the tests.

import pytest
from pyspark.sql import functions as F

from callboard.plans.reports import (
    best_sellers,
    department_summary,
    department_summary_rollup,
    mailing_list,
    sales_leaderboard,
    top_callers,
    top_performers,
    top_products,
)


def test_top_callers_sums_the_it_rows_of_each_person(spark):
    people = spark.createDataFrame([(41, "Noor"), (57, "Wim"), (63, None)], "id bigint, name string")
    calls = spark.createDataFrame(
        [(57, "IT", 30), (41, "IT", 18), (41, "IT", 14), (41, "Finance", 900), (63, "IT", 31), (63, None, 5)],
        "id bigint, area string, calls_successful int",
    )
    got = [tuple(r) for r in top_callers(calls, people).collect()]
    assert got == [(41, "Noor", 32), (63, None, 31), (57, "Wim", 30)]


def test_top_callers_keeps_lowest_ids_on_ties(spark):
    people = spark.createDataFrame([(i, f"p{i}") for i in range(1, 102)], "id bigint, name string")
    calls = spark.createDataFrame([(i, "IT", 4) for i in range(1, 102)], "id bigint, area string, calls_successful int")
    out = top_callers(calls, people).collect()
    assert [r.id for r in out] == list(range(1, 101))


def test_top_callers_merges_unknown_callers(spark):
    people = spark.createDataFrame([(1, "Ann")], "id bigint, name string")
    calls = spark.createDataFrame(
        [(8, "IT", 4), (9, "IT", 5), (None, "IT", 1), (1, "IT", 3), (1, "it", 50)],
        "id bigint, area string, calls_successful int",
    )
    rows = {(r.id, r.name): r.sum_calls_successful for r in top_callers(calls, people).collect()}
    assert rows == {(None, None): 10, (1, "Ann"): 3}


def test_top_callers_repeated_staff_id_doubles(spark):
    people = spark.createDataFrame([(1, "Ann"), (1, "Ann")], "id bigint, name string")
    calls = spark.createDataFrame([(1, "IT", 4)], "id bigint, area string, calls_successful int")
    assert top_callers(calls, people).collect()[0].sum_calls_successful == 8


def test_mailing_list_has_a_row_for_each_marketing_row(spark):
    people = spark.createDataFrame([(12, "Dijk, 40, 3511 KL"), (13, "Plein, 2, 8011 XW")], "id bigint, address string")
    calls = spark.createDataFrame(
        [(12, "Marketing"), (12, "Marketing"), (13, "marketing"), (13, "HR")], "id bigint, area string"
    )
    assert [tuple(r) for r in mailing_list(calls, people).collect()] == [("Dijk, 40, 3511 KL", "3511 KL")] * 2


def test_mailing_list_unmatched_and_loose_postcodes(spark):
    people = spark.createDataFrame(
        [(1, "12345 Main St, 7, 1000 AA"), (2, "Main, 11"), (3, None), (4, "Weg, 2, 1000\tab")],
        "id bigint, address string",
    )
    calls = spark.createDataFrame(
        [(1, "Marketing"), (2, "Marketing"), (3, "Marketing"), (4, "Marketing"), (5, "Marketing"), (None, "Marketing")],
        "id bigint, area string",
    )
    rows = sorted(mailing_list(calls, people).collect(), key=lambda r: (r.address is None, r.address or ""))
    assert [(r.address, r.post_code) for r in rows] == [
        ("12345 Main St, 7, 1000 AA", "2345 Ma"),
        ("Main, 11", ""),
        ("Weg, 2, 1000\tab", "1000\tab"),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_department_summary_divides_the_sums(spark):
    # One person works in both departments; spellings stay apart.
    people = spark.createDataFrame([(7, 1250.5), (8, 99.5)], "id bigint, sales_amount double")
    calls = spark.createDataFrame(
        [(7, "Finance", 1, 1), (8, "Finance", 39, 9), (8, "HR", 16, 4), (8, "hr", 3, 3)],
        "id bigint, area string, calls_made int, calls_successful int",
    )
    got = {r.area: (r.sum_sales, r.successful_ratio) for r in department_summary(calls, people).collect()}
    assert got == {"Finance": (1350.0, 0.25), "HR": (99.5, 0.25), "hr": (99.5, 1.0)}


def test_department_summary_zero_calls_and_double_rows(spark):
    people = spark.createDataFrame([(1, 100.0), (2, None)], "id bigint, sales_amount double")
    calls = spark.createDataFrame(
        [(1, "HR", 0, 0), (1, "HR", 0, 0), (2, "IT", None, 3), (None, None, 2, 1)],
        "id bigint, area string, calls_made int, calls_successful int",
    )
    rows = {r.area: (r.sum_sales, r.successful_ratio) for r in department_summary(calls, people).collect()}
    assert rows == {"HR": (200.0, None), "IT": (None, None), None: (None, 0.5)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_department_summary_under_both_ansi_modes(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        people = spark.createDataFrame([(1, 1.0)], "id bigint, sales_amount double")
        calls = spark.createDataFrame([(1, "HR", 0, 0)], "id bigint, area string, calls_made int, calls_successful int")
        assert department_summary(calls, people).collect()[0].successful_ratio is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_department_summary_rollup_adds_total(spark):
    people = spark.createDataFrame([(1, 10.0), (2, 20.0)], "id bigint, sales_amount double")
    calls = spark.createDataFrame(
        [(1, "A", 4, 2), (2, None, 4, 4)], "id bigint, area string, calls_made int, calls_successful int"
    )
    rows = {(r.area, r.is_total): (r.sum_sales, r.successful_ratio) for r in department_summary_rollup(calls, people).collect()}
    assert rows == {("A", False): (10.0, 0.5), (None, False): (20.0, 1.0), (None, True): (30.0, 0.75)}


def test_top_performers_uses_the_ratio_of_each_row(spark):
    # 21 exceeds the ratio in one department only; 22 lies exactly on it.
    people = spark.createDataFrame(
        [(21, "Ilse", 80.0), (22, "Jop", 95.0), (23, "Kees", None)], "id bigint, name string, sales_amount double"
    )
    calls = spark.createDataFrame(
        [(21, "HR", 50, 49), (21, "IT", 50, 2), (22, "HR", 8, 6), (23, "IT", 3, 3)],
        "id bigint, area string, calls_made int, calls_successful int",
    )
    got = {(r.name, r.area, r.sales_amount) for r in top_performers(calls, people).collect()}
    assert got == {("Ilse", "HR", 80.0), ("Kees", "IT", None)}


def test_department_summary_rollup_of_empty_tables_is_the_total(spark):
    people = spark.createDataFrame([], "id bigint, sales_amount double")
    calls = spark.createDataFrame([], "id bigint, area string, calls_made int, calls_successful int")
    assert [tuple(r) for r in department_summary_rollup(calls, people).collect()] == [(None, True, None, None)]


def test_top_performers_ties_and_thresholds(spark):
    people = spark.createDataFrame(
        [(1, "a", 9.0), (2, "b", 9.0), (3, "c", 7.0), (4, "d", 7.0), (5, "e", 5.0), (6, "f", 99.0), (7, "g", 98.0)],
        "id bigint, name string, sales_amount double",
    )
    calls = spark.createDataFrame(
        [(1, "X", 10, 9), (2, "X", 10, 9), (3, "X", 10, 9), (4, "X", 10, 9), (5, "X", 10, 9),
         (6, "X", 4, 3), (7, "X", 0, 0)],
        "id bigint, area string, calls_made int, calls_successful int",
    )
    names = sorted(r.name for r in top_performers(calls, people).collect())
    assert names == ["a", "b", "c", "d"]


def test_top_products_adds_up_the_deals_of_a_product(spark):
    deals = spark.createDataFrame(
        [("tent", 40, "Netherlands"), ("lamp", 25, "Netherlands"), ("lamp", 25, "Netherlands"),
         ("tent", 500, "Belgium"), ("rope", 3, "Netherlands"), ("mug", 2, "Netherlands")],
        "product_sold string, quantity int, country string",
    )
    assert [tuple(r) for r in top_products(deals).collect()] == [("lamp", 50), ("tent", 40), ("rope", 3)]


def test_top_products_exact_country_and_returns(spark):
    sales = spark.createDataFrame(
        [("a", 10, "NL"), ("a", 10, "Netherlands "), ("b", 7, "Netherlands"), ("b", -3, "Netherlands"),
         ("c", 4, "Netherlands"), ("d", 4, "Netherlands"), (None, None, "Netherlands")],
        "product_sold string, quantity int, country string",
    )
    assert [(r.product_sold, r.amount) for r in top_products(sales).collect()] == [("b", 4), ("c", 4), ("d", 4)]


def test_best_sellers_may_differ_from_the_largest_deal(spark):
    people = spark.createDataFrame([(31, "Lot"), (32, "Mats")], "id bigint, name string")
    deals = spark.createDataFrame(
        [(31, 60, "Spain"), (32, 35, "Spain"), (32, 36, "Spain"), (31, 1, "Italy")],
        "caller_id bigint, quantity int, country string",
    )
    assert {tuple(r) for r in best_sellers(deals, people).collect()} == {("Mats", "Spain", 71), ("Lot", "Italy", 1)}


def test_best_sellers_namesakes_ties_and_unknown(spark):
    people = spark.createDataFrame([(1, "Sam"), (2, "Sam"), (3, "Kim"), (4, "Ida"), (5, "Bo")], "id bigint, name string")
    sales = spark.createDataFrame(
        [(1, 6, "NL"), (2, 6, "NL"), (3, 10, "NL"), (4, 5, "DE"), (5, 5, "DE"), (99, 50, "BE"), (None, 1, "BE"),
         (4, None, None)],
        "caller_id bigint, quantity int, country string",
    )
    rows = sorted(
        ((r.name, r.country, r.items_sold) for r in best_sellers(sales, people).collect()),
        key=lambda t: (t[1] or "", t[0] or ""),
    )
    assert rows == [("Ida", None, None), (None, "BE", 51), ("Bo", "DE", 5), ("Ida", "DE", 5), ("Sam", "NL", 12)]


def test_sales_leaderboard_matches_window_rank(spark):
    import random

    rnd = random.Random(3)
    people = [(i, f"n{i}", rnd.choice([None, 1.0, 2.0, 2.0, 3.5, float(i % 7)])) for i in range(200)]
    calls = [(rnd.randrange(0, 220), rnd.choice(["A", "B", None, "C"]) ) for _ in range(600)] + [(None, "A")]
    staff = spark.createDataFrame(people, "id bigint, name string, sales_amount double")
    call_areas = spark.createDataFrame(calls, "id bigint, area string")
    got = [tuple(r) for r in sales_leaderboard(call_areas, staff).collect()]
    joined = call_areas.join(staff, call_areas.id == staff.id, "left").select(
        call_areas.id, staff.name, call_areas.area, staff.sales_amount
    )
    from pyspark.sql import Window

    want_df = joined.withColumn(
        "rank", F.rank().over(Window.partitionBy("area").orderBy(F.col("sales_amount").desc_nulls_last()))
    )
    want = [tuple(r) for r in want_df.collect()]
    key = lambda t: tuple((x is None, x) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)
