"""Profiles and findings on one small set of tables, with every expected row
worked out by hand: nulls, repeated rows, other spellings and odd figures."""

# All people, companies and figures below are made up for the tests.

import pytest

from callboard.plans import activity, anomalies, reports

STAFF = [
    (1, "Ada", "Laan, 1, 1011 AB", 100.0),
    (1, "Ada", "Laan, 1, 1011 AB", 100.0),
    (2, "Bob", "Kade, 2, 1011 CD", 50.0),
    (3, "Bob", "Steeg, x, 2022 EF", None),
    (4, None, None, 10.0),
    (None, "Bob", "Hof, 3, 3033", 5.0),
]
CALLS = [
    (1, "IT", 10, 5),
    (1, "IT", 10, 10),
    (1, "HR", 0, 0),
    (2, "IT", 4, 5),
    (2, "Marketing", 8, 2),
    (3, "Marketing", -1, 0),
    (None, "Marketing", 5, 1),
    (9, None, 4, 3),
]
DEALS = [
    (1, 1, "Acme", "r", 30, "Netherlands", "Pen", 10),
    (1, 1, "Acme", "r", 30, "Netherlands", "Pen", 10),
    (2, 1, "acme ", "r", 15, "Germany", "Cup", 5),
    (3, 2, "Bolt", "r", 50, "Netherlands", "Cup", 20),
    (3, 2, "Bolt", "r", 101, "Netherlands", "Cup", -3),
    (4, None, "Bolt", "r", 16, None, "Pen", None),
    (5, 9, None, "r", None, "Netherlands", "Map", 0),
    (6, 7, "Acme", "r", 100, "Spain", None, 1000),
]

# Function, the tables it takes, and the rows it gives.
CASES = [
    (activity.area_country_units, "deals calls", [
        ("IT", "Netherlands", 4, 37), ("IT", "Germany", 1, 5), ("HR", "Netherlands", 2, 20),
        ("HR", "Germany", 1, 5), ("Marketing", "Netherlands", 2, 17),
    ]),
    (activity.area_headcount, "calls", [("IT", 2, 3), ("HR", 1, 1), ("Marketing", 2, 3), (None, 1, 1)]),
    (activity.buyer_age_profile, "deals", [("Pen", 3, 76 / 3, 16, 30), ("Cup", 1, 50.0, 50, 50), (None, 1, 100.0, 100, 100)]),
    (activity.caller_country_share, "deals", [
        (1, "Netherlands", 20, 0.8), (1, "Germany", 5, 0.2), (2, "Netherlands", 17, 1.0),
        (9, "Netherlands", 0, None), (7, "Spain", 1000, 1.0),
    ]),
    (activity.caller_scorecard, "staff calls deals", [
        (1, 20, 15, 0.75, 3, 25, 2), (2, 12, 7, 7 / 12, 2, 17, 1), (3, -1, 0, 0.0, 0, None, 0),
        (4, None, None, None, 0, None, 0),
    ]),
    (activity.caller_scorecard_by_department, "calls deals", [
        (1, "IT", 20, 15, 0.75, 3, 25), (1, "HR", 0, 0, None, 3, 25), (2, "IT", 4, 5, 1.25, 2, 17),
        (2, "Marketing", 8, 2, 0.25, 2, 17), (3, "Marketing", -1, 0, 0.0, 0, None),
    ]),
    (activity.company_accounts, "deals", [("Acme", 3, 1020, 2, 2), ("acme ", 1, 5, 1, 1), ("Bolt", 3, 17, 1, 1)]),
    (anomalies.company_variants, "deals", [("acme", 2, 4, 1025)]),
    (activity.country_product_pivot, "deals", [
        ("Pen", 20, None, None, None, None), ("Cup", 17, 5, None, None, None),
        ("Map", 0, None, None, None, None), (None, None, None, None, None, 1000),
    ]),
    (anomalies.duplicate_key_rows, "staff calls deals", [
        ("staff", 1, 2, 1), ("call_areas", 1, 3, 3), ("call_areas", 2, 2, 2), ("deals", 1, 2, 1), ("deals", 3, 2, 2),
    ]),
    (anomalies.exact_dedup_deals, "deals", DEALS[1:]),
    (anomalies.fan_out_keys, "deals calls", [(1, 3, 3, 6), (2, 2, 2, 2)]),
    (anomalies.impossible_call_rows, "calls", [(2, "IT", 4, 5, "more_successes"), (3, "Marketing", -1, 0, "negative")]),
    (reports.mailing_by_postcode, "calls staff", [("1011", 1), ("2022", 1), (None, 1)]),
    (anomalies.multi_area_staff, "calls", [(1, ["HR", "IT"], 3), (2, ["IT", "Marketing"], 2)]),
    (anomalies.namesakes, "staff", [("Bob", 2, 3)]),
    (anomalies.orphan_deals, "deals calls", [(*DEALS[5], "null_caller"), (*DEALS[7], "unknown_caller")]),
    (activity.postcode_area_summary, "staff", [("1011", 3, 250.0), ("2022", 1, None)]),
    (activity.quantity_band_histogram, "deals", [
        ("Netherlands", "10-49", 3), ("Netherlands", "return", 1), ("Netherlands", "zero", 1),
        ("Germany", "1-9", 1), (None, "unknown", 1), ("Spain", "1000+", 1),
    ]),
    (activity.returns_by_product, "deals", [("Pen", 0, 0, 20), ("Cup", 1, 3, 25), ("Map", 0, 0, 0), (None, 0, 0, 1000)]),
    (anomalies.staff_without_calls, "staff calls", [(4, 1)]),
    (activity.success_ratio_deciles, "calls", [("IT", 5, 1), ("IT", 9, 1), ("Marketing", 2, 2), (None, 7, 1)]),
    (activity.top_companies_per_country, "deals", [
        ("Netherlands", "Acme", 20, 1), ("Netherlands", "Bolt", 17, 2), ("Germany", "acme ", 5, 1),
        (None, "Bolt", None, 1), ("Spain", "Acme", 1000, 1),
    ]),
    (activity.top_products_per_country, "deals", [
        ("Netherlands", "Pen", 20, 1), ("Netherlands", "Cup", 17, 2), ("Netherlands", "Map", 0, 3),
        ("Germany", "Cup", 5, 1), (None, "Pen", None, 1), ("Spain", None, 1000, 1),
    ]),
    (activity.top_products_per_department, "deals calls", [
        ("IT", "Pen", 20, 1), ("IT", "Cup", 17, 2), ("HR", "Pen", 20, 1), ("Marketing", "Cup", 17, 1),
    ]),
    (anomalies.unknown_caller_units, "deals staff", [(None, 1, 0, None), ("Netherlands", 0, 1, 0), ("Spain", 0, 1, 1000)]),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "staff": spark.createDataFrame(STAFF, "id bigint, name string, address string, sales_amount double"),
        "calls": spark.createDataFrame(CALLS, "id bigint, area string, calls_made int, calls_successful int"),
        "deals": spark.createDataFrame(
            DEALS,
            "id bigint, caller_id bigint, company string, recipient string, age int, country string, "
            "product_sold string, quantity int",
        ),
    }


def _rounded(row):
    return tuple(round(v, 9) + 0.0 if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("job, takes, expected", CASES, ids=[case[0].__name__ for case in CASES])
def test_rows(tables, job, takes, expected):
    got = job(*[tables[name] for name in takes.split()]).collect()
    assert sorted(map(_rounded, got), key=repr) == sorted(map(_rounded, expected), key=repr)


def test_tied_companies_and_products_share_a_rank(spark):
    deals = spark.createDataFrame(
        [("NL", "a", "x", 4), ("NL", "b", "y", 4), ("NL", "c", "z", 3)],
        "country string, company string, product_sold string, quantity int",
    )
    companies = activity.top_companies_per_country(deals, n=1).collect()
    assert sorted(map(tuple, companies)) == [("NL", "a", 4, 1), ("NL", "b", 4, 1)]
    products = activity.top_products_per_country(deals, n=1).collect()
    assert sorted(map(tuple, products)) == [("NL", "x", 4, 1), ("NL", "y", 4, 1)]
