"""Address parts, format flags and postcode search, with ANSI mode on and off."""

# Names, addresses, companies and figures below are made up for the tests.

import pytest

from callboard.plans.anomalies import bad_address_rows, check_address_format_strict, split_addresses
from callboard.plans.reports import mailing_list

# address, parts, street/house/postcode verdict (None = missing), extracted postcode.
# The last address has a tab after the street and a no-break space in the postcode.
CASES = [
    ("Main, 11, 1111 AA", ("Main", "11", "1111 AA"), (True, True, True), "1111 AA"),
    ("Main, 11, 1111 AA, extra", ("Main", "11", "1111 AA"), (True, True, True), "1111 AA"),
    ("12345 Main St, 7, 1000 AA", ("12345 Main St", "7", "1000 AA"), (True, True, True), "2345 Ma"),
    ("Main, 11", ("Main", "11", None), (True, True, None), ""),
    ("Main", ("Main", None, None), (True, None, None), ""),
    (None, (None, None, None), (None, None, None), None),
    ("Main, 11,", ("Main", "11", ""), (True, True, False), ""),
    ("Main 11, 1111 AA", ("Main 11", "1111 AA", None), (True, False, None), "1111 AA"),
    ("St.-Jan, 11, 1111 AA", ("St.-Jan", "11", "1111 AA"), (False, True, True), "1111 AA"),
    ("Main, 11a, 1111 AA", ("Main", "11a", "1111 AA"), (True, False, True), "1111 AA"),
    ("Main, 11, 1111aa", ("Main", "11", "1111aa"), (True, True, False), "1111aa"),
    ("Main\t, 11, 1111\u00a0AA", ("Main\t", "11", "1111\u00a0AA"), (False, True, False), ""),
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", old)


def _staff(spark):
    return spark.createDataFrame([(i, c[0], 1.0) for i, c in enumerate(CASES)], "id bigint, address string, sales_amount double")


def test_parts(spark, ansi):
    got = {r.id: (r.street_name, r.house_number, r.zip_code) for r in split_addresses(_staff(spark)).collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES)}


def test_flags(spark, ansi):
    got = {r.id: (r.bad_street, r.bad_house_number, r.bad_postcode) for r in bad_address_rows(_staff(spark)).collect()}
    want = {}
    for i, c in enumerate(CASES):
        flags = tuple(v is False for v in c[2])
        if any(flags):
            want[i] = flags
    assert got == want


def test_strict_counts_missing_parts(spark, ansi):
    got = {r.check_name: r.violations for r in check_address_format_strict(_staff(spark)).collect()}
    want = [sum(c[2][k] is not True for c in CASES) for k in range(3)]
    assert got == dict(zip(["street", "house_number", "postcode"], want))


def test_postcode_search(spark, ansi):
    staff = _staff(spark)
    calls = spark.createDataFrame([(i, "Marketing") for i in range(len(CASES))], "id bigint, area string")
    got = sorted(((r.address, r.post_code) for r in mailing_list(calls, staff).collect()), key=str)
    assert got == sorted(((c[0], c[3]) for c in CASES), key=str)
