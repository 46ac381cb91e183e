"""What held for a caller on the day of a deal, with made-up people and deals."""

import datetime as dt

from callboard.plans.people import dated_deals
from callboard.sources.tables import DEALS
from callboard.streaming.landing import LANDING_SCHEMA


def test_periods_at_their_limits(spark):
    day = dt.date(2026, 2, 3)
    changes = [
        (1, 7, dt.datetime(2026, 1, 1), "An", "a", "NL"),
        (2, 7, dt.datetime(2026, 2, 3, 23, 59), "An B", "b", None),
        (3, 7, dt.datetime(2026, 2, 4), "An C", "c", "BE"),
        (4, 8, dt.datetime(2026, 2, 4), "Late", "d", "NL"),
        (5, None, dt.datetime(2026, 1, 1), "Nobody", "e", "NL"),
    ]
    lines = ["1,7,x,y,30,France,phone,1", "2,8,x,y,30,France,phone,1", "3,,x,y,30,France,phone,1", "4,7,x,y,z,France,phone,1"]
    landed = [("f", "deals", day, dt.datetime(2026, 2, 9), i + 2, line) for i, line in enumerate(lines)]
    landed.append(("g", "deals", dt.date(2026, 2, 4), dt.datetime(2026, 2, 8), 2, "1,7,older,y,30,France,phone,1"))
    found = dated_deals(
        spark.createDataFrame(landed, LANDING_SCHEMA),
        spark.createDataFrame(changes, "change_id long, staff_id long, changed_at timestamp, name string, address string, country string"),
        DEALS,
    )
    rows = {r.id: (r.company, r.country, r.caller_name, r.caller_address, r.caller_country, r.valid_from) for r in found.collect()}
    none = ("x", "France", None, None, None, None)
    assert rows == {1: ("x", "France", "An B", "b", None, dt.datetime(2026, 2, 3, 23, 59)), 2: none, 3: none}
