"""Volume shifts on daily units made up for the tests."""

import datetime
import random
import statistics

import pytest

from callboard.plans.shifts import volume_shifts

FIRST = datetime.date(2026, 1, 1)
DAYS = 60


def _date(day):
    return FIRST + datetime.timedelta(days=2 * day)  # files arrive every other day


def _found(spark, series, **settings):
    rows = [(c, _date(d), u) for c, units in series.items() for d, u in enumerate(units) if u != 0]
    daily = spark.createDataFrame(rows, "caller_id bigint, batch_date date, units bigint")
    delivered = spark.createDataFrame([(_date(d), "x") for d in range(DAYS)] * 2 + [(None, "x")], "batch_date date, units string")
    return {(r.caller_id, r.batch_date): r for r in volume_shifts(daily, delivered, **settings).collect()}


def test_planted_shifts_are_found_and_steady_callers_are_not(spark):
    rnd = random.Random(3)
    level = lambda mean, days: [max(0, round(rnd.gauss(mean, 3))) for _ in range(days)]
    series = {
        1: level(30, DAYS),
        2: level(30, 25) + level(60, 35),
        3: level(40, 30) + [0] * 30,
        4: level(20, 15) + level(50, 20) + level(20, 25),
        5: [7] * DAYS,
        6: [0] * 20 + [9] * 40,
        7: [None] * DAYS,
    }
    got = _found(spark, series)
    assert set(got) == {(2, _date(25)), (3, _date(30)), (4, _date(15)), (4, _date(35)), (6, _date(20))}
    assert got[6, _date(20)].units_before == 0 and got[6, _date(20)].units_after == 9
    assert got[3, _date(30)].score < 0 < got[2, _date(25)].score


def test_shifts_equal_a_plain_search_over_all_days(spark):
    rnd = random.Random(5)
    width, clear = 4, 2.0
    series = {c: [rnd.choice((0, 0, 1, 5, 9)) * rnd.choice((1, 1, c)) for _ in range(DAYS)] for c in range(1, 9)}
    want = {}
    for caller, units in series.items():
        scores = {}
        for day in range(width, DAYS - width + 1):
            if not (units[day] or units[day - 1]):
                continue
            before, after = units[day - width : day], units[day : day + width]
            error = ((statistics.pvariance(before) + statistics.pvariance(after) + 1) / width) ** 0.5
            scores[day] = (statistics.mean(after) - statistics.mean(before)) / error
        for day, score in scores.items():
            near = [d for d in scores if abs(d - day) < width]
            if abs(score) >= clear and day == max(near, key=lambda d: (round(abs(scores[d]), 9), -d)):
                want[caller, _date(day)] = score
    got = _found(spark, series, window_days=width, clear_shift=clear)
    assert len(want) > 10
    assert {key: r.score for key, r in got.items()} == pytest.approx(want)


def test_no_days_give_no_shifts(spark):
    assert _found(spark, {1: []}) == {}
