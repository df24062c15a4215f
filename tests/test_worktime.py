import datetime as dt

import pytest
from pyspark.sql import functions as F

from workflux.operators.worktime import Calendar, add_business_duration, working_calendar
from workflux.settings import DEFAULTS

from builders import overrides

L = dt.timedelta(hours=5)  # Yekaterinburg is UTC+5 in 2024

CASES = [  # local created, local closed, expected working days
    ("2024-04-01 09:00", "2024-04-01 13:30", 0.5),
    ("2024-04-01 06:00", "2024-04-01 20:00", 1.0),
    ("2024-04-01 18:00", "2024-04-01 19:00", 0.0),
    ("2024-04-06 09:00", "2024-04-06 15:00", 0.0),
    ("2024-04-01 14:00", "2024-04-02 11:00", 0.67),
    ("2024-04-05 14:00", "2024-04-08 11:00", 0.67),
    ("2024-04-01 08:00", "2024-04-05 17:00", 5.0),
    ("2024-04-04 08:00", "2024-04-05 17:00", 2.0),
    ("2024-04-04 08:00", "2024-04-06 12:00", 1.0),
    ("2024-04-06 12:00", "2024-04-09 17:00", 2.0),
    ("2024-04-03 09:00", "2024-04-01 12:00", 0.33),
    ("2024-04-01 09:00:59", "2024-04-01 09:03:00", 0.01),
    ("2024-03-07 08:00", "2024-03-11 17:00", 2.0),
    ("2024-04-02 01:00", "2024-04-02 12:30", 0.5),
    ("2024-04-01 09:00", None, None),
]


def _utc(local):
    if local is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if local.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(local, fmt) - L


@pytest.fixture(scope="module")
def calendar(spark):
    return Calendar(spark, overrides(spark))


def test_fixture_durations(spark, calendar):
    rows = [(i, _utc(a), _utc(b)) for i, (a, b, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, s timestamp, e timestamp")
    out = add_business_duration(df, calendar, "s", "e", "d", DEFAULTS).orderBy("i").collect()
    assert [r["d"] for r in out] == [c[2] for c in CASES]


def test_stray_override_far_ahead(spark):
    """A calendar too long to be sent to every executor gives the same durations."""
    stray = spark.createDataFrame([(dt.date(9999, 1, 1), False)], "d date, is_working boolean")
    long = Calendar(spark, overrides(spark).select("d", "is_working").unionByName(stray))
    df = spark.createDataFrame([(i, _utc(a), _utc(b)) for i, (a, b, _) in enumerate(CASES)], "i int, s timestamp, e timestamp")
    out = add_business_duration(df, long, "s", "e", "d", DEFAULTS)
    assert [r["d"] for r in out.orderBy("i").collect()] == [c[2] for c in CASES]


def test_calendar_counts_match_day_by_day(spark):
    cal = working_calendar(spark, overrides(spark)).orderBy("d").collect()
    assert cal[0]["d"] == dt.date(2024, 1, 1) and cal[-1]["d"] == dt.date(2024, 12, 31)
    running = 0
    holidays = {r["d"] for r in overrides(spark).collect()}
    for r in cal:
        expected = r["d"].weekday() < 5 and r["d"] not in holidays
        running += expected
        assert r["is_working"] == expected and r["cum_working"] == running


def test_days_between_outside_calendar(spark, calendar):
    # Dates before and after the calendar fall back to the weekday rule.
    pairs = [(dt.date(2023, 12, 28), dt.date(2024, 1, 10)), (dt.date(2024, 12, 27), dt.date(2025, 1, 6)),
             (dt.date(2020, 1, 1), dt.date(2026, 6, 1))]
    holidays = {r["d"] for r in overrides(spark).collect()}

    def brute(a, b):
        n, d = 0, a + dt.timedelta(days=1)
        while d <= b:
            n += d.weekday() < 5 and d not in holidays
            d += dt.timedelta(days=1)
        return n

    rows = [(i, dt.datetime.combine(a, dt.time(12)), dt.datetime.combine(b, dt.time(12)))
            for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, s timestamp, e timestamp")
    out = add_business_duration(df, calendar, "s", "e", "d", DEFAULTS, keep_days=True).orderBy("i").collect()
    assert [r["d_days"] for r in out] == [brute(a, b) for a, b in pairs]


def test_duration_never_negative(spark, calendar):
    base = dt.datetime(2024, 3, 1)
    rows = [(i, base + dt.timedelta(minutes=97 * i), base + dt.timedelta(minutes=53 * (i % 400)))
            for i in range(800)]
    df = spark.createDataFrame(rows, "i int, s timestamp, e timestamp")
    low = add_business_duration(df, calendar, "s", "e", "d", DEFAULTS).agg(F.min("d")).first()[0]
    assert low >= 0


def test_no_date_has_no_working_days(spark, calendar):
    dates = spark.createDataFrame([(None,), (dt.date(1999, 1, 2),), (dt.date(1999, 1, 4),)], "d date")
    got = {r.d: (r.x_w, r.x_cum is None) for r in calendar.attach(dates, "d", "x").collect()}
    assert got == {None: (None, True), dt.date(1999, 1, 2): (0, False), dt.date(1999, 1, 4): (1, False)}
