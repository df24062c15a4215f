import datetime as dt

from workflux.operators.holidays import PUBLIC_HOLIDAYS, rule_days, rule_overrides, with_running_count
from workflux.operators.worktime import Calendar


def brute_force(start, end):
    """Day-by-day restatement of the holiday rules, for comparison."""
    fixed = {(m, d): name for m, d, name in PUBLIC_HOLIDAYS}
    days = [start + dt.timedelta(n) for n in range((end - start).days + 1)]
    moved = {}
    for day in days:
        name = fixed.get((day.month, day.day))
        if name and day.weekday() >= 5 and not (day.month == 1 and day.day <= 8):
            nxt = day + dt.timedelta(1)
            while nxt.weekday() >= 5 or (nxt.month, nxt.day) in fixed:
                nxt += dt.timedelta(1)
            moved[nxt] = name
    out = []
    for day in days:
        name = fixed.get((day.month, day.day))
        working = day.weekday() < 5 and name is None and day not in moved
        kind = ("holiday" if name else "moved day off" if day in moved else
                "weekend" if day.weekday() >= 5 else "working")
        out.append((day, working, kind, name or moved.get(day)))
    return out


def test_rule_days_match_brute_force(spark):
    start, end = dt.date(2019, 1, 1), dt.date(2026, 12, 31)
    got = [tuple(r) for r in rule_days(spark, start, end).orderBy("d").collect()]
    assert got == brute_force(start, end)


def test_known_moved_days(spark):
    days = {r["d"]: r for r in rule_days(spark, dt.date(2021, 1, 1), dt.date(2023, 12, 31)).collect()}
    # May 1 2021 was a Saturday, June 12 2022 a Sunday, November 4 2023 a Saturday.
    assert days[dt.date(2021, 5, 3)]["day_kind"] == "moved day off"
    assert days[dt.date(2022, 6, 13)]["holiday"] == "Russia Day"
    assert not days[dt.date(2023, 11, 6)]["is_working"]
    # Weekend New Year days do not move by rule.
    assert days[dt.date(2022, 1, 10)]["is_working"]


def test_running_count_and_calendar_from_rules(spark):
    start, end = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    counted = with_running_count(rule_days(spark, start, end)).orderBy("d").collect()
    expected = 0
    for r in counted:
        expected += int(r["is_working"])
        assert r["cum_working"] == expected
    cal = Calendar(spark, rule_overrides(spark, start, end)).table.orderBy("d").collect()
    assert [(r["d"], r["is_working"], r["cum_working"]) for r in cal] == \
        [(r["d"], r["is_working"], r["cum_working"]) for r in counted]
