import datetime as dt
import random
import re

import pytest

import builders as B
from workflux import schemas
from workflux.operators.worktime import Calendar
from workflux.plans import follow_up
from workflux.sources.landing import site_users_scan
from workflux.sources.tables import read_table

LOCAL = dt.timedelta(hours=5)


def test_due_time_is_the_first_minute_that_reaches_the_target(spark):
    rng = random.Random(5)
    extra = [(dt.date(2024, 6, 15), True)]
    off = set(B.HOLIDAYS_2024)
    works = lambda d: d == extra[0][0] or (d.weekday() < 5 and d not in off)
    clock = lambda t: min(max(t.hour * 60 + t.minute, 480), 1020)

    def reached(start, end, days):
        if start.date() == end.date():
            minutes = works(start.date()) * max(clock(end) - clock(start), 0)
        else:
            between = sum(works(start.date() + dt.timedelta(days=n)) for n in range(1, (end.date() - start.date()).days + 1))
            minutes = 540 * max(between - 1, 0) + works(start.date()) * (1020 - clock(start)) + works(end.date()) * (clock(end) - 480)
        return minutes / 540 >= days

    rows = [(i, dt.datetime(2024, 6, rng.randrange(1, 20), rng.randrange(24), rng.randrange(60), rng.randrange(60)), rng.choice([0.0, 0.1, 0.33, 1.0, 2.5, 3.0])) for i in range(60)]
    rows += [(60, dt.datetime(2024, 6, 7, 11), 1.0), (61, dt.datetime(2024, 12, 31, 6), 9.0)]
    tickets = spark.createDataFrame(rows, "id int, created timestamp, target_days double")
    got = {r.id: r.due_at for r in follow_up.add_due_time(tickets, Calendar(spark, B.overrides(spark, extra))).collect()}
    for i, created, target in rows:
        at = created.replace(second=0)
        while at.year == 2024 and not reached(created + LOCAL, at + LOCAL, target):
            at += dt.timedelta(minutes=1)
        assert got[i] == (at if at.year == 2024 else None), (created, target)


def test_former_staff(spark):
    users = B.users(spark, [(1, "Old"), (1, "Gone"), (2, "Back"), (3, "Unknown"), (4, None), (5, "Old"), (6, "Unclear")])
    people = [("Gone", False), ("Gone", False), ("Back", False), ("Back", True), ("Old", False), ("Unclear", None)]
    directory = spark.createDataFrame([(n, None, None, n, None, None, a, None) for n, a in people], schemas.STAFF_DIRECTORY)
    assert {r.uid for r in follow_up.former_staff(users, directory).collect()} == {1, 5}
