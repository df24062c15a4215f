"""Small invented inputs for the feed tests (all names and keys are made up)."""

from __future__ import annotations

import datetime as dt

from workflux import schemas

# Fixed Russian public holidays that fall on weekdays in 2024 (made-up override table for the tests).
HOLIDAYS_2024 = [dt.date(2024, 1, d) for d in range(1, 9)] + [
    dt.date(2024, 2, 23), dt.date(2024, 3, 8), dt.date(2024, 5, 1), dt.date(2024, 5, 9),
    dt.date(2024, 6, 12), dt.date(2024, 11, 4)]


def overrides(spark, extra=()):
    rows = [(d, False) for d in HOLIDAYS_2024 if d.weekday() < 5] + list(extra)
    return spark.createDataFrame(rows, schemas.CALENDAR_OVERRIDES)


def ticket(guid, **changes):
    base = dict(PO_ESP="Revit", discipline="КР/КЖ", comment="N/A", Title="№ 101 от 01.04.2024", GUID=guid,
                Priority="Обычный", Created="2024-04-01T04:00:00Z", responsibleId={"results": [2, 99, 1]},
                closing_date="2024-04-01T08:30:00Z", short_description="кратко",
                Type_request="3. Проверка ИМ", Status="Закрыта", applicantId=1,
                detailed_description="<p>a&#160;b</p>")
    base.update(changes)
    return base


def items(spark, tickets, run_id=1, page_size=4):
    rows = []
    landed = dt.datetime(2024, 6, 1, 6, 0)
    for i, t in enumerate(tickets):
        row = dict(item_ord=run_id * 1000 + i, run_id=run_id, landed_at=landed, page_no=i // page_size,
                   page_pos=i % page_size)
        row.update(t)
        rows.append(tuple(row[f.name] for f in schemas.TICKET_ITEMS.fields))
    return spark.createDataFrame(rows, schemas.TICKET_ITEMS)


def runs(spark, rows):
    return spark.createDataFrame(rows, schemas.REFRESH_RUNS)


def users(spark, pairs):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("src_ord", T.LongType()), *schemas.SITE_USERS.fields])
    return spark.createDataFrame([(i + 1, uid, title, None, f"login{uid}") for i, (uid, title) in enumerate(pairs)],
                                 schema)


def directory(spark, rows):
    return spark.createDataFrame([(n, d, s, f"l{i}", None, None, True, None) for i, (n, d, s) in enumerate(rows)],
                                 schemas.STAFF_DIRECTORY)


def grid(spark, header, rows):
    return spark.createDataFrame([(0, header)] + [(i + 1, r) for i, r in enumerate(rows)], schemas.SHEET_GRID)
