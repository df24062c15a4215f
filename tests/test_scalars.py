import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from workflux.functions import dates, text


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_id_list(spark):
    vals = ["{'__metadata': {'type': 'Collection(Edm.Int32)'}, 'results': [2, 1]}", None, "junk", "7", "[1,2]",
            "{}", "{'results': None}", "{'results': [3, 3, 1]}"]
    assert one(spark, text.parse_id_list, vals) == [[2, 1], [], [], [], [], [], [], [3, 3, 1]]


def test_extract_ticket_number(spark):
    vals = ["№ 101 от 01.04.2024", "№ 101", "Работа", None, "  № 7  от"]
    assert one(spark, text.extract_ticket_number, vals) == ["101", "№ 101", "Раб", None, "7"]


def test_strip_ordinal_prefix(spark):
    vals = ["1. Семейства", "1.2. X", " 1. X", None, "12. Блоки ", "Блоки"]
    assert one(spark, text.strip_ordinal_prefix, vals) == ["Семейства", "2. X", "1. X", None, "Блоки", "Блоки"]


def test_ustrip_matches_python_strip(spark):
    vals = ["\t a \n", "\x1c b　", " c ", "d", ""]
    assert one(spark, text.ustrip, vals) == [v.strip() for v in vals]


def test_null_tokens(spark):
    vals = ["NA", " NA", "-", "", "nan", "None", "#N/A N/A", "ok", None]
    assert one(spark, text.null_token_to_null, vals) == [None, " NA", "-", None, None, None, None, "ok", None]


@pytest.mark.parametrize("key,expected", [
    ("Дверь05.03.2024Новый типИванов", "15617e8d-d5a1-540a-9a96-2f7eae1db6c6"),
    ("Дверь05.03.2024nanИванов", "df05ec0a-8fe2-5eac-a23a-c375b9d46ecc"),
    ("Дверь05.03.2024Иванов", "4963d140-3dfd-5f4a-bfe9-87cc6a96ea75"),
    ("Дверь5.3.2024Новый типИванов", "df471930-f82c-5a80-94f6-965c46ca4da6"),
])
def test_uuid5_fixture_keys(spark, key, expected):
    assert one(spark, text.uuid5_dns, [key]) == [expected]


def test_uuid5_equals_standard_library(spark):
    keys = ["", "a", "ключ", "x" * 300, "\U0001F600emoji", "Окно01.01.2022ПравкаИванов, Разрабов"]
    assert one(spark, text.uuid5_dns, keys) == [str(uuid.uuid5(uuid.NAMESPACE_DNS, k)) for k in keys]


def test_parse_utc_timestamp(spark):
    vals = ["2024-03-04T05:00:00Z", "2024-03-04T10:00:00+05:00", "2024-03-04T05:00:00.000Z", "Нет данных",
            "10:00", None, "2024-03-04", "junk"]
    got = one(spark, dates.parse_utc_timestamp, vals)
    t = dt.datetime(2024, 3, 4, 5, 0)
    assert got == [t, t, t, None, None, None, None, None]


def test_parse_sheet_date(spark):
    good = ["05.03.2024", "5.3.2024"]
    bad = ["31.02.2024", "05.03.24", " 05.03.2024", "05.03.0224", "2024-03-05", "05.03.2024 "]
    got = one(spark, lambda c: dates.parse_sheet_date(c, dt.date(2024, 3, 1)), good + bad)
    assert got == [dt.datetime(2024, 3, 5)] * 2 + [dt.datetime(2024, 3, 1)] * len(bad)


def test_to_local_time(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 1),), (dt.datetime(1998, 7, 1),), (None,)], "t timestamp")
    got = [r[0] for r in df.select(dates.to_local_time("t", "Asia/Yekaterinburg")).collect()]
    assert got == [dt.datetime(2024, 4, 1, 5), dt.datetime(1998, 7, 1, 6), None]


def test_weekday_count_matches_day_by_day(spark):
    start = dt.date(1969, 12, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 120)]
    got = one(spark, dates.weekday_count, days, "date")
    diffs = [b - a for a, b in zip(got, got[1:])]
    assert diffs == [1 if d.weekday() < 5 else 0 for d in days[1:]]


def test_times_without_seconds(spark):
    from workflux.functions.dates import parse_utc_timestamp
    texts = ["2024-03-04T05:00Z", "2024-03-04T05:00:00.5+05:00", "2024-03-04T05:00"]
    assert [None if t is None else str(t) for t in one(spark, lambda c: parse_utc_timestamp(c).cast("string"), texts)] == [
        "2024-03-04 05:00:00", "2024-03-04 00:00:00.5", None]
