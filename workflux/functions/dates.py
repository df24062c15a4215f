"""Column functions on dates and times.

Parsing is gated by a pattern before Spark's own parser runs, because the
parser alone is too lenient (it reads '10:00' as today and accepts year 0224).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from workflux.functions.text import _col

# ISO-8601 instants with a date, a time (seconds and their fraction are optional) and a zone.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
# day.month.year with a four-digit year and no surrounding spaces.
_DAY_MONTH_YEAR = r"^\d{1,2}\.\d{1,2}\.\d{4}$"
# The range of dates a nanosecond timestamp can hold.
SHEET_DATE_MIN = dt.date(1677, 9, 22)
SHEET_DATE_MAX = dt.date(2262, 4, 11)
# A Monday, origin of the weekday counter.
_MONDAY = dt.date(1970, 1, 5)


def parse_utc_timestamp(c: Column | str) -> Column:
    """An ISO text with a zone gives its instant; anything else gives NULL."""
    c = _col(c)
    with_seconds = F.regexp_replace(c, r"^(.{10}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})$", "$1:00$2")
    return F.when(c.rlike(_ISO_INSTANT), F.try_to_timestamp(with_seconds))


def parse_sheet_date(c: Column | str, default: dt.date | None = None) -> Column:
    """A real day.month.year date at 00:00 UTC, else ``default`` (NULL if none).

    Text with spaces, a short year or a date outside the nanosecond range
    falls back to the default.
    """
    c = _col(c)
    ts = F.when(c.rlike(_DAY_MONTH_YEAR), F.try_to_timestamp(c, F.lit("d.M.yyyy")))
    in_range = (F.to_date(ts) >= F.lit(SHEET_DATE_MIN)) & (F.to_date(ts) <= F.lit(SHEET_DATE_MAX))
    good = F.when(in_range, ts)
    if default is None:
        return good
    return F.coalesce(good, F.lit(dt.datetime.combine(default, dt.time())).cast("timestamp"))


def is_sheet_date(c: Column | str) -> Column:
    """True when :func:`parse_sheet_date` accepts the text itself."""
    return F.coalesce(parse_sheet_date(c).isNotNull(), F.lit(False))


def to_local_time(ts: Column | str, tz: str) -> Column:
    """Wall-clock time of an instant in zone ``tz``, as timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts).cast("timestamp_ntz"))


def weekday_count(d: Column | str) -> Column:
    """Number of Monday-to-Friday days from a fixed Monday through ``d``.

    Differences of this counter give weekdays in a half-open range of dates,
    for any date, without a calendar table.
    """
    n = F.datediff(_col(d), F.lit(_MONDAY))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)) + 1, F.lit(5))


def is_weekday(d: Column | str) -> Column:
    """True Monday to Friday."""
    return F.weekday(_col(d)) < 5


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of an instant, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
