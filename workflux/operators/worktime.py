"""Working calendar and business durations.

The calendar is a date dimension ``(d, is_working, cum_working)``: Monday to
Friday work unless an override row says otherwise, and ``cum_working``
counts working days from the first calendar day. It has one row per day it
spans (a few thousand as a rule, under three million if an override carries a
stray date in the year 9999). Its number of days is known before it is built, so
it is broadcast up to ``BROADCAST_DAYS`` and joined by date beyond. Dates outside it fall back to
the plain weekday rule, with the counter continued by a closed-form weekday
count, so no ticket date is ever lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from workflux.functions.dates import is_weekday, to_local_time, weekday_count
from workflux.settings import DEFAULTS, FeedSettings

#: Longest calendar that is sent to every executor: about 270 years, or 2 MB.
BROADCAST_DAYS = 100_000


def override_days(overrides: DataFrame) -> DataFrame:
    """One row per override date (exact repeats collapse)."""
    return overrides.groupBy("d").agg(F.max("is_working").alias("is_working"))


def calendar_bounds(overrides: DataFrame) -> tuple[dt.date, dt.date, int]:
    """January 1 of the first override year, December 31 of the last, and the
    net number of working days the overrides add (one small action)."""
    days = override_days(overrides)
    delta = F.col("is_working").cast("int") - is_weekday("d").cast("int")
    row = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"), F.sum(delta).alias("adj")).first()
    if row is None or row["lo"] is None:
        today = dt.date.today()
        return dt.date(today.year, 1, 1), dt.date(today.year, 12, 31), 0
    return dt.date(row["lo"].year, 1, 1), dt.date(row["hi"].year, 12, 31), int(row["adj"] or 0)


def calendar_span(overrides: DataFrame) -> tuple[dt.date, dt.date]:
    """January 1 of the first override year to December 31 of the last."""
    lo, hi, _ = calendar_bounds(overrides)
    return lo, hi


def _weekdays_through(d: dt.date) -> int:
    n = (d - dt.date(1970, 1, 5)).days
    return (n // 7) * 5 + min(n % 7 + 1, 5)


def working_calendar(spark: SparkSession, overrides: DataFrame, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Calendar over [start, end] (default: the override years), with a running count."""
    if start is None or end is None:
        lo, hi = calendar_span(overrides)
        start, end = start or lo, end or hi
    base = (spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d")))
    cal = (base.join(F.broadcast(override_days(overrides)), "d", "left")
           .select("d", F.coalesce(F.col("is_working"), is_weekday("d")).alias("is_working")))
    run = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cal.withColumn("cum_working", F.sum(F.col("is_working").cast("bigint")).over(run))


class Calendar:
    """A built calendar plus what is needed to answer for dates outside it."""

    def __init__(self, spark: SparkSession, overrides: DataFrame, start: dt.date | None = None,
                 end: dt.date | None = None):
        lo, hi, adj = calendar_bounds(overrides)
        self.start, self.end = start or lo, end or hi
        self.table = working_calendar(spark, overrides, self.start, self.end)
        if start is None and end is None:
            # Every override lies inside the span, so the closed form holds.
            self.end_cum = (_weekdays_through(self.end)
                            - _weekdays_through(self.start - dt.timedelta(days=1)) + adj)
        else:
            last = self.table.where(F.col("d") == F.lit(self.end)).first()
            self.end_cum = 0 if last is None else int(last["cum_working"])

    def _fallback_cum(self, d: Column) -> Column:
        before = -weekday_count(F.date_sub(F.lit(self.start), 1))
        after = F.lit(self.end_cum) - weekday_count(F.lit(self.end))
        return (weekday_count(d) + F.when(d < F.lit(self.start), before).otherwise(after)).cast("bigint")

    def attach(self, df: DataFrame, date_col: str, prefix: str) -> DataFrame:
        """Add ``{prefix}_w`` (1/0, NULL for a NULL date) and ``{prefix}_cum`` for ``date_col``."""
        cal = self.table.select(F.col("d").alias(f"_{prefix}_d"), F.col("is_working").alias(f"_{prefix}_iw"),
                                F.col("cum_working").alias(f"_{prefix}_cc"))
        cal = cal.hint("broadcast" if (self.end - self.start).days < BROADCAST_DAYS else "merge")
        joined = df.join(cal, df[date_col] == F.col(f"_{prefix}_d"), "left")
        d = F.col(date_col)
        w = F.coalesce(F.col(f"_{prefix}_iw"), is_weekday(d)).cast("int")
        cum = F.coalesce(F.col(f"_{prefix}_cc"), self._fallback_cum(d))
        return (joined.withColumn(f"{prefix}_w", w).withColumn(f"{prefix}_cum", cum)
                .drop(f"_{prefix}_d", f"_{prefix}_iw", f"_{prefix}_cc"))


def _clock(x: Column, settings: FeedSettings) -> Column:
    minutes = F.hour(x) * 60 + F.minute(x)
    return F.least(F.greatest(minutes, F.lit(settings.day_start_minute)), F.lit(settings.day_end_minute))


def add_business_duration(df: DataFrame, calendar: Calendar, start: str, end: str, out: str,
                          settings: FeedSettings = DEFAULTS, keep_days: bool = False) -> DataFrame:
    """Add ``out``: working days from instant ``start`` to instant ``end``.

    Times are local wall times in ``settings.local_tz``; a day is the
    working hours [day_start, day_end]. NULL when either end is NULL.
    Multi-day spans count ``cum(end) - cum(start) - 1`` whole days plus the
    partial first and last days; a same-day (or reversed) span counts the
    clock difference on a working start day. Seconds are ignored and the
    result is rounded to two decimals.
    """
    s_loc, e_loc = f"_{out}_s", f"_{out}_e"
    staged = (df.withColumn(s_loc, to_local_time(start, settings.local_tz))
              .withColumn(e_loc, to_local_time(end, settings.local_tz))
              .withColumn(f"_{out}_sd", F.to_date(s_loc))
              .withColumn(f"_{out}_ed", F.to_date(e_loc)))
    staged = calendar.attach(staged, f"_{out}_sd", f"_{out}_ps")
    staged = calendar.attach(staged, f"_{out}_ed", f"_{out}_pe")
    s, e = F.col(s_loc), F.col(e_loc)
    ws, we = F.col(f"_{out}_ps_w"), F.col(f"_{out}_pe_w")
    cs, ce = F.col(f"_{out}_ps_cum"), F.col(f"_{out}_pe_cum")
    ms, me = _clock(s, settings), _clock(e, settings)
    day = settings.work_day_minutes
    multi = (F.lit(day) * F.greatest(ce - cs - 1, F.lit(0))
             + ws * (F.lit(settings.day_end_minute) - ms)
             + we * (me - F.lit(settings.day_start_minute)))
    same = ws * F.greatest(me - ms, F.lit(0))
    minutes = F.when(F.col(f"_{out}_sd") < F.col(f"_{out}_ed"), multi).otherwise(same)
    result = F.when(s.isNull() | e.isNull(), F.lit(None).cast("double")).otherwise(
        F.round(minutes.cast("double") / F.lit(float(day)), 2))
    staged = staged.withColumn(out, result)
    if keep_days:
        staged = staged.withColumn(
            f"{out}_days",
            F.when(s.isNull() | e.isNull(), F.lit(None).cast("bigint")).otherwise(
                F.when(F.col(f"_{out}_sd") < F.col(f"_{out}_ed"), ce - cs).otherwise(F.lit(0)).cast("bigint")))
    helpers = [c for c in staged.columns if c.startswith(f"_{out}_")]
    return staged.drop(*helpers)
