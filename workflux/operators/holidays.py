"""Working calendar from national holiday rules.

The labour code fixes the non-working public holidays by date. When one of
them falls on a Saturday or Sunday, the day off moves to the next working
day, except for the New Year holidays (January 1-8), whose weekend days are
moved by a yearly decree instead. Decrees (and worked Saturdays) cannot be
derived from rules; they are what an override table adds. This module
builds the part that rules do give, as a date dimension with the same
``(d, is_working)`` shape as the override table, so it can stand in for it
or be compared with it.

The calendar has one row per day, under three million up to the year 9999, so
its windows run over one small ordered partition and it is broadcast where it
is joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from workflux.functions.dates import is_weekday

# Non-working public holidays as (month, day, name). Weekend days among the
# January ones do not move by rule; every other holiday on a weekend does.
PUBLIC_HOLIDAYS: tuple[tuple[int, int, str], ...] = (
    (1, 1, "New Year holidays"),
    (1, 2, "New Year holidays"),
    (1, 3, "New Year holidays"),
    (1, 4, "New Year holidays"),
    (1, 5, "New Year holidays"),
    (1, 6, "New Year holidays"),
    (1, 7, "Christmas"),
    (1, 8, "New Year holidays"),
    (2, 23, "Defender of the Fatherland Day"),
    (3, 8, "International Women's Day"),
    (5, 1, "Spring and Labour Day"),
    (5, 9, "Victory Day"),
    (6, 12, "Russia Day"),
    (11, 4, "Unity Day"),
)
# The last January day whose weekend occurrence is not carried over by rule.
NEW_YEAR_LAST_DAY = 8

_HOLIDAY_SCHEMA = T.StructType([
    T.StructField("_h_month", T.IntegerType(), False),
    T.StructField("_h_day", T.IntegerType(), False),
    T.StructField("holiday", T.StringType(), False),
])


def _holiday_table(spark: SparkSession, holidays: Iterable[tuple[int, int, str]]) -> DataFrame:
    return spark.createDataFrame([tuple(h) for h in holidays], _HOLIDAY_SCHEMA)


def rule_days(spark: SparkSession, start: dt.date, end: dt.date,
              holidays: Iterable[tuple[int, int, str]] = PUBLIC_HOLIDAYS) -> DataFrame:
    """One row per date in [start, end]: ``d, is_working, day_kind, holiday``.

    ``day_kind`` is 'holiday', 'moved day off', 'weekend' or 'working';
    ``holiday`` names the holiday of a holiday or of the holiday a day off
    was moved from.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    marked = (days.join(F.broadcast(_holiday_table(spark, holidays)),
                        (F.month("d") == F.col("_h_month")) & (F.dayofmonth("d") == F.col("_h_day")), "left")
              .select("d", "holiday"))
    weekday = is_weekday("d")
    plain_working = weekday & F.col("holiday").isNull()
    ahead = Window.orderBy("d").rowsBetween(1, Window.unboundedFollowing)
    carries = (F.col("holiday").isNotNull() & ~weekday
               & ~((F.month("d") == 1) & (F.dayofmonth("d") <= NEW_YEAR_LAST_DAY)))
    moves = (marked.withColumn("_next_working", F.min(F.when(plain_working, F.col("d"))).over(ahead))
             .where(carries & F.col("_next_working").isNotNull())
             .groupBy(F.col("_next_working").alias("d"))
             .agg(F.min("holiday").alias("_moved_from")))
    joined = marked.join(F.broadcast(moves), "d", "left")
    kind = (F.when(F.col("holiday").isNotNull(), F.lit("holiday"))
            .when(F.col("_moved_from").isNotNull(), F.lit("moved day off"))
            .when(~weekday, F.lit("weekend"))
            .otherwise(F.lit("working")))
    return joined.select(
        "d",
        (plain_working & F.col("_moved_from").isNull()).alias("is_working"),
        kind.alias("day_kind"),
        F.coalesce(F.col("holiday"), F.col("_moved_from")).alias("holiday"),
    )


def rule_overrides(spark: SparkSession, start: dt.date, end: dt.date,
                   holidays: Iterable[tuple[int, int, str]] = PUBLIC_HOLIDAYS) -> DataFrame:
    """The rule calendar's exceptions to Monday-Friday, shaped like an override table."""
    days = rule_days(spark, start, end, holidays)
    return days.where(F.col("is_working") != is_weekday("d")).select("d", "is_working")


def with_running_count(days: DataFrame) -> DataFrame:
    """Add ``cum_working``: working days from the first date through ``d``."""
    run = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("cum_working", F.sum(F.col("is_working").cast("bigint")).over(run))
