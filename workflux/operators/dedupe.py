"""Order-aware deduplication.

"Keep the first row" is a row number of one within the key. Spark cuts every
key to one row per task before the shuffle, so a key that holds a third of all
rows costs one row per task, and the input is computed once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, functions as F


def keep_first_per_key(df: DataFrame, key: str | list[str], order: str | Column | list[str | Column] = "src_ord") -> DataFrame:
    """Rows with the smallest ``order`` per key; NULL keys form one group.

    ``order`` must be unique across ``df``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_place", place).where("_place = 1").drop("_place")


def keep_first_and_count(df: DataFrame, key: str | list[str], order: str = "src_ord", out: str = "repeats") -> DataFrame:
    """The same rows as :func:`keep_first_per_key`, with ``out``, the number of rows dropped for each."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != order]
    firsts = df.groupBy(*keys).agg(F.min(F.struct(order, *others)).alias("_first"), (F.count(F.lit(1)) - 1).alias(out))
    return firsts.select(*[c if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns], out)


def distinct_rows(df: DataFrame, data_cols: Iterable[str], order: str = "src_ord") -> DataFrame:
    """Remove repeated rows (NULL equals NULL), keeping the first in ``order``."""
    return keep_first_per_key(df, list(data_cols), order)


def later_repeats(df: DataFrame, key: str, order: str = "src_ord") -> DataFrame:
    """Rows whose non-NULL key also occurs at a smaller ``order``, with ``first_ord``."""
    firsts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("first_ord"))
    return (df.join(firsts, key, "inner").where(F.col(order) > F.col("first_ord")))


def count_rows(df: DataFrame, feed: str, stage: str) -> DataFrame:
    """One report row (feed, stage, rows)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(feed).alias("feed"), F.lit(stage).alias("stage"), F.col("rows").cast("bigint"))
