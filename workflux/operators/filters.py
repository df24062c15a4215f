"""Row filters. Predicates that may be NULL are coalesced before negation,
so rows with NULL text are kept, never silently dropped."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from workflux.functions.text import first_token_contains, is_blank, starts_with_any


def require_nonblank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL or only white space."""
    return df.where(~is_blank(column))


def drop_empty_rows(df: DataFrame, data_cols: Iterable[str]) -> DataFrame:
    """Drop rows that are NULL in every data column."""
    data_cols = list(data_cols)
    if not data_cols:
        return df.where(F.lit(False))
    return df.na.drop(how="all", subset=data_cols)


def exclude_prefix(df: DataFrame, column: str, prefixes: Iterable[str]) -> DataFrame:
    """Drop rows whose stripped, lower-cased text starts with a prefix; NULL is kept."""
    prefixes = tuple(prefixes)
    return df.where(~starts_with_any(column, prefixes)) if prefixes else df


def exclude_first_token(df: DataFrame, column: str, fragments: Iterable[str]) -> DataFrame:
    """Drop rows whose lower-cased text before the first comma contains a fragment; NULL is kept."""
    fragments = tuple(fragments)
    return df.where(~first_token_contains(column, fragments)) if fragments else df


def exclude_keys(df: DataFrame, column: str, blocked: DataFrame, blocked_col: str = "guid") -> DataFrame:
    """Drop rows whose key equals a blocked key; NULL keys are kept.

    An anti-join rather than ``~isin`` keeps NULL keys and scales to a
    blocklist of any size.
    """
    keys = blocked.select(F.col(blocked_col).alias("_blocked")).where(F.col("_blocked").isNotNull()).distinct()
    return df.join(keys, df[column] == keys["_blocked"], "left_anti")


def exclude_key_list(df: DataFrame, column: str, blocked: Iterable[str]) -> DataFrame:
    """As :func:`exclude_keys` for a short literal blocklist."""
    blocked = list(blocked)
    if not blocked:
        return df
    return df.where(~F.coalesce(F.col(column).isin(blocked), F.lit(False)))


def date_cutoff(df: DataFrame, column: str, cutoff: dt.date) -> DataFrame:
    """Keep rows at or after midnight UTC of ``cutoff``."""
    return df.where(F.col(column) >= F.lit(dt.datetime.combine(cutoff, dt.time())).cast("timestamp"))
