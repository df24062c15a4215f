"""Column-shape operators: select, rename, reorder, conform, defaults.

All of them are projections decided at plan time from ``df.columns``; none
touches the data beyond one ``select``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from workflux.functions.text import null_token_to_null, null_token_literals
from workflux.settings import NULL_TOKENS


def select_existing(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by ``mapping``; entries whose source column is absent are ignored."""
    present = set(df.columns)
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in present and k != v})


def columns_first(df: DataFrame, first: Iterable[str]) -> DataFrame:
    """Put ``first`` (those present) in front and keep the rest in their order."""
    first = [c for c in first if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def insert_after(df: DataFrame, column: str, anchor: str) -> DataFrame:
    """Move ``column`` right after ``anchor``."""
    cols = [c for c in df.columns if c != column]
    cols.insert(cols.index(anchor) + 1, column)
    return df.select(*cols)


def conform_schema(df: DataFrame, schema: T.StructType, keep: Iterable[str] = ()) -> DataFrame:
    """Project onto ``schema``: copy present columns (cast), add missing as typed NULL, drop others."""
    present = set(df.columns)
    cols = [F.col(k) for k in keep]
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def add_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add constant columns."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def column_or_default(df: DataFrame, source: str, default: object):
    """``source`` if that column exists, else the constant; chosen at plan time."""
    return F.col(source) if source in df.columns else F.lit(default)


def drop_unnamed(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop columns whose name starts with 'Unnamed', except ``keep``."""
    keep = set(keep)
    return df.drop(*[c for c in df.columns if c.startswith("Unnamed") and c not in keep])


def drop_empty_columns(df: DataFrame, data_cols: Iterable[str]) -> DataFrame:
    """Drop data columns that are NULL in every row (one aggregate action)."""
    data_cols = list(data_cols)
    if not data_cols:
        return df
    counts = df.agg(*[F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(data_cols)]).first()
    empty = [c for i, c in enumerate(data_cols) if counts is None or counts[f"_{i}"] == 0]
    return df.drop(*empty)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in df.columns})


def overwrite_where(df: DataFrame, column: str, condition, value: object) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` holds."""
    return df.withColumn(column, F.when(condition, F.lit(value)).otherwise(F.col(column)))


def clean_null_tokens(df: DataFrame, columns: Iterable[str] | None = None,
                      tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn null-token strings into NULL in the string columns (all by default)."""
    listed = null_token_literals(tokens)
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = [c for c in (columns if columns is not None else df.columns) if c in strings]
    return df.withColumns({c: null_token_to_null(c, listed) for c in targets})



def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name; columns missing from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
