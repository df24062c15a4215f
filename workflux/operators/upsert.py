"""Keyed upsert of a batch into the work-item table.

Rules, for a key in
  both:        columns the batch carries take the batch value, even NULL;
               other columns keep the target value;
  batch only:  batch values, NULL for columns the batch lacks;
  target only: unchanged.
Nothing is deleted. The batch is marked before the full outer join and the
choice is made on that marker, because ``coalesce(new, old)`` would ignore a
NULL that must overwrite.

A NULL or repeated batch key is an error: :func:`check_batch_keys` finds it
with one hash aggregate over the key column before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T


class BatchKeyError(ValueError):
    """The batch holds a NULL or repeated key."""


def bad_batch_keys(batch: DataFrame, key: str = "guid") -> DataFrame:
    """Keys that block a merge: NULL, or present more than once."""
    return (batch.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col(key).isNull() | (F.col("rows") > 1)))


def check_batch_keys(batch: DataFrame, key: str = "guid") -> None:
    """Raise :class:`BatchKeyError` if a batch key is NULL or repeated."""
    bad = bad_batch_keys(batch, key).limit(3).collect()
    if bad:
        shown = ", ".join(f"{r[key]!r} x{r['rows']}" for r in bad)
        raise BatchKeyError(f"batch keys must be unique and non-null: {shown}")


def keyed_upsert(target: DataFrame, batch: DataFrame, key: str = "guid",
                 columns: Iterable[str] | None = None, version: str | None = None,
                 action: str | None = None) -> DataFrame:
    """The target after upserting ``batch`` by ``key`` (lazy; no key check).

    ``action`` names a column to add with what happened to each row: insert,
    update (a column that the batch carries changed), unchanged or untouched.

    With ``version``, a column that both sides hold, a batch row changes only
    target rows whose version is NULL or not higher than its own.
    """
    target_cols = list(columns) if columns is not None else target.columns
    batch_cols = set(batch.columns)
    types = {f.name: f.dataType for f in target.schema.fields}
    types.update({f.name: f.dataType for f in batch.schema.fields if f.name not in types})
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns], F.lit(True).alias("_in_b"))
    joined = t.join(b, t[f"t_{key}"] == b[f"b_{key}"], "full_outer")
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    if version is not None:
        in_b = in_b & F.coalesce(F.col(f"b_{version}") >= F.col(f"t_{version}"), F.lit(True))
    out = []
    for c in target_cols:
        dtype: T.DataType = types[c]
        if c == key:
            out.append(F.coalesce(F.col(f"b_{key}"), F.col(f"t_{key}")).alias(key))
        elif c in batch_cols and f"t_{c}" in joined.columns:
            out.append(F.when(in_b, F.col(f"b_{c}").cast(dtype)).otherwise(F.col(f"t_{c}")).alias(c))
        elif c in batch_cols:
            out.append(F.col(f"b_{c}").cast(dtype).alias(c))
        else:
            out.append(F.col(f"t_{c}").alias(c))
    if action is not None:
        carried = [c for c in target.columns if c != key and c in batch_cols]
        out.append(_action(_changes(carried)).alias(action))
    return joined.select(*out)


def _changes(columns: list[str]) -> Column:
    """How many of the columns differ between the joined sides (NULL equals NULL)."""
    return sum((F.when(F.col(f"t_{c}").eqNullSafe(F.col(f"b_{c}")), 0).otherwise(1) for c in columns), F.lit(0))


def _action(changed: Column) -> Column:
    in_t, in_b = F.col("_in_t").isNotNull(), F.col("_in_b").isNotNull()
    return (F.when(in_t & in_b & (changed > 0), "update")
            .when(in_t & in_b, "unchanged")
            .when(in_b, "insert").otherwise("untouched"))


def upsert_actions(target: DataFrame, batch: DataFrame, key: str = "guid") -> DataFrame:
    """What an upsert does per key: insert, update, unchanged or untouched.

    ``changed_columns`` counts non-key columns whose values differ (NULL
    equals NULL); by convention inserts and untouched keys count every
    non-key column.
    """
    value_cols = [c for c in target.columns if c != key]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns], F.lit(True).alias("_in_b"))
    joined = t.join(b, t[f"t_{key}"] == b[f"b_{key}"], "full_outer")
    changed = _changes([c for c in value_cols if c in batch.columns])
    both = F.col("_in_t").isNotNull() & F.col("_in_b").isNotNull()
    count = F.when(both, changed).otherwise(F.lit(len(value_cols)))
    return joined.select(F.coalesce(F.col(f"b_{key}"), F.col(f"t_{key}")).alias(key),
                         _action(changed).alias("action"), count.cast("int").alias("changed_columns"))
