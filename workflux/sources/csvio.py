"""Headed UTF-8 CSV hand-off: write a snapshot, read it back by header name.

Spark binds an explicit CSV schema by position, so the reader takes column
names from the header (all as text) and casts each declared column by name.
Writing keeps leading and trailing spaces (Spark trims them by default),
quotes every field that needs it, and writes instants to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from workflux.operators.shape import clean_null_tokens
from workflux.sources.versions import VersionedFolder

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}
_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_snapshot_sink(df: DataFrame, folder: str) -> str:
    """Replace the headed UTF-8 CSV snapshot in ``folder`` with ``df``; returns the path to read it from."""
    snapshots = VersionedFolder(df.sparkSession, folder)
    return snapshots.path(snapshots.replace(lambda path: df.write.options(**_WRITE_OPTIONS).csv(path)))


def _cast(name: str, dtype: T.DataType):
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.StringType):
        return c.alias(name)
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)).alias(name)
    return c.try_cast(dtype).alias(name)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, clean_tokens: bool = True) -> DataFrame:
    """Read a headed CSV folder and bind the declared columns by header name.

    Declared columns missing from the header are NULL; null-token strings
    become NULL when ``clean_tokens``.
    """
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    present = set(raw.columns)
    cols = [_cast(f.name, f.dataType) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    out = raw.select(*cols)
    return clean_null_tokens(out) if clean_tokens else out
