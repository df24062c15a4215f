"""Parquet tables of a data set folder, always read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from workflux import schemas
from workflux.session import prepare

DECLARED: dict[str, T.StructType] = {
    "ticket_items": schemas.TICKET_ITEMS,
    "site_users": schemas.SITE_USERS,
    "staff_directory": schemas.STAFF_DIRECTORY,
    "family_change_grid": schemas.SHEET_GRID,
    "calendar_overrides": schemas.CALENDAR_OVERRIDES,
    "refresh_runs": schemas.REFRESH_RUNS,
    "ticket_versions": schemas.TICKET_VERSIONS,
    "priority_targets": schemas.PRIORITY_TARGETS,
    "work_items": T.StructType([schemas.WORK_ITEMS["guid"]]
                               + [f for f in schemas.WORK_ITEMS.fields if f.name != "guid"]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` under its declared schema."""
    prepare(spark)
    return spark.read.schema(DECLARED[name]).parquet(table_path(folder, name))


def source_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names stored in a Parquet source (reads the footer only)."""
    return list(spark.read.parquet(path).columns)


def require_columns(spark: SparkSession, path: str, required: tuple[str, ...]) -> None:
    """Fail when the source lacks one of ``required``."""
    present = set(source_columns(spark, path))
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required fields: {', '.join(missing)}")
