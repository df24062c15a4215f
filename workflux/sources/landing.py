"""Landed ticket runs and the site user list.

Ticket pages are landed once per refresh run; the run log says which runs
finished. Only a successful run is a whole snapshot, so every consumer picks
runs through :func:`successful_runs` and never reads a failed (partial) run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from workflux.operators.order import number_by_file_position, number_by_page
from workflux.schemas import SITE_USER_FIELDS, TICKET_FIELD_NAMES
from workflux.sources.tables import read_table, require_columns, table_path

TICKETS = "tickets"
FAMILIES = "families"


def successful_runs(runs: DataFrame, feed: str) -> DataFrame:
    """Runs of ``feed`` that finished successfully: (run_id, started_at)."""
    return (runs.where((F.col("feed") == feed) & (F.col("status") == "success"))
            .select("run_id", "started_at"))


def current_run_id(runs: DataFrame, feed: str = TICKETS) -> int | None:
    """The newest successful run of ``feed``; the run log is a small dimension."""
    row = successful_runs(runs, feed).agg(F.max("run_id").alias("r")).first()
    return None if row is None else row["r"]


def run_rows(items: DataFrame, run_id: int | None) -> DataFrame:
    """Items of one run; the literal filter reaches the Parquet scan."""
    if run_id is None:
        return items.where(F.lit(False))
    return items.where(F.col("run_id") == F.lit(run_id))


def number_landing(rows: DataFrame) -> DataFrame:
    """Add src_ord, the 1-based rank in (page_no, page_pos) order of one run."""
    return number_by_page(rows, "page_no", [F.col("page_pos"), F.col("item_ord")])


def current_ticket_landing(items: DataFrame, runs: DataFrame, run_id: int | None = None) -> DataFrame:
    """The newest complete landing as ordered rows of the 14 source fields.

    Keeps ``item_ord`` (a unique row id) beside ``src_ord`` for joins.
    """
    rid = current_run_id(runs) if run_id is None else run_id
    rows = run_rows(items, rid).select("item_ord", "page_no", "page_pos", *TICKET_FIELD_NAMES)
    return number_landing(rows).select("src_ord", "item_ord", *TICKET_FIELD_NAMES)


def read_current_landing(spark: SparkSession, folder: str) -> DataFrame:
    return current_ticket_landing(read_table(spark, folder, "ticket_items"),
                                  read_table(spark, folder, "refresh_runs"))


def site_users_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Site users with src_ord, their 1-based position in the source.

    Fails when one of the four required fields is missing from the source.
    """
    require_columns(spark, table_path(folder, "site_users"), SITE_USER_FIELDS)
    users = read_table(spark, folder, "site_users")
    return number_by_file_position(users).select("src_ord", *SITE_USER_FIELDS)
