"""The two feeds as snapshot-refresh streams over the refresh run log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from workflux.operators.worktime import Calendar
from workflux.plans.changelog import change_log_work_items
from workflux.plans.loads import TARGET_SCHEMA
from workflux.plans.tickets import TicketInputs, newest_ticket_work_items
from workflux.schemas import TARGET_COLUMNS
from workflux.session import new_run_folder
from workflux.settings import DEFAULTS, FeedSettings
from workflux.sources.keyed_table import KeyedTable
from workflux.sources.landing import FAMILIES, TICKETS
from workflux.sources.tables import read_table
from workflux.streaming.landings import landed_files, stored_by_run
from workflux.streaming.snapshots import RUN_IDS, snapshot_refresh

# The work-item table with the run that each row came from.
STREAMED_SCHEMA = T.StructType(TARGET_SCHEMA.fields + RUN_IDS.fields)


def run_log_source(folder: str) -> str:
    """The run log of a data set folder as a file-stream path (a one-file glob)."""
    return f"{folder.rstrip('/')}/refresh_run[s].parquet"


def ticket_snapshot_stream(spark: SparkSession, folder: str, run_log: str | None = None, work: str | None = None,
                           settings: FeedSettings = DEFAULTS, files_per_trigger: int | None = None,
                           landed: str | None = None) -> DataFrame:
    """Apply every successful ticket landing, in run order, to the work-item table.

    Landed files are stored by run once, and a run's batch reads only its own part. A run's record comes after its last
    file, so the files are looked for once the record has been seen.
    """
    work = work or new_run_folder(spark, "ticket-stream")
    inputs = TicketInputs.read(spark, folder)
    calendar = Calendar(spark, inputs.overrides)
    table = KeyedTable(spark, f"{work}/work_items", STREAMED_SCHEMA)

    def build(runs: DataFrame) -> DataFrame:
        items = stored_by_run(spark, landed or landed_files(folder), f"{work}/landings")
        own = items.where(F.col("run_id").isin([r["run_id"] for r in runs.collect()]))
        batch = newest_ticket_work_items(spark, replace(inputs, items=own), runs, settings, calendar=calendar)
        return batch.where(F.col("guid").isNotNull()).select("run_id", *TARGET_COLUMNS)

    snapshot_refresh(spark, run_log or run_log_source(folder), TICKETS, build, table, f"{work}/_checkpoint",
                     lambda: read_table(spark, folder, "work_items"), files_per_trigger)
    return table.read().select(*TARGET_COLUMNS)


def change_log_snapshot_stream(spark: SparkSession, folder: str, run_log: str | None = None,
                               work: str | None = None, settings: FeedSettings = DEFAULTS) -> DataFrame:
    """Apply each successful change-log sheet snapshot to the work-item table."""
    work = work or new_run_folder(spark, "change-log-stream")
    table = KeyedTable(spark, f"{work}/work_items", STREAMED_SCHEMA)
    grid = read_table(spark, folder, "family_change_grid")

    def build(runs: DataFrame) -> DataFrame:
        # The grid holds only the newest sheet, so every run's batch is that sheet.
        newest = runs.agg(F.max("run_id")).first()[0]
        return change_log_work_items(grid, settings).withColumn("run_id", F.lit(newest).cast("bigint"))

    snapshot_refresh(spark, run_log or run_log_source(folder), FAMILIES, build, table, f"{work}/_checkpoint",
                     lambda: read_table(spark, folder, "work_items"))
    return table.read().select("guid", "title", "created", "closing_date", "status", "responsible", "comment",
                               "discipline_group")
