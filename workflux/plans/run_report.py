"""What every refresh run of both feeds did to the work-item table.

Runs build on each other: a key that one run inserts is not new to the next.
The table before a run is never built, though. Each key's history is the row
it had at the start and its batch rows in run order, and the state before a
run is what the last of them left. One window over keys and digests answers
this for all runs at once, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from workflux.plans.changelog import change_log_stages
from workflux.plans.tickets import TicketInputs, ticket_work_items_of_runs
from workflux.schemas import CHANGE_LOG_COLUMNS, WORK_ITEMS
from workflux.session import new_run_folder
from workflux.settings import DEFAULTS, FeedSettings
from workflux.sources.landing import FAMILIES, TICKETS, successful_runs
from workflux.sources.tables import read_table

#: Columns that both feeds carry, and the one that only tickets do.
_SHARED = [c for c in CHANGE_LOG_COLUMNS if c != "guid"]
_TICKETS_ONLY = "detailed_description"


def row_digest(columns: list[str]) -> Column:
    """A digest that two rows share only if all columns are equal, NULL equal to NULL."""
    exact = [F.unix_micros(c).alias(c) if isinstance(WORK_ITEMS[c].dataType, T.TimestampType) else F.col(c)
             for c in columns]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def run_actions(start: DataFrame, batches: DataFrame) -> DataFrame:
    """(run_id, inserted, updated, unchanged) of runs applied one after another to ``start``.

    Both have ``guid``, ``shared`` and ``own``: digests of the columns that
    every batch carries and of those that only some do. ``own`` is NULL in a
    batch row that leaves these columns alone. ``batches`` has ``run_id`` too,
    and one row for each key and run.
    """
    nothing = F.sha2(F.lit("{}"), 256)
    history = start.withColumn("run_id", F.lit(None).cast("bigint")).unionByName(batches)
    in_order = Window.partitionBy("guid").orderBy(F.col("run_id").asc_nulls_first())
    # A key that a batch without these columns inserts has NULL in them.
    history = history.withColumns({"before": F.lag("shared").over(in_order), "place": F.row_number().over(in_order)})
    history = history.withColumn("left", F.when((F.col("place") == 1) & F.col("own").isNull(), nothing).otherwise(F.col("own")))
    earlier = F.last("left", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changed = (F.col("shared") != F.col("before")) | F.coalesce(F.col("own") != earlier, F.lit(False))
    new = F.col("place") == 1
    return (history.withColumns({"new": new, "changed": ~new & changed}).where("run_id IS NOT NULL").groupBy("run_id")
            .agg(F.count_if("new").alias("inserted"), F.count_if("changed").alias("updated"),
                 F.count_if(~F.col("new") & ~F.col("changed")).alias("unchanged")))


def refresh_run_report(spark: SparkSession, folder: str, settings: FeedSettings = DEFAULTS,
                       work: str | None = None) -> DataFrame:
    """Rows that every run extracted, removed as duplicates, produced and loaded; the counts stay in ``work``.

    Runs that did not succeed are not applied and have NULL counts.
    """
    work = work or new_run_folder(spark, "run-report")
    inputs = TicketInputs.read(spark, folder)
    runs = inputs.runs.where(F.col("feed").isin(TICKETS, FAMILIES)).select("run_id", "feed", "status")
    stages = change_log_stages(read_table(spark, folder, "family_change_grid"), settings, count_repeats=True)
    own = row_digest([_TICKETS_ONLY])
    tickets = ticket_work_items_of_runs(spark, inputs, successful_runs(inputs.runs, TICKETS), settings, count_repeats=True)
    tickets = tickets.select("run_id", "guid", "repeats", row_digest(_SHARED).alias("shared"), own.alias("own"))
    # The sheet is always landed as a whole, so each of its runs has the same batch.
    changes = stages.produced.select("guid", "repeats", row_digest(_SHARED).alias("shared"), F.lit(None).cast("string").alias("own"))
    changes = changes.crossJoin(F.broadcast(successful_runs(inputs.runs, FAMILIES).select("run_id")))
    tickets.unionByName(changes).write.parquet(f"{work}/batches")
    batches = spark.read.parquet(f"{work}/batches")

    produced = batches.groupBy("run_id").agg(F.sum("repeats").alias("duplicates_removed"), F.count(F.lit(1)).alias("produced"))
    start = read_table(spark, folder, "work_items").select("guid", row_digest(_SHARED).alias("shared"), own.alias("own"))
    actions = run_actions(start, batches.where("guid IS NOT NULL").drop("repeats"))
    items = inputs.items.groupBy("run_id").agg(F.count(F.lit(1)).alias("items"))
    rows = stages.extracted.agg(F.count(F.lit(1)).alias("sheet_rows"))
    extracted = F.when(F.col("feed") == FAMILIES, F.col("sheet_rows")).otherwise(F.coalesce("items", F.lit(0)))
    counts = [F.when(F.col("status") == "success", F.coalesce(c, F.lit(0))).alias(c)
              for c in ("duplicates_removed", "produced", "inserted", "updated", "unchanged")]
    report = (runs.join(items, "run_id", "left").crossJoin(F.broadcast(rows)).join(produced, "run_id", "left").join(actions, "run_id", "left")
              .select("run_id", "feed", "status", F.when(F.col("status") == "success", extracted).alias("extracted"), *counts))
    report.write.parquet(f"{work}/runs")
    return spark.read.parquet(f"{work}/runs")
