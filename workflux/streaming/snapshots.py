"""Snapshot refresh as a Structured Streaming job.

The stream source is the refresh run log: a run's record is written when the
run has finished, so a record marks a complete snapshot (a run still landing
has no record yet, and a failed run's record says so). Each micro-batch
takes the successful runs of its feed that are not applied yet, turns their
snapshots into one batch and merges it into the keyed table.

Each row of the table carries the run it came from, and a run never changes
rows of a later run. Applying a run late or twice therefore gives the same
table, so a stop between the merge and the note that its runs are applied
does no harm.

A file stream reads each file once, but a run log may also be rewritten in
place. After the stream, the log is read once more as a whole, and the runs
that the stream has not seen are applied in the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from workflux.operators.dedupe import keep_first_per_key
from workflux.operators.upsert import check_batch_keys, keyed_upsert
from workflux.schemas import REFRESH_RUNS
from workflux.sources.keyed_table import KeyedTable
from workflux.sources.landing import successful_runs

RUN_IDS = T.StructType([T.StructField("run_id", T.LongType())])

BatchBuilder = Callable[[DataFrame], DataFrame]


def newest_per_key(batches: DataFrame, key: str = "guid") -> DataFrame:
    """Keep, per key, the row of the highest ``run_id``."""
    return keep_first_per_key(batches, key, F.desc("run_id"))


def apply_runs(runs: DataFrame, build: BatchBuilder, table: KeyedTable, initial: Callable[[], DataFrame]) -> int:
    """Merge those of ``runs`` that are not applied yet into ``table``; returns their number.

    ``build`` turns a frame of run ids into their batches, with a ``run_id``
    column. ``initial`` gives the rows that the table starts from.
    """
    spark = table.spark
    applied = KeyedTable(spark, f"{table.root}/applied_runs", RUN_IDS, "run_id")
    work = f"{table.root}/merges/{uuid.uuid4().hex[:12]}"
    # The log may change meanwhile, so the runs of this merge are written down first.
    runs.select("run_id").distinct().join(applied.read(), "run_id", "left_anti").write.parquet(f"{work}/runs")
    pending = spark.read.schema(RUN_IDS).parquet(f"{work}/runs")
    count = pending.count()
    if count:
        batch = newest_per_key(build(pending), table.key)
        batch.write.parquet(f"{work}/batch")
        batch = spark.read.schema(batch.schema).parquet(f"{work}/batch")
        check_batch_keys(batch, table.key)
        if table.current_version() is None:
            target = initial().withColumn("run_id", F.lit(None).cast("bigint"))
        else:
            target = table.read()
        table.commit(keyed_upsert(target, batch, table.key, table.schema.names, version="run_id"))
        applied.commit(applied.read().union(pending))
    return count


def snapshot_refresh(spark: SparkSession, run_log_path: str, feed: str, build: BatchBuilder, table: KeyedTable,
                     checkpoint: str, initial: Callable[[], DataFrame], files_per_trigger: int | None = None) -> None:
    """Apply every successful run of ``feed`` in the run log that is not applied yet."""
    reader = spark.readStream.schema(REFRESH_RUNS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def each_batch(records: DataFrame, _epoch: int) -> None:
        apply_runs(successful_runs(records, feed), build, table, initial)

    (reader.parquet(run_log_path).writeStream.foreachBatch(each_batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    apply_runs(successful_runs(spark.read.schema(REFRESH_RUNS).parquet(run_log_path), feed), build, table, initial)
