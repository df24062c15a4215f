"""Landed ticket files as a stream: each file is read once, however often its rows are needed later.

Files are added to a landing folder and never rewritten. What a job derives from them is kept under a folder of its own,
with the stream's progress, so the next call reads only files that came since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from workflux.functions.dates import month_start, parse_utc_timestamp
from workflux.schemas import TICKET_ITEMS
from workflux.session import new_run_folder, prepare

#: Log2 of a sketch's registers; estimates are off by 0.8 % on average.
SKETCH_SIZE = 14


def landed_files(folder: str) -> str:
    """The ticket landings of a data set folder as a file-stream path (a one-file glob)."""
    return f"{folder.rstrip('/')}/ticket_item[s].parquet"


def stored_by_run(spark: SparkSession, landed: str, root: str) -> DataFrame:
    """All landed ticket items, stored in partitions by ``run_id``, so that a filter on runs reads only their files.

    Files of ``landed`` that are not stored yet are added first, each of them exactly once.
    """
    (spark.readStream.schema(TICKET_ITEMS).parquet(landed).writeStream.partitionBy("run_id")
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
     .start(f"{root}/items", format="parquet").awaitTermination())
    return spark.read.schema(TICKET_ITEMS).parquet(f"{root}/items").select(*TICKET_ITEMS.names)


def applicant_sketches(spark: SparkSession, landed: str, root: str) -> DataFrame:
    """HyperLogLog sketches of the applicants per ``month`` of ticket creation, one or more for each landed file.

    A sketch that is merged twice counts once, so a batch that runs again after a stop does no harm.
    """
    month = month_start(parse_utc_timestamp("Created"))

    def add(items: DataFrame, _epoch: int) -> None:
        rows = items.select(month.alias("month"), "applicantId").where("month IS NOT NULL AND applicantId IS NOT NULL")
        sketches = rows.groupBy("month").agg(F.hll_sketch_agg("applicantId", SKETCH_SIZE).alias("applicants"))
        sketches.write.mode("append").parquet(f"{root}/sketches")

    (spark.readStream.schema(TICKET_ITEMS).parquet(landed).writeStream.foreachBatch(add)
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema("month date, applicants binary").parquet(f"{root}/sketches")


def distinct_applicants_per_month(spark: SparkSession, folder: str, landed: str | None = None, work: str | None = None) -> DataFrame:
    """Approximate distinct applicants per month of creation, over all landings.

    With the same ``work`` folder, the next call adds sketches of new landings and reads no old one again.
    """
    prepare(spark)
    sketches = applicant_sketches(spark, landed or landed_files(folder), work or new_run_folder(spark, "applicants"))
    return sketches.groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("applicants")).alias("applicants"))
