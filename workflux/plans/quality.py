"""Data-quality checks on landings and dimensions.

Checks that find rows which must not be loaded as they are also write those
rows to a quarantine table of their own, under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from workflux.functions.dates import parse_utc_timestamp
from workflux.operators.dedupe import later_repeats
from workflux.operators.lookups import directory_one_per_name
from workflux.operators.shape import clean_null_tokens
from workflux.session import new_run_folder
from workflux.settings import CHANGE_LOG_TITLE, NO_DATA
from workflux.sources.landing import TICKETS, read_current_landing, successful_runs
from workflux.sources.tables import read_table


def write_quarantine(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write quarantined rows to their own table and return them as read back."""
    path = f"{new_run_folder(spark, 'quarantine')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def landing_run_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket run: items, pages, NULL keys, repeated keys, and whether it may be applied.

    Rows of runs that may not be applied are written to a quarantine table.
    """
    items = read_table(spark, folder, "ticket_items")
    runs = read_table(spark, folder, "refresh_runs").where(F.col("feed") == TICKETS)
    # A run can hold most of the rows, so its pages are counted in a task each before they meet.
    per_page = items.groupBy("run_id", "page_no").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("GUID").isNull().cast("bigint")).alias("null_guids"))
    per_run = per_page.groupBy("run_id").agg(
        F.sum("items").alias("items"), F.count("page_no").alias("pages"), F.sum("null_guids").alias("null_guids"))
    repeated = (items.where(F.col("GUID").isNotNull()).groupBy("run_id", "GUID").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).groupBy("run_id").agg(F.count(F.lit(1)).alias("repeated_keys")))
    out = (runs.select("run_id", "status").join(per_run, "run_id", "left").join(repeated, "run_id", "left")
           .select("run_id", "status",
                   F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                   F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                   F.coalesce("null_guids", F.lit(0)).cast("bigint").alias("null_guids"),
                   F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys")))
    out = out.withColumn("applicable", (F.col("status") == "success") & (F.col("items") > 0))
    # A landed row is one item of its run, so success alone decides. Only the run log moves, never the rows.
    applicable = F.broadcast(successful_runs(runs, TICKETS).select("run_id"))
    write_quarantine(spark, items.join(applicable, "run_id", "left_anti"), "ticket_runs_not_applied")
    return out


def duplicate_key_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows with a NULL key or a key seen at a smaller src_ord; written to quarantine."""
    landing = read_current_landing(spark, folder).select("src_ord", "GUID")
    nulls = landing.where(F.col("GUID").isNull()).select(
        "src_ord", "GUID", F.lit("null_key").alias("reason"), F.lit(None).cast("bigint").alias("first_ord"))
    repeats = later_repeats(landing, "GUID").select("src_ord", "GUID", F.lit("repeated_key").alias("reason"),
                                                    "first_ord")
    return write_quarantine(spark, nulls.unionByName(repeats), "duplicate_keys")


def ticket_date_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows whose dates cannot be read, or that close before they open."""
    rows = clean_null_tokens(read_current_landing(spark, folder)).select(
        "src_ord", "GUID", F.col("Created").alias("raw_created"), F.col("closing_date").alias("raw_closing"))
    created, closing = parse_utc_timestamp("raw_created"), parse_utc_timestamp("raw_closing")

    def unreadable(raw: str, parsed):
        return F.col(raw).isNotNull() & (F.col(raw) != NO_DATA) & parsed.isNull()

    reasons = F.array_compact(F.array(
        F.when(unreadable("raw_created", created), F.lit("bad_created")),
        F.when(unreadable("raw_closing", closing), F.lit("bad_closing")),
        F.when(F.coalesce(closing < created, F.lit(False)), F.lit("closes_before_created"))))
    flagged = rows.select("src_ord", "GUID", F.explode(reasons).alias("reason"), "raw_created", "raw_closing")
    return write_quarantine(spark, flagged, "ticket_dates")


def unknown_user_references(spark: SparkSession, folder: str) -> DataFrame:
    """User ids in the landing (applicant at pos 0, assignees at 1..) unknown to the site user list."""
    landing = read_current_landing(spark, folder)
    applicants = landing.select("src_ord", F.lit("applicant").alias("role"), F.lit(0).alias("pos"),
                                F.col("applicantId").alias("user_id"))
    assignees = landing.select("src_ord", F.posexplode("responsibleId.results").alias("p", "user_id")).select(
        "src_ord", F.lit("responsible").alias("role"), (F.col("p") + 1).alias("pos"), "user_id")
    refs = applicants.unionByName(assignees).where(F.col("user_id").isNotNull())
    known = read_table(spark, folder, "site_users").select(F.col("Id").alias("user_id")).distinct()
    return refs.join(known, "user_id", "left_anti").select("src_ord", "role", F.col("pos").cast("int"), "user_id")


def directory_namesake_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Directory names with more than one (department, section) pair, and the pair kept."""
    directory = read_table(spark, folder, "staff_directory")
    stats = directory.groupBy("display_name").agg(
        F.count_distinct(F.struct("department", "project_section")).alias("variants"),
        F.count(F.lit(1)).alias("directory_rows")).where(F.col("variants") > 1)
    kept = directory_one_per_name(directory).select(
        "display_name", F.col("department").alias("kept_department"),
        F.col("project_section").alias("kept_project_section"))
    return stats.join(kept, "display_name").select("display_name", F.col("variants").cast("bigint"),
                                                   F.col("directory_rows").cast("bigint"), "kept_department",
                                                   "kept_project_section")


def stale_work_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket work items in the target whose key no longer appears in the current landing."""
    target = read_table(spark, folder, "work_items").where(
        F.coalesce(F.col("title") != CHANGE_LOG_TITLE, F.lit(True)))
    keys = read_current_landing(spark, folder).select(F.col("GUID").alias("guid")).where(
        F.col("guid").isNotNull())
    return target.join(keys, "guid", "left_anti").select("guid", "title", "status")
