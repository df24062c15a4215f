"""Reports over the work-item batches: backlog, turnaround and feed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from workflux.functions.dates import month_start
from workflux.functions.text import canonical_name
from workflux.operators.dedupe import count_rows
from workflux.operators.lookups import directory_one_per_name
from workflux.operators.shape import union_by_name
from workflux.operators.upsert import keyed_upsert
from workflux.operators.dedupe import keep_first_per_key
from workflux.operators.worktime import Calendar, add_business_duration
from workflux.plans.changelog import change_log_stages, change_log_work_items
from workflux.plans.loads import combined_refresh
from workflux.plans.tickets import TicketInputs, surviving_tickets, ticket_work_items
from workflux.schemas import TARGET_COLUMNS
from workflux.settings import CHANGE_LOG_TITLE, DEFAULTS, FINISHED_STATUSES, NO_DATA, UNASSIGNED
from workflux.sources.landing import current_run_id, read_current_landing, run_rows
from workflux.sources.csvio import csv_scan, csv_snapshot_sink
from workflux.sources.keyed_table import KeyedTable
from workflux.sources.tables import read_table
from workflux.session import new_run_folder, work_root
from workflux.schemas import WORK_ITEMS


def _is_open(status: str = "status"):
    return F.coalesce(~F.col(status).isin(list(FINISHED_STATUSES)), F.lit(True))


def _tickets(spark: SparkSession, folder: str) -> DataFrame:
    return ticket_work_items(spark, TicketInputs.read(spark, folder))


def open_backlog_by_responsible(spark: SparkSession, folder: str) -> DataFrame:
    """Open tickets and the oldest creation time per assignee list."""
    batch = _tickets(spark, folder).where(_is_open())
    return batch.groupBy("responsible").agg(F.count(F.lit(1)).alias("open_tickets"),
                                            F.min("created").alias("oldest_created"))


def monthly_turnaround_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Closed tickets and mean turnaround per request group and month of closing."""
    closed = _tickets(spark, folder).where(F.col("closing_date").isNotNull()
                                           & F.col("work_days_duration").isNotNull())
    return (closed.groupBy("type_request_group", month_start("closing_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.avg("work_days_duration").alias("mean_days")))


def turnaround_over_target_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Closed tickets, and those that took longer than the target of their priority, per month of closing."""
    closed = _tickets(spark, folder).where(F.col("closing_date").isNotNull()
                                           & F.col("work_days_duration").isNotNull())
    late = (F.col("work_days_duration") > F.col("target_days")).cast("bigint")
    return (closed.join(read_table(spark, folder, "priority_targets").distinct(), "priority")
            .groupBy(month_start("closing_date").alias("month"), "priority", "target_days")
            .agg(F.count(F.lit(1)).alias("closed_tickets"), F.coalesce(F.sum(late), F.lit(0)).alias("over_target")))


def turnaround_quantiles_by_group(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of turnaround per discipline group."""
    rows = _tickets(spark, folder).where(F.col("work_days_duration").isNotNull())
    q = F.percentile_approx("work_days_duration", [0.5, 0.9], accuracy)
    return (rows.groupBy("discipline_group").agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q"))
            .select("discipline_group", "tickets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def open_ticket_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Working-day age of each open ticket at the start of the current landing."""
    inputs = TicketInputs.read(spark, folder)
    rid = current_run_id(inputs.runs)
    as_of = inputs.runs.where(F.col("run_id") == F.lit(rid)).select("started_at").first()
    batch = ticket_work_items(spark, inputs, run_id=rid)
    rows = batch.where(F.col("created").isNotNull() & _is_open()).select(
        "guid", "status", "created", F.lit(None if as_of is None else as_of["started_at"]).cast("timestamp")
        .alias("as_of"))
    cal = Calendar(spark, inputs.overrides)
    return add_business_duration(rows, cal, "created", "as_of", "age_work_days", DEFAULTS)


def feed_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, removed and produced at each audited stage of both feeds."""
    stages = change_log_stages(read_table(spark, folder, "family_change_grid"))
    inputs = TicketInputs.read(spark, folder)
    return union_by_name(
        count_rows(run_rows(inputs.items, current_run_id(inputs.runs)), "tickets", "extracted"),
        count_rows(read_table(spark, folder, "site_users"), "tickets", "users"),
        count_rows(read_table(spark, folder, "staff_directory"), "tickets", "directory"),
        count_rows(surviving_tickets(inputs), "tickets", "produced"),
        stages.counts())


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket batch followed by the change-log batch, stacked by column name."""
    tickets = _tickets(spark, folder).withColumn("feed", F.lit("tickets"))
    changes = change_log_work_items(read_table(spark, folder, "family_change_grid")).withColumn(
        "feed", F.lit("families"))
    return union_by_name(tickets, changes).select("feed", *TARGET_COLUMNS)


def keyed_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landing's (guid, status, comment) into the work-item table, checking keys, and read back what was committed."""
    from workflux.operators.upsert import check_batch_keys
    landing = read_current_landing(spark, folder)
    firsts = keep_first_per_key(landing, "GUID").where(F.col("GUID").isNotNull())
    batch = firsts.select(F.col("GUID").alias("guid"), F.col("Status").alias("status"), "comment")
    check_batch_keys(batch)
    table = KeyedTable(spark, new_run_folder(spark, "status-upsert"), WORK_ITEMS)
    table.commit(keyed_upsert(read_table(spark, folder, "work_items"), batch, columns=TARGET_COLUMNS))
    return table.read().select(*TARGET_COLUMNS)


def work_items_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the work-item table as a headed CSV folder and read it back under its schema."""
    path = csv_snapshot_sink(read_table(spark, folder, "work_items"), f"{work_root(spark)}/exports/work_items_csv")
    return csv_scan(spark, path, WORK_ITEMS).select(*TARGET_COLUMNS)


def monthly_flow(items: DataFrame) -> DataFrame:
    """Items opened and closed per discipline group and month, and those still open as the month ends.

    An item closed in a month before the one it was created in was never open.
    """
    opened, closed = month_start("created"), month_start("closing_date")
    never_open = F.coalesce(closed < opened, F.lit(False))
    event = lambda month, new, gone, step: F.struct(month.alias("month"), F.lit(new).alias("opened"), F.lit(gone).alias("closed"),
                                                    F.when(never_open, 0).otherwise(step).alias("step"))
    events = (items.where(F.col("created").isNotNull())
              .select("discipline_group", F.explode(F.array(event(opened, 1, 0, 1), event(closed, 0, 1, -1))).alias("e"))
              .select("discipline_group", "e.*").where("month IS NOT NULL"))
    months = events.groupBy("discipline_group", "month").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "step")])
    balance = F.sum("step").over(Window.partitionBy("discipline_group").orderBy("month"))
    return months.select("discipline_group", "month", "opened", "closed", balance.alias("backlog"))


def monthly_backlog_flow(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly flow of work through the table refreshed from both feeds."""
    return monthly_flow(combined_refresh(spark, folder))


def near_names(names: DataFrame, directory: DataFrame, name: str = "author") -> DataFrame:
    """``names`` that the directory doesn't hold exactly, each with the directory names that only look different.

    Names look alike if they agree once white space is trimmed and made single, and letters are lower-cased.
    A name without such a neighbour keeps one row with NULLs.
    """
    known = directory_one_per_name(directory)
    missing = names.join(known, names[name] == known["display_name"], "left_anti")
    return (missing.withColumn("_key", canonical_name(name)).join(known.withColumn("_key", canonical_name("display_name")), "_key", "left")
            .drop("_key"))


def author_match_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket authors who miss their directory entry by case or white space, with the entries they probably mean."""
    inputs = TicketInputs.read(spark, folder)
    authors = (ticket_work_items(spark, inputs).where(F.col("author").isNotNull() & (F.col("author") != NO_DATA))
               .groupBy("author").agg(F.count(F.lit(1)).alias("tickets")))
    return near_names(authors, inputs.directory).select("author", "display_name", "tickets", "department", "project_section")


def full_names(names: DataFrame) -> DataFrame:
    """(person, full_name): for each short name among ``names`` (person), the only full name that fits it.

    A full name has two or more words and no full stop. A short one is a surname, alone or with an initial. Short
    names that several full names fit, or none, have no row.
    """
    words = names.select("person").distinct().withColumn("words", F.split("person", " "))
    size, second = F.size("words"), F.get("words", F.lit(1))
    full = words.where((size > 1) & ~F.contains("person", F.lit("."))).select(F.col("words")[0].alias("surname"), second.alias("first_name"), F.col("person").alias("full_name"))
    short = words.where((size == 1) | ((size == 2) & F.endswith(second, F.lit(".")))).select(
        F.col("words")[0].alias("surname"), "person", F.coalesce(F.substring_index(second, ".", 1), F.lit("")).alias("initial"))
    fits = short.join(full, "surname").where(F.startswith("first_name", "initial"))
    return fits.groupBy("person").agg(F.min("full_name").alias("full_name"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")


def closed_by_person(items: DataFrame) -> DataFrame:
    """Tickets and component-family changes that each person closed per month; an item counts once for each of its people."""
    one_space = F.regexp_replace("responsible", r"(?U)[\s\x1c-\x1f]+", " ")
    people = items.select("guid", F.col("title").eqNullSafe(CHANGE_LOG_TITLE).alias("change"), month_start("closing_date").alias("month"),
                          F.explode(F.split(one_space, "[,;]")).alias("person")).withColumn("person", F.trim("person"))
    people = people.where(~F.col("person").isin("", UNASSIGNED, NO_DATA))
    named = people.where("month IS NOT NULL").join(full_names(people), "person", "left").withColumn("person", F.coalesce("full_name", "person"))
    return named.select("month", "person", "guid", "change").distinct().groupBy("month", "person").agg(
        F.count_if(~F.col("change")).alias("tickets"), F.count_if("change").alias("family_changes"))


def closed_work_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """What each person closed per month, over the table refreshed from both feeds."""
    return closed_by_person(combined_refresh(spark, folder))
