"""Open tickets that somebody should look after: overdue ones, and ones without anybody on staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from workflux.functions.dates import to_local_time
from workflux.operators.lookups import latest_user_names
from workflux.operators.worktime import Calendar
from workflux.plans.tickets import TicketInputs, ticket_work_items
from workflux.settings import AWAITING_ASSIGNMENT, DEFAULTS, FINISHED_STATUSES, FeedSettings
from workflux.sources.landing import current_run_id
from workflux.sources.tables import read_table


def _open(tickets: DataFrame) -> DataFrame:
    return tickets.where(F.coalesce(~F.col("status").isin(list(FINISHED_STATUSES)), F.lit(True)))


def add_due_time(tickets: DataFrame, calendar: Calendar, settings: FeedSettings = DEFAULTS) -> DataFrame:
    """Add ``due_at``: the first minute at which ``target_days`` of working time have passed since ``created``.

    What the day of creation doesn't cover fills whole working days after it. The day on which it runs out is found
    by its running count in the calendar; ``due_at`` is NULL if the calendar ends before.
    """
    day, opens, closes = settings.work_day_minutes, settings.day_start_minute, settings.day_end_minute
    rows = tickets.withColumn("_at", to_local_time("created", settings.local_tz)).withColumn("_day", F.to_date("_at"))
    rows = calendar.attach(rows, "_day", "_from")
    # A hair is taken off, so that a target such as 0.1 days isn't a minute longer for its binary fraction.
    needed = F.greatest(F.ceil(F.col("target_days") * day - 1e-6), F.lit(0))
    clock = F.greatest(F.least(F.hour("_at") * 60 + F.minute("_at"), F.lit(closes)), F.lit(opens))
    rows = rows.withColumns({"_needed": needed, "_clock": clock}).withColumn("_left", F.col("_needed") - F.col("_from_w") * (closes - F.col("_clock")))
    later = F.ceil(F.col("_left") / day)
    rows = rows.withColumn("_count", F.when(F.col("_left") > 0, F.col("_from_cum") + later))
    days = calendar.table.where("is_working").select(F.col("d").alias("_due_day"), F.col("cum_working").alias("_count"))
    rows = rows.join(days, "_count", "left")
    at_minute = lambda date, minute: F.to_utc_timestamp(F.timestamp_add("MINUTE", minute.cast("int"), date.cast("timestamp")), settings.local_tz)
    inside = F.col("_day").between(F.lit(calendar.start), F.lit(calendar.end))
    due = (F.when(F.col("_left") > 0, at_minute(F.col("_due_day"), opens + F.col("_left") - (later - 1) * day))
           .when(inside & (F.col("_needed") == 0), F.date_trunc("minute", "created"))
           .when(inside, at_minute(F.col("_day"), F.col("_clock") + F.col("_needed"))))
    return rows.withColumn("due_at", due).select(*tickets.columns, "due_at")


def open_ticket_deadlines(spark: SparkSession, folder: str, settings: FeedSettings = DEFAULTS) -> DataFrame:
    """When each open ticket must be closed to meet its priority's target, and whether that was before the landing."""
    inputs = TicketInputs.read(spark, folder)
    run = current_run_id(inputs.runs)
    landed = inputs.runs.where(F.col("run_id") == F.lit(run)).select("started_at").first()
    tickets = _open(ticket_work_items(spark, inputs, settings, run_id=run)).where("created IS NOT NULL")
    tickets = tickets.select("guid", "priority", "responsible", "created").join(read_table(spark, folder, "priority_targets").distinct(), "priority")
    due = add_due_time(tickets, Calendar(spark, inputs.overrides), settings)
    overdue = F.col("due_at") < F.lit(landed and landed["started_at"]).cast("timestamp")
    return due.select("guid", "priority", "responsible", "created", "due_at", overdue.alias("overdue"))


def former_staff(users: DataFrame, directory: DataFrame) -> DataFrame:
    """(uid) of users whose directory entries all say that they left. Anyone in doubt counts as on staff."""
    left = directory.groupBy("display_name").agg(F.max(F.coalesce("is_active", F.lit(True))).alias("active")).where("NOT active")
    named = latest_user_names(users).select(F.col("Id").alias("uid"), F.col("Title").alias("display_name"))
    return named.join(left, "display_name", "left_semi").select("uid")


def open_tickets_without_staff(spark: SparkSession, folder: str, settings: FeedSettings = DEFAULTS) -> DataFrame:
    """Open tickets that nobody is assigned to, or only people who left."""
    inputs = TicketInputs.read(spark, folder)
    tickets = _open(ticket_work_items(spark, inputs, settings, row_id=True)).where("guid IS NOT NULL")
    nobody = F.array().cast("array<bigint>")
    ids = F.array_distinct(F.filter(F.coalesce("responsibleId.results", nobody), lambda i: i.isNotNull()))
    tickets = tickets.select("item_ord", "guid", "status", "created", "author", "department").join(inputs.items.select("item_ord", ids.alias("ids")), "item_ord")
    tickets = tickets.withColumn("ids", F.when(F.col("status") == AWAITING_ASSIGNMENT, nobody).otherwise(F.col("ids")))
    staffed = (tickets.select("item_ord", F.explode("ids").alias("uid"))
               .join(former_staff(inputs.users, inputs.directory), "uid", "left_anti").select("item_ord"))
    return tickets.join(staffed, "item_ord", "left_anti").select(
        "guid", "status", "created", "author", "department", F.size("ids").cast("bigint").alias("former_assignees"))
