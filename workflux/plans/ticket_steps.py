"""Single ticket-feed steps as jobs over a data set folder.

Each function takes ``(spark, folder)``, reads the tables it needs and
returns one step of the ticket feed on the current landing, keyed by the
landing position ``src_ord``. They share the operators of the full pipeline,
so a step's output is exactly what the pipeline computes at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from workflux.functions.dates import parse_utc_timestamp, to_local_time
from workflux.functions.html import html_to_text
from workflux.functions.text import (extract_ticket_number as ticket_number, id_list_text, map_category,
                                     parse_id_list as id_list, strip_ordinal_prefix as strip_prefix)
from workflux.operators import lookups
from workflux.operators.dedupe import keep_first_per_key
from workflux.operators.filters import exclude_first_token, exclude_keys, exclude_prefix
from workflux.operators.shape import clean_null_tokens, rename_columns, select_existing
from workflux.operators.holidays import rule_days, with_running_count
from workflux.operators.worktime import Calendar, add_business_duration, calendar_span, override_days
from workflux.plans.tickets import read_ticket_work_items
from workflux.schemas import TICKET_FIELD_NAMES
from workflux.settings import (DEFAULTS, TICKET_RENAMES, UNASSIGNED, UNASSIGNED_STATUSES)
from workflux.sources.csvio import csv_scan, csv_snapshot_sink
from workflux.sources.landing import read_current_landing, site_users_scan as users_scan
from workflux.sources.tables import read_table, source_columns, table_path
from workflux.session import work_root
from pyspark.sql import types as T


def current_ticket_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The newest successful landing: src_ord and the 14 source fields."""
    return read_current_landing(spark, folder).drop("item_ord")


def site_users_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Site users with their 1-based source position."""
    return users_scan(spark, folder)


def latest_user_names(spark: SparkSession, folder: str) -> DataFrame:
    """User id -> current name; the later source row wins."""
    return lookups.latest_user_names(users_scan(spark, folder))


def directory_one_per_name(spark: SparkSession, folder: str) -> DataFrame:
    """One department and section per exact display name."""
    return lookups.directory_one_per_name(read_table(spark, folder, "staff_directory"))


def select_existing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 requested ticket fields that exist, in request order, for every landed row."""
    stored = source_columns(spark, table_path(folder, "ticket_items"))
    items = read_table(spark, folder, "ticket_items").select(*stored)
    return select_existing(items, ["item_ord", *TICKET_FIELD_NAMES])


def null_token_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """The landing with null-token strings turned into NULL."""
    cleaned = clean_null_tokens(read_current_landing(spark, folder))
    return cleaned.select("src_ord", "comment", "Title", "GUID", "Type_request", "Status", "Created",
                          "closing_date")


def csv_round_trip_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Hand the landing over as headed CSV (overwriting the snapshot) and read it back by name."""
    landing = read_current_landing(spark, folder)
    text = landing.withColumn("responsibleId", id_list_text("responsibleId")).drop("item_ord")
    path = csv_snapshot_sink(text, f"{work_root(spark)}/exports/landing_csv")
    schema = T.StructType([T.StructField("src_ord", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in TICKET_FIELD_NAMES if c != "applicantId"]
                          + [T.StructField("applicantId", T.LongType())])
    back = csv_scan(spark, path, schema)
    return back.select("src_ord", "Title", "GUID", "comment", "detailed_description", "responsibleId",
                       "applicantId")


def rename_ticket_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Source fields renamed to work-item names."""
    renamed = rename_columns(read_current_landing(spark, folder), TICKET_RENAMES)
    return renamed.select("src_ord", "title", "guid", "created", "closing_date", "short_description",
                          "detailed_description", "program", "discipline", "priority", "author",
                          "type_request", "status", "comment", "responsible")


def _with_people(spark: SparkSession, folder: str, directory: bool = False) -> DataFrame:
    landing = read_current_landing(spark, folder)
    users = lookups.latest_user_names(users_scan(spark, folder))
    single = lookups.directory_one_per_name(read_table(spark, folder, "staff_directory")) if directory else None
    resolved = lookups.resolve_people(landing.select("item_ord", "applicantId", "responsibleId"), users, single)
    return landing.join(resolved, "item_ord")


def applicant_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Applicant id resolved to the user's current name, or the no-data marker."""
    return _with_people(spark, folder).select("src_ord", "applicantId", "author")


def responsible_name_list(spark: SparkSession, folder: str) -> DataFrame:
    """Assignee ids resolved to one '; '-joined name list, in list order."""
    return _with_people(spark, folder).select("src_ord", "responsible")


def directory_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Author's department and project section by exact name."""
    return _with_people(spark, folder, directory=True).select("src_ord", "author", "department",
                                                              "project_section")


def exclude_test_assignees(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose assignee text does not start with a blocked prefix."""
    rows = _with_people(spark, folder)
    return exclude_prefix(rows, "responsible", DEFAULTS.assignee_prefixes).select("src_ord", "responsible")


def exclude_dev_assignees(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose assignee text before the first comma has no blocked name."""
    rows = _with_people(spark, folder)
    return exclude_first_token(rows, "responsible", DEFAULTS.assignee_fragments).select("src_ord", "responsible")


def unassigned_responsible(spark: SparkSession, folder: str) -> DataFrame:
    """Assignee set to 'not assigned' for tickets awaiting assignment or cancelled."""
    rows = _with_people(spark, folder)
    return rows.select("src_ord", F.col("Status").alias("status"),
                       F.when(F.col("Status").isin(list(UNASSIGNED_STATUSES)), F.lit(UNASSIGNED))
                       .otherwise(F.col("responsible")).alias("responsible"))


def exclude_keys_by_priority(spark: SparkSession, folder: str, priority: str = "Критический") -> DataFrame:
    """Landing rows whose key is not a work item of the given priority ("critical")."""
    landing = read_current_landing(spark, folder)
    blocked = read_table(spark, folder, "work_items").where(F.col("priority") == priority)
    return exclude_keys(landing, "GUID", blocked).select("src_ord", "GUID")


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first landing row per GUID (NULL GUIDs form one group)."""
    landing = read_current_landing(spark, folder)
    return keep_first_per_key(landing, "GUID").select("GUID", "src_ord", "Title")


def request_type_group(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned request type and its reporting group."""
    landing = read_current_landing(spark, folder)
    rt = strip_prefix("Type_request")
    return landing.select("src_ord", rt.alias("type_request"),
                          map_category(rt, DEFAULTS.request_type_groups).alias("type_request_group"))


def ticket_discipline_group(spark: SparkSession, folder: str) -> DataFrame:
    """Raw discipline and its group."""
    landing = read_current_landing(spark, folder)
    return landing.select("src_ord", "discipline",
                          map_category("discipline", DEFAULTS.ticket_discipline_groups).alias("discipline_group"))


def html_description_text(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text of each description."""
    landing = read_current_landing(spark, folder)
    return landing.select("src_ord", html_to_text("detailed_description").alias("text"))


def extract_ticket_number(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket number cut out of the title."""
    return read_current_landing(spark, folder).select("src_ord", ticket_number("Title").alias("title"))


def strip_ordinal_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Request type without its leading ordinal."""
    return read_current_landing(spark, folder).select("src_ord", strip_prefix("Type_request").alias("type_request"))


def parse_ticket_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Creation and closing text parsed to UTC instants."""
    return read_current_landing(spark, folder).select(
        "src_ord", parse_utc_timestamp("Created").alias("created"),
        parse_utc_timestamp("closing_date").alias("closing_date"))


def local_wall_time(spark: SparkSession, folder: str) -> DataFrame:
    """Creation and closing instants as the support team's local wall time."""
    ts = parse_ticket_timestamps(spark, folder)
    return ts.select("src_ord", to_local_time("created", DEFAULTS.local_tz).alias("created_local"),
                     to_local_time("closing_date", DEFAULTS.local_tz).alias("closing_local"))


def _durations(spark: SparkSession, folder: str) -> DataFrame:
    cal = Calendar(spark, read_table(spark, folder, "calendar_overrides"))
    return add_business_duration(parse_ticket_timestamps(spark, folder), cal, "created", "closing_date",
                                 "work_days_duration", DEFAULTS, keep_days=True)


def working_days_between(spark: SparkSession, folder: str) -> DataFrame:
    """Working days in (local creation date, local closing date]."""
    return _durations(spark, folder).select("src_ord", F.col("work_days_duration_days").alias("days"))


def business_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Turnaround in 9-hour working days, to two decimals."""
    return _durations(spark, folder).select("src_ord", "work_days_duration")


def working_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The working calendar over the override years, with its running count."""
    return Calendar(spark, read_table(spark, folder, "calendar_overrides")).table


def holiday_rule_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The working calendar from public-holiday rules alone, over the override table's years.

    Rules give the fixed holidays and the days off they move to; the
    override table is read only for its span and shown beside each date
    (``override_is_working``, NULL where it lists nothing), so decree-made
    changes stand out where the two disagree.
    """
    overrides = read_table(spark, folder, "calendar_overrides")
    start, end = calendar_span(overrides)
    days = with_running_count(rule_days(spark, start, end))
    listed = override_days(overrides).select("d", F.col("is_working").alias("override_is_working"))
    return (days.join(F.broadcast(listed), "d", "left")
            .select("d", "is_working", "cum_working", "day_kind", "holiday", "override_is_working"))


def ticket_work_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket batch, written as a headed CSV snapshot and read back under its schema."""
    from workflux.schemas import WORK_ITEMS
    batch = read_ticket_work_items(spark, folder)
    path = csv_snapshot_sink(batch, f"{work_root(spark)}/exports/ticket_batch_csv")
    return csv_scan(spark, path, WORK_ITEMS)


def ticket_turnaround_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket: author, the author's department and the working-day turnaround."""
    return read_ticket_work_items(spark, folder).select("guid", "author", "department", "work_days_duration")


def parse_id_list(ids_text: DataFrame, column: str = "responsibleId") -> DataFrame:
    """Ids parsed from dictionary-literal text, per src_ord."""
    return ids_text.select("src_ord", id_list(column).alias("ids"))
