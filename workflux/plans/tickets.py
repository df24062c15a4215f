"""Ticket feed: the current landing, site users and the staff directory
become one clean 19-column work item per ticket.

Plan shape. Everything that decides *which* rows survive (assignee names,
the two assignee filters, first-per-key) runs on a thin projection of the
landing: row id, page position, key, status and the ids to resolve. The wide
rows (HTML descriptions can be several KB) are joined to the survivors once,
by row id; only then do the HTML parser, the duration formula and the text
cleaners run, on surviving rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from workflux.functions.dates import parse_utc_timestamp
from workflux.functions.html import html_to_text
from workflux.functions.text import (extract_ticket_number, map_category, null_token_to_null,
                                     strip_ordinal_prefix)
from workflux.operators.dedupe import keep_first_and_count, keep_first_per_key
from workflux.operators.filters import exclude_first_token, exclude_key_list, exclude_prefix
from workflux.operators.lookups import directory_one_per_name, latest_user_names, resolve_people
from workflux.operators.shape import clean_null_tokens
from workflux.operators.worktime import Calendar, add_business_duration
from workflux.schemas import WORK_ITEM_COLUMNS, WORK_ITEMS
from workflux.settings import DEFAULTS, UNASSIGNED, UNASSIGNED_STATUSES, FeedSettings
from workflux.sources.landing import current_run_id, number_landing, run_rows, site_users_scan
from workflux.sources.tables import read_table

# Work-item columns that hold a landed text as it is; its null tokens are gone before the other columns are derived.
_LANDED_TEXTS = ("guid", "short_description", "program", "discipline", "priority", "status", "comment")


@dataclass
class TicketInputs:
    """The ticket feed's sources."""

    items: DataFrame
    runs: DataFrame
    users: DataFrame          # site_users_scan output, with src_ord
    directory: DataFrame
    overrides: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> TicketInputs:
        return cls(items=read_table(spark, folder, "ticket_items"),
                   runs=read_table(spark, folder, "refresh_runs"),
                   users=site_users_scan(spark, folder),
                   directory=read_table(spark, folder, "staff_directory"),
                   overrides=read_table(spark, folder, "calendar_overrides"))


def landing_order() -> Column:
    """A run's list order as one comparable value: page, position, row id."""
    return F.struct("page_no", "page_pos", "item_ord")


def thin_landing(rows: DataFrame, numbered: bool = False) -> DataFrame:
    """Row id, ``land_ord``, cleaned key and status, and the ids to resolve.

    ``land_ord`` orders the rows without a shuffle; ``numbered`` also adds
    the dense 1..n ``src_ord``, which costs a ranking pass over the landing.
    """
    thin = rows.select("item_ord", "run_id", "page_no", "page_pos", landing_order().alias("land_ord"),
                       null_token_to_null("GUID").alias("GUID"),
                       null_token_to_null("Status").alias("Status"),
                       "applicantId", "responsibleId")
    return number_landing(thin) if numbered else thin


def ticket_survivors(thin: DataFrame, users: DataFrame, directory: DataFrame,
                     settings: FeedSettings = DEFAULTS, count_repeats: bool = False, newest: bool = False) -> DataFrame:
    """Thin rows that survive the assignee filters and first-per-key, with resolved people.

    ``count_repeats`` adds ``repeats``, the rows that first-per-key dropped for each. ``newest`` keeps, of a key that
    survives in several runs, only the row of the latest one.
    """
    resolved = resolve_people(thin.select("item_ord", "applicantId", "responsibleId"),
                              latest_user_names(users), directory_one_per_name(directory))
    order = ["src_ord"] if "src_ord" in thin.columns else []
    rows = thin.select("item_ord", "run_id", "land_ord", *order, "GUID", "Status").join(resolved, "item_ord")
    rows = exclude_prefix(rows, "responsible", settings.assignee_prefixes)
    rows = exclude_first_token(rows, "responsible", settings.assignee_fragments)
    rows = exclude_key_list(rows, "GUID", settings.blocked_keys)
    if newest:
        return keep_first_per_key(rows, "GUID", order=[F.desc("run_id"), "land_ord"]).drop("land_ord")
    first = keep_first_and_count if count_repeats else keep_first_per_key
    return first(rows, ["run_id", "GUID"], order="land_ord").drop("land_ord")


def build_work_items(wide: DataFrame, calendar: Calendar, settings: FeedSettings = DEFAULTS) -> DataFrame:
    """Derive the 19 columns from cleaned wide rows joined with resolved people."""
    out = wide.select(
        *[c for c in ("src_ord", "run_id", "repeats", "item_ord") if c in wide.columns],
        extract_ticket_number("Title").alias("title"),
        F.col("GUID").alias("guid"),
        parse_utc_timestamp("Created").alias("created"),
        parse_utc_timestamp("closing_date").alias("closing_date"),
        "short_description",
        html_to_text("detailed_description").alias("detailed_description"),
        F.col("PO_ESP").alias("program"),
        "discipline",
        map_category("discipline", settings.ticket_discipline_groups).alias("discipline_group"),
        F.col("Priority").alias("priority"),
        "author",
        strip_ordinal_prefix("Type_request").alias("type_request"),
        F.col("Status").alias("status"),
        "comment",
        F.when(F.col("Status").isin(list(UNASSIGNED_STATUSES)), F.lit(UNASSIGNED))
        .otherwise(F.col("responsible")).alias("responsible"),
        "department", "project_section",
    )
    out = out.withColumn("type_request_group", map_category("type_request", settings.request_type_groups))
    out = add_business_duration(out, calendar, "created", "closing_date", "work_days_duration", settings)
    return out


def _work_items(spark: SparkSession, inputs: TicketInputs, rows: DataFrame, settings: FeedSettings,
                calendar: Calendar | None, extra: list[str], numbered: bool, newest: bool = False) -> DataFrame:
    survivors = ticket_survivors(thin_landing(rows, numbered=numbered), inputs.users, inputs.directory, settings,
                                 count_repeats="repeats" in extra, newest=newest)
    wide = clean_null_tokens(rows.drop("GUID", "Status", "applicantId", "responsibleId",
                                       "run_id", "landed_at", "page_no", "page_pos"))
    wide = wide.join(survivors, "item_ord")
    cal = calendar or Calendar(spark, inputs.overrides)
    out = build_work_items(wide, cal, settings)
    out = clean_null_tokens(out, [c for c in WORK_ITEM_COLUMNS if c not in _LANDED_TEXTS])
    return out.select(*extra, *[F.col(f.name).cast(f.dataType) for f in WORK_ITEMS.fields])


def ticket_work_items(spark: SparkSession, inputs: TicketInputs, settings: FeedSettings = DEFAULTS,
                      run_id: int | None = None, calendar: Calendar | None = None,
                      keep_order: bool = False, count_repeats: bool = False, row_id: bool = False) -> DataFrame:
    """The ticket batch of one landing run (default: the newest successful run).

    Returns the 19 work-item columns (plus ``src_ord`` when ``keep_order``, and with ``count_repeats``
    ``repeats``, how many later rows of the key were dropped; ``row_id`` adds ``item_ord``, the landed row).
    """
    rid = current_run_id(inputs.runs) if run_id is None else run_id
    return _work_items(spark, inputs, run_rows(inputs.items, rid), settings, calendar,
                       ["src_ord"] * keep_order + ["repeats"] * count_repeats + ["item_ord"] * row_id, keep_order)


def surviving_tickets(inputs: TicketInputs, settings: FeedSettings = DEFAULTS) -> DataFrame:
    """One thin row for each row of :func:`ticket_work_items`, without deriving its columns."""
    rows = run_rows(inputs.items, current_run_id(inputs.runs))
    return ticket_survivors(thin_landing(rows), inputs.users, inputs.directory, settings)


def _rows_of_runs(inputs: TicketInputs, runs: DataFrame) -> DataFrame:
    return inputs.items.join(runs.select("run_id").distinct(), "run_id", "left_semi")


def ticket_work_items_of_runs(spark: SparkSession, inputs: TicketInputs, runs: DataFrame,
                              settings: FeedSettings = DEFAULTS, calendar: Calendar | None = None,
                              count_repeats: bool = False) -> DataFrame:
    """The ticket batches of several landing runs in one plan, as ``run_id`` plus the 19 columns.

    Every rule is applied per run (first per key means first within the
    run), so each run's rows equal :func:`ticket_work_items` of that run.
    The landing is scanned once for all runs.
    """
    return _work_items(spark, inputs, _rows_of_runs(inputs, runs), settings, calendar,
                       ["run_id"] + ["repeats"] * count_repeats, False)


def newest_ticket_work_items(spark: SparkSession, inputs: TicketInputs, runs: DataFrame, settings: FeedSettings = DEFAULTS,
                             calendar: Calendar | None = None) -> DataFrame:
    """Of :func:`ticket_work_items_of_runs`, the row of each key's latest run.

    The choice is made on thin rows, so descriptions that a later run replaces are never parsed.
    """
    return _work_items(spark, inputs, _rows_of_runs(inputs, runs), settings, calendar, ["run_id"], False, newest=True)


def read_ticket_work_items(spark: SparkSession, folder: str, settings: FeedSettings = DEFAULTS,
                           keep_order: bool = False) -> DataFrame:
    return ticket_work_items(spark, TicketInputs.read(spark, folder), settings, keep_order=keep_order)
