"""Single change-log steps as jobs over a data set folder.

Rows are keyed by ``src_ord``, the sheet row number. Each function applies
the change-log operators up to the step it is named for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from workflux.functions.dates import is_sheet_date, month_start, parse_sheet_date as sheet_date
from workflux.functions.text import map_category
from workflux.operators.dedupe import distinct_rows, later_repeats
from workflux.operators.filters import date_cutoff, drop_empty_rows as drop_rows, require_nonblank
from workflux.operators.shape import (add_constants, column_or_default as col_or_default, conform_schema,
                                      drop_empty_columns, fill_nulls)
from workflux.plans.changelog import add_content_key, change_log_stages, promoted_sheet
from workflux.schemas import CHANGE_LOG_ITEMS
from workflux.session import new_run_folder
from workflux.settings import (CHANGE_LOG_CONSTANTS, CHANGE_LOG_NO_DISCIPLINE, DEFAULTS, NO_DATA, SHEET_ASSIGNEE,
                               SHEET_DATE, SHEET_DESCRIPTION, SHEET_DISCIPLINE, SHEET_FAMILY)
from workflux.sources.sheet import sheet_grid_scan
from workflux.sources.tables import read_table
from pyspark.sql import types as T


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "family_change_grid")


def _raw(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    return sheet_grid_scan(_grid(spark, folder))


def _clean(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    return promoted_sheet(_grid(spark, folder))


def add_change_log_constants(spark: SparkSession, folder: str) -> DataFrame:
    """The constant work-item columns of every sheet row."""
    rows, _ = _raw(spark, folder)
    return add_constants(rows.select("src_ord"), CHANGE_LOG_CONSTANTS)


def _renamed(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed({k: v for k, v in {
        SHEET_DISCIPLINE: "discipline", SHEET_FAMILY: "short_description", SHEET_DESCRIPTION: "comment",
        SHEET_ASSIGNEE: "responsible", SHEET_DATE: "closing_date"}.items() if k in rows.columns})


def conform_change_log_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows projected onto the 18-column layout; absent columns are typed NULL."""
    rows, _ = _raw(spark, folder)
    layout = T.StructType([T.StructField("closing_date", T.StringType()) if f.name == "closing_date" else f
                           for f in CHANGE_LOG_ITEMS.fields])
    return conform_schema(_renamed(rows), layout, keep=["src_ord"])


def fill_section_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Department and section with NULL replaced by the no-data marker."""
    rows, _ = _raw(spark, folder)
    conformed = conform_schema(_renamed(rows), CHANGE_LOG_ITEMS, keep=["src_ord"]).drop(*CHANGE_LOG_CONSTANTS)
    with_constants = add_constants(conformed, CHANGE_LOG_CONSTANTS)
    filled = fill_nulls(with_constants, {"department": NO_DATA, "project_section": NO_DATA})
    return filled.select("src_ord", "department", "project_section")


def column_or_default(spark: SparkSession, folder: str) -> DataFrame:
    """Fields from their sheet columns when those exist, else constants."""
    rows, _ = _raw(spark, folder)
    return rows.select(
        "src_ord",
        col_or_default(rows, SHEET_FAMILY, "").alias("short_description"),
        col_or_default(rows, SHEET_DESCRIPTION, "").alias("comment"),
        col_or_default(rows, SHEET_ASSIGNEE, NO_DATA).alias("responsible"),
        col_or_default(rows, SHEET_DISCIPLINE, CHANGE_LOG_NO_DISCIPLINE).alias("discipline"),
    )


def _dated(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _clean(spark, folder)
    return require_nonblank(rows, SHEET_DATE)


def require_date_text(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with non-blank date text, untrimmed."""
    return _dated(spark, folder).select("src_ord", F.col(SHEET_DATE).alias("date_text"))


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with at least one non-NULL cell."""
    rows, names = _clean(spark, folder)
    return drop_rows(rows, names).select("src_ord")


def parse_sheet_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet dates at 00:00 UTC, or the default date when unreadable."""
    day = sheet_date(SHEET_DATE, DEFAULTS.sheet_default_date)
    return _dated(spark, folder).select("src_ord", day.alias("closing_date"), day.alias("created"))


def change_log_date_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows created on or after the cutoff."""
    dated = _dated(spark, folder).select(
        "src_ord", sheet_date(SHEET_DATE, DEFAULTS.sheet_default_date).alias("created"))
    return date_cutoff(dated, "created", DEFAULTS.change_log_cutoff)


def change_log_discipline_group(spark: SparkSession, folder: str) -> DataFrame:
    """Discipline code and its group."""
    rows, _ = _clean(spark, folder)
    disc = col_or_default(rows, SHEET_DISCIPLINE, None)
    return rows.select("src_ord", disc.cast("string").alias("discipline"),
                       map_category(disc, DEFAULTS.change_log_discipline_groups).alias("discipline_group"))


def distinct_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first of each set of identical rows."""
    rows, names = _clean(spark, folder)
    return distinct_rows(rows, names).select("src_ord")


def change_log_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Content-derived key of every row after empty columns are dropped."""
    rows, names = _clean(spark, folder)
    return add_content_key(drop_empty_columns(rows, names)).select("src_ord", "guid")


def change_log_date_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose date text fell back to the default; written to their own table."""
    bad = _dated(spark, folder).where(~is_sheet_date(SHEET_DATE)).select(
        "src_ord", F.col(SHEET_DATE).alias("date_text"))
    path = f"{new_run_folder(spark, 'quarantine')}/change_log_dates"
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def change_log_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the first-per-key step drops although their discipline differs from the kept row."""
    before = change_log_stages(_grid(spark, folder)).before_key_dedupe
    repeats = later_repeats(before.select("src_ord", "guid", "discipline"), "guid")
    first = before.select(F.col("src_ord").alias("first_ord"), F.col("discipline").alias("first_discipline"))
    return (repeats.join(first, "first_ord")
            .select("src_ord", "guid", "first_ord", "discipline", "first_discipline"))


def family_changes_by_assignee(spark: SparkSession, folder: str) -> DataFrame:
    """Changes and distinct families per assignee and month of the change."""
    batch = change_log_stages(_grid(spark, folder)).produced
    return (batch.groupBy("responsible", month_start("closing_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.countDistinct("short_description").alias("families")))


def change_log_monthly_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Changes and distinct families per discipline group and month; a change counts for each discipline it names."""
    rows = change_log_stages(read_table(spark, folder, "family_change_grid")).before_key_dedupe
    return (rows.groupBy("discipline_group", month_start("closing_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("short_description").alias("families")))
