"""Change-log feed: the family change sheet becomes 18-column work items
with content-derived keys.

A change-log row has no id of its own, so its key is a version-5 UUID of its
raw content (family, date text, description, assignee). The key depends on
which columns survive pruning, so the feed always processes a whole sheet
snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from workflux.functions.dates import parse_sheet_date
from workflux.functions.text import map_category, uuid5_dns
from workflux.operators.dedupe import count_rows, distinct_rows, keep_first_and_count, keep_first_per_key
from workflux.operators.filters import date_cutoff, drop_empty_rows, exclude_first_token, require_nonblank
from workflux.operators.shape import add_constants, column_or_default, drop_empty_columns, drop_unnamed, fill_nulls
from workflux.schemas import CHANGE_LOG_ITEMS
from workflux.settings import (CHANGE_LOG_CONSTANTS, CHANGE_LOG_NO_DISCIPLINE, DEFAULTS, NO_DATA, SHEET_ASSIGNEE,
                               SHEET_DATE, SHEET_DESCRIPTION, SHEET_DISCIPLINE, SHEET_FAMILY, FeedSettings)
from workflux.sources.sheet import clean_cells, sheet_grid_scan


def key_text(df: DataFrame) -> Column:
    """Family + raw date text + description + assignee, no separators.

    A NULL cell contributes 'nan' and a column that does not exist ''.
    """
    parts = []
    for name in (SHEET_FAMILY, SHEET_DATE, SHEET_DESCRIPTION, SHEET_ASSIGNEE):
        parts.append(F.coalesce(F.col(name), F.lit("nan")) if name in df.columns else F.lit(""))
    return F.concat(*parts)


def add_content_key(df: DataFrame, out: str = "guid") -> DataFrame:
    return df.withColumn(out, uuid5_dns(key_text(df)))


@dataclass
class ChangeLogStages:
    """The batch and the intermediate frames its audit counts refer to."""

    extracted: DataFrame
    distinct: DataFrame
    before_key_dedupe: DataFrame
    produced: DataFrame

    def counts(self) -> DataFrame:
        """Rows read, after removing repeats, before the key step, and produced.

        The last two come from one pass: the key step keeps one row per key, so what it produces is the number of keys.
        """
        keys = self.before_key_dedupe.groupBy("guid").agg(F.count(F.lit(1)).alias("n"))
        last = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("before_key_dedupe"), F.count(F.lit(1)).alias("produced"))
        last = last.unpivot([], ["before_key_dedupe", "produced"], "stage", "rows")
        return (count_rows(self.extracted, "families", "extracted")
                .unionByName(count_rows(self.distinct, "families", "distinct"))
                .unionByName(last.select(F.lit("families").alias("feed"), "stage", "rows")))


def promoted_sheet(grid: DataFrame) -> tuple[DataFrame, list[str]]:
    """Sheet records with null tokens cleaned; returns the frame and its data columns."""
    rows, names = sheet_grid_scan(grid)
    return clean_cells(rows, names), names


def change_log_stages(grid: DataFrame, settings: FeedSettings = DEFAULTS, count_repeats: bool = False) -> ChangeLogStages:
    """Run the change-log steps in order, keeping the audited intermediate frames.

    ``count_repeats`` adds ``repeats`` to the produced rows: how many later rows of the key were dropped.
    """
    rows, names = promoted_sheet(grid)
    extracted = rows

    def empty_result() -> ChangeLogStages:
        none = extracted.where(F.lit(False))
        typed = none.select("src_ord", *[F.lit(None).cast(f.dataType).alias(f.name)
                                         for f in CHANGE_LOG_ITEMS.fields])
        produced = typed.withColumn("repeats", F.lit(0).cast("bigint")) if count_repeats else typed
        return ChangeLogStages(extracted, none.select("src_ord"), typed, produced)

    if SHEET_DATE not in names:
        return empty_result()
    rows = require_nonblank(rows, SHEET_DATE)
    rows = drop_empty_rows(rows, names)
    rows = drop_empty_columns(rows, names)
    if SHEET_DATE not in rows.columns:
        # No row has a date, so no column survives pruning: an empty batch.
        return empty_result()
    rows = drop_unnamed(rows, keep=[SHEET_DATE])
    data_cols = [c for c in rows.columns if c != "src_ord"]
    rows = add_content_key(rows)
    distinct = distinct_rows(rows, data_cols + ["guid"])
    day = parse_sheet_date(SHEET_DATE, settings.sheet_default_date)
    items = distinct.select(
        "src_ord", "guid",
        day.alias("created"), day.alias("closing_date"),
        column_or_default(distinct, SHEET_FAMILY, "").alias("short_description"),
        column_or_default(distinct, SHEET_DISCIPLINE, CHANGE_LOG_NO_DISCIPLINE).alias("discipline"),
        column_or_default(distinct, SHEET_DESCRIPTION, "").alias("comment"),
        column_or_default(distinct, SHEET_ASSIGNEE, NO_DATA).alias("responsible"),
    )
    items = items.withColumn("discipline_group",
                             map_category("discipline", settings.change_log_discipline_groups))
    items = add_constants(items, CHANGE_LOG_CONSTANTS)
    items = exclude_first_token(items, "responsible", settings.change_log_fragments)
    items = fill_nulls(items, {"department": NO_DATA, "project_section": NO_DATA})
    items = date_cutoff(items, "created", settings.change_log_cutoff)
    before = items
    produced = keep_first_and_count(items, "guid") if count_repeats else keep_first_per_key(items, "guid")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CHANGE_LOG_ITEMS.fields]
    return ChangeLogStages(extracted, distinct, before.select("src_ord", *cols),
                           produced.select("src_ord", *cols, *["repeats"] * count_repeats))


def change_log_work_items(grid: DataFrame, settings: FeedSettings = DEFAULTS,
                          keep_order: bool = False) -> DataFrame:
    """The change-log batch: 18 work-item columns, one row per key."""
    produced = change_log_stages(grid, settings).produced
    return produced if keep_order else produced.drop("src_ord")
