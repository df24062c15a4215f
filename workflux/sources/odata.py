"""Landed paged JSON responses of a list API.

Each landed file is one page ``{"d": {"results": [...], "__next": link}}``;
the last page has no link. Pages are read in parallel under a declared
schema (a malformed page fails the read). Page order comes from the links
and is computed on the cluster: the (file, next) pairs are checked to form
one chain, then ranked by pointer jumping, where every round joins each page
to its current successor and doubles the distance it can see. A chain of n
pages takes about log2(n) rounds; each round is written to the checkpoint
folder so the lineage stays short. Items are numbered from per-page counts,
so no step holds all pages or all items in one task or on the driver. The
landed files are read twice: for their links and counts, and for their items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from workflux.operators.order import number_by_page
from workflux.schemas import TICKET_FIELDS
from workflux.session import checkpoint_ready, new_run_folder


def page_schema(item: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("d", T.StructType([
        T.StructField("results", T.ArrayType(item)),
        T.StructField("__next", T.StringType()),
    ]))])


class PageChainError(ValueError):
    """The landed pages do not form one complete chain of links."""


def link_target(link: str | Column) -> Column:
    """The file name a next link points at: its last path segment without a query."""
    c = F.col(link) if isinstance(link, str) else link
    return F.substring_index(F.substring_index(c, "?", 1), "/", -1)


def _first_rows(df: DataFrame, col: str, n: int = 3) -> list:
    return [r[col] for r in df.select(col).limit(n).collect()]


def check_chain(links: DataFrame) -> None:
    """Raise :class:`PageChainError` unless every link names a landed page and one page starts the chain.

    ``links`` holds ``_file`` and ``_next`` (NULL on the last page). With
    every target landed and exactly one page that nothing links to, the
    links form one chain, unless pages also form a cycle, which
    :func:`page_numbers` detects.
    """
    files = links.select("_file")
    missing = links.where(F.col("_next").isNotNull()).select(F.col("_next").alias("_file")).join(
        files, "_file", "left_anti")
    shown = _first_rows(missing, "_file")
    if shown:
        raise PageChainError(f"next link to a missing page: {shown}")
    repeated = links.groupBy("_file").count().where(F.col("count") > 1)
    shown = _first_rows(repeated, "_file")
    if shown:
        raise PageChainError(f"page file landed twice: {shown}")
    heads = files.join(links.select(F.col("_next").alias("_file")), "_file", "left_anti")
    found = heads.limit(2).count()
    if found != 1:
        raise PageChainError(f"expected one first page, found {'none' if found == 0 else 'several'}")


def page_numbers(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(_file, _page): 0-based position of each page along its next links; other columns of ``links`` are kept."""
    checkpoint_ready(spark)
    # One short row per page is stored in few files, so that no check or round reads the landed pages again.
    links = links.repartition("_file").checkpoint()
    check_chain(links)
    n = links.count()
    kept = [c for c in links.columns if c not in ("_file", "_next")]
    state = links.select("_file", F.col("_next").alias("_succ"),
                         F.when(F.col("_next").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
                         .alias("_dist"), *kept)
    for _ in range((n - 1).bit_length()):
        ahead = state.select(F.col("_file").alias("_succ"), F.col("_succ").alias("_succ2"),
                             F.col("_dist").alias("_dist2"))
        state = (state.join(ahead, "_succ", "left")
                 .select("_file", F.col("_succ2").alias("_succ"),
                         (F.col("_dist") + F.coalesce(F.col("_dist2"), F.lit(0))).alias("_dist"), *kept)
                 .checkpoint())
    if state.where(F.col("_succ").isNotNull()).limit(1).count():
        raise PageChainError("the next links form a cycle")
    return state.select("_file", (F.lit(n - 1) - F.col("_dist")).alias("_page"), *kept)


def odata_pages_scan(spark: SparkSession, path: str, item: T.StructType = TICKET_FIELDS,
                     out: str = "src_ord", named_by: str | None = None) -> DataFrame:
    """Items of all pages in link order and position, with ``out`` = 1-based rank.

    Links name a page by its file. Where Spark wrote the pages and so chose the file names, ``named_by`` is the partition
    column that holds the name instead.
    """
    pages = (spark.read.schema(page_schema(item)).option("multiLine", "true").option("mode", "FAILFAST")
             .json(path).select(F.col(named_by or "_metadata.file_name").alias("_file"), "d"))
    links = pages.select("_file", link_target("d.__next").alias("_next"),
                         F.coalesce(F.array_size("d.results"), F.lit(0)).alias("_items"))
    numbered = page_numbers(spark, links).where(F.col("_file").isNotNull())
    starts = number_by_page(numbered, "_page", ["_file"], out="_first", items="_items").select("_file", "_first")
    # Stored, one short row per page has a known size, so the items need no shuffle to meet it unless it is large.
    stored = new_run_folder(spark, "page-starts")
    starts.write.parquet(stored)
    items = pages.select("_file", F.posexplode("d.results").alias("_pos", "_item"))
    ranked = items.join(spark.read.schema(starts.schema).parquet(stored), "_file")
    return ranked.select((F.col("_first") + F.col("_pos")).alias(out), "_item.*")
