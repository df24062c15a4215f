"""Source order as an explicit column.

"First" and "last" only mean something relative to source order, so each
source numbers its rows 1..n. Numbering never puts all rows into one task:
rows are ranked inside their page (a bounded group), pages get offsets from
per-page counts, and only per-block totals (one row per ``block`` pages) pass
through a single ordered window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_BEFORE = (Window.unboundedPreceding, -1)


def number_by_page(df: DataFrame, page: str, order: list[str | Column], out: str = "src_ord",
                   block: int = 4096, items: str | None = None) -> DataFrame:
    """Add ``out`` = 1-based rank of each row in (page, *order) order.

    ``page`` must be a non-null integer column whose groups are small (a
    page of a paged response); ``order`` must make the order total. Where a
    row stands for several items, ``items`` names the column that counts them,
    and ``out`` is the rank of its first item.
    """
    in_order = Window.partitionBy(page).orderBy(*order)
    if items is None:
        place, n = F.row_number().over(in_order), F.count(F.lit(1))
    else:
        place, n = F.coalesce(F.sum(items).over(in_order.rowsBetween(*_BEFORE)), F.lit(0)) + 1, F.sum(items)
    in_page = df.withColumn("_in_page", place)
    sizes = (df.groupBy(page).agg(n.alias("_n"))
             .withColumn("_blk", F.floor(F.col(page) / F.lit(block))))
    blocks = (sizes.groupBy("_blk").agg(F.sum("_n").alias("_blk_n"))
              .withColumn("_blk_off", F.coalesce(
                  F.sum("_blk_n").over(Window.orderBy("_blk").rowsBetween(*_BEFORE)), F.lit(0))))
    offsets = (sizes.join(blocks.select("_blk", "_blk_off"), "_blk")
               .withColumn("_off", F.col("_blk_off") + F.coalesce(
                   F.sum("_n").over(Window.partitionBy("_blk").orderBy(page).rowsBetween(*_BEFORE)),
                   F.lit(0)))
               .select(page, "_off"))
    return (in_page.join(offsets, page)
            .withColumn(out, (F.col("_off") + F.col("_in_page")).cast("bigint"))
            .drop("_in_page", "_off"))


def number_by_file_position(df: DataFrame, out: str = "src_ord") -> DataFrame:
    """Add ``out`` = 1-based position in file order (file name, then row).

    Works on a Parquet scan: each row's position comes from the hidden
    ``_metadata.row_index`` and the per-file offsets from one row per file.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    files = (located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_off", F.coalesce(
                 F.sum("_n").over(Window.orderBy("_file").rowsBetween(*_BEFORE)), F.lit(0)))
             .select("_file", "_off"))
    return (located.join(files, "_file")
            .withColumn(out, (F.col("_off") + F.col("_row") + 1).cast("bigint"))
            .drop("_file", "_row", "_off"))
