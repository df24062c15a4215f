"""Spreadsheet grids: the first row is the header, the rest are records.

Only the header row reaches the driver; the records are projected by cell
position with ``try_element_at``, so short rows read as NULL cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from workflux.functions.text import null_token_to_null, null_token_literals


def header_names(cells: list[str | None]) -> list[str]:
    """Names a CSV hand-off gives the header: blanks become 'Unnamed: i', repeats 'name.k'."""
    names: list[str] = []
    seen: dict[str, int] = {}
    for i, raw in enumerate(cells):
        name = raw if raw not in (None, "") else f"Unnamed: {i}"
        if name in seen:
            k = seen[name]
            while f"{name}.{k}" in seen:
                k += 1
            seen[name] = k + 1
            name = f"{name}.{k}"
        seen.setdefault(name, 1)
        names.append(name)
    return names


def sheet_grid_scan(grid: DataFrame) -> tuple[DataFrame, list[str]]:
    """Promote the grid's first row to header.

    Returns the records as ``src_ord`` (the sheet row number) plus one
    string column per header cell, and the data column names. An empty
    grid gives an empty table with only ``src_ord``.
    """
    first = grid.orderBy("row_no").select("row_no", "cells").first()
    if first is None:
        return grid.where(F.lit(False)).select(F.col("row_no").alias("src_ord")), []
    names = header_names(list(first["cells"] or []))
    rows = grid.where(F.col("row_no") > F.lit(first["row_no"]))
    cols = [F.try_element_at(F.col("cells"), F.lit(i + 1)).alias(n) for i, n in enumerate(names)]
    return rows.select(F.col("row_no").alias("src_ord"), *cols), names


def clean_cells(df: DataFrame, names: list[str]) -> DataFrame:
    """Null tokens in the data columns become NULL."""
    listed = null_token_literals()
    return df.withColumns({n: null_token_to_null(n, listed) for n in names})
