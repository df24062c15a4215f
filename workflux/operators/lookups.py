"""People lookups: user names, assignee lists and directory enrichment.

Lookups run on thin rows (a row id plus the ids to resolve) so the wide
ticket rows are shuffled once, when the resolved names are joined back.
Dimension joins are left to the planner: adaptive execution broadcasts a
side whose measured size is under the broadcast threshold and otherwise
uses a sort-merge join, splitting skewed keys (a service account that files
a third of all tickets) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from workflux.settings import NO_DATA


def latest_user_names(users: DataFrame, order: str = "src_ord") -> DataFrame:
    """(Id, Title): for a repeated Id the row latest in source order wins, even a NULL Title."""
    return users.groupBy("Id").agg(F.max_by("Title", order).alias("Title"))


def _pair_key():
    # Orders (department, project_section) by code point with NULLs last.
    return F.struct(F.col("department").isNull(), F.col("department"),
                    F.col("project_section").isNull(), F.col("project_section"))


def directory_one_per_name(directory: DataFrame) -> DataFrame:
    """One (department, project_section) per exact display_name: the smallest pair."""
    return (directory.groupBy("display_name")
            .agg(F.min(_pair_key()).alias("_k"))
            .select("display_name",
                    F.col("_k.department").alias("department"),
                    F.col("_k.project_section").alias("project_section")))


def resolve_people(thin: DataFrame, users_latest: DataFrame, directory_single: DataFrame | None = None,
                   row_id: str = "item_ord") -> DataFrame:
    """Resolve applicant and assignees of thin ticket rows.

    ``thin`` holds ``row_id``, ``applicantId`` and ``responsibleId``. The
    applicant becomes position 0 and assignees positions 1.. of one exploded
    list, joined once to the user names. Returns ``row_id``, ``author``
    (``NO_DATA`` when unknown or NULL), ``responsible`` (known, non-empty
    assignee names in list order joined by '; ', '' when none) and, when a
    directory is given, ``department`` and ``project_section`` of the exact
    author name.
    """
    ids = F.concat(F.array(F.col("applicantId")),
                   F.coalesce(F.col("responsibleId.results"), F.array().cast("array<bigint>")))
    exploded = thin.select(row_id, F.posexplode(ids).alias("pos", "uid"))
    names = users_latest.select(F.col("Id").alias("uid"), "Title")
    resolved = exploded.join(names, "uid", "left")
    is_applicant = F.col("pos") == 0
    named = F.col("Title").isNotNull() & (F.col("Title") != "")
    agg = resolved.groupBy(row_id).agg(
        F.max(F.when(is_applicant, F.col("Title"))).alias("_author"),
        F.array_sort(F.collect_list(F.when(~is_applicant & named, F.struct("pos", "Title")))).alias("_names"),
    )
    out = agg.select(
        row_id,
        F.coalesce(F.col("_author"), F.lit(NO_DATA)).alias("author"),
        F.array_join(F.transform("_names", lambda s: s["Title"]), "; ").alias("responsible"),
    )
    if directory_single is None:
        return out
    return enrich_left(out, directory_single)


def enrich_left(df: DataFrame, directory_single: DataFrame, name_col: str = "author") -> DataFrame:
    """Add department and project_section by exact name; NULL when unmatched.

    The directory is reduced to one row per name first, so there is no fan-out.
    """
    d = directory_single.select(F.col("display_name").alias("_dn"), "department", "project_section")
    return df.join(d, df[name_col] == d["_dn"], "left").drop("_dn")

