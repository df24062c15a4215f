"""Connected components of an edge table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each vertex (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    if larger:
        linked = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        linked = both.where("b < a").join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex, as (node, root), for edges between longs `a` and `b`.

    Every round replaces the edges by stars around smaller vertices, until they stay as they are. Each round is written
    with checkpoint(), so a lost executor costs one round. The root of a component isn't a node of its own row.
    No vertex's neighbours ever meet in one task: minima are taken before the shuffle, and the joins can split hot keys.
    """
    edges, seen = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges, seen = _star(_star(edges, True), False).checkpoint(), state
