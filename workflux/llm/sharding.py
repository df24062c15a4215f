"""Shards of near-equal size from a k-d tree over document metadata.

Every node of the tree is cut at the weighted median of its widest dimension, so that documents in a shard are alike. The
medians come from the cluster: each pass sums bytes over ranges of the dimension, and the range with the median is looked
into by the next pass. One level of the tree takes the same few passes for all of its nodes, over a narrow table without
texts. Equal texts have equal metadata and stay together, except where a group is so large that the sizes would differ by
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workflux.session import checkpoint_ready

#: Bits of the cutting key that one pass looks at, and the bits of its two parts.
STEP, KEY, SALT = 8, 64, 32
#: Rows that are numbered in one task, about.
NUMBERED = 50_000


def text_metadata(text: Column) -> dict[str, Column]:
    """Dimensions from 0 to 1 that depend on the text alone: length on a log scale, and letters outside ASCII."""
    size = F.octet_length(text)
    return {"length": F.log2(size + 1.0) / 31, "foreign": F.when(size > 0, (size - F.char_length(text)) / size).otherwise(0.0)}


def _by_node(values: dict[int, int]) -> Column:
    """The value that belongs to the tree node of a row; null for a node without one."""
    listed = (f"{values[n]}L" if n in values else "null" for n in range(max(values) + 1))
    return F.get(F.expr(f"array({', '.join(listed)})"), F.col("node"))


def _search(rows: DataFrame, key: str, bits: int, goals: dict[int, int]) -> dict[int, tuple[int, int, int]]:
    """For each node in `goals`: the key with which its running size passes the goal, the size before it, and its own.

    Keys are numbers of `bits` bits from 0 on. What a pass knows of the few nodes goes into its plan as numbers, so rows
    are never dealt by node: a node may hold all of them.
    """
    found = {n: (0, 0, 0) for n in goals}
    for shift in range(bits - STEP, -1, -STEP):
        part, prefix = F.shiftrightunsigned(key, shift), _by_node({n: f[0] for n, f in found.items()})
        inside = rows.where(prefix.isNotNull() if shift == bits - STEP else F.shiftrightunsigned(key, shift + STEP) == prefix)
        sums = inside.groupBy("node", part.alias("next")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("node").orderBy(F.col("next").bitwiseAND((1 << STEP) - 1)))
        passed = sums.withColumn("upto", _by_node({n: f[1] for n, f in found.items()}) + running).where(F.col("upto") > _by_node(goals))
        least = passed.groupBy("node").agg(F.min_by(F.struct("next", F.col("upto") - F.col("size"), "size"), "upto").alias("x"))
        found = {r["node"]: tuple(r["x"]) for r in least.collect()}
    return found


def kd_tree_shards(docs: DataFrame, shards: int, dimensions: dict[str, Column] | None = None, id_column: str = "doc_id", text: str = "text", tolerance: float = 0.005) -> DataFrame:
    """The shard of every document, from 0 to `shards` - 1, and its `slot` there, counted from 0 without gaps.

    `size` is the text's UTF-8 bytes and one more; shards are near equal in it. `text_crc32` is the text's checksum. A
    null text counts as an empty one. `dimensions` are expressions from 0 to 1 (text_metadata by default; null counts as
    0). Equal texts stay together unless they hold more than `tolerance` of a shard. Repeated rows are placed one by one.
    Other columns are ignored.
    """
    checkpoint_ready(docs.sparkSession)
    body = F.coalesce(docs[text], F.lit(""))
    dimensions = text_metadata(body) if dimensions is None else dimensions
    place = lambda x: F.shiftleft((F.least(F.greatest(F.coalesce(x, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)) * (2**31 - 1)).cast("long"), 32)
    same = F.xxhash64(body)
    keys = [f"key{i}" for i in range(len(dimensions))]
    rows = docs.select(
        docs[id_column].alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), same.alias("same"),
        F.shiftrightunsigned(F.xxhash64(docs[id_column], F.lit(1)), 64 - SALT).alias("salt"), F.lit(0).alias("node"),
        *(place(x).bitwiseOR(same.bitwiseAND(0xFFFFFFFF)).alias(k) for k, x in zip(keys, dimensions.values(), strict=True)),
    ).checkpoint()
    leaves = {0: shards}  # by the first shard of each node
    while any(n > 1 for n in leaves.values()):
        spans = [F.shiftright(F.max(k), 32) - F.shiftright(F.min(k), 32) for k in keys]
        nodes = rows.groupBy("node").agg(F.sum("size").alias("size"), F.array(*spans).alias("spans")).collect()
        nodes = {r["node"]: r for r in nodes if leaves[r["node"]] > 1}
        if not nodes:
            break
        axis = _by_node({n: max(range(len(keys)), key=r["spans"].__getitem__) for n, r in nodes.items()})
        cutting = rows.withColumn("key", F.get(F.array(*keys), axis.cast("int")))
        goals = {n: r["size"] * (leaves[n] // 2) // leaves[n] for n, r in nodes.items()}
        found = _search(cutting, "key", KEY, goals)
        # A group of equal texts goes to the nearer side, or is cut by a hash of the ids if it is large.
        cut = _by_node({n: key for n, (key, _, _) in found.items()})
        edges = {n: (1 << SALT) * (goals[n] - before > own / 2) for n, (_, before, own) in found.items()}
        large = {n: goals[n] - before for n, (_, before, own) in found.items() if own > tolerance * nodes[n]["size"] / leaves[n]}
        if large:
            edges |= {n: edge for n, (edge, _, _) in _search(cutting.where(F.col("key") == cut), "salt", SALT, large).items()}
        right = (F.col("key") > cut) | ((F.col("key") == cut) & (F.col("salt") >= _by_node(edges)))
        rows = cutting.withColumn("node", F.when(right, F.col("node") + _by_node({n: leaves[n] // 2 for n in nodes}).cast("int")).otherwise(F.col("node"))).drop("key").checkpoint()
        leaves = {m: k for n, own in leaves.items() for m, k in ([(n, own // 2), (n + own // 2, own - own // 2)] if own > 1 else [(n, own)])}
    parts = max(64, 1 + rows.count() // (NUMBERED * shards))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "same"), F.lit(parts)))
    before = Window.partitionBy("node").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("node", "part").agg(F.count("*").alias("n")).select("node", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("node", "part").orderBy("id", "same")) - 1
    return rows.withColumn("number", number).join(first, ["node", "part"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", F.col("node").alias("shard"), (F.col("first") + F.col("number")).cast("long").alias("slot"))
