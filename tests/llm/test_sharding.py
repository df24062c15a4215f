import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from workflux.llm.sharding import kd_tree_shards


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_sizes_slots_and_groups(spark, shards):
    rng = random.Random(shards)
    texts = [None, "", "ü" * 30] + [rng.choice("aéb ") * rng.randrange(200) for _ in range(1500)] + ["the same text"] * 1500
    docs = spark.createDataFrame([(i % 2990, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    got = kd_tree_shards(docs, shards).collect()
    size, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        places[r["size"], r.text_crc32].add(r.shard)
    body = lambda t: (t or "").encode()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == sorted((i % 2990, len(body(t)) + 1, zlib.crc32(body(t))) for i, t in enumerate(texts))
    assert set(size) == set(range(shards)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) <= 0.02 * sum(size.values()) / shards + 400
    assert sum(len(x) > 1 for x in places.values()) <= shards


def test_dimensions_shape_the_shards(spark):
    docs = spark.createDataFrame([(i, f"text {i}", i / 1000, None) for i in range(1000)], "doc_id long, text string, age double, other double")
    shards = kd_tree_shards(docs, 4, {"age": F.col("age"), "other": F.col("other")}).join(docs, "doc_id")
    spans = shards.groupBy("shard").agg(F.max("age") - F.min("age")).collect()
    assert len(spans) == 4 and all(s[1] < 0.27 for s in spans)


def _plain_tree(points, shards, first=0):
    """(id, size, coordinates) dealt by cutting the widest dimension at its weighted median, one group after another."""
    if shards == 1 or not points:
        return {p[0]: first for p in points}
    spans = [max(p[2][d] for p in points) - min(p[2][d] for p in points) for d in range(len(points[0][2]))]
    axis = spans.index(max(spans))
    points, goal, before = sorted(points, key=lambda p: p[2][axis]), sum(p[1] for p in points) * (shards // 2) // shards, 0
    for at, p in enumerate(points):
        if before + p[1] > goal:
            at += goal - before > p[1] / 2
            break
        before += p[1]
    return _plain_tree(points[:at], shards // 2, first) | _plain_tree(points[at:], shards - shards // 2, first + shards // 2)


@pytest.mark.parametrize("shards", [2, 7, 8])
def test_equals_a_plain_tree(spark, shards):
    rng = random.Random(shards)
    xs, ys = rng.sample(range(1, 2000), 400), rng.sample(range(1, 1500), 400)
    docs = [(i, f"{i} " + "x" * rng.randrange(300), x / 2048, y / 2048) for i, (x, y) in enumerate(zip(xs, ys))]
    table = spark.createDataFrame(docs, "doc_id long, text string, x double, y double")
    got = kd_tree_shards(table, shards, {"x": F.col("x"), "y": F.col("y")}, tolerance=1.0).collect()
    assert {r.doc_id: r.shard for r in got} == _plain_tree([(i, len(t) + 1, (x, y)) for i, t, x, y in docs], shards)


def test_no_rows(spark):
    assert kd_tree_shards(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
