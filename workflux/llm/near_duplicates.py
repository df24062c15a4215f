"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

Each distinct shingle of SHINGLE words sends arrivals of a Poisson process, whose rate is the shingle's weight, to random
registers of the signature. A register keeps its earliest arrival. A shingle stops as soon as its next arrival is later
than all registers, so a document costs about as many arrivals as it has shingles and registers together. Two signatures
agree in a register with the probability Jaccard similarity of the weighted shingle sets, which for equal weights is the
plain Jaccard similarity. A text that repeats shingles gets a second signature with equal weights, so that texts with
similar sets meet whatever they repeat; for other texts both are the same.

Documents that agree in all registers of a band become candidates, and the exact shingle sets decide. Equal texts are one
vertex from the start. In each band's bucket all texts are first held against one of them, and the links found are drawn
together into classes. Texts that share a bucket and are still in different classes go through an exact join after that,
so that no link between them is lost: two sets can only be similar enough if they share one of their rarest shingles.
Thousands of texts around one common passage, or around one much-copied text, thus never become all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workflux.llm.graph import components
from workflux.llm.texts import blocks, mix, word_hashes, word_spans
from workflux.session import checkpoint_ready

SHINGLE = 5
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Size of the bit maps that tell apart most sets of up to about as many shingles.
BITS = 512
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row as (hash, row, count), by row; a text of fewer words is one shingle."""
    starts, ends, row = word_spans(data, bounds)
    words = word_hashes(data, starts, ends)
    size = np.bincount(row, minlength=len(bounds) - 1)
    first = np.cumsum(size) - size
    left = first[row] + size[row] - np.arange(len(words))
    at = np.flatnonzero((left >= SHINGLE) | (np.arange(len(words)) == first[row]))
    value = words[at]
    for i in range(1, SHINGLE):
        more = left[at] > i
        value[more] = mix(value[more] * _GOLD + words[at[more] + i])
    row = row[at]
    key = row.astype(np.uint64) << np.uint64(40) | value >> np.uint64(24)
    order = np.argsort(key)
    key, value, row = key[order], value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = key[1:] != key[:-1]
    begin = np.flatnonzero(new)
    return value[begin], row[begin], np.diff(np.append(begin, len(value)))


def signatures(value: np.ndarray, row: np.ndarray, weight: np.ndarray, rows: int, registers: int = REGISTERS) -> np.ndarray:
    """The weighted elements that arrive first at each register, as a table of rows by registers (0 where a row is empty)."""
    time, winner = np.full(rows * registers, np.inf), np.zeros(rows * registers, np.uint64)
    active, now, step, ahead = np.arange(len(value)), np.zeros(len(value)), 0, 1
    while len(active):
        turn = (np.arange(step, step + ahead, dtype=np.uint64) + np.uint64(1)) * _GOLD
        seed = mix(value[active][:, None] + turn)
        wait = -np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weight[active][:, None]
        arrival = now[active][:, None] + np.cumsum(wait, axis=1)
        now[active] = arrival[:, -1]
        register = (mix(seed ^ _GOLD) % np.uint64(registers)).astype(np.int64)
        slot, who = (row[active][:, None] * registers + register).ravel(), np.repeat(value[active], ahead)
        arrival = arrival.ravel()
        early = np.flatnonzero(arrival < time[slot])
        slot, who, arrival = slot[early], who[early], arrival[early]
        np.minimum.at(time, slot, arrival)
        won = arrival == time[slot]
        winner[slot[won]] = who[won]
        here, back = np.unique(row[active], return_inverse=True)
        latest = time.reshape(rows, registers)[here].max(axis=1)
        step, active = step + ahead, active[now[active] < latest[back]]
        ahead = min(64, ahead * 2) if step > 1 else 1
    return winner.reshape(rows, registers)


def _bands(table: np.ndarray) -> np.ndarray:
    """A hash of each band of the signatures, by rows."""
    table = table.reshape(len(table), BANDS, ROWS)
    band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64) + np.uint64(1), (len(table), BANDS)) * _GOLD
    for i in range(ROWS):
        band = mix(band * np.uint64(0xD6E8FEB86659FD93) + table[:, :, i])
    return band


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, bounds in blocks(batches):
        value, row, count = shingles(data, bounds)
        rows, size = batch.num_rows, np.bincount(row, minlength=batch.num_rows)
        band = np.tile(_bands(signatures(value, row, 1 + np.log(count), rows)), 2)
        repeats = np.bincount(row, count > 1, rows) > 0
        own = repeats[row]
        band[repeats, BANDS:] = _bands(signatures(value[own], (np.cumsum(repeats) - 1)[row[own]], np.ones(own.sum()), repeats.sum()))
        new = np.ones(band.shape, bool)
        new[:, BANDS:] = band[:, BANDS:] != band[:, :BANDS]
        ends = np.append(0, np.cumsum(new.sum(axis=1)))
        bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(band[new].astype(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(size), bands], names=["id", "key", "size", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text, and for each of BITS hash values whether an odd number of them has it."""
    for batch, data, bounds in blocks(batches):
        value, row, _ = shingles(data, bounds)
        rows = batch.num_rows
        ends = np.append(0, np.cumsum(np.bincount(row, minlength=rows)))
        odd = np.bincount(row * BITS + (value % np.uint64(BITS)).astype(np.int64), minlength=rows * BITS) & 1
        words = np.packbits(odd.astype(bool), bitorder="little").view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("key"),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value.astype(np.int64))),
            pa.FixedSizeListArray.from_arrays(pa.array(words), BITS // 64).cast(pa.list_(pa.int64())),
        ], names=["key", "shingles", "bits"])


def _sets_of(texts: DataFrame, copies: DataFrame, keys: DataFrame) -> DataFrame:
    """The shingle sets of the texts with these `keys`. Of equal texts only the one that `copies` names by its id is moved on."""
    chosen = copies.select("key", "id").join(keys, "key", "left_semi")
    own = texts.withColumn("id", F.coalesce("id", F.lit(0)))
    return own.join(chosen, ["key", "id"], "left_semi").dropDuplicates(["key"]).mapInArrow(_sets, "key long, shingles array<long>, bits array<long>").checkpoint()


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those pairs of keys whose shingle sets have a Jaccard similarity of `similarity` at least."""
    left, right = (sets.select(F.col("key").alias(k), F.col("shingles").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(both >= similarity * (F.size("x") + F.size("y") - both)).select("a", "b")


def _across(sets: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Pairs of keys from different classes that share a shingle among the rarest ones of both.

    If sets of n shingles are ordered from rare to frequent, any two with the wanted similarity share one of the first
    n - similarity * n + 1. Each bit in which their bit maps differ is a shingle that one of them lacks, so pairs with too
    many such bits are left out in the join itself. `roots` has the class of each key in `sets`.
    """
    each = sets.select("key", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    known = each.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("key")
    first = F.col("size") - F.ceil(similarity * F.col("size") - 1e-9) + 1
    lone = F.col("size") - F.count("*").over(own)
    rare = each.join(known, "shingle").withColumn("place", lone + F.row_number().over(own.orderBy("texts", "shingle")))
    rare = rare.where(F.col("place") <= first).join(roots, "key").select("shingle", "key", "size", "root")
    main = rare.groupBy("shingle", "root").count().groupBy("shingle").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
    # Written first, so that Spark can split the rows of a hot shingle between tasks.
    split = rare.join(main.where("roots > 1").checkpoint(), "shingle").join(sets.select("key", "bits"), "key").checkpoint()
    x = split.where("root <> main").select("shingle", F.col("key").alias("x"), "size", "root", "bits")
    y = split.select("shingle", F.col("key").alias("y"), F.col("size").alias("other"), F.col("root").alias("its_root"), F.col("bits").alias("its_bits"))
    differ = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("its_bits")[i])) for i in range(BITS // 64))
    close = _near(F.col("size"), F.col("other"), similarity) & (differ * (1 + similarity) <= (F.col("size") + F.col("other")) * (1 - similarity) + 1e-9)
    found = x.join(y, "shingle").where((F.col("root") != F.col("its_root")) & close)
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _near(x: Column, y: Column, similarity: float) -> Column:
    """Whether sets of these sizes can be similar enough: x / y is the most they can reach."""
    return F.least(x, y) >= similarity * F.greatest(x, y)


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document: `class_id` (the smallest id of its class) and `class_size`.

    A class holds documents that are linked, directly or through others, by equal texts or by a Jaccard similarity of
    `similarity` or more between their sets of five-word shingles. A text of one to four words is one shingle. Null and
    blank texts resemble nothing: each is a class of its own. Rows that repeat an id are told apart by their texts. Ids are
    integers. Other columns of `docs` are ignored.
    """
    checkpoint_ready(docs.sparkSession)
    texts = docs.select(docs[id_column].cast("long").alias("id"), F.xxhash64(docs[text]).alias("key"), docs[text].alias("text"))
    sketches = texts.mapInArrow(_sketch, "id long, key long, size long, bands array<long>").checkpoint()
    copies = sketches.where("size > 0").groupBy("key").agg(F.first("size").alias("size"), F.first("bands").alias("bands"), F.min(F.coalesce("id", F.lit(0))).alias("id"))
    member = copies.select("key", "size", F.explode("bands").alias("band"))
    bucket = member.groupBy("band").agg(F.min_by("key", F.xxhash64("band", "key")).alias("a"), F.count("*").alias("n")).where("n > 1")
    shared = member.join(bucket, "band").checkpoint()
    sizes = copies.select(F.col("key").alias("a"), F.col("size").alias("other"))
    pairs = shared.where("key <> a").select("a", F.col("key").alias("b"), "size").distinct()
    pairs = pairs.join(sizes, "a").where(_near(F.col("size"), F.col("other"), similarity)).select("a", "b").checkpoint()
    links = _verified(pairs, _sets_of(texts, copies, pairs.select(F.explode(F.array("a", "b")).alias("key"))), similarity).checkpoint()
    roots = components(links)
    named = shared.join(roots.withColumnRenamed("node", "key"), "key", "left").select("band", "key", F.coalesce("root", "key").alias("root"))
    split = named.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    apart = named.join(split, "band", "left_semi").select("key", "root").distinct().checkpoint()
    if not apart.isEmpty():
        sets = _sets_of(texts, copies, apart)
        roots = components(links.unionByName(_verified(_across(sets, apart, similarity), sets, similarity)))
    placed = sketches.select("id", "size", "key").join(roots.withColumnRenamed("node", "key"), "key", "left")
    placed = placed.select("id", "size", F.coalesce("root", "key").alias("root"))
    # Written first, so that Spark can split the rows of a large class between tasks.
    classes = placed.where("size > 0").groupBy("root").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size")).checkpoint()
    alone = F.col("size") == 0
    return placed.join(classes, "root", "left").select(
        F.col("id").alias(id_column),
        F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("class_size")).cast("long").alias("class_size"),
    )
