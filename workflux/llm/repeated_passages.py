"""Passages that an earlier document holds too, by parsing documents relative to all others.

Relative Lempel-Ziv parsing writes a text as factors: stretches that a reference text holds as well, each with its place
there. Here the reference is the whole corpus, in blocks of its own that can be searched side by side.

* A window of words is filed under its least run of SEED words, by hash. Neighbouring windows mostly share it, so a text
  becomes a row of short stretches, and all that can match one of them lies in the block of its seed.
* A stretch that an earlier document holds as it is becomes part of a factor. The parse is greedy: a factor goes on as long
  as the text goes on like its source.
* Where a factor ends, a stretch differs from all others under its seed, but windows in it may still occur there. Only
  these windows are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workflux.llm.texts import blocks, mix, stored, utf8, word_hashes, word_spans

#: Words of a seed, for windows that have as many; shorter windows are their own seeds.
SEED = 5

_NAMES = ["seed", "piece", "known", "contested", "id", "text_hash", "at", "windows", "source_id", "source_at"]


def _schema(docs: DataFrame) -> str:
    kind = docs.schema["id"].dataType.simpleString()
    return f"seed long, piece long, known boolean, contested boolean, id {kind}, text_hash long, at int, windows int, source_id {kind}, source_at int"


def _run_hashes(words: np.ndarray, size: int, start: int = 1) -> np.ndarray:
    """A 64-bit hash of every run of `size` words, from the hashes of the words."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for at, factor in enumerate(mix(np.arange(start, start + size, dtype=np.uint64)) | np.uint64(1)):
        total += words[at : at + len(total)] * factor
    return mix(total)


def _least_seeds(seeds: np.ndarray, among: int) -> np.ndarray:
    """For every window, the place of its least seed."""
    count = len(seeds) - among + 1
    place = np.arange(count)
    least = seeds[:count].copy()
    for step in range(1, among):
        less = seeds[step : step + count] < least
        least[less] = seeds[step : step + count][less]
        place[less] = np.flatnonzero(less) + step
    return place


def _requests(batch: pa.RecordBatch, row: np.ndarray, seed: np.ndarray, piece: np.ndarray, at: np.ndarray, windows: np.ndarray, single: bool) -> pa.RecordBatch:
    """What the index is asked for pieces of text from one block of rows.

    Much is known at once. A piece that an earlier document of the block holds has its source there. If documents of the
    block have different pieces under one seed, these are `contested`, and one of them tells the index so. Only the rest has
    to ask: however common a passage is, each block sends few rows of it to one task. Known pieces go to seeds of their own.
    With `single`, pieces are windows, which are never contested.
    """
    ids = batch.column("id")
    rank = pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy()[row]
    order = np.lexsort((at, rank, piece, seed))
    own, ranks, count = np.arange(len(order)), rank[order], len(order)
    new_seed, new_piece = np.ones(count, bool), np.ones(count, bool)
    new_seed[1:] = np.diff(seed[order]) != 0
    new_piece[1:] = new_seed[1:] | (np.diff(piece[order]) != 0)
    if single:
        new_seed = new_piece
    first = np.maximum.accumulate(np.where(new_piece, own, 0))
    held = ranks != ranks[first]
    begin = np.flatnonzero(new_seed)
    group = np.cumsum(new_seed) - 1
    several = (np.add.reduceat(new_piece, begin, dtype=np.int64) > 1) & (np.minimum.reduceat(ranks, begin) != np.maximum.reduceat(ranks, begin))
    contested = several[group] & ~held
    known = held | (contested & (own != begin[group]))
    back = np.empty(count, np.int64)
    back[order] = own
    source = order[first][back]
    held, contested, known = held[back], contested[back], known[back]
    apart = mix(seed + mix(rank << np.uint64(32) | at.astype(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(known, apart, seed).view(np.int64)), pa.array(piece.view(np.int64)), pa.array(known), pa.array(contested), ids.take(pa.array(row)), batch.column("text_hash").take(pa.array(row)),
         pa.array(at.astype(np.int32)), pa.array(windows.astype(np.int32)), ids.take(pa.array(row[source], mask=~held)), pa.array(at[source].astype(np.int32), mask=~held)],
        names=_NAMES,
    )


def _pieces(docs: DataFrame, size: int) -> DataFrame:
    """The texts as pieces: neighbouring windows with one seed."""
    width = min(SEED, size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            starts, ends, row = word_spans(data, bounds)
            if len(starts) < size:
                continue
            words = word_hashes(data, starts, ends)
            seeds, window = _run_hashes(words, width), _run_hashes(words, size)
            place = _least_seeds(seeds, size - width + 1)
            whole = row[: len(window)] == row[size - 1 :]
            new = whole.copy()
            new[1:] &= (np.diff(place) != 0) | ~whole[:-1]
            begin = np.flatnonzero(new)
            if not len(begin):
                continue
            stop = ~whole | new
            count = np.diff(np.append(np.flatnonzero(stop), len(stop)))[new[stop]]
            # The first and the last window cover all words of a piece.
            piece = mix(window[begin] + mix(window[begin + count - 1] + count.astype(np.uint64)))
            yield _requests(batch, row[begin], seeds[place[begin]], piece, begin - np.searchsorted(row, np.arange(batch.num_rows))[row[begin]], count, False)

    return docs.mapInArrow(cut, _schema(docs))


def _looked_up(requests: DataFrame) -> DataFrame:
    """The requests with the first place of their piece in a document with a smaller id, and those still `contested`."""
    seed = Window.partitionBy("seed", "known")
    piece = Window.partitionBy("seed", "known", "piece").orderBy("id", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    document = F.xxhash64("id")
    several = (F.min("piece").over(seed) != F.max("piece").over(seed)) & (F.min(document).over(seed) != F.max(document).over(seed))
    rows = requests.repartition("seed", "known").withColumn("contested", F.col("contested") | F.max("contested").over(seed) | several)
    rows = rows.withColumns({"first_id": F.first("id").over(piece), "first_at": F.first("at").over(piece)})
    held = F.col("source_at").isNotNull()
    rows = rows.withColumns({"source_id": F.when(held, F.col("source_id")).otherwise(F.col("first_id")), "source_at": F.coalesce("source_at", "first_at"), "found": held | ~F.col("first_id").eqNullSafe(F.col("id"))})
    return rows.select("id", "text_hash", "at", "windows", "source_id", "source_at", "found", "contested")


def _before_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """`rows` about documents, each right before the text of its document."""
    together = rows.unionByName(docs, allowMissingColumns=True).repartition("id", "text_hash")
    return together.sortWithinPartitions("id", "text_hash", F.col("text").isNotNull(), "at")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Table | None]]]:
    """The texts of each batch, and for each the rows that stood before it. Equal documents have the same rows."""
    waiting, last, found = [], None, None
    for batch in batches:
        texts, begin, rows = np.flatnonzero(batch.column("text").is_valid()), 0, []
        for row in texts:
            if row > begin:
                waiting.append(batch.slice(begin, row - begin))
            begin, key = row + 1, (batch.column("id")[row].as_py(), batch.column("text_hash")[row].as_py())
            if key != last:
                last, found, waiting = key, pa.Table.from_batches(waiting) if waiting else None, []
            rows.append(found)
        if begin < batch.num_rows:
            waiting.append(batch.slice(begin))
        if len(texts):
            yield batch.take(pa.array(texts)), rows


def _contested_windows(pieces: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Every window of the given pieces, as a piece of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, found in _texts(batches):
            some = np.flatnonzero([rows is not None for rows in found])
            for batch, data, bounds in blocks(iter([texts.take(pa.array(some))])):
                starts, ends, row = word_spans(data, bounds)
                first_word, wanted = np.searchsorted(row, np.arange(batch.num_rows)), np.zeros(len(row) + 1, np.int64)
                for number, own in enumerate(some[: batch.num_rows]):
                    at = found[own].column("at").to_numpy() + first_word[number]
                    np.add.at(wanted, at, 1)
                    np.add.at(wanted, at + found[own].column("windows").to_numpy(), -1)
                some = some[batch.num_rows :]
                begin = np.flatnonzero(np.cumsum(wanted) > 0)
                words = word_hashes(data, starts, ends)
                window, check = _run_hashes(words, size)[begin], _run_hashes(words, size, 1 + size)[begin]
                yield _requests(batch, row[begin], window, check, begin - first_word[row[begin]], np.ones(len(begin), np.int64), True)

    return _before_texts(pieces.select("id", "text_hash", "at", "windows"), docs).mapInArrow(cut, _schema(docs))


def _factors(found: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The factors of a document from its found pieces: their rows there, their first words, and their lengths in words."""
    at, rows = np.unique(found.column("at").to_numpy(), return_index=True)
    place, windows = found.column("source_at").to_numpy()[rows], found.column("windows").to_numpy()[rows]
    source = found.column("source_id").combine_chunks().dictionary_encode("encode").indices.to_numpy()[rows]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != windows[:-1]) | (np.diff(place) != windows[:-1]) | (np.diff(source) != 0)
    first = np.flatnonzero(new)
    return rows[first], at[first].astype(np.int64), np.add.reduceat(windows, first, dtype=np.int64) + size - 1


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = 13) -> DataFrame:
    """Remove the words of every passage of `size` words or more that a document with a smaller id holds as well.

    Returns for each row the number of its words, the text of those that stay (joined by one space), and `factors`: the
    passages found, as (start, length, source_id, source_start), counted in words. Factors may overlap by less than `size`
    words. Passages are judged on the texts as they come in, not on what is left of them. A word is what stands between
    ASCII white space. Null and blank texts have no words. Rows that share an id don't take words from each other; a
    missing id counts as smaller than all others. Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(docs[id_column].alias("id"), F.xxhash64(docs[text]).alias("text_hash"), F.coalesce(docs[text], F.lit("")).alias("text"))
    schema = f"`{id_column}` {kind}, n_words long, n_removed long, text string, factors array<struct<start:long,length:long,source_id:{kind},source_start:int>>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, found in _texts(batches):
            data, bounds = utf8(texts.column("text"))
            raw = data.tobytes()
            counts, removed, kept, offsets, factors = [], [], [], [0], []
            for number, pieces in enumerate(found):
                words, start = raw[bounds[number] : bounds[number + 1]].split(), ()
                counts.append(len(words))
                if pieces is not None:
                    rows, start, length = _factors(pieces, size)
                    edge = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
                    words = list(compress(words, np.cumsum(edge)[:-1] == 0))
                    source = pieces.take(pa.array(rows))
                    factors.append(pa.table([pa.array(start), pa.array(length), source.column("source_id"), source.column("source_at")], names=["start", "length", "source_id", "source_start"]))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
                offsets.append(offsets[-1] + len(start))
            fields = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("source_id", texts.schema.field("id").type), ("source_start", pa.int32())])
            listed = pa.concat_tables(factors).to_struct_array().combine_chunks() if factors else pa.array([], fields)
            yield pa.RecordBatch.from_arrays(
                [texts.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed)],
                names=[id_column, "n_words", "n_removed", "text", "factors"],
            )

    pieces = stored(_looked_up(_pieces(docs, size)).where("found or contested"))
    windows = stored(_looked_up(_contested_windows(pieces.where("not found"), docs, size)).where("found"))
    found = pieces.where("found").unionByName(windows).drop("found", "contested")
    return _before_texts(found, docs).mapInArrow(parse, schema)
