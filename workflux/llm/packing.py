"""Packing documents into training sequences, each filled with documents that share rare words.

Tasks tokenize the documents and deal them out to shards of bounded size. Each shard builds a BM25 index over its token
ids. A seed document is followed by its best unused neighbours until they fill a window; the document that crosses the
window's end goes on in the next one and is its seed. If the neighbours run out before, the next unused document is a new
seed. So only the last window of a shard has padding.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflux.llm.texts import blocks, word_hashes, word_spans

#: Bytes of text in a shard, about.
SHARD = 8 << 20
#: Words whose ids a Python worker remembers.
REMEMBERED = 1_000_000
#: BM25's saturation and length weight.
K1, B = 1.2, 0.75
#: Neighbours that are sorted at a time.
SORTED = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789"))
#: Marks that are cut off a word: without the apostrophe of "it's", and without the end of a special token.
_MARK = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=?@[\\]^_`{|}~"))


class WordTokenizer:
    """Token ids of whole texts, from the ids of their words.

    The vocabulary must drop white space, lower-case its input and never join a letter or digit and ASCII marks other than the
    apostrophe and `>`, so that a text's ids are those of its words one after another. Each distinct word is tokenized once while it
    is remembered.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.slot: dict[int, int] = {}
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows one after another, and how many each row has."""
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens have capitals of their own
            data = _LOWER[data]
            raw = data.tobytes()
        starts, ends, row = word_spans(data, bounds)
        # Marks after a word are a word of their own, so that fewer distinct words are left.
        other = np.flatnonzero(~_MARK[data])
        cut = np.flatnonzero(_MARK[data[ends - 1]])
        before = np.searchsorted(other, ends[cut]) - 1
        last = other[before] if len(other) else before
        apart = (before >= 0) & (last >= starts[cut]) & _PLAIN[data[last]]
        cut, mark = cut[apart], last[apart] + 1
        second = cut + np.arange(1, len(cut) + 1)
        times = np.ones(len(starts), np.int64)
        times[cut] = 2
        starts, ends, row = (np.repeat(x, times) for x in (starts, ends, row))
        starts[second] = ends[second - 1] = mark
        coded = pa.array(word_hashes(data, starts, ends)).dictionary_encode()
        word, back = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        at = np.zeros(len(word), np.int64)
        at[back] = np.arange(len(back))
        if len(self.slot) > REMEMBERED:
            self.forget()
        known = np.fromiter(map(self.slot.get, word.tolist(), repeat(-1)), np.int64, len(word))
        new = np.flatnonzero(known < 0)
        if len(new):
            found = [x.ids for x in self.model.encode_batch_fast([raw[starts[i] : ends[i]].decode() for i in at[new]], add_special_tokens=False)]
            known[new] = np.arange(len(new)) + len(self.slot)
            self.slot.update(zip(word[new].tolist(), known[new].tolist(), strict=True))
            self.first = np.append(self.first, self.first[-1] + np.cumsum([len(x) for x in found]))
            self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), np.int32))
        slot = known[back]
        begin = self.first[slot]
        size = self.first[slot + 1] - begin
        step = np.ones(size.sum(), np.int32)  # from each id's place in `self.ids` to the next one's
        full = np.flatnonzero(size)
        head = np.cumsum(size[full]) - size[full]
        step[head] = begin[full] - np.append(0, (begin + size - 1)[full[:-1]])[: len(full)]
        return self.ids[np.cumsum(step, dtype=np.int32)], np.bincount(row, size, len(bounds) - 1).astype(np.int64)


@functools.lru_cache(1)
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which remembers words from one task to the next."""
    return WordTokenizer(path)


def retrieval_order(ids: np.ndarray, size: np.ndarray, window: int) -> np.ndarray:
    """An order of the documents in which those that share a window are lexical neighbours of its seed.

    `ids` has the token ids of all documents one after another, `size` how many each has.
    """
    docs = len(size)
    token, count = np.unique(ids * docs + np.repeat(np.arange(docs), size), return_counts=True)
    token, doc = token // docs, token % docs
    begin = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    holds = np.diff(np.append(begin, len(token)))
    rarity = np.log1p((docs - holds + 0.5) / (holds + 0.5))
    term = np.repeat(np.arange(len(begin)), holds)
    weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * size[doc] / max(1.0, size.mean())))
    # The terms of each document, without those that only it has or that all have, such as the end of a text.
    useful = np.flatnonzero((holds[term] > 1) & (holds[term] < docs))
    useful = useful[np.argsort(doc[useful], kind="stable")]
    of = np.searchsorted(doc[useful], np.arange(docs + 1))
    # Terms of an eighth of the documents or more have a full row of weights, which is faster to add up than a list.
    often = np.flatnonzero((holds < docs) & (holds * 8 >= docs) & (holds > 1))
    slot = np.full(len(begin), -1)
    slot[often] = np.arange(len(often))
    table, own = np.zeros((len(often), docs), np.float32), slot[term] >= 0
    table[slot[term[own]], doc[own]] = weight[own]
    order, free, filled, following = [], np.ones(docs, bool), 0, 0

    def neighbours(seed: int) -> Iterator[int]:
        """The unused documents that share any term with the seed, from the best on."""
        terms = term[useful[of[seed] : of[seed + 1]]]
        row, rare = slot[terms][slot[terms] >= 0], terms[slot[terms] < 0]
        at = np.arange(holds[rare].sum()) + np.repeat(begin[rare] - np.cumsum(holds[rare]) + holds[rare], holds[rare])
        if len(row):
            asked = np.zeros(len(often), np.float32)
            asked[row] = 1
            found, score = np.arange(docs), asked @ table + np.bincount(doc[at], weight[at], docs)
        else:
            found, back = np.unique(doc[at], return_inverse=True)
            score = np.bincount(back, weight[at], len(found))
        left = free[found] & (score > 0)
        found, score = found[left], score[left]
        while len(found):
            part = np.argpartition(-score, min(SORTED, len(found)) - 1)
            top, rest = part[:SORTED], part[SORTED:]
            yield from found[top[np.lexsort((found[top], -score[top]))]].tolist()
            found, score = found[rest], score[rest]

    near: Iterator[int] = iter(())
    while len(order) < docs:
        chosen = next((d for d in near if free[d]), None)
        alone = chosen is None
        if alone:
            while not free[following]:
                following += 1
            chosen = following
        free[chosen] = False
        order.append(chosen)
        crossed = filled // window != (filled + size[chosen]) // window
        filled += size[chosen]
        if crossed or alone:
            near = neighbours(chosen)
    return np.array(order, np.int64)


def packed_sequences(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents and where they stand: one row per piece.

    `start` and `length` cut the piece from its document's ids, which end with `end_id` (`doc_tokens` in all); `ids` are
    the piece's own. `sequence_id` and `offset` place it in a sequence of `window` ids at most. A null or empty text has
    the end id only. Repeated rows are packed one by one. Other columns are ignored. `tokenizer_file` must be readable at
    the same path on every executor.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(docs[id_column].alias("id"), docs[text].alias("text"))
    shards = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, turn = tokenizer(tokenizer_file), TaskContext.get().partitionId() * 7919
        wide = np.uint16 if words.model.get_vocab_size() <= 1 << 16 else np.uint32
        for batch, data, bounds in blocks(batches):
            ids, size = words.encode(data, bounds)
            ends = np.cumsum(size)
            ids = np.insert(ids, ends, end_id).astype(wide).tobytes()
            at = np.append(0, ends + np.arange(1, len(ends) + 1)) * wide().itemsize
            shard = (np.arange(batch.num_rows) + turn) % shards
            turn += batch.num_rows
            # A row counts up within its task, so that the shards' order is the same if a task runs again.
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(shard), pa.array(np.arange(turn - batch.num_rows, turn)), pa.array(np.full(batch.num_rows, wide().itemsize)),
                pa.array([ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
            ], names=["id", "shard", "turn", "width", "ids"])

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("id", "ascending")]).combine_chunks()
        wide = np.uint16 if shard.column("width")[0].as_py() == 2 else np.uint32
        each = [np.frombuffer(x.as_buffer(), wide) for x in shard.column("ids").combine_chunks()]
        size = np.array([len(x) for x in each])
        order = retrieval_order(np.concatenate(each).astype(np.int64), size, window)
        place = np.cumsum(size[order]) - size[order]
        pieces = [(d, a, min(n, (at + a) // window * window + window - at) - a, at + a)
                  for d, n, at in zip(order.tolist(), size[order].tolist(), place.tolist(), strict=True)
                  for a in (0, *range(window - at % window, n, window))]
        who, start, length, at = np.array(pieces).T
        return pa.table({
            id_column: shard.column("id").take(pa.array(who)), "start": start, "length": length,
            "ids": pa.array([each[d][a : a + n].astype("<u4").tobytes() for d, a, n, _ in pieces], pa.binary()),
            "doc_tokens": size[who], "sequence_id": (shard.column("shard")[0].as_py() << 32) + at // window, "offset": at % window,
        })

    dealt = docs.mapInArrow(tokenize, f"id {kind}, shard long, turn long, width long, ids binary")
    return dealt.groupBy("shard").applyInArrow(pack, f"`{id_column}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def piece_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with `ids_crc32`, the checksum of their ids as little-endian 32-bit numbers, in place of `ids`."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
