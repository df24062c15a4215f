"""An n-gram language model over bytes, kept as Elias-Fano tries, that gives the log probability of texts.

A text is its words in lower case, each followed by a space, and a line feed as the end. The chance of a byte behind the
ORDER - 1 bytes before it is smoothed after Witten and Bell: each context mixes what followed it with the chance by one byte
less. All n-grams of all training texts count, however large the corpus is.

A trie holds contexts as paths from the nearest byte back, and at each context the bytes that followed it. The lists of all
nodes of a level stand in one array; where each begins is a monotone Elias-Fano sequence, and probabilities are kept in
65,536 steps. Levels are memory-mapped files. A byte is searched only in the range that its context's pointers give.

No task needs the whole model. Contexts that share their last bytes lie in one trie, and each trie answers the distinct
n-grams that documents have. Texts are scored in blocks, to which the answers to their own n-grams are joined.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflux.llm.texts import blocks, stored, word_hashes, word_spans

ORDER = 6
#: N-grams up to this many bytes are known to all tasks; there can be no more than 256 ** SHARED.
SHARED = 3
#: N-grams in a trie, about.
TRIE = 4_000_000
#: Bytes of text that are scored together.
TOGETHER = 32 << 20
#: Natural logs from 0 down to this are stored in 65,536 steps.
LOWEST = -24.0
#: Steps in which log10 probabilities go to the texts.
STEPS = 1_000_000
#: N-grams that are looked up at a time.
ASKED = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Mapped:
    """A file without a name that holds arrays, memory-mapped. It is gone when they are."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile()

    def keep(self, values: np.ndarray) -> np.ndarray:
        if not len(values):
            return values
        start = self.file.seek(0, 2)
        self.file.write(np.ascontiguousarray(values).data)
        self.file.flush()
        return np.memmap(self.file, values.dtype, "r", start, values.shape)


class EliasFano:
    """A monotone sequence: low bits as they are, high parts in unary. It is read in this form."""

    def __init__(self, values: np.ndarray, kept: Mapped) -> None:
        self.shift = max(0, int(values[-1] // len(values)).bit_length() - 1)
        most = (1 << self.shift) - 1
        self.low = kept.keep((values & most).astype(np.min_scalar_type(most)))
        bits = np.zeros(-(-(len(values) + (int(values[-1]) >> self.shift)) // 64) * 64, bool)
        bits[(values >> self.shift) + np.arange(len(values))] = True
        self.high = kept.keep(np.packbits(bits).reshape(-1, 8))
        ones = bits.reshape(-1, 64).sum(axis=1)
        self.before = kept.keep(np.cumsum(ones) - ones)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, "right") - 1
        ones = np.cumsum(np.unpackbits(self.high[word], axis=1), axis=1, dtype=np.uint8)
        place = (ones <= (at - self.before[word])[:, None]).sum(axis=1)
        return (word * 64 + place - at << self.shift) + self.low[at]


def _codes(x: np.ndarray) -> np.ndarray:
    return np.round(np.log(x) / LOWEST * 65535).clip(0, 65535).astype(np.uint16)


def _values(codes: np.ndarray) -> np.ndarray:
    return np.exp(codes * (LOWEST / 65535))


class Lists:
    """A list of bytes for each node, in ascending order."""

    def __init__(self, owner: np.ndarray, letters: np.ndarray, nodes: int, kept: Mapped) -> None:
        self.start, self.letters = EliasFano(np.searchsorted(owner, np.arange(nodes + 1)), kept), kept.keep(letters.astype(np.uint8))

    def find(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Where each node's list has the letter, or -1. There is none for node -1."""
        found, known = np.full(len(node), -1), np.flatnonzero(node >= 0)
        if not len(self.letters) or not len(known):
            return found
        letter, low, end = letter[known], self.start[node[known]], self.start[node[known] + 1]
        high, last = end.copy(), len(self.letters) - 1
        while (open_ := low < high).any():
            middle = low + high >> 1
            less = self.letters[np.minimum(middle, last)] < letter
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        hit = (low < end) & (self.letters[np.minimum(low, last)] == letter)
        found[known[hit]] = low[hit]
        return found


class Trie:
    """The chances of the last byte of n-grams, by contexts of `shortest` bytes or more.

    N-grams of `order` bytes are numbers: their context from the nearest byte back, then the last byte.
    """

    def __init__(self, gram: np.ndarray, count: np.ndarray, order: int, shortest: int = 0, lower: Trie | None = None) -> None:
        """`gram` is sorted. `lower` knows the contexts that are too short for this trie; without it all bytes are equal there."""
        self.order, self.shortest, self.lower, kept = order, shortest, lower, Mapped()
        self.children: list[Lists] = []
        self.levels: list[tuple[Lists, np.ndarray, np.ndarray]] = []
        nodes = np.zeros(1, np.int64)
        for size in range(order):
            context = gram >> 8 * (order - size)
            if size:
                own = context[np.append(True, context[1:] != context[:-1])] if len(context) else context
                self.children.append(Lists(np.searchsorted(nodes, own >> 8), own & 255, len(nodes), kept))
                nodes = own
            if size < shortest:
                continue
            follows, back = np.unique(context << 8 | gram & 255, return_inverse=True)
            node, n = np.searchsorted(nodes, follows >> 8), np.bincount(back, count, len(follows))
            shorter = follows >> 16 << 8 | follows & 255
            if size > shortest:
                chance = share[np.searchsorted(before, shorter)]
            else:
                chance = lower.chance(shorter) if lower else np.full(len(follows), 1 / 256)
            kinds, total = np.bincount(node, minlength=len(nodes)), np.bincount(node, n, len(nodes))
            share = (n + kinds[node] * chance) / (total + kinds)[node]
            self.levels.append((Lists(node, follows & 255, len(nodes), kept), kept.keep(_codes(share)), kept.keep(_codes(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)))))
            before = follows

    def chance(self, gram: np.ndarray) -> np.ndarray:
        """The probability of the last byte of each n-gram behind the others."""
        return np.concatenate([self._chance(gram[at : at + ASKED]) for at in range(0, max(1, len(gram)), ASKED)])

    def _chance(self, gram: np.ndarray) -> np.ndarray:
        if self.lower:
            order = self.lower.order
            chance = self.lower.chance(gram >> 8 * (self.order - order + 1) << 8 | gram & 255)
        else:
            chance = np.full(len(gram), 1 / 256)
        node = np.zeros(len(gram), np.int64)
        for size in range(self.order):
            if size:
                node = self.children[size - 1].find(node, gram >> 8 * (self.order - size) & 255)
            if size >= self.shortest:
                follows, share, rest = self.levels[size - self.shortest]
                at, known = follows.find(node, gram & 255), node >= 0
                if len(share):
                    chance[known] *= _values(rest[node[known]])
                    chance[at >= 0] = _values(share[at[at >= 0]])
        return chance


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the normal form of the texts, and its row. Line feeds stand before a text."""
    raw = _LOWER[data].tobytes()
    texts = [b" ".join([b"\n" * (ORDER - 1) + (words := raw[a:b].split() or [b""])[0], *words[1:]]) + b" \n"[not words[0] :] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    size = np.array([len(x) for x in texts], np.int64)
    flat = np.frombuffer(b"".join(texts), np.uint8)
    gram = flat.astype(np.int64)
    for i in range(1, ORDER):
        gram[i:] |= flat[:-i].astype(np.int64) << 8 * (ORDER - i)
    row = np.repeat(np.arange(len(texts)), size)
    own = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size) >= ORDER - 1
    return gram[own], row[own]


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and its row. Hashes are negative, which n-grams never are."""
    starts, ends, row = word_spans(data, bounds)
    return (word_hashes(_LOWER[data], starts, ends) | np.uint64(1 << 63)).view(np.int64), row


class Places:
    """Finds numbers in a sorted array by a table of their hashes; those that lost their slot there are searched."""

    def __init__(self, key: np.ndarray) -> None:
        self.key, self.shift = key, np.uint64(62 - len(key).bit_length())
        self.table = np.zeros(1 << 64 - int(self.shift), np.int32)
        self.table[self._slot(key)] = np.arange(len(key))

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted number; all are there."""
        at = self.table[self._slot(wanted)]
        lost = np.flatnonzero(self.key[at] != wanted)
        at[lost] = np.searchsorted(self.key, wanted[lost])
        return at


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with the number of the block in which they are scored."""
    passed, task = 0, TaskContext.get().partitionId() << 32
    for batch, data, _ in blocks(batches):
        yield batch.append_column("block", pa.array(np.full(batch.num_rows, task | passed // TOGETHER)))
        passed += len(data)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams and words of each block, and how often each occurs in texts to learn from."""
    parts, last = [], None

    def merged() -> pa.RecordBatch:
        key, back = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        count = np.bincount(back, np.concatenate([n for _, n in parts]), len(key)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), last)), pa.array(key), pa.array(count)], names=["block", "key", "n"])

    for batch, data, bounds in blocks(batches):
        block, learnt = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "learnt"))
        edge = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        for a, b in zip(edge[:-1], edge[1:], strict=True):
            if parts and block[a] != last:
                yield merged()
                parts = []
            last = block[a]
            for keys, row in (f(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]) for f in (_grams, _words)):
                own = learnt[a:b][row]
                known, times = np.unique(keys[own], return_counts=True)
                parts += [(known, times)] + ([] if own.all() else [(other := np.unique(keys[~own]), np.zeros(len(other), np.int64))])
    if parts:
        yield merged()


def _chances(grams: DataFrame) -> DataFrame:
    """The log10 probability of each n-gram (key, n), in steps of 1 / STEPS, learnt from those with n > 0."""
    short = F.shiftright("key", 8 * (ORDER - SHARED + 1)) * 256 + F.col("key").bitwiseAND(255)
    known = grams.where("n > 0").groupBy(short.alias("key")).agg(F.sum("n").alias("n")).toPandas().sort_values("key")
    counts = grams.sparkSession.sparkContext.broadcast((known["key"].to_numpy(np.int64), known["n"].to_numpy(np.int64)))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, n = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *((b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches), strict=True))
        order = np.argsort(key)
        key, n = key[order], n[order]
        trie = Trie(key[n > 0], n[n > 0], ORDER, SHARED, Trie(*counts.value, SHARED))
        for at in range(0, len(key), ASKED):
            part = key[at : at + ASKED]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.rint(np.log10(trie.chance(part)) * STEPS).astype(np.int64))], names=["key", "value"])

    return grams.repartition(1 + grams.count() // TRIE, F.shiftright("key", 8 * (ORDER - SHARED))).mapInArrow(answer, "key long, value long")


def language_model_scores(docs: DataFrame, learn_from: Column | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words with A-Z in lower case, and one end per text. The model learns from rows where `learn_from` holds (all
    by default). `score` is its log10 probability of the text. `base_score` is that of the text's tokens by their frequency:
    the sum of log10((c + 1) / (N + V + 1)), with c the token's count, N all tokens and V the distinct ones learnt from;
    n_known have c > 0. Words are told apart by 63-bit hashes. Null texts count as empty. Repeated rows are scored one by
    one. Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    learnt = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    texts = docs.select(docs[id_column].alias("id"), learnt.alias("learnt"), docs[text].alias("text"))
    texts = stored(texts.mapInArrow(_cut, f"id {kind}, learnt boolean, text string, block long"))
    asked = stored(texts.mapInArrow(_distinct, "block long, key long, n long"))
    counts = stored(asked.groupBy("key").agg(F.sum("n").alias("n")))
    words = counts.where("key < 0")
    ends, (spoken, distinct) = texts.where("learnt").count(), words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = spoken + ends, distinct + (ends > 0)
    values = words.select("key", F.col("n").alias("value")).unionByName(_chances(counts.where("key >= 0")))
    answers = asked.select("block", "key").join(values, "key").select("block", "key", "value")

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        key, value = (answers.column(c).to_numpy() for c in ("key", "value"))
        order = np.argsort(key)
        value, places, out = value[order], Places(key[order]), []
        for batch, data, bounds in blocks(iter(texts.to_batches())):
            rows = batch.num_rows
            gram, row = _grams(data, bounds)
            chance = np.bincount(row, value[places.find(gram)], rows) / STEPS
            word, row = _words(data, bounds)
            count, size = value[places.find(word)], np.bincount(row, minlength=rows) + 1
            base = np.bincount(row, np.log10(count + 1.0), rows) + np.log10(ends + 1.0) - size * np.log10(total + kinds + 1.0)
            seen = np.bincount(row, count > 0, rows).astype(np.int64) + int(ends > 0)
            out.append(pa.table([batch.column("id"), size, seen, np.full(rows, total), base, chance], names=[id_column, "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.concat_tables(out)

    schema = f"`{id_column}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.select("id", "text", "block").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
