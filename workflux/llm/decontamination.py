"""Benchmark items that leaked into documents, by q-gram counting in diagonal bands and banded alignment.

Texts are compared by their letters and digits alone, with A-Z in lower case. If an item of m such bytes occurs in a
document with at most k edits, at least m - q + 1 - k * q of its q-grams occur there too, and all of them lie within k
diagonals (position in the document less position in the item) of each other. So the shared q-grams are counted in bands
of diagonals that overlap by more than k, and only bands with enough of them are aligned.

The items are the query set: they go to all tasks, in blocks of bounded size, and each block passes over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from workflux.llm.texts import blocks, letters, utf8

Q = 8
#: Bytes of items that are looked for in one pass.
ITEM_BLOCK = 8 << 20
#: Places of shared q-grams that a task looks at together, about.
ENTRIES = 1 << 21

_KEPT = np.zeros(256, bool)
_KEPT[128:] = True
_KEPT[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SLOTS = np.uint64(24)


def _grams(text: np.ndarray) -> np.ndarray:
    """The Q bytes from each place as one number."""
    return np.ndarray(max(0, len(text) - Q + 1), "<u8", np.ascontiguousarray(text), strides=(1,)).astype(np.uint64)


def _slot(gram: np.ndarray) -> np.ndarray:
    return (gram * np.uint64(0x9E3779B97F4A7C15)) >> (np.uint64(64) - _SLOTS)


class Items:
    """The q-gram index of a block of items."""

    def __init__(self, texts: list[str | None], edits: float, least: int) -> None:
        data, bounds = utf8(pa.array(texts, pa.string()))
        raw = [_LOWER[data[a:b][_KEPT[data[a:b]]]] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.number = np.array([i for i, x in enumerate(raw) if len(x) >= max(Q, least)], np.int64)
        self.text = [raw[i] for i in self.number]
        self.length = np.array([len(x) for x in self.text], np.int64)
        # As many edits as leave at least one q-gram to count.
        self.edits = np.minimum((self.length * edits).astype(np.int64), (self.length - Q) // Q)
        gram = np.concatenate([_grams(x) for x in self.text] or [np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(self.text)), self.length - Q + 1)
        place = np.concatenate([np.arange(n - Q + 1) for n in self.length] or [np.zeros(0, np.int64)])
        order = np.argsort(gram, kind="stable")
        self.item, self.place = item[order], place[order]
        self.gram, self.first, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << int(_SLOTS), bool)
        self.seen[_slot(self.gram)] = True

    def candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the lowest diagonal of their bands, wherever a band shares enough q-grams."""
        gram = _grams(text)
        at = np.flatnonzero(self.seen[_slot(gram)])
        where = np.minimum(np.searchsorted(self.gram, gram[at]), len(self.gram) - 1)
        hit = self.gram[where] == gram[at]
        at, where = at[hit], where[hit]
        total = np.cumsum(self.count[where])
        cuts = np.searchsorted(total, np.arange(ENTRIES, total[-1] if len(total) else 0, ENTRIES), "right")
        key, shared, found = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for begin, end in zip([0, *cuts], [*cuts, len(at)], strict=True):
            more = self._bands(at[begin:end], where[begin:end])
            key, back = np.unique(np.concatenate([key, more]), return_inverse=True)
            shared = np.bincount(back, np.concatenate([shared, np.ones(len(more), np.int64)]), len(key)).astype(np.int64)
            item, band = key % len(self.text), key // len(self.text)
            # Bands that the text has passed get no more q-grams.
            half, passed = self.edits[item] + 1, np.ones(len(key), bool)
            if end < len(at):
                passed = (band + 2) * half - self.length.max() + self.length[item] < at[end]
            good = passed & (shared >= self.length[item] - Q + 1 - self.edits[item] * Q)
            found.append((item[good], (band * half)[good] - self.length.max()))
            key, shared = key[~passed], shared[~passed]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _bands(self, at: np.ndarray, where: np.ndarray) -> np.ndarray:
        """The bands, with their items, of all places that the q-grams at `at` have in items."""
        count = self.count[where]
        entry = np.repeat(self.first[where] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[entry]
        band = (np.repeat(at, count) - self.place[entry] + self.length.max()) // (self.edits[item] + 1)
        # A band is two halves wide; each diagonal counts for the band that begins in its half and for the one before.
        return np.concatenate([band, band - 1]) * len(self.text) + np.tile(item, 2)


def align(item: np.ndarray, text: np.ndarray, low: int, edits: int, begin: int, end: int) -> tuple[int, int, int] | None:
    """Fewest edits from the item to a part of text[begin:end] whose start lies near diagonal `low`: (edits, start, end)."""
    base, width, one = low - edits, 4 * edits + 3, 1 << 32
    at = np.arange(base, base + len(item) + width)
    region = np.where((at >= begin) & (at < end), text[np.clip(at, 0, len(text) - 1)], 0)
    steps = np.arange(width) * one
    # The best cost of each end in the band, with the start as its lower half.
    cost = np.where((base + np.arange(width) >= begin) & (base + np.arange(width) <= end), np.arange(width), len(item) * one * 4)
    for i, letter in enumerate(item):
        new = cost + (region[i : i + width] != letter) * one
        new[:-1] = np.minimum(new[:-1], cost[1:] + one)
        cost = np.minimum.accumulate(new - steps) + steps
    best = int(np.argmin(cost))
    found, start = divmod(int(cost[best]), one)
    return (found, base + start, base + len(item) + best) if found <= edits else None


def benchmark_leaks(docs: DataFrame, items: DataFrame, edits: float = 0.08, least: int = 40, id_column: str = "doc_id", item_column: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: `start` and `end` in code points, and `edits`.

    An item counts as found with up to `edits` times its letters and digits inserted, removed or changed. Of several
    places in a document, the one with the fewest edits is given, the first if they tie. Items with under `least` letters
    and digits say too little and are left out, like null texts. Item ids are integers. Repeated rows are looked at one by
    one. Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    docs, found = docs.select(docs[id_column], docs[text].alias("text")), None

    def search(numbers: list, texts: list[str | None]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(texts, edits, least)
            for batch, data, bounds in blocks(batches) if len(index.text) else ():
                kept = np.flatnonzero(_KEPT[data])
                plain = _LOWER[data[kept]]
                edge = np.searchsorted(kept, bounds)
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for item, low in zip(*index.candidates(plain), strict=True):
                    length, k = index.length[item], index.edits[item]
                    row = int(np.searchsorted(edge, max(0, low + k + length // 2), "right")) - 1
                    for r in {max(0, row - 1), min(row, batch.num_rows - 1)}:
                        if hit := align(index.text[item], plain, int(low), int(k), int(edge[r]), int(edge[r + 1])):
                            best[r, item] = min(hit, best.get((r, item), hit))
                rows = sorted(best)
                count = lambda r, a: int(letters(data[bounds[r] : a]).sum())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([r for r, _ in rows], pa.int64())),
                    pa.array([numbers[index.number[i]] for _, i in rows], pa.int64()),
                    pa.array([count(r, kept[best[r, i][1]]) for r, i in rows], pa.int64()),
                    pa.array([count(r, kept[best[r, i][2] - 1] + 1) for r, i in rows], pa.int64()),
                    pa.array([best[r, i][0] for r, i in rows], pa.int64()),
                ], names=[id_column, item_column, "start", "end", "edits"])

        return docs.mapInArrow(scan, f"`{id_column}` {kind}, `{item_column}` long, start long, end long, edits long")

    numbers, texts, size = [], [], 0
    for row in items.select(items[item_column].cast("long"), items[text]).toLocalIterator():
        if size > ITEM_BLOCK:
            found = search(numbers, texts) if found is None else found.unionByName(search(numbers, texts))
            numbers, texts, size = [], [], 0
        numbers.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    last = search(numbers, texts)
    return last if found is None else found.unionByName(last)
