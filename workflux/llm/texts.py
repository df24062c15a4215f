"""Arrow text columns as flat byte arrays, so that tasks work on whole batches of documents with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return. All functions
take `data`, the UTF-8 bytes of the rows of one block one after another, and `bounds`, where each row begins in it
(with the end of the last one). A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from workflux.session import checkpoint_ready, new_run_folder

#: Bytes of text that a task works on at a time; a longer text is a block of its own.
BLOCK = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared work folder as Parquet: smaller than a checkpoint, and read by column."""
    checkpoint_ready(rows.sparkSession)
    rows.write.parquet(folder := new_run_folder(rows.sparkSession, "rows"), compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the bounds of its rows."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(bounds) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batches cut into runs of rows with about BLOCK bytes of text, each with its bytes and bounds."""
    for batch in batches:
        data, bounds = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK, "right")) - 1)
            yield batch.slice(at, to - at), data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and its row."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    first[bounds[full]] = inside[bounds[full]]
    last[bounds[full + 1] - 1] = inside[bounds[full + 1] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: the sum of its bytes, each times a random number for its place."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    width = ends - starts
    begin = np.cumsum(width) - width
    place = np.arange(width.sum()) - np.repeat(begin, width)
    factor = mix(np.arange(1, width.max() + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    letters = data[place + np.repeat(starts, width)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * factor[place], begin) + width.astype(np.uint64))


def row_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many bytes of each row are flagged."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def letters(data: np.ndarray) -> np.ndarray:
    """Flags the first byte of every code point."""
    return (data & 0xC0) != 0x80


def white(data: np.ndarray) -> np.ndarray:
    """Flags the bytes between words."""
    return _SPACE[data]
