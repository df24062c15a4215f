"""Quality rule on repeated passages inside a document, found with a suffix array over its words.

The suffixes of a document, sorted, put every passage that occurs twice next to its other occurrences. Their longest
common prefixes give, for each word, the longest repeated passage that starts there. The union of these passages is the
repeated part of the document. A document fails when that part covers too much of it or when one passage is too long.

The sort runs over blocks of many documents at once. It starts from windows of WINDOW words and doubles the compared
length in each round, with only those suffixes left that still have a twin, so ordinary text drops out at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from workflux.llm.texts import blocks, letters, mix, row_sums, white, word_hashes, word_spans

#: Words in the windows from which the sort starts; shorter repeats don't count.
WINDOW = 3

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, n_covered_words long, longest_repeat long"


def repeated_lengths(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and occurs again in the same row.

    Passages under WINDOW words count as 0. Occurrences may overlap. `words` holds any 64-bit number per word.
    """
    n, longest = len(words), np.zeros(len(words), np.int64)
    if n < WINDOW + 1:
        return longest
    own = mix(words + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    word = np.append(np.unique(own, return_inverse=True)[1] + 1, np.zeros(WINDOW - 1, np.int64))
    start = word[:n]
    for i in range(1, WINDOW):  # ranks instead of hashes, so that only equal windows get equal numbers
        start = np.unique(start, return_inverse=True)[1] * (n + 1) + word[i : n + i]
    order = np.argsort(start)
    rank = _ranks(start[order], order, np.zeros(n, np.int64))
    levels, width = [rank], WINDOW
    suffixes = np.flatnonzero(_tied(rank))
    active = suffixes
    while len(active):
        key = rank[active] * (n + 1) + np.where(active + width < n, rank[np.minimum(active + width, n - 1)] + 1, 0)
        order = np.argsort(key)
        rank = rank.copy()
        rank[active[order]] = _ranks(key[order], active[order], rank)[active[order]]
        levels.append(rank)
        active = active[_tied(rank, active)]
        width *= 2
    array = suffixes[np.argsort(rank[suffixes])]
    one, other = array[:-1], array[1:]
    twins = levels[0][one] == levels[0][other]
    one, other = one[twins], other[twins]
    common = np.zeros(len(one), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = one + common, other + common
        same = (a < n) & (b < n)
        same[same] = levels[k][a[same]] == levels[k][b[same]]
        common += same * (WINDOW << k)
    more = np.ones(len(one), bool)
    for _ in range(WINDOW - 1):
        a, b = one + common, other + common
        more &= (a < n) & (b < n)
        more[more] = own[a[more]] == own[b[more]]
        common += more
    np.maximum.at(longest, one, common)
    np.maximum.at(longest, other, common)
    return longest


def _ranks(keys: np.ndarray, at: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Ranks of sorted suffixes: equal keys share one, and each group keeps its place among the suffixes ranked before."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    group = np.ones(len(keys), bool)
    group[1:] = before[at[1:]] != before[at[:-1]]
    place = np.arange(len(keys))
    head = np.maximum.accumulate(np.where(new, place, 0))
    first = np.maximum.accumulate(np.where(group, place, 0))
    rank = before.copy()
    rank[at] = before[at] + head - first
    return rank


def _tied(rank: np.ndarray, active: np.ndarray | None = None) -> np.ndarray:
    """Which suffixes share their rank with another."""
    own = rank if active is None else rank[active]
    return np.bincount(own, minlength=len(rank))[own] > 1


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Flags the words inside a passage of `least` words or more; `lengths` has the passage that starts at each word."""
    n = len(lengths)
    begin = np.flatnonzero(lengths >= least)
    edge = np.bincount(begin, minlength=n + 1) - np.bincount(begin + lengths[begin], minlength=n + 1)
    return np.cumsum(edge)[:n] > 0


def repetition_rules(docs: DataFrame, id_column: str = "doc_id", text: str = "text", least: int = 10, most_covered: float = 0.5, most_words: int = 100) -> DataFrame:
    """Measure every document and keep those without too much repetition.

    `kept` is false where passages of `least` words or more that occur twice in the document cover more than
    `most_covered` of its words, or where one has more than `most_words` words. It is also false where the document has
    under 50 words or windows of three words found twice hold more than half of its words (`base_failed`).
    One row comes out per row that goes in; a null or blank text has zeros everywhere and fails. Other columns of `docs`
    are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            rows = batch.num_rows
            starts, ends, row = word_spans(data, bounds)
            lengths = repeated_lengths(word_hashes(data, starts, ends), row)
            n_words = np.bincount(row, minlength=rows)
            repeated = np.bincount(row[covered(np.minimum(lengths, WINDOW), WINDOW)], minlength=rows)
            within = np.bincount(row[covered(lengths, least)], minlength=rows)
            longest = np.zeros(rows, np.int64)
            np.maximum.at(longest, row, lengths)
            raw = data.tobytes()
            lines = ([x for x in raw[a:b].split(b"\n") if x.strip()] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
            failed = (n_words < 50) | (100 * repeated > 50 * n_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (
                    n_words, row_sums(letters(data) & ~white(data), bounds), row_sums(_SYMBOL[data], bounds),
                    np.fromiter((len(x) - len(set(x)) for x in lines), np.int64, rows), repeated,
                    failed, ~failed & (within <= most_covered * n_words) & (longest <= most_words), within, longest,
                ))],
                names=[id_column, *(c.split()[0] for c in _COLUMNS.split(", "))],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, docs[text].alias("text")).mapInArrow(measure, f"`{id_column}` {kind}, {_COLUMNS}")
