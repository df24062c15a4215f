"""Quality scores of documents from random Fourier features of text statistics.

Every document is measured once: lengths, letters, symbols, repetition. Random Fourier features of the standardised
measures approximate a Gaussian kernel, and ridge regression on them fits the labels. Tasks add up the normal equations
over their rows, and Spark sums these per cell, so the driver gets one small matrix however many labels there are.
Isotonic regression on labelled rows that the fit hasn't seen turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflux.llm.repetition import covered, repeated_lengths
from workflux.llm.texts import blocks, letters, row_sums, white, word_hashes, word_spans
from workflux.session import checkpoint_ready

#: Random features, the kernel's width in standard deviations of a measure, and the ridge penalty per labelled row.
FEATURES, WIDTH, PENALTY = 128, 4.0, 1e-4

#: The score from which a document is taken for a good one.
ACCEPTED = 0.3

_FLAGS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "digit": b"0123456789", "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "stop": b".?", "comma": b",;:",
    "loud": b"!", "bar": b"|", "symbol": b"#*$%&<>_=+~^@\\/{}[]", "line": b"\n",
}.items()}


def measures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of statistics for each text; all are 0 for an empty one."""
    rows = len(bounds) - 1
    starts, ends, row = word_spans(data, bounds)
    hashes = word_hashes(data, starts, ends)
    words = np.bincount(row, minlength=rows)
    per_word = lambda x: x / np.maximum(words, 1)
    chars = row_sums(letters(data) & ~white(data), bounds)
    width = (ends - starts).astype(float)
    mean = per_word(np.bincount(row, width, rows))
    spread = np.sqrt(np.maximum(0, per_word(np.bincount(row, width**2, rows)) - mean**2))
    again = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    lengths = repeated_lengths(hashes, row)
    longest = np.zeros(rows)
    np.maximum.at(longest, row, lengths)
    distinct = np.unique(hashes ^ (row.astype(np.uint64) << np.uint64(32)), return_index=True)[1]
    return np.column_stack([
        np.log1p(words), per_word(chars), np.log1p(spread), per_word(np.bincount(row[distinct], minlength=rows)) * np.minimum(1, words / 50),
        per_word(np.bincount(row[1:][again], minlength=rows)), np.log1p(longest),
        per_word(np.bincount(row[covered(np.minimum(lengths, 3), 3)], minlength=rows)),
        *(np.sqrt(row_sums(f[data], bounds) / np.maximum(chars, 1)) for f in _FLAGS.values()),
        row_sums(data >= 128, bounds) / np.maximum(chars, 1),
    ])


def _waves(x: np.ndarray, centre: np.ndarray, scale: np.ndarray, seed: int) -> np.ndarray:
    """Random Fourier features of measured rows, and a constant."""
    rng = np.random.default_rng(seed)
    direction, phase = rng.normal(0, 1 / WIDTH, (x.shape[1], FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES)
    x = np.clip((x - centre) / scale, -8, 8)
    return np.column_stack([np.cos(x @ direction + phase) * np.sqrt(2 / FEATURES), np.ones(len(x))])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.zeros((0, 1))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_column: str = "doc_id", label: str = "quality", text: str = "text", seed: int = 7) -> DataFrame:
    """`score`, from 0 to 1, for every document: the calibrated probability that its label is 1.

    Labels join by id. Only rows where `learn_from` (a condition on the id; all by default) holds are learnt from; null
    labels and labels without a document are ignored. Four fifths of them fit the ridge, the rest calibrates it. Where all
    labels are equal that label's score is given, and 0.5 without labels. Null texts count as empty, and repeated rows are
    scored one by one. Other columns are ignored.
    """
    checkpoint_ready(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(measures(data, bounds)), pa.list_(pa.float64()))], names=[id_column, "x"])

    measured = docs.select(id_column, docs[text].alias("text")).mapInArrow(measure, f"`{id_column}` {kind}, x array<double>").checkpoint()
    known = labels.select(id_column, F.col(label).cast("double").alias("y")).where("y is not null")
    known = measured.join(known if learn_from is None else known.where(learn_from), id_column)
    known = known.select("x", "y", (F.pmod(F.xxhash64(id_column), F.lit(5)) == 0).alias("held")).checkpoint()
    width = len(measures(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0])
    total = known.agg(F.count("*"), F.avg("y"), F.array(*(F.avg(F.col("x")[i]) for i in range(width))), F.array(*(F.stddev_pop(F.col("x")[i]) for i in range(width)))).first()
    if not total[0] or total[1] in (0.0, 1.0):
        return measured.select(id_column, F.lit(total[1] if total[0] else 0.5).alias("score"))
    centre, scale = np.array(total[2]), np.maximum(np.array(total[3]), 1e-3)
    n = FEATURES + 2  # the features, the constant and the label

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.zeros((n, n))
        for batch in batches:
            if batch.num_rows:
                rows = np.column_stack([_waves(_matrix(batch.column("x")), centre, scale, seed), batch.column("y").to_numpy()])
                added += rows.T @ rows
        if added.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n * n)), pa.array(added.ravel())], names=["cell", "value"])

    cells = known.where("not held").select("x", "y").mapInArrow(equations, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    normal = np.zeros(n * n)
    for cell, value in cells:
        normal[cell] = value
    normal = normal.reshape(n, n)
    weights = np.linalg.solve(normal[:-1, :-1] + PENALTY * max(1.0, normal[-2, -2]) * np.eye(n - 1), normal[:-1, -1])

    def fitted(knots: np.ndarray, heights: np.ndarray, kept: str):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    raw = _waves(_matrix(batch.column("x")), centre, scale, seed) @ weights
                    yield pa.RecordBatch.from_arrays([batch.column(kept), pa.array(np.clip(np.interp(raw, knots, heights), 0, 1))], names=[kept, "score"])
        return score

    line = np.array([0.0, 1.0])
    held = known.where("held").select("y", "x").mapInArrow(fitted(line, line, "y"), "y double, score double")
    # Scores to three digits, so that the calibration's size doesn't follow the number of labels.
    steps = held.groupBy(F.round("score", 3).alias("score")).agg(F.avg("y").alias("y"), F.count("*").cast("double").alias("rows"))
    knots, heights = line, line
    if not steps.isEmpty():
        model = IsotonicRegression(featuresCol="score", labelCol="y", weightCol="rows").fit(steps)
        knots, heights = model.boundaries.toArray(), model.predictions.toArray()
    return measured.mapInArrow(fitted(knots, heights, id_column), f"`{id_column}` {kind}, score double")
