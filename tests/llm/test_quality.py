import random

import numpy as np
from pyspark.sql import functions as F

from workflux.llm import quality
from workflux.llm.quality import measures, quality_scores


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(1500):  # made-up prose, and junk that repeats words or adds symbols
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(5, 120))]
        good = rng.random() < 0.7
        if not good:
            words = [w for w in words for _ in range(4)] if i % 2 else [w + "###" for w in words]
        rows.append((i, " ".join(words), 1))
        labels.append((i, int(good), "x"))
    odd = [(2000, None, 0), (2001, "", 0), (2002, "x" * 3_000_000, 0), (2002, "again", 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score int")
    known = spark.createDataFrame([*labels, (2001, None, "x"), (None, 1, "x"), (9999, 1, "x")], "doc_id long, quality int, text string")
    got = quality_scores(docs, known, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    right = [(r.score >= 0.3) == labels[r.doc_id][1] for r in got if r.doc_id < 1500 and r.doc_id % 3 == 0]
    assert len(right) == 500 and np.mean(right) > 0.97


def test_features_fit_like_the_exact_kernel():
    rng = np.random.default_rng(2)
    x, new = rng.normal(size=(400, 6)), rng.normal(size=(200, 6))
    y = (np.sin(x[:, 0]) + x[:, 1] * x[:, 2] / 4 > 0).astype(float)
    kernel = lambda a, b: np.exp(-((a[:, None] - b[None]) ** 2).sum(axis=2) / (2 * quality.WIDTH**2)) + 1
    exact = kernel(new, x) @ np.linalg.solve(kernel(x, x) + 0.4 * np.eye(len(x)), y)
    waves = lambda rows: quality._waves(rows, np.zeros(6), np.ones(6), 7)
    weights = np.linalg.solve(waves(x).T @ waves(x) + 0.4 * np.eye(quality.FEATURES + 1), waves(x).T @ y)
    assert np.corrcoef(exact, waves(new) @ weights)[0, 1] > 0.97


def test_few_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for rows, score in (([], 0.5), ([(1, 1)], 1.0)):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        assert [r.score for r in quality_scores(docs, labels).collect()] == [score] * 2
        assert quality_scores(docs.limit(0), labels).count() == 0


def test_empty_texts_measure_zero():
    assert not measures(np.zeros(0, np.uint8), np.zeros(3, np.int64)).any()
