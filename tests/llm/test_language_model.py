import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from workflux.llm import language_model as lm


def test_sequence_round_trip():
    rng = np.random.default_rng(1)
    for n, most in ((1, 1), (5, 3), (1000, 10), (1000, 10**6)):
        values = np.sort(rng.integers(0, most, n))
        at = rng.permutation(n)
        assert (lm.EliasFano(values, lm.Mapped())[at] == values[at]).all()


def gram(context: bytes, last: int) -> int:
    """An n-gram as the model's number: the context from its nearest byte back, then the last byte."""
    return int.from_bytes(context[::-1] + bytes([last]))


def plain_chance(after: dict[bytes, Counter], context: bytes, last: int) -> float:
    """Witten and Bell's smoothing, from how often each byte occurs after each context."""
    shorter = 1 / 256 if not context else plain_chance(after, context[1:], last)
    seen = after.get(context)
    return (seen[last] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter


def test_tries_equal_a_plain_model():
    rng = random.Random(2)
    text = bytes(rng.choices(b"abcd", (8, 4, 2, 1), k=400))
    counts, order = defaultdict(Counter), lm.ORDER
    for at in range(order - 1, len(text)):
        for k in range(order):
            counts[text[at - k : at]][text[at]] += 1
    seen = Counter(gram(text[at - order + 1 : at], text[at]) for at in range(order - 1, len(text)))
    keys = np.array(sorted(seen))
    times = np.array([seen[k] for k in keys.tolist()])
    short, back = np.unique(keys >> 8 * (order - lm.SHARED + 1) << 8 | keys & 255, return_inverse=True)
    trie = lm.Trie(keys, times, order, lm.SHARED, lm.Trie(short, np.bincount(back, times).astype(np.int64), lm.SHARED))
    for context in [text[at : at + order - 1] for at in range(0, 60, 3)] + [b"zzzzz", b"zzzab", b"zabca"]:
        got = trie.chance(np.array([gram(context, b) for b in range(256)]))
        assert math.isclose(got.sum(), 1, rel_tol=1e-3)
        assert all(math.isclose(got[b], plain_chance(counts, context, b), rel_tol=1e-3) for b in b"abcdz")


def test_base_scores_and_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(lm, "TOGETHER", 10_000)  # so that there are several blocks and tries
    monkeypatch.setattr(lm, "TRIE", 5_000)
    rng = random.Random(3)
    parts = ["an", "the", "ing", "ou", "er", "ti", "É", "so"]
    word = lambda: "".join(rng.choices(parts, k=rng.randrange(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randrange(1, 120))) for _ in range(300)] + [None, "", " \n", "The THE the\x85"]
    backwards = [(7000 + i, t[::-1], 1.0) for i, t in enumerate(texts[2:300:7])]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)] + backwards, "doc_id long, text string, score double")
    got = {r.doc_id: r for r in lm.language_model_scores(docs, (F.col("doc_id") % 7 != 2) & (F.col("doc_id") < 7000)).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    count = Counter(w for i, x in enumerate(tokens) if i % 7 != 2 for w in x)
    total = sum(count.values())
    for i, x in enumerate(tokens):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in x)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(x), sum(count[w] > 0 for w in x), total)
        assert math.isclose(got[i].base_score, base, abs_tol=1e-6)
    assert np.mean([got[i].score > got[7000 + k].score for k, i in enumerate(range(2, 300, 7))]) > 0.9


def test_scores_equal_a_plain_model(spark):
    texts = ["Ab  ab\tba", "", "a", "ab abba é", "zz top", None]
    normal = [b"\n" * (lm.ORDER - 1) + b"".join(w + b" " for w in (t or "").encode().lower().split()) + b"\n" for t in texts]
    places = range(lm.ORDER - 1, max(map(len, normal)))
    counts = defaultdict(Counter)
    for text in normal[:4]:
        for at in places[: len(text) - lm.ORDER + 1]:
            for k in range(lm.ORDER):
                counts[text[at - k : at]][text[at]] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.language_model_scores(docs, F.col("doc_id") < 4).collect()}
    for i, text in enumerate(normal):
        plain = sum(math.log10(plain_chance(counts, text[at - lm.ORDER + 1 : at], text[at])) for at in places[: len(text) - lm.ORDER + 1])
        assert math.isclose(got[i], plain, rel_tol=1e-3)


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.language_model_scores(docs.limit(0)).count() == 0
    assert lm.language_model_scores(docs, F.lit(False)).first().n_known == 0
