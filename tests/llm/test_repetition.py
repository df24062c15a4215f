import random
import re

import numpy as np

from workflux.llm.repetition import covered, repeated_lengths, repetition_rules
from workflux.llm.texts import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lengths(words):
    """Longest passage from each word that occurs elsewhere, by comparing all pairs."""
    out = [0] * len(words)
    for i in range(len(words)):
        for j in set(range(len(words))) - {i}:
            k = 0
            while max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            out[i] = max(out[i], k)
    return [x if x >= 3 else 0 for x in out]


def test_lengths_match_all_pairs():
    rng = random.Random(2)
    for _ in range(150):
        docs = [[rng.randrange(4) for _ in range(rng.choice([0, 1, 3, 5, 40]))] for _ in range(4)]
        words = np.array([x for d in docs for x in d], np.uint64)
        row = np.array([i for i, d in enumerate(docs) for _ in d], np.int64)
        assert list(repeated_lengths(words, row)) == [x for d in docs for x in _lengths(d)]


def test_windows_of_similar_hashes_are_told_apart():
    words = np.random.default_rng(4).integers(0, 2**62, 20_000).astype(np.uint64)
    words = words[np.argsort(mix(words))]
    twins = np.flatnonzero(np.diff(mix(words) >> np.uint64(42)) == 0)[[0, 10, 20]]
    text = np.concatenate([words[twins], words[:1] + np.uint64(1), words[twins + 1]])
    assert len(set(text.tolist())) == 7
    assert not repeated_lengths(text, np.zeros(7, np.int64)).any()


def test_measures(spark):
    rng = random.Random(3)
    plain = " ".join(f"word{rng.randrange(10**6)}" for _ in range(200))
    passage = " ".join(f"ü{i}" for i in range(101))
    texts = [None, "", " \t\n", plain, plain + "\n" + plain, passage + " x " + passage + " " + plain * 3, "a\nb\na\n\n\na \na",
             "$<|> é é \x85", ("again " * 60).strip(), plain + " a b c a b c", "long " + "x" * 5_000_000]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    got = {r.doc_id: r for r in repetition_rules(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        row = got[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(twice))
        assert row.base_failed == (len(words) < 50 or 100 * len(twice) > 50 * len(words))
    assert [i for i, r in got.items() if r.kept] == [3, 9]
    assert got[4].longest_repeat == 200 and got[8].longest_repeat == 59


def test_union_of_spans():
    assert list(covered(np.array([0, 3, 2, 0, 0, 2, 0, 0]), 2)) == [False, True, True, True, False, True, True, False]
