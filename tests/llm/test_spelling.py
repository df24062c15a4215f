import random
from collections import Counter

import pytest

from workflux.llm.spelling import spelling_forms


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(words, shortest, rarest, ratio):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= shortest and n >= rarest}
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("letters", ["ab", "aбé𐐀"])
def test_equals_comparing_all_words(spark, letters):
    rng = random.Random(len(letters))
    words = [None, ""] + ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 6))) for _ in range(60)]
    words = [w for w in words for _ in range(int(1 / rng.random()) % 60 + 1)]
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, prefix string")
    got = spelling_forms(table, shortest=2, rarest=2, ratio=2)
    assert {tuple(r) for r in got.collect()} == _plain(words, 2, 2, 2)
    assert got.count() == len({r.word for r in got.collect()})


def test_chain_of_forms_ends_at_one_root(spark):
    # Made-up misspellings, each five times rarer than the one before.
    words = ["colours"] * 625 + ["colour"] * 125 + ["colurs"] * 25 + ["clurs"] * 5 + ["unrelated"]
    got = {r.word: (r.form, r.root) for r in spelling_forms(spark.createDataFrame([(w,) for w in words], "word string"), shortest=5).collect()}
    assert got == {"colours": (None, "colours"), "colour": ("colours", "colours"), "colurs": ("colours", "colours"), "clurs": ("colurs", "colours")}


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
