import random

import numpy as np

from workflux.llm import decontamination
from workflux.llm.decontamination import benchmark_leaks


def _distance(item, text):
    """Fewest edits from the item to any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_match_full_alignment(spark):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcde") for _ in range(n))
    items = [(i, letters(rng.randrange(40, 120))) for i in range(12)] + [(50, None), (51, "short"), (52, "")]
    rows = []
    for i in range(120):  # made-up documents: an item with some letters changed, added or lost, between other letters
        text = list(rng.choice(items[:12])[1])
        for _ in range(rng.choice([0, 1, 3, 5, 12])):
            at = rng.randrange(len(text))
            text[at : at + 1] = rng.choice(["", "x", "yz"])
        rows.append((i, letters(rng.randrange(0, 200)) + "".join(text) + letters(rng.randrange(0, 60))))
    rows += [(200, None), (201, ""), (202, "é" * 9 + " " + items[0][1].upper().replace("A", "A,\n ") + ".")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string").coalesce(2)
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {}
    for doc, text in rows[:-1]:
        for item, other in items[:12]:
            found = _distance(other, text or "")
            if found <= min(int(len(other) * 0.08), (len(other) - 8) // 8):
                want[doc, item] = found
    leaked = got.pop((202, 0))
    assert {k: r.edits for k, r in got.items()} == want and len(want) > 50
    assert (leaked.start, leaked.end, leaked.edits) == (10, len(rows[-1][1]) - 1 - 3 * items[0][1].endswith("a"), 0)


def test_long_texts_are_searched_in_parts(monkeypatch):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abc"), n)) for n in rng.integers(40, 400, 60)]
    parts = [np.frombuffer(texts[i][: rng.integers(30, 400)].encode(), np.uint8) for i in rng.integers(0, 60, 200)]
    items, text = decontamination.Items(texts, 0.08, 40), np.concatenate(parts)
    found = lambda: sorted(zip(*(x.tolist() for x in items.candidates(text)), strict=True))
    whole, most, bands = found(), [], items._bands
    monkeypatch.setattr(decontamination, "ENTRIES", 500)
    monkeypatch.setattr(items, "_bands", lambda *x: most.append(len(bands(*x))) or bands(*x))
    assert found() == whole and len(whole) > 50
    assert len(most) > 10 and max(most) < 2000


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "word " * 30)], none.schema)
    assert benchmark_leaks(none, some).count() == benchmark_leaks(some, none).count() == 0
