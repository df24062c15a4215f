import random
import re

import pytest

from workflux.llm.repeated_passages import without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(docs, size):
    """Judge every window by looking for it in all documents with a smaller id."""
    texts = [(i is not None, i or 0, WORD.findall(t or "")) for i, t in docs]
    first = {}
    for known, i, words in texts:
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            first[window] = min(first.get(window, (known, i)), (known, i))
    out = []
    for (i, _), (known, number, words) in zip(docs, texts):
        gone = set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at : at + size])] < (known, number):
                gone |= set(range(at, at + size))
        out.append((i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [1, 3, 13])
def test_equals_a_search_for_every_window(spark, size):
    rng = random.Random(size)
    passages = [" ".join(rng.choice(["ä", "b", "çç", "𐐀", "e f"]) for _ in range(rng.randrange(1, 30))) for _ in range(12)]
    texts = [None, "", " \n", "b", "b " * 500, passages[0]] + [rng.choice([" ", "\n", "\t \x0b"]).join(rng.choices(passages, k=rng.randrange(1, 8))) for _ in range(150)]
    docs = [(rng.choice([None, *range(120)]), t) for t in texts]
    docs += docs[:9] + [(500, passages[1] + " " + passages[2])] * 3
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, id string, window int").repartition(5)
    got = without_repeated_passages(table, size=size).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got), key=str) == _plain(docs, size)


def test_factors_name_their_source(spark):
    words = [f"w{i}" for i in range(60)]
    docs = [(1, " ".join(words[:40])), (2, " ".join(words[30:])), (3, "new " + " ".join(words[5:25] + words[35:50]))]
    got = {r.doc_id: [tuple(f) for f in r.factors] for r in without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [], 3: [(1, 20, 1, 5), (21, 15, 2, 5)]}


def test_names_as_ids_and_no_rows(spark):
    text = " ".join(map(str, range(20)))
    got = without_repeated_passages(spark.createDataFrame([("b", text), ("a", text)], "name string, body string"), "name", "body")
    assert {r.name: r.n_removed for r in got.collect()} == {"a": 0, "b": 20}
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
