import random

from pyspark.sql import functions as F

from workflux.llm.near_duplicates import near_duplicate_classes


def _shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _classes(rows):
    """Brute force: compare all pairs and spread the smallest id."""
    sets, label = [_shingles(t or "") for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [(rows[i][0], min(rows[j][0] for j in range(len(rows)) if label[j] == label[i])) for i in range(len(rows))]


def test_classes_match_all_pairs(spark):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    rows, base = [], [text(n) for n in (8, 60, 150, 400)]
    for i in range(160):  # made-up documents: copies of a few texts with some words changed
        words = list(rng.choice(base)) if i % 2 else text(rng.randrange(1, 200))
        for _ in range(rng.choice([0, 1, 2, 8])):
            words[rng.randrange(len(words))] = "other"
        rows.append((i, " ".join(words)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "one two"), (905, "one  two"), (0, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"class_id": F.lit("x"), "key": F.lit(None)})
    got = near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id, r.class_id) for r in got) == sorted(_classes(rows))
    sizes = {r.class_id: r.class_size for r in got if 0 < r.class_id < 900}
    assert all(n == sum(r.class_id == c for r in got) for c, n in sizes.items())


def test_copies_with_different_repeated_lines(spark):
    rng = random.Random(6)
    rows = []
    for i in range(20):  # made-up documents: pairs with the same text around a line that each repeats
        text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(160))
        rows += [(2 * i + j, text + f" {i}a{j} {i}b{j} {i}c{j} {i}d{j} {i}e{j} {i}f{j} {i}g{j}" * 200) for j in (0, 1)]
    assert all(_class == i // 2 * 2 for i, _class in _classes(rows))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id) for r in got) == _classes(rows)


def test_no_rows(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
