import random
import re
import textwrap

from workflux.llm.licences import SIGNS, known_texts, licence_notices


def test_notices_and_whole_texts(spark):
    mit = next(t for k, t in known_texts() if k == "MIT" and t.startswith("MIT"))
    texts = {
        1: "some prose\nreleased under the mit licence!", 2: f"Copyright (c) 2001 Somebody\n\n{mit.upper()}\n", 3: mit.replace("free of charge", "for a fee"),
        4: "Licensed under the Apache License v2.0.\nmore\n\nLicensed under CC-BY-NC 4.0", 5: None, 6: "", 7: "license\n\n\n", 8: "A long text on a license " * 9000,
    }
    docs = spark.createDataFrame([(*r, "x") for r in texts.items()] + [(1, texts[1], "x")], "doc_id long, text string, licence string")
    got = sorted((r.doc_id, r.licence, r.unit, r.at) for r in licence_notices(docs).collect())
    assert got == [
        (1, "MIT", "line", 1), (1, "MIT", "line", 1), (2, "MIT", "paragraph", 1), (2, "MIT", "text", 0),
        (4, "Apache-2.0", "line", 0), (4, "CC-BY-NC-4.0", "line", 3), (4, "CC-BY-NC-4.0", "paragraph", 1),
    ]


def test_whole_licences_in_any_wrapping(spark):
    long = [(k, t) for k, t in known_texts() if len(t) > 600]
    assert {k for k, _ in long} == {"MIT", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0"}
    docs = [(k, f"Copyright (c) 2001 Somebody\n\n{t}") for k, t in long]
    docs += [(k, "Copyright Somebody\n" + "\n".join(textwrap.fill(x, width) for x in t.split("\n"))) for k, t in long if len(t) < 3000 for width in range(60, 90, 3)]
    table = spark.createDataFrame([(i, *d) for i, d in enumerate(docs)], "doc_id long, name string, text string")
    got = licence_notices(table).where("unit = 'text'").collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(i, k) for i, (k, _) in enumerate(docs)]


def test_holders_named_in_bsd_licences(spark):
    bsd = next(t for k, t in known_texts() if k == "BSD-3-Clause" and t.startswith("Redistribution"))
    named = lambda *names: bsd.replace("the copyright holder nor", f"{names[0]} nor").replace("THE COPYRIGHT HOLDERS AND", f"{names[1]} AND").replace("THE COPYRIGHT HOLDER OR", f"{names[2]} OR")
    texts = [named("the University", "THE REGENTS", "THE REGENTS"), named("Example & Sons, Ltd.", "EXAMPLE & SONS, LTD.", "EXAMPLE & SONS, LTD."),
             named("the copyright holder", "THE COPYRIGHT HOLDERS", "THE COPYRIGHT OWNER"), bsd.replace("may be used", "must be used")]
    found = licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("unit = 'text'").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, "BSD-3-Clause") for i in range(3)]


def test_same_lines_as_a_plain_lookup(spark):
    """Notices in odd case, spacing and punctuation, among lines that aren't known, against a lookup word by word."""
    plain = lambda text: " ".join("".join(c if c.isalnum() else " " for c in text.lower()).replace("licence", "license").split())
    notices = [(k, t) for k, t in known_texts() if len(t) < 90 and "ersion" not in t and "http" not in t]
    lookup = {plain(t): k for k, t in notices}
    rng, docs = random.Random(4), []
    for i in range(60):
        lines = []
        for _, text in rng.sample(notices, 4):
            words = rng.choice([text, text.upper(), text.replace("icense", "icence")]).split(" ")
            if rng.random() < 0.4:
                words.insert(rng.randrange(len(words)), "not")
            lines.append(rng.choice(["# ", "", "* "]) + rng.choice([" ", "  ", " - "]).join(words) + rng.choice(["", ".", " */"]))
        docs.append((i, "\n".join(lines)))
    expected = [(i, lookup[plain(x)], at) for i, text in docs for at, x in enumerate(text.split("\n")) if plain(x) in lookup]
    got = licence_notices(spark.createDataFrame(docs, "doc_id long, text string")).where("unit = 'line'").collect()
    assert sorted((r.doc_id, r.licence, r.at) for r in got) == sorted(expected) and len(expected) > 100


def test_no_rows(spark):
    assert licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_known_texts_show_a_sign():
    assert all(re.search(SIGNS, text) for _, text in known_texts())
