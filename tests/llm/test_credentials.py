import random
import re

from workflux.llm.credentials import find_credentials

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _strong(text):
    """The spans that count by themselves, by a plain search."""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_strong_spans_match_a_plain_search(spark):
    rng = random.Random(9)
    # All of these are made up for the test.
    bits = ["token", "API_KEY", "apikey", "Secret", "=", " = ", ": ", '"', "'", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef", "deadbeef", "é", "😀", "\n", " ", "x.y-z/w+q=", "ſecret", "abcdefghijkl"]
    texts = [None, "", "token = token: 'abcdefghijklmnop'", "aé" * 50_000 + "AKIA" + "Z" * 16 + " b" * 50_000]
    texts += ["".join(rng.choice(bits) for _ in range(rng.randrange(60))) for _ in range(500)]
    docs = spark.createDataFrame([(i % 490, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = [(r.doc_id, [tuple(s) for s in r.spans if s.kind in ("assign", "access", "hex")]) for r in find_credentials(docs).collect()]
    assert sorted(got) == sorted((i % 490, _strong(t or "")) for i, t in enumerate(texts))


def test_weak_parts_need_company(spark):
    key = "aB3/" * 10  # made up, like the logins and addresses below
    texts = {
        1: f"the key {key} alone", 2: f"user: bob then {key}", 3: "user: bob " + "so " * 100 + key, 4: "see https://example.com/a",
        5: "https://example.com/a user=bob password=hunter2", 6: "password=hunter2 alone",
    }
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_credentials(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {1: [], 2: ["login", "key"], 3: [], 4: [], 5: ["endpoint", "login", "pass"], 6: []}


def test_no_rows(spark):
    assert find_credentials(spark.createDataFrame([], "doc_id long, text string")).count() == 0
