import random
from functools import lru_cache

import pytest

from workflux.llm import conversations
from workflux.llm.conversations import cheapest_edits, repair_reports, repaired_turns


def _plain(initials, doomed, late):
    """The cheapest edits by trying all of them; `due` is the role that has to follow, `s` and `e` also allow what they say."""
    due_after = {"u": "a", "a": "e"}

    @lru_cache(None)
    def best(at, due, inserted):
        found = [(0, "")] if at == len(initials) and due in ("start", "e") else []
        now = "a" if due == "a" else "u"

        def add(cost, edit, rest):
            found.append((cost + rest[0], edit + rest[1]))

        if inserted < 3:
            add(3, "I", best(at, due_after[now], inserted + 1))
        if at < len(initials):
            add(4, "D", best(at + 1, due, 0))
            if not doomed[at]:
                if initials[at] == now:
                    add(3 * late[at], "K", best(at + 1, due_after[now], 0))
                elif initials[at] == "s" and due == "start":
                    add(3 * late[at], "K", best(at + 1, "s", 0))
                add(3 + 3 * late[at], "R", best(at + 1, due_after[now], 0))
        return min(found, default=(10**9, ""))

    return best(0, "start", 0)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_edits_equal_trying_all(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(1500):
        turns = "".join(rng.choices("uas ", [5, 5, 1, 1], k=rng.randrange(14)))
        doomed = [rng.random() < 0.2 for _ in turns]
        late = [not d and rng.random() < 0.3 for d in doomed]
        assert cheapest_edits(turns, doomed, late) == _plain(turns, tuple(doomed), tuple(late))[1], (turns, doomed, late)


def test_long_conversation():
    rng = random.Random(1)
    turns = "".join(rng.choice("uua") for _ in range(3500))
    nothing = [False] * len(turns)
    edits = cheapest_edits(turns, nothing, nothing)
    assert sum(e != "I" for e in edits) == len(turns)
    monotone = cheapest_edits("ua" * 1700, [False] * 3400, [False] * 3400)
    assert monotone == "K" * 3400


# Made-up chat turns.
CHAT = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 4, "assistant", "Good day"),
    (2, None, "assistant", " \n"), (3, 7, "user", "Why?"), (3, 7, "assistant", "So."), (None, 1, None, None),
]


def test_turns_and_reports(spark):
    table = spark.createDataFrame([(*r, 1, "x") for r in CHAT], "conv_id long, turn int, role string, text string, number int, digest string").repartition(3)
    got = {(r.conv_id, r.number): (r.turn, r.role, r.text, r.edit, r.fault) for r in repaired_turns(table).collect()}
    assert got == {
        (1, 0): (0, "system", "Be kind.", "K", None), (1, 1): (1, "user", "Hello?", "K", None), (1, 2): (2, "user", "Hello?", "D", "duplicate"), (1, 3): (4, "assistant", "Good day", "K", "truncated"),
        (2, 0): (None, "assistant", " \n", "D", "blank"), (None, 0): (1, "", "", "D", "blank"),
        (3, 0): (None, "user", "", "I", None), (3, 1): (7, "assistant", "So.", "K", None), (3, 2): (7, "user", "Why?", "K", None), (3, 3): (None, "assistant", "", "I", None),
    }
    reports = {r.conv_id: tuple(r)[1:8] for r in repair_reports(table).collect()}
    assert reports[1] == (1, 0, 1, 1, 1, 7, "KKDK")
    assert reports[2] == (0, 1, 0, 0, 0, 4, "D") and reports[None] == (0, 1, 0, 0, 0, 4, "D")
    assert reports[3] == (0, 0, 0, 0, 0, 6, "IKKI")


def test_no_turns(spark):
    assert repair_reports(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
