"""Repair the order of speakers in conversations at the least cost.

A well-formed conversation has an optional system turn, then user and assistant turns in alternation, the assistant last;
or no turn at all. For every number of turns there is one such target. The turns are aligned to the targets by edit
distance (Wagner and Fischer): keep a turn, give it the other role, delete it, or insert an empty one. All targets end
alike, so one table, filled from the end, holds the costs of every length. Only cells that can cost less than a quick
repair are filled (Ukkonen's band).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
#: Turns that one table covers; a longer conversation takes several, so memory and time grow with its length only.
BLOCK = 1000

_WHITE = " \t\n\x0b\f\r"
_NEVER = 1 << 40
# Whether an odd number of turns is left in a target from a turn with this initial on.
_PLACE = {"a": 1, "u": 0}


def _quick_repair(initials: str, doomed: list[bool], late: list[bool]) -> int:
    """The cost of a simple repair beyond the deletions that have to be: insert what is missing, and give odd roles away."""
    cost, due = 0, ""
    for initial, gone, cut in zip(initials, doomed, late, strict=True):
        if not gone:
            odd = initial not in "ua"
            initial = (due or "u") if odd else initial
            cost += REROLE * odd + INSERT * (not odd and due not in ("", initial)) + TRUNCATED * cut
            due = "a" if initial == "u" else "u"
    return cost


def _costs(initials: str, doomed: list[bool], late: list[bool], after: list[int]) -> np.ndarray:
    """The least cost of the turns from each one on, by the number of target turns from there to the end.

    `after` has the costs behind these turns, for 0, an odd and an even number of target turns; they stand for 0, 1 and 2.
    A quick repair, with a turn inserted at either border, bounds what is worth looking at.
    """
    slack = _quick_repair(initials, doomed, late) + 3 * INSERT
    alive = np.cumsum([0] + [not gone for gone in reversed(doomed)])[::-1]
    number = np.arange(alive[0] + slack // INSERT + 4)
    inserted = INSERT * number
    cost = np.full((len(initials) + 1, len(number)), _NEVER)
    cost[-1, :3] = after
    for at in range(len(initials) - 1, -1, -1):
        low, high = max(0, alive[at] - slack // DELETE), alive[at] + slack // INSERT + 3
        best = cost[at + 1, low:high] + DELETE
        if not doomed[at]:
            one = max(low, 1)
            stay = cost[at + 1, one - 1 : high - 1] + TRUNCATED * late[at] + REROLE * (number[one:high] % 2 != _PLACE.get(initials[at], 2))
            best[one - low :] = np.minimum(best[one - low :], stay)
        cost[at, low:high] = np.minimum.accumulate(best - inserted[low:high]) + inserted[low:high]
    return cost


def cheapest_edits(initials: str, doomed: list[bool], late: list[bool]) -> str:
    """One letter for each edit, in order: Keep, Rerole, Delete or Insert. Of equally cheap ones, the first by ASCII.

    `initials` has the first letter of each turn's role. Turns that are `doomed` must go; ones that are `late` cost more if
    they stay.
    """
    size = len(initials)
    starts = range(0, size, BLOCK)
    after = {len(starts): [0, INSERT, 2 * INSERT]}

    @lru_cache(maxsize=2)
    def table(block: int) -> np.ndarray:
        part = slice(starts[block], starts[block] + BLOCK)
        return _costs(initials[part], doomed[part], late[part], after[block + 1])

    # behind_system: the least cost of the turns from each one on if a system turn stands before them.
    behind_system = np.full(size + 1, 2 * INSERT)
    for block in reversed(range(len(starts))):
        cost = table(block)
        after[block] = [int(cost[0, 0]), int(cost[0, 1::2].min()), int(cost[0, 2::2].min())]
        behind_system[starts[block] : starts[block] + len(cost) - 1] = cost[:-1, 2::2].min(axis=1)

    def edits(at: int, need: int, ends: list[int]) -> str:
        """The first edits by ASCII that cost `need` from turn `at` on, over all targets; `ends` as in `after`."""
        out = []
        for block in range(at // BLOCK, len(starts)):
            cost, first = table(block), starts[block]
            row = cost[at - first]
            left = np.flatnonzero(row == need)
            left = left[np.isin(np.where(left == 0, 0, 2 - left % 2), ends)]
            while at < first + len(cost) - 1:
                row, below = cost[at - first], cost[at - first + 1]
                some = left[left > 0]
                stay = below[some - 1] + TRUNCATED * late[at] + _NEVER * doomed[at]
                fits = some % 2 == _PLACE.get(initials[at], 2)
                for edit, found in (("D", left[below[left] + DELETE == need]), ("I", some[row[some - 1] + INSERT == need] - 1), ("K", some[fits & (stay == need)] - 1), ("R", some[stay + REROLE == need] - 1)):
                    if len(found):
                        break
                out.append(edit)
                at, left = at + (edit != "I"), found
                need = int(cost[at - first, left[0]])
            ends = left.tolist()
        return "".join(out) + "I" * ends[0]

    if not size:
        return ""
    # Turns before the system turn can only be deleted.
    system = np.full(size + 1, _NEVER)
    for at in range(size - 1, -1, -1):
        system[at] = min(system[at + 1] + DELETE, behind_system[at + 1] + TRUNCATED * late[at] if initials[at] == "s" and not doomed[at] else _NEVER)
    least, audits = min(after[0][0], after[0][2], int(system[0])), []
    if least in (after[0][0], after[0][2]):
        audits.append(edits(0, least, [0, 2]))
    if least == system[0]:
        at = 0
        while system[at] == system[at + 1] + DELETE:
            at += 1
        audits.append("D" * at + "K" + (edits(at + 1, int(behind_system[at + 1]), [2]) if at + 1 < size else "II"))
    return min(audits)


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of each conversation in order, all of them twice: first without their texts, then with them.

    So a task knows all faults of a conversation before its texts pass by, and never holds them together.
    """
    body = F.coalesce(turns[text], F.lit(""))
    rows = turns.select(turns[conversation].alias("conversation"), turns[turn].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"), F.unhex(F.sha2(body, 256)).alias("digest"), body.alias("text"))
    narrow = rows.select("conversation", "turn", "role", "digest", F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1)).alias("last"))
    return narrow.unionByName(rows, allowMissingColumns=True).repartition("conversation").sortWithinPartitions("conversation", F.col("text").isNotNull(), "turn", "role", "digest")


class _Conversation:
    """The faults of one conversation, then its edits."""

    def __init__(self) -> None:
        self.initials, self.faults, self.seen, self.edits = [], [], set(), None

    def add(self, role: str, digest: bytes, last: str) -> None:
        """Note the first fault of the next turn."""
        fault = "blank" if not last else "duplicate" if (role, digest) in self.seen else None if last in ".!?" else "truncated"
        self.seen.add((role, digest))
        self.initials.append(role[:1] or " ")
        self.faults.append(fault)

    def repair(self) -> None:
        """Choose the edits."""
        self.edits = cheapest_edits("".join(self.initials), [f in ("blank", "duplicate") for f in self.faults], [f == "truncated" for f in self.faults])
        self.done, self.turn, self.due = 0, 0, "user"

    def rows(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """The next turn after its edit, with the turns inserted around it."""
        while True:
            edit, number = self.edits[self.done], self.done
            self.done += 1
            new = self.due if edit in "IR" else role
            if edit != "D":
                self.due = "assistant" if new[:1] == "u" else "user"
            if edit == "I":
                yield number, None, new, "", edit, None, None
                continue
            yield number, turn, new, text, edit, self.faults[self.turn], role
            self.turn += 1
            break
        if self.turn == len(self.faults):
            for number in range(self.done, len(self.edits)):
                yield number, None, self.due, "", "I", None, None
                self.due = "assistant" if self.due == "user" else "user"


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with the `edit` it gets, and the turns to insert, numbered in order within their conversation.

    `fault` is the first that applies: blank, duplicate (its role and text stood before) or truncated (no full stop,
    question or exclamation mark at its end). Blank and duplicate turns are always deleted. `role` and `text` are those
    after the edit, `was` is the role before. Leave out the rows with edit D to get the repaired conversation.
    Turns without a number come first; turns with the same number are ordered by role, then by a digest of their texts. A
    null text or role counts as an empty one, and turns without a conversation form one of their own. Other columns are
    ignored. A conversation's rows come one after another in one partition.
    """
    rows = _turns(turns, conversation, turn, role, text)
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("conversation", "turn")}
    schema = f"`{conversation}` {kinds['conversation']}, number long, turn {kinds['turn']}, role string, text string, edit string, fault string, was string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = _Conversation()
        for batch in batches:
            out, source = [], []
            columns = (batch.column(c).to_pylist() for c in ("turn", "role", "digest", "last", "text"))
            for at, (number, who, digest, last, body) in enumerate(zip(*columns, strict=True)):
                if body is None:
                    if current.edits is not None:
                        current = _Conversation()
                    current.add(who, digest, last)
                    continue
                if current.edits is None:
                    current.repair()
                new = list(current.rows(number, who, body))
                out += new
                source += [at] * len(new)
            if out:
                fields = [pa.int64(), batch.schema.field("turn").type, *[pa.string()] * 5]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conversation").take(pa.array(source)), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), fields, strict=True))],
                    names=[conversation, "number", "turn", "role", "text", "edit", "fault", "was"],
                )

    return rows.mapInArrow(repair, schema)


def _report(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One report for each conversation whose repaired turns pass by."""
    digest = None
    for conversation, number, turn, role, text, edit, fault, was in rows:
        if number == 0:
            if digest is not None:
                yield own, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()
            own, gaps, faults, illegal, cost, audit = conversation, 0, {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, []
            digest, joint, last_turn, last_role = hashlib.sha256(), "", None, None
        audit.append(edit)
        cost += COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            gaps += turn - last_turn - 1 if last_turn is not None and turn > last_turn else 0
            illegal += last_role is not None and last_role[:1] + was[:1] not in ("su", "ua", "au")
            last_turn, last_role = turn, was
            if fault:
                faults[fault] += 1
        if edit != "D":
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
    if digest is not None:
        yield own, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_reports(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: what is wrong with it, and what `repaired_turns` does about it.

    `gaps` counts missing turn numbers, `illegal` neighbouring turns whose roles can't follow each other. `audit` has the
    initials of the edits, and `repaired_sha256` is a digest of the repaired turns, written as role:text on lines.
    """
    kind = turns.schema[conversation].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = f"`{conversation}` {kind}, {' long, '.join(names[:6])} long, audit string, repaired_sha256 string"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                kinds[:] = [batch.schema[0].type, *[pa.int64()] * 6, pa.string(), pa.string()]
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        for part in batched(_report(rows()), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), kinds, strict=True)], names=[conversation, *names])

    return repaired_turns(turns, conversation, turn, role, text).mapInArrow(report, schema)
