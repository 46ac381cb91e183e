"""Repairs the structure of conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  The edits come from a Viterbi search over the states of
that form.  Each state's survivor is a chain of back-pointers; chains that nobody
continues are dropped by reference counts, and as soon as all survivors share an
ancestor, the edits up to it are settled and leave the task.  So memory holds only the
turns about which the survivors still disagree, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.batches import record_batches

RETYPE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# The form as an automaton: what follows nothing, a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
COMPLETE = {START, ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
PAIRS = {"su", "ua", "au"}

EDITS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("edit", pa.string()),
        ("role", pa.string()),
        ("text", pa.string()),
        ("fault", pa.string()),
        ("illegal", pa.bool_()),
        ("cost", pa.int64()),
    ]
)


def _inserted(state: int) -> Iterator[tuple[int, int]]:
    """States reached by inserting turns only, with the number of turns."""
    seen, steps = {state}, 0
    while True:
        yield state, steps
        state = NEXT[state]["a" if state == USER else "u"]
        steps += 1
        if state in seen:
            return
        seen.add(state)


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """Best edits of one turn between any two states, inserts before it included:
    (state before, cost, state after, edits)."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in NEXT:
        for state, steps in _inserted(before):
            options = [("D", DELETE, state)]
            if fault not in (BLANK, DUPLICATE):
                extra = CUT_SHORT if fault == TRUNCATED else 0
                if initial in NEXT[state]:
                    options.append(("K", extra, NEXT[state][initial]))
                options += [("R", RETYPE + extra, after) for after in NEXT[state].values() if after in ROLES]
            for edit, cost, after in options:
                option = (steps * INSERT + cost, "I" * steps + edit)
                best[before, after] = min(option, best.get((before, after), option))
    return [(before, cost, after, edits) for (before, after), (cost, edits) in sorted(best.items())]


MOVES = {(i, f): _moves(i, f) for i, f in product(("s", "u", "a", ""), (None, BLANK, DUPLICATE, TRUNCATED))}


class _Node:
    """The edits of one turn on some survivor's chain."""

    __slots__ = ("parent", "children", "edits", "turn", "before")

    def __init__(self, parent, edits="", turn=None, before=START):
        self.parent, self.edits, self.turn, self.before = parent, edits, turn, before
        self.children: list[_Node] = []


class Repair:
    """The search over one conversation: ``add`` its turns, then ``finish``; both
    yield the edits that are settled."""

    def __init__(self):
        self.root = _Node(None)
        # state: (cost, rank, chain).  Ranks put the survivors' whole edit strings in
        # order.  No string is the start of another, as each ends in the edit of the
        # same turn, so longer strings compare by their ranks first.
        self.survivors = {START: (0, 0, self.root)}

    def add(self, turn: dict) -> Iterator[tuple]:
        initial = (turn["role"] or "")[:1]
        best: dict[int, tuple] = {}
        for before, cost, after, edits in MOVES[initial if initial in ("s", "u", "a") else "", turn["fault"]]:
            if before in self.survivors:
                total, rank, _ = self.survivors[before]
                option = (total + cost, rank, edits, before)
                if after not in best or option < best[after]:
                    best[after] = option
        old = self.survivors
        self.survivors = {}
        order = sorted(best, key=lambda state: best[state][1:3])
        for rank, state in enumerate(order):
            cost, _, edits, before = best[state]
            parent = old[before][2]
            node = _Node(parent, edits, turn, before)
            parent.children.append(node)
            self.survivors[state] = (cost, rank, node)
        for _, _, node in old.values():
            self._drop(node)
        yield from self._settled()

    def _drop(self, node: _Node) -> None:
        """Remove a chain that no survivor continues."""
        while not node.children and node is not self.root:
            node.parent.children.remove(node)
            node = node.parent

    def _settled(self) -> Iterator[tuple]:
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield from _edits(self.root)

    def finish(self) -> Iterator[tuple]:
        ends = []
        for state, (cost, rank, node) in self.survivors.items():
            steps = next(n for reached, n in _inserted(state) if reached in COMPLETE)
            ends.append((cost + steps * INSERT, rank, state, steps, node))
        _, _, state, steps, node = min(ends, key=lambda end: end[:2])
        chain = []
        while node is not self.root:
            chain.append(node)
            node = node.parent
        for node in reversed(chain):
            yield from _edits(node)
        yield from _inserts(state, steps)


def _inserts(state: int, steps: int) -> Iterator[tuple]:
    for reached, n in _inserted(state):
        if 0 < n <= steps:
            yield None, "I", ROLES[reached], "", None, False, INSERT


def _edits(node: _Node) -> Iterator[tuple]:
    """Rows (without conv_id) for the edits of one turn."""
    steps, edit, turn = len(node.edits) - 1, node.edits[-1], node.turn
    yield from _inserts(node.before, steps)
    state = next(s for s, n in _inserted(node.before) if n == steps)
    role, text = turn["role"], turn["text"]
    cost = CUT_SHORT if turn["fault"] == TRUNCATED else 0
    if edit == "D":
        cost = DELETE
    elif edit == "R":
        role = ROLES[next(s for s in NEXT[state].values() if s in ROLES)]
        cost += RETYPE
    yield turn["turn"], edit, role, text, turn["fault"], turn["illegal"], cost


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    conversation, repair, previous = None, None, ""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            for turn in batch.slice(at, 1024).to_pylist():
                if repair is None or turn["conv_id"] != conversation:
                    if repair:
                        yield from ((conversation, *edit) for edit in repair.finish())
                    conversation, repair, previous = turn["conv_id"], Repair(), None
                initial = (turn["role"] or "")[:1]
                turn["illegal"] = previous is not None and previous + initial not in PAIRS
                previous = initial
                yield from ((conversation, *edit) for edit in repair.add(turn))
    if repair:
        yield from ((conversation, *edit) for edit in repair.finish())


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row per edit in order.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns go by number, nulls first; of equal numbers by role, then text.  A role
    counts by its first letter (s, u or a).  A turn's ``fault`` is the first that
    applies: ``blank`` (no text but white space), ``duplicate`` (role and text of an
    earlier turn) or ``truncated`` (text that doesn't end in a full stop, question or
    exclamation mark).

    ``edit`` is K (keep), R (another role), D (delete) or I (an empty turn inserted,
    with a null ``turn``).  Blank and duplicate turns are always deleted.  Of equally
    cheap repairs the one with the least string of edits is taken.  ``role`` and
    ``text`` are those after the edit, and of deleted turns those before it.
    ``illegal`` marks turns whose role can't follow that of the turn before.

    Null roles and texts count as empty; rows without ``conv_id`` belong to no
    conversation and are left out; an empty table gives no rows.  The rows of a
    conversation lie together and in order in one partition.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    fault = (
        F.when(last == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    ordered = (
        turns.withColumn("fault", fault)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", F.col("fault").eqNullSafe(DUPLICATE))
    )
    return ordered.mapInArrow(
        lambda batches: record_batches(_repaired(batches), EDITS),
        "conv_id bigint, turn bigint, edit string, role string, text string, fault string, illegal boolean, cost bigint",
    )


REPORT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    conversation = report = None
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            for edit in batch.slice(at, 1024).to_pylist():
                if report is None or edit["conv_id"] != conversation:
                    if report:
                        yield (conversation, *report.row())
                    conversation, report = edit["conv_id"], _Report()
                report.add(edit)
    if report:
        yield (conversation, *report.row())


class _Report:
    def __init__(self):
        self.first = self.last = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.audit: list[str] = []
        self.digest, self.kept = hashlib.sha256(), 0

    def add(self, edit: dict) -> None:
        turn = edit["turn"]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if edit["fault"]:
            self.faults[edit["fault"]] += 1
        self.illegal += edit["illegal"]
        self.cost += edit["cost"]
        self.audit.append(edit["edit"])
        if edit["edit"] != "D":
            line = f"{edit['role']}:{edit['text']}"
            self.digest.update(("\n" * (self.kept > 0) + line).encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits, as ``repair_conversations`` returns them.

    Columns: ``gaps`` (numbers missing between its first and last turn), the counts of
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` turns, ``cost``, ``audit``
    (the edits as one string) and ``repaired_sha256`` (of the lines ``role:text``).
    """
    return edits.mapInArrow(
        lambda batches: record_batches(_reports(batches), REPORT),
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string",
    )
