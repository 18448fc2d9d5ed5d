"""Repairing the order of speakers in damaged conversations at the least cost.

A whole conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant.  A repair keeps a turn (free),
gives it the role that is due (1), deletes it (2) or inserts an empty turn (5).
Blank and repeated turns must go, and a cut-off turn that stays costs 5 more.

What a repair costs depends only on each turn's role and fault, so a
conversation is reduced to a signature of one letter per turn.  The distinct
signatures, read from the end, form an automaton in which conversations that
end alike share nodes.  Sorting them by their reversed text puts shared endings
side by side: a task keeps the nodes of the ending at hand and works out the
cost-to-go and the best edits once per node and grammar state.  Only a node
whose signatures lie on the border of two tasks is worked out in both.

A conversation's turns are streamed in order, never held together; what is held
is one letter per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapforge.sources.storage import materialize, run_folder

SPACE = r"\x20\x09-\x0D"
DELETE_COST, REROLE_COST, INSERT_COST, CUT_OFF_COST = 2, 1, 5, 5
# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that is due in each state, and the state it leads to.
DUE = ("u", "u", "a", "u")
NEXT = (USER, USER, ASSISTANT, USER)
LEGAL = {"su", "ua", "au"}
# The signature letter of a turn that must go; others have their role's initial, in upper case if cut off.
GONE = "x"

# Cost-to-go and the edits that reach it, as a chain of (edit, chain), for each grammar state.
State = tuple[int, Any]
END: list[State] = [(0, None), (2 * INSERT_COST, ("I", ("I", None))), (INSERT_COST, ("I", None)), (0, None)]

OUTLINE = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
)


def _turns(turns: DataFrame, *more: Column) -> DataFrame:
    """(conv_id, turn, role, seen, ...): ``seen`` is alike for turns with equal role and text; nulls are empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text")
    ).select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("seen"), *more)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Turns by number within each conversation, those without one first and equal numbers by role and text, after the columns ``first``."""
    return rows.sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "seen")


class _Outline:
    """Faults and signature of the turns of one conversation read so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.letters, self.last = conv_id, bytearray(), None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.last_turn = None
        self.distinct = self.illegal = 0

    def read(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct = turn, self.distinct + 1
        self.illegal += self.last is not None and self.last + initial not in LEGAL
        self.last = initial
        if fault:
            self.counts[fault] += 1
        letter = initial if initial in ("s", "u", "a") else "o"
        self.letters += (GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter).encode()

    def row(self) -> dict:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "illegal": self.illegal, "signature": self.letters.decode()}


def _streamed(start: Callable[[int | None], Any], columns: list[str], schema: pa.Schema) -> Callable:
    """A function of ordered batches that reads each conversation's rows into ``start(conv_id)`` and yields its ``row()``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *values in zip(batch["conv_id"].to_pylist(), *(batch[c].to_pylist() for c in columns)):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = start(conv_id)
                current.read(*values)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return run


def outlines(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults and its signature.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    may not follow each other; a turn counts for its first fault only: blank,
    duplicate (role and text seen before) or truncated (no full stop, question
    or exclamation mark at the end).
    """
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    rows = _turns(turns, F.substring("role", 1, 1).alias("initial"), blank.alias("blank"),
                  (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("cut_off"))
    # Partitioned by conversation first, so that finding repeats moves no rows again.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "seen").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("cut_off"), "truncated")
    rows = rows.repartition("conv_id").withColumn("again", again).withColumn("fault", fault)
    schema = pa.schema([
        ("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal")],
        ("signature", pa.string()),
    ])
    return _in_order(rows).select("conv_id", "turn", "initial", "fault").mapInArrow(_streamed(_Outline, ["turn", "initial", "fault"], schema), OUTLINE)


def _before(letter: str, after: list[State]) -> list[State]:
    """The states of the node from which ``letter`` leads to the node with the states ``after``.

    Of equally cheap edits the first in the alphabet wins; from one state no
    two edits share a letter, so that decides between whole repairs too.
    """
    extra = CUT_OFF_COST if letter.isupper() else 0
    role, states = letter.lower(), []
    for state in range(4):
        edits = [(DELETE_COST + after[state][0], "D", after[state][1])]
        if letter != GONE:
            edit, cost = ("K", 0) if role == DUE[state] else ("R", REROLE_COST)
            edits.append((cost + extra + after[NEXT[state]][0], edit, after[NEXT[state]][1]))
            if state == START and role == "s":
                edits.append((extra + after[SYSTEM][0], "K", after[SYSTEM][1]))
        states.append(min(edits, key=lambda e: e[:2]))
    best = list(states)
    # Two inserted turns lead back to where they began, so one insertion before each of the last two states is enough.
    for state, then in ((USER, states), (ASSISTANT, states), (START, best), (SYSTEM, best)):
        cost, edit, rest = then[NEXT[state]]
        best[state] = min(states[state], (INSERT_COST + cost, "I", (edit, rest)), key=lambda e: e[:2])
    return [(cost, (edit, rest)) for cost, edit, rest in best]


def _edits(chain: Any) -> str:
    edits = []
    while chain:
        edit, chain = chain
        edits.append(edit)
    return "".join(edits)


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """Per distinct ``signature``: the least ``cost`` of a repair and its edits, ``audit``.

    One letter per edit in order: K keep, R give the due role, D delete, I insert;
    of equally cheap repairs the first in the alphabet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, ending = [END], ""
        for batch in batches:
            costs, audits = [], []
            for reverse in batch["reverse"].to_pylist():
                shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(ending, reverse)))
                del nodes[shared + 1:]
                for letter in reverse[shared:]:
                    nodes.append(_before(letter, nodes[-1]))
                ending = reverse
                cost, chain = nodes[-1][START]
                costs.append(cost)
                audits.append(_edits(chain))
            yield pa.RecordBatch.from_arrays([batch["signature"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["signature", "cost", "audit"])

    distinct = signatures.select("signature").distinct().withColumn("reverse", F.reverse("signature"))
    return distinct.repartitionByRange("reverse").sortWithinPartitions("reverse").mapInArrow(run, "signature string, cost long, audit string")


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns``: its faults as in ``outlines``, and ``cost`` and ``audit`` of its cheapest repair.

    Turns without a conversation id form one conversation; an empty table has no plans.
    """
    known = materialize(outlines(turns), run_folder(turns.sparkSession, "conversation-outlines"))
    plans = known.join(cheapest_edits(known), "signature").drop("signature")
    return materialize(plans, run_folder(turns.sparkSession, "repair-plans"))


class _Repair:
    """The edits of one conversation, applied to its turns as they come."""

    def __init__(self, conv_id: int | None, audit: str):
        self.conv_id, self.edits, self.at, self.nth, self.last = conv_id, audit, 0, 0, ""

    def _put(self, role: str, text: str) -> dict:
        self.last, self.nth = role[:1], self.nth + 1
        return {"conv_id": self.conv_id, "nth": self.nth, "role": role, "text": text}

    def _due(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def inserted(self) -> Iterator[dict]:
        """The empty turns that belong here."""
        while self.edits[self.at:self.at + 1] == "I":
            self.at += 1
            yield self._put(self._due(), "")

    def edited(self, role: str, text: str) -> Iterator[dict]:
        yield from self.inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit != "D":
            yield self._put(role if edit == "K" else self._due(), text)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, nth, role, text), ``nth`` from 1, each conversation in order within one partition.

    ``plans`` are those of ``repair_plans`` for the same turns.  A conversation
    whose turns are all deleted has no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, is_turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "is_turn", "role", "text"))):
                if is_turn:
                    done += current.edited(role, text)
                else:
                    done += current.inserted() if current else []
                    current = _Repair(conv_id, text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([*current.inserted()], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("nth", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    # A conversation's edits come as a row before its turns.
    edits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit(0).cast("long").alias("seen"),
                         F.lit(False).alias("is_turn"), F.col("audit").alias("text"))
    rows = edits.unionByName(_turns(turns, F.lit(True).alias("is_turn"), F.col("text")))
    return _in_order(rows.repartition("conv_id"), "is_turn").mapInArrow(run, "conv_id long, nth long, role string, text string")


class _Digest:
    """The hash of a conversation's turns read so far, as ``role:text`` joined by line breaks."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.hash, self.between = conv_id, hashlib.sha256(), ""

    def read(self, role: str, text: str) -> None:
        self.hash.update(f"{self.between}{role}:{text}".encode())
        self.between = "\n"

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "sha256": self.hash.hexdigest()}


def turn_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation of ``repaired_turns``: ``sha256`` of its ``role:text`` lines, to compare whole conversations."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    return repaired.mapInArrow(_streamed(_Digest, ["role", "text"], schema), "conv_id long, sha256 string")
