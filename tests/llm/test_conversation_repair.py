"""Conversation repair against a search over all edits, on small made-up conversations."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

from lapforge.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


@cache
def _search(turns: tuple, last: str | None, inserted: int) -> tuple[int, str, tuple]:
    """(cost, edits, repaired turns) of the best repair of ``turns`` after a turn with initial ``last``."""
    found = []
    due = "assistant" if last == "u" else "user"
    if inserted < 2:
        cost, edits, rest = _search(turns, due[0], inserted + 1)
        found.append((cost + 5, "I" + edits, ((due, ""), *rest)))
    if not turns:
        return min([*found, (0 if last in (None, "a") else 99, "", ())])
    (role, text, fault), later = turns[0], turns[1:]
    cost, edits, rest = _search(later, last, 0)
    found.append((cost + 2, "D" + edits, rest))
    if fault not in ("blank", "duplicate"):
        extra = 5 * (fault == "truncated")
        allowed = {None: "su", "s": "u", "u": "a", "a": "u"}[last]
        if role[:1] and role[:1] in allowed:
            cost, edits, rest = _search(later, role[0], 0)
            found.append((cost + extra, "K" + edits, ((role, text), *rest)))
        cost, edits, rest = _search(later, due[0], 0)
        found.append((cost + extra + 1, "R" + edits, ((due, text), *rest)))
    return min(found)


def _expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or "", x or "") for _, t, r, x, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    numbers = [t for t, *_ in rows if t is not None]
    seen, turns = set(), []
    for _, role, text in rows:
        ends = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not ends else "duplicate" if (role, text) in seen else "" if ends[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    faults = [sum(f == fault for *_, f in turns) for fault in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, repaired = _search(tuple(turns), None, 0)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, *faults, illegal, cost, audit, sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_repairs_equal_a_full_search(spark):
    rng = random.Random(5)
    texts = ["One.", "Two?  \n", "Three! ", "cut off", "cut.off ", "", " \t", None, "é."]
    conversations = {}
    for conv_id in [None, *range(300)]:
        turns, rows = rng.sample([None, *range(12)], rng.randint(1, 7)), []
        for turn in turns:
            row = (conv_id, turn, rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]), rng.choice(texts), "clash")
            # Made-up damage: some turns come twice.
            rows += [row] * rng.choice([1, 1, 1, 2])
        conversations[conv_id] = rows
    every = [row for rows in conversations.values() for row in rows]
    rng.shuffle(every)
    turns = spark.createDataFrame(every, TURNS).repartition(5)
    plans = repair.repair_plans(turns)
    digests = {r.conv_id: r.sha256 for r in repair.turn_digests(repair.repaired_turns(turns, plans)).collect()}
    got = {
        r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, sha256().hexdigest()))
        for r in plans.collect()
    }
    assert got == {conv_id: _expected(rows) for conv_id, rows in conversations.items()}


def test_whole_and_empty_conversations(spark):
    rows = [(1, 0, "system", "Be brief.", ""), (1, 1, "user", "Why?", ""), (1, 2, "assistant", "So.", ""), (2, 5, "user", "And?", "")]
    turns = spark.createDataFrame(rows, TURNS)
    plans = repair.repair_plans(turns)
    assert {(r.conv_id, r.cost, r.audit) for r in plans.collect()} == {(1, 0, "KKK"), (2, 2, "D")}
    repaired = repair.repaired_turns(turns, plans)
    assert [tuple(r) for r in repaired.collect()] == [(1, 1, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 3, "assistant", "So.")]
    assert repair.repair_plans(turns.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    # Made-up turns: users and assistants in turn, the last answer missing.
    turns = spark.range(20_001).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text"
    )
    plan = repair.repair_plans(turns).first()
    assert (plan.cost, plan.audit) == (2, "K" * 20_000 + "D")
