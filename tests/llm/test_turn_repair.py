"""Conversation repair against an exhaustive search in order of cost."""

import hashlib
import heapq
import random
import re
from collections import Counter

import pytest

from trafficlake.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, cost long, edit string"


def cheapest(turns):
    """(cost, letters, lines) of the cheapest edits of (role, text, fault) turns."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, roles, lines = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, lines
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        steps = [(5, "I", 0, r[0], (f"{r}:",)) for r in ("user", "assistant")]
        if i < len(turns):
            role, text, fault = turns[i]
            steps.append((2, "D", 1, "", ()))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                steps.append((more, "K", 1, role[:1] or "?", (f"{role}:{text}",)))
                steps += [(more + 1, "R", 1, r[0], (f"{r}:{text}",)) for r in ("user", "assistant")]
        for price, letter, used, initial, line in steps:
            if re.fullmatch("s?(ua)*u?", roles + initial):
                heapq.heappush(heap, (cost + price, letters + letter, i + used, roles + initial, lines + line))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        wrong = "truncated" if body[-1:] not in (".", "!", "?") else None
        turns.append((role, text, "blank" if not body else "duplicate" if (role, text) in seen else wrong))
        seen.add((role, text))
    numbers = [n for n, _, _ in rows if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = Counter(f for _, _, f in turns)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, letters, lines = cheapest(turns)
    return (
        gaps, faults["blank"], faults["duplicate"], faults["truncated"], sum(p not in ("su", "ua", "au") for p in pairs),
        cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_conversations(seed=4):
    """Chats made up for the test, with every kind of damage, one of them long and one without an id."""
    r, out = random.Random(seed), {}
    for conv_id in [None, *range(60)]:
        for turn in range(400 if conv_id == 7 else r.randint(1, 9)):
            role = r.choice([*["user", "assistant"] * 4, "system", "tool", "", None])
            text = r.choice(["Yes.", "Why? ", "no end", "", " \n", None, f"Fine, {turn}!", f"cut {turn}", "é漢."])
            number = None if r.random() < 0.05 else turn + r.randint(0, 2)
            out.setdefault(conv_id, []).append((number, role, text))
    return out


@pytest.mark.parametrize("chunk", [1 << 16, 5])
def test_repair(spark, monkeypatch, chunk):
    monkeypatch.setattr(turn_repair, "CHUNK", chunk)
    made_up = made_up_conversations()
    rows = [(c, *t, 1, "x") for c, turns in made_up.items() for t in turns]
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    filled = {c: [(n, *(" " if v is None else v for v in rest)) for n, *rest in turns] for c, turns in made_up.items()}
    assert got == {c: expected(turns) for c, turns in filled.items()}


def test_edits_in_order(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", "Hi.")]
    edits = turn_repair.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(e.turn, e.old_role, e.role, e.edit, e.fault) for e in edits.collect()] == [
        (0, "user", "user", "K", None),
        (1, "user", "assistant", "R", None),
        (2, "user", "user", "D", "duplicate"),
    ]


def test_no_conversations(spark):
    assert turn_repair.repair_report(spark.createDataFrame([], TURNS)).collect() == []
