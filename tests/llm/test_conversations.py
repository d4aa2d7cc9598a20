"""Conversation repair against a plain dynamic program over whole audits."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from quadmill.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
SPACES = " \t\n\x0b\f\r"


def cheapest(rows):
    """(cost, audit, repaired lines) by trying every edit, one turn after another."""
    nxt = {"": "u", "s": "u", "u": "a", "a": "u"}
    full = {"u": "user", "a": "assistant"}
    best = {"": (0, "", ())}

    def insert(states):
        for _ in range(3):
            for q, (c, audit, out) in list(states.items()):
                new = (c + 2, audit + "I", (*out, full[nxt[q]] + ":"))
                states[nxt[q]] = min(states.get(nxt[q], new), new)
        return states

    for role, text, fault in rows:
        found = {}

        def offer(q, way):
            found[q] = min(found.get(q, way), way)

        extra = fault == "truncated"
        for q, (c, audit, out) in insert(best).items():
            offer(q, (c + 3, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            r = role[:1]
            if (r == "s" and q == "") or (r == nxt[q] and r in "ua"):
                offer(r, (c + extra, audit + "K", (*out, f"{role}:{text}")))
            offer(nxt[q], (c + 2 + extra, audit + "R", (*out, f"{full[nxt[q]]}:{text}")))
        best = found
    return min(way for q, way in insert(best).items() if q in ("", "a"))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = cheapest([(r, x, f) for (_, r, x), f in zip(rows, faults)])
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(n=150):
    """Invented chats: short and long ones, null, blank, repeated and unfinished turns, unknown roles."""
    rng, rows = random.Random(5), []
    for conv in range(n):
        for i in range(rng.choice([1, 2, 3, 5, 8, 8, 60])):
            role = rng.choice(["user", "assistant", "assistant", "user", "system", None, "", "tool"])
            text = rng.choice([f"Hello {rng.randrange(9)}.", f"well {i}", "", None, " \n", "Yes!  ", "über? "])
            rows.append((conv, rng.choice([i, i, i, i + 1, None]), role, text, "extra"))
    return rows


def test_reports_equal_brute_force(spark):
    rows = made_up()
    groups = defaultdict(list)
    for conv, *row, _ in rows:
        groups[conv].append(row)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(groups)
    for conv, group in groups.items():
        assert found[conv] == expected(group), group


def test_repaired_turns_alternate(spark):
    rows = conversations.repair(spark.createDataFrame(made_up(40), SCHEMA)).where("edit <> 'D'").orderBy("conv", "place", "part")
    roles = defaultdict(str)
    for r in rows.collect():
        roles[r.conv] += r.role[0]
    for order in roles.values():
        assert order.removeprefix("s") == "ua" * (len(order) // 2)


def test_long_conversations_are_solved_in_blocks(monkeypatch):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 9, 500).astype(np.int8)
    new = rng.random(500) < 0.02
    new[0] = True
    whole = conversations.conversation_edits(codes, new)
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 7)
    for name, column in conversations.conversation_edits(codes, new).items():
        assert (column == whole[name]).all(), name


def test_an_empty_table(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
