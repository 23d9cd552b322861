"""Conversation repair against all edit sequences.  The chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from dispatchlens.llm import conversations
from dispatchlens.llm.conversations import Edits, Repair, comes_before, repair_conversations

ROLES = ["user", "assistant", "user", "assistant", "system", " "]
TEXTS = ["a.", "b!", "c", "", "d?", "e."]


def cheapest_by_hand(turns):
    """Cost, audit and repaired messages, by trying every edit sequence with at most three inserts."""
    seen, broken = set(), []
    for role, text in turns:
        last = text.strip()[-1:]
        broken.append(None if not last or (role, text) in seen else last not in ".!?")
        seen.add((role, text))
    found = []

    def go(at, cost, audit, messages):
        if found and cost > min(found)[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in messages)):
            found.append((cost, audit, messages))
        if audit.count("I") < 3:
            for role in ("user", "assistant"):
                go(at, cost + 3, audit + "I", [*messages, (role, "")])
        if at < len(turns):
            go(at + 1, cost + 4, audit + "D", messages)
            if broken[at] is not None:
                cost += 3 * broken[at]
                go(at + 1, cost, audit + "K", [*messages, turns[at]])
                for role in ("user", "assistant"):
                    go(at + 1, cost + 3, audit + "R", [*messages, (role, turns[at][1])])

    go(0, 0, "", [])
    return min(found)


@pytest.mark.parametrize("base", [1_000_003, 0])
def test_cheapest_repairs(monkeypatch, base):
    """With base 0 all sequences that end alike have equal hashes, so every comparison meets collisions."""
    monkeypatch.setattr(conversations, "_BASE", base)
    rng = random.Random(1)
    for _ in range(150):
        turns = [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(5))]
        repair = Repair(keep_messages=True)
        for number, turn in enumerate(turns):
            repair.read(number, *turn)
        cost, audit, messages = cheapest_by_hand(turns)
        found = repair.result()
        assert (found["cost"], found["audit"]) == (cost, audit)
        assert [(m["role"], m["text"]) for m in found["messages"]] == messages
        assert found["repaired_sha256"] == hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()


@pytest.mark.parametrize("base", [1_000_003, 0])
def test_order_of_edit_sequences(monkeypatch, base):
    monkeypatch.setattr(conversations, "_BASE", base)
    rng = random.Random(2)

    def linked(letters):
        node = Edits()
        for letter in letters:
            node = Edits(letter, node)
        return node

    for _ in range(300):
        start = "".join(rng.choice("DK") for _ in range(rng.randrange(40)))
        one, other = (start + "".join(rng.choice("DIKR") for _ in range(rng.randrange(4))) for _ in range(2))
        assert linked(one).letters() == one
        assert comes_before(linked(one), linked(other)) == (one < other)


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello.", "x", False), (1, 1, "assistant", "Hi there.", "x", False),
        (2, None, None, None, "x", False), (2, 5, "user", "Only this.", "x", False), (2, 9, "user", "Only this.", "x", False),
        (3, 0, "user", "Gone.", "x", True),
        (None, 4, "assistant", "No id.", "x", None),
        *((4, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}. " * 200, "x", False) for k in range(3000)),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, lost boolean")
    found = {r["conv_id"]: r for r in repair_conversations(turns, lost=F.col("lost"), keep_messages=True).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert (found[1]["audit"], found[1]["cost"], found[1]["gaps"]) == ("KK", 0, 0)
    assert tuple(found[2])[1:8] == (3, 1, 1, 0, 2, 11, "DKDI")
    assert tuple(found[3])[1:8] == (0, 0, 0, 0, 0, 0, "") and found[3]["repaired_sha256"] == hashlib.sha256().hexdigest()
    assert found[4]["audit"] == "K" * 3000 and len(found[4]["messages"]) == 3000
    assert (found[None]["audit"], [m["role"] for m in found[None]["messages"]]) == ("IK", ["user", "assistant"])
    assert repair_conversations(turns.limit(0)).count() == 0
