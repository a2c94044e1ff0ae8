"""Conversation repair against an exhaustive search of the edits.

All chat messages below are made up for the test, faults included.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from stackwise.llm import conversation_repair
from stackwise.llm.conversation_repair import repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, part string, seen string"


def _slow_repair(rows: list[tuple]) -> dict:
    """Every edit of every message, keeping the best way to each last role."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def offer(ways: dict, last: str, way: tuple) -> None:
        if last not in ways or way[:2] < ways[last][:2]:
            ways[last] = way

    def inserted(ways: dict) -> dict:
        for _ in range(3):
            for last, (cost, edits, lines) in list(ways.items()):
                role = "assistant" if last == "u" else "user"
                offer(ways, role[0], (cost + 5, edits + "I", (*lines, f"{role}:")))
        return ways

    ways = inserted({"": (0, "", ())})
    for (_, role, text), fault in zip(rows, faults):
        following: dict = {}
        for last, (cost, edits, lines) in ways.items():
            offer(following, last, (cost + 2, edits + "D", lines))
            for new, letter in ((role, "K"), ("user", "R"), ("assistant", "R")):
                if fault in ("", "truncated") and last + (new[:1] or "?") in ("u", "s", "su", "ua", "au"):
                    price = cost + (letter == "R") + 5 * (fault == "truncated")
                    offer(following, new[0], (price, edits + letter, (*lines, f"{new}:{text}")))
        ways = inserted(following)
    cost, edits, lines = min((way for last, way in ways.items() if last in ("", "a")), key=lambda w: w[:2])
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    turns = [r[0] for r in rows if r[0] is not None]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost, "audit": edits, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


@pytest.fixture
def chats() -> dict[int, list[tuple]]:
    rng = random.Random(8)
    texts = ["Hi.", "Well?", "cut off", " \n", "", "Fine!\n", "é.", "So, yes"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " ", ""]
    chats = {}
    for k in range(150):
        n = rng.choice([1, 2, 3, 5, 8, 30])
        turns = sorted(rng.sample(range(2 * n), n))
        chats[k] = [(None if rng.random() < 0.05 else t, rng.choice(roles), rng.choice(texts) + (f" {t}." if rng.random() < 0.7 else "")) for t in turns]
        chats[k] += chats[k][: rng.choice([0, 0, 1])]
    chats[150] = [(k, ("user", "assistant")[k % 2], f"{k}.") for k in range(100)]
    chats[151] = [(None, "system", "Only this."), (None, "system", "Only this.")]
    return chats


@pytest.mark.parametrize("part_messages", [7, 256])
def test_repairs_equal_exhaustive_search(spark, chats, monkeypatch, part_messages):
    monkeypatch.setattr(conversation_repair, "PART_MESSAGES", part_messages)
    rows = [(k, t, None if r == " " else r, x, "clash", "clash") for k, chat in chats.items() for t, r, x in chat]
    rows.append((None, 1, "user", "No conversation.", None, None))
    random.Random(1).shuffle(rows)
    repaired = repair_digests(repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))).collect()
    assert sorted(r.conv_id for r in repaired) == sorted(chats)
    for r in repaired:
        found = r.asDict()
        assert found == {"conv_id": found["conv_id"]} | _slow_repair(chats[found["conv_id"]]), found["conv_id"]


def test_no_conversations(spark):
    assert repair_digests(repair_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
