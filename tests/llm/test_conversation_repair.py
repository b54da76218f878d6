"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from centroidal.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def _plain(rows):
    """Cheapest edits by trying all of them, cheapest first, then by their letters."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, initials, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        following = "a" if initials.endswith("u") else "u"
        name = {"a": "assistant", "u": "user"}[following]
        if not audit.endswith("III"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, initials + following, (*lines, f"{name}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, initials, lines))
            if faults[at] in (None, "truncated"):
                cost += 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + 3, audit + "R", at + 1, initials + following, (*lines, f"{name}:{text}")))
                if role[:1] and (role[:1] == following or (role[:1] == "s" and not initials)):
                    heapq.heappush(queue, (cost, audit + "K", at + 1, initials + role[:1], (*lines, f"{role}:{text}")))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def _made_up(seed: int, conversations: int):
    """Made-up turns for the test, most of them damaged in some way."""
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Hello.", "Yes!", "cut off", " \n", None, "", "Über?\t", "A.", "B.", "C."]
    found = {}
    for conv in range(conversations):
        found[conv] = [(rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))]
    return found


def test_cheapest_repair(spark):
    made = _made_up(1, 250)
    rows = [(conv, *row, "extra") for conv, turns in made.items() for row in turns]
    rows += [(None, 3, "user", "No id.", "extra")]
    ids = spark.createDataFrame([(7,), (9000,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert len(got) == len(made) + 2
    for conv, turns in made.items():
        assert got[conv] == _plain(turns), turns
    assert got[None] == _plain([(3, "user", "No id.")])
    assert got[9000] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repaired_turns_match_the_report(spark):
    rows = [(conv, *row, "extra") for conv, turns in _made_up(2, 60).items() for row in turns]
    turns = spark.createDataFrame(rows, SCHEMA)
    lines: dict = {}
    for r in sorted(repair.repaired_turns(turns).collect(), key=lambda r: (r.conv_id, r.position)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in repair.repair_report(turns).collect():
        assert hashlib.sha256("\n".join(lines.get(r.conv_id, [])).encode()).hexdigest() == r.repaired_sha256


def test_giant_conversation_spills(monkeypatch):
    monkeypatch.setattr(repair, "MEMORY", 1000)
    monkeypatch.setattr(repair, "CHUNK", 64)
    conversation = repair.Conversation("1")
    for turn in range(5001):
        conversation.add(str(turn), ("user", "assistant")[turn % 2], f"Turn {turn}.", None)
    report = conversation.report()
    assert report[6] == 3 and report[7] == "K" * 5001 + "I"


def test_no_conversations(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert repair.repaired_turns(spark.createDataFrame([], SCHEMA)).collect() == []
