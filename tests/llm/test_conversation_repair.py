"""Conversation repair against a plain search over all edits, on made-up chats."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from sparkwright.llm import conversation_repair as repair

# Which role initial may follow which, and where a conversation may end.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _search(turns: list[tuple[str, str | None]]) -> tuple[int, str, list]:
    """Cheapest edits of (role, fault) rows, the alphabetically first: try every way from the last row to the first."""
    best = {last: (0, "") for last in ("", "a")}
    rows: list[dict] = []
    for turn in [None, *reversed(turns)]:
        now: dict[str, tuple[int, str]] = dict(best) if turn is None else {}
        if turn is not None:
            role, fault = turn
            for last in FOLLOWS:
                ways = [(2, "D", last)]
                if fault not in ("blank", "duplicate"):
                    cut = 5 * (fault == "truncated")
                    ways += [(cut, "K", role[:1])] if role[:1] and role[:1] in FOLLOWS[last] else []
                    ways += [(1 + cut, "R", x) for x in "ua" if x in FOLLOWS[last]]
                options = [(cost + best[to][0], edit + best[to][1]) for cost, edit, to in ways if to in best]
                if options:
                    now[last] = min(options)
        for _ in range(3):
            for last in FOLLOWS:
                for to in set(FOLLOWS[last]) & set("ua"):
                    if to in now:
                        now[last] = min(now.get(last, (10**9, "")), (5 + now[to][0], "I" + now[to][1]))
        best = now
        rows.append(now)
    return best[""]


def _repaired(turns: list[tuple[str, str]], edits: str) -> list[str]:
    out, last, rows = [], "", iter(turns)
    for edit in edits:
        due = "assistant" if last == "u" else "user"
        role, text = (due, "") if edit == "I" else next(rows)
        if edit != "D":
            role = role if edit == "K" else due
            out.append(f"{role}:{text}")
            last = role[:1]
    assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in out))
    return out


def _expected(rows: list[tuple]) -> dict:
    chats, found = defaultdict(list), {}
    for key, turn, role, text in rows:
        chats[key].append((turn, " " if role is None else role, " " if text is None else text))
    for key, chat in chats.items():
        chat.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
        seen, judged = set(), []
        for _, role, text in chat:
            kept = text.strip(" \t\n\x0b\x0c\r")
            judged.append((role, "blank" if not kept else "duplicate" if (role, text) in seen
                           else None if kept[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        numbers = {x[0] for x in chat if x[0] is not None}
        cost, audit = _search(judged)
        initials = [r[:1] for r, _ in judged]
        lines = _repaired([x[1:] for x in chat], audit)
        found[key] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                      *(sum(f == x for _, f in judged) for x in ("blank", "duplicate", "truncated")),
                      sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                      hashlib.sha256("\n".join(lines).encode()).hexdigest(), lines)
    return found


def _random_chats(n: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for key in range(n):
        for turn in range(draw.choice([1, 3, 5, 9, 70])):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", None, "tool", ""][:draw.choice([5, 8])])
            text = draw.choice([f"Turn {turn}.", f"Turn {turn}!", "Same.", "no end", "", None, " \t", "é? \n"])
            rows.append((key, draw.choice([turn, turn, turn * 2, None]), role, text))
    return rows


@pytest.mark.parametrize("block", [3, 32])
def test_auction_finds_the_first_cheapest_repair(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    repair.repair_block.cache_clear()
    draw = random.Random(5)
    for _ in range(1_500):
        turns = [(draw.choice(["s", "u", "a", "x"]), draw.choice([None, None, "truncated", "blank"]))
                 for _ in range(draw.randint(0, 12))]
        marks = "".join("-" if f == "blank" else r.upper() if f else r for r, f in turns)
        assert repair.cheapest_repair(marks) == _search(turns), marks
    repair.repair_block.cache_clear()


def test_repairs_and_digests_equal_plain_search(spark):
    rows = [*_random_chats(150, 1), (None, 0, "user", "Hi."), (None, 1, "assistant", "Hello."), (999, None, None, None)]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows],
                                  "conv_id long, turn long, role string, text string, audit string, seen int").repartition(5)
    expected = _expected(rows)
    found = repair.repair_with_digests(turns).collect()
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256)
            for r in found} == {k: v[:-1] for k, v in expected.items()}
    lines = defaultdict(list)
    for r in sorted(repair.repaired_turns(turns, repair.repair_conversations(turns)).collect(), key=lambda r: r.position):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert lines == {k: v[-1] for k, v in expected.items() if v[-1]}


def test_empty_table_and_text_keys(spark):
    schema = "conv_id string, turn int, role string, text string"
    assert repair.repair_with_digests(spark.createDataFrame([], schema)).count() == 0
    row = repair.repair_with_digests(spark.createDataFrame([("a", 1, "user", "Made-up question?")], schema)).first()
    assert (row.conv_id, row.cost, row.audit) == ("a", 2, "D")


def test_very_long_conversation(spark):
    rows = [("c", i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000) if i % 1_000]
    row = repair.repair_with_digests(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).first()
    assert row.gaps == 29 and len(row.audit) >= len(rows)
