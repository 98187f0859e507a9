"""Repairs against a plain search over all edits. All turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tidemark.llm.conversations import repair_conversations, repair_report

COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
SPACES = " \t\n\x0b\x0c\r"


def order(row):
    return row[0] is not None, row[0] or 0, row[1], row[2]


def plain_repair(rows):
    """Cheapest repair of (turn, role, text) rows, keeping the least string of edits for each last role."""
    rows = sorted(((turn, *(" " if v is None else v for v in rest)) for turn, *rest in rows), key=order)
    seen, faults = set(), []
    for _, role, text in rows:
        core = text.strip(SPACES)
        fault = "blank" if not core else "duplicate" if (role, text) in seen else None if core[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    best = {}

    def offer(found, last, cost, edits, lines):
        if last not in found or (cost, edits) < found[last][:2]:
            found[last] = (cost, edits, lines)

    def with_inserts(found):
        for _ in range(3):
            for last, (cost, edits, lines) in list(found.items()):
                role = "assistant" if last == "u" else "user"
                offer(found, role[0], cost + 5, edits + "I", [*lines, role + ":"])
        return found

    best = with_inserts({"": (0, "", [])})
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, edits, lines) in best.items():
            offer(after, last, cost + 2, edits + "D", lines)
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault else 0
            new = "assistant" if last == "u" else "user"
            if role[:1] == new[0] or (role[:1] == "s" and last == ""):
                offer(after, role[0], cost + extra, edits + "K", [*lines, f"{role}:{text}"])
            offer(after, new[0], cost + extra + 1, edits + "R", [*lines, f"{new}:{text}"])
        best = with_inserts(after)
    cost, edits, lines = min(best[last] for last in ("", "a") if last in best)
    turns = [row[0] for row in rows if row[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = Counter(faults)
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversations(seed):
    draw = random.Random(seed)
    for conv in (None, *range(40)):
        for i in range(draw.choice([1, 7, 40, 150])):
            role = draw.choice(["user", "assistant", "assistant", "user", "system", "tool", None])
            yield conv, draw.choice([None] + [i] * 30), role, draw.choice(["", "Hi.", "cut off", " \n", None] + [f"turn {i}.", f"turn {i}"] * 5)


@pytest.mark.parametrize("chunk_turns", [5, 4096])
def test_equals_a_search_over_all_edits(spark, chunk_turns):
    given = list(conversations(chunk_turns))
    df = spark.createDataFrame(given, "conv_id long, turn long, role string, text string").selectExpr("*", "'clash' AS edits", "0 AS part")
    repairs = repair_conversations(df, chunk_turns)
    got = {row.conv_id: tuple(row[c] for c in COLUMNS) for row in repair_report(repairs).collect()}
    rows = defaultdict(list)
    for conv, *row in given:
        rows[conv].append(row)
    assert got == {conv: plain_repair(mine) for conv, mine in rows.items()}


def test_chunks_that_delete_everything_hand_the_costs_on(spark):
    """Three thousand copies between two turns: no chunk of them changes what a repair costs."""
    rows = [(1, 0, "user", "Hello?"), *[(1, 1, "assistant", "Hm.")] * 3_000, (1, 2, "assistant", "Bye."), (1, 3, "user", "x" * 3_000_000 + ".")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = repair_report(repair_conversations(df, 500)).first()
    assert tuple(got[c] for c in COLUMNS) == plain_repair([row[1:] for row in rows])


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(repair_conversations(df)).isEmpty()
