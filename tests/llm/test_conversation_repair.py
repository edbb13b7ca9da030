"""Conversation repair against plain searches, on conversations made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from paperflow.llm import conversation_repair as repair
from tests.llm import plain


def every_edit(letters: str) -> tuple[int, str]:
    """The best of all edits of a short conversation, by trying them."""
    best = (2 * len(letters), "D" * len(letters))

    def go(row: int, roles: str, cost: int, audit: str) -> None:
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if row == len(letters) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        for role in "ua":
            go(row, roles + role, cost + 5, audit + "I")
        if row < len(letters):
            letter = letters[row]
            go(row + 1, roles, cost + 2, audit + "D")
            if letter != "x":
                extra = 5 * letter.isupper()
                go(row + 1, roles + letter.lower(), cost + extra, audit + "K")
                for role in "ua":
                    go(row + 1, roles + role, cost + 1 + extra, audit + "R")

    go(0, "", 0, "")
    return best


def in_segments(letters: str, size: int) -> tuple[int, str]:
    paths = [repair.segment_paths(letters[k:k + size]) for k in range(0, len(letters), size)]
    cost, taken, last = repair.choose_paths([[p[:4] for p in segment] for segment in paths])
    return cost, "".join(segment[k][4] for segment, k in zip(paths, taken, strict=True)) + repair.ENDINGS[last]


def test_search_finds_the_least_of_the_cheapest_edits():
    rng = random.Random(1)
    for k in range(300):
        letters = "".join(rng.choices("suaoSUAOx", [2, 5, 5, 1, 1, 2, 2, 1, 2], k=rng.randint(1, 5 if k < 200 else 70)))
        want = every_edit(letters) if k < 200 else plain.cheapest_edits(letters)
        assert want == plain.cheapest_edits(letters) == in_segments(letters, 128) == in_segments(letters, 3), letters


def test_report_of_long_and_odd_conversations(spark):
    rng = random.Random(2)
    rows = [(7, k, rng.choice(["user", "assistant"]), rng.choice([f"text {k}.", f"cut {k}", "Same.", " "])) for k in range(700)]
    rows += [(1, None, "system", "Be kind!"), (1, 3, "user", "Hi?\n"), (1, 3, "user", "Hi?\n"), (2, 0, "tool", "x."), (None, 5, "assistant", "Oh.")]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, at int, fault string")
    asked = spark.createDataFrame([(7,), (1,), (1,), (2,), (None,), (9,)], "conv_id long")
    got = Counter(tuple(r) for r in repair.repair_report(table, asked).collect())
    assert got == plain.conversation_report(rows, {7, 1, 2, None, 9})


def test_null_texts_and_roles_are_blank_or_unknown(spark):
    table = spark.createDataFrame([(1, 0, None, "a."), (1, 1, "assistant", "b."), (1, 2, "user", None)], "conv_id long, turn long, role string, text string")
    messages, report = repair.repair(table)
    assert [(r.cost, r.audit, r.blank) for r in report.collect()] == [(3, "RKD", 1)]
    assert [(r.role, r.text) for r in messages.orderBy("at", "place").collect()] == [("user", "a."), ("assistant", "b.")]
    assert all(part.count() == 0 for part in repair.repair(table.where("false")))
