"""Conversation repair against an exhaustive search for the cheapest edits."""

from __future__ import annotations

import itertools
from functools import lru_cache

import pytest

from hirescope.llm.conversations import MUST_GO, apply_edits, cheapest_edits, repair_conversations, repair_report

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def searched(symbols: tuple[int, ...]) -> tuple[int, str]:
    """Cheapest and then first edits, by trying every edit at every turn on the text of roles written so far."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        if inserted < 3:
            for role in set("ua") & set(follows[last]):
                cost, rest = best(i, role, inserted + 1)
                found.append((cost + 3, "I" + rest))
        if i < len(symbols):
            cost, rest = best(i + 1, last, 0)
            found.append((cost + 4, "D" + rest))
            if symbols[i] != MUST_GO:
                own, extra = "sua?"[symbols[i] % 4], 3 * (symbols[i] >= 4)
                for role in follows[last]:
                    for letter in "K" * (role == own) + "R" * (role != "s"):
                        cost, rest = best(i + 1, role, 0)
                        found.append((cost + extra + COSTS[letter], letter + rest))
        return min(found, default=(10**6, ""))

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first():
    for n in range(5):
        for symbols in itertools.product((0, 1, 2, 3, 5, 6, 8), repeat=n):
            assert cheapest_edits(list(symbols)) == searched(symbols), symbols


def test_long_conversations_span_many_blocks():
    import random

    draw = random.Random(5)
    for n in range(5, 60):
        symbols = tuple(draw.choice((0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8)) for _ in range(n))
        assert cheapest_edits(list(symbols)) == searched(symbols)


def test_edits_apply_to_turns():
    turns = [("system", "s"), ("system", "t"), ("assistant", "b")]
    assert apply_edits("KRK", turns) == [("system", "s"), ("user", "t"), ("assistant", "b")]
    assert apply_edits("DDIK", turns) == [("user", ""), ("assistant", "b")]


@pytest.fixture
def repaired(spark):
    # Turns made up for the test, with every fault.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"),
        (2, 3, "user", "Hi."), (2, 3, "user", "Hi."), (2, 6, "assistant", "it breaks"),
        (3, None, None, None), (3, 1, "user", " \n"),
        (4, 0, "tool", "A."), (4, 1, "user", "."),
        (None, 0, "user", "a!"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id long")
    return {r["conv_id"]: r for r in repair_conversations(turns, ids).collect()}


def test_faults_and_repairs(repaired):
    assert set(repaired) == {1, 2, 3, 4, 5, None}
    assert tuple(repaired[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", "user:Hi.\nassistant:Yes?")
    assert tuple(repaired[2])[1:] == (2, 0, 1, 1, 1, 7, "KDK", "user:Hi.\nassistant:it breaks")
    assert tuple(repaired[3])[1:] == (0, 2, 0, 0, 1, 8, "DD", "")
    assert tuple(repaired[4])[1:] == (0, 0, 0, 0, 1, 6, "RR", "user:A.\nassistant:.")
    assert tuple(repaired[5])[1:] == (0, 0, 0, 0, 0, 0, "", "")
    assert repaired[None]["edits"] == "KI"


def test_an_empty_table_gives_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(turns).collect() == []
