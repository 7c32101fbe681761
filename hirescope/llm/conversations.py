"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or has no turns at all. The repair is the cheapest list of edits that
makes it sound: keep a turn (0), give it the role user or assistant (3), delete it (4),
or insert an empty user or assistant turn (3). Blank turns and repeats must go; a turn
that breaks off and stays costs 3. Among equally cheap lists the alphabetically first
one of edit letters (D, I, K, R) is taken, so the result never depends on how it was found.

What the rest of a conversation costs depends only on the kind of turn written last, so
it is a vector of four costs. These vectors differ by few constants once their minimum
is taken off, so there are few of them, and what a block of turns does to each is worked
out once for every possible block (the Four-Russians method). A conversation is then
read block by block from its end, one lookup each; for the edits, each block is
expanded again into its turns.

Null roles and texts count as a space: no known role, and blank. Turns are ordered by
number, nulls first, then by role and text. One conversation is held in memory at a time,
as its repaired text is one value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
#: Turns per block, and the symbols of turns: the role's initial (s, u, a, other), four more if cut off, or "must go".
BLOCK, SYMBOLS, MUST_GO = 4, 9, 8
#: Kind of turn written last: none, system, user, assistant. What follows each if a user or assistant turn is written.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
#: Costs after the last turn: a lone system turn lacks two turns, a user turn one.
_END = (0, 2 * INSERT, INSERT, 0)


def _edits(symbol: int, state: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """Edits that use up a turn: letter, cost with all that follows, and state."""
    found = [("D", DELETE + after[state], state)]
    if symbol != MUST_GO:
        extra = CUT_OFF * (symbol >= 4)
        if (kept := _KEPT.get((state, symbol % 4))) is not None:
            found.append(("K", KEEP + extra + after[kept], kept))
        found.append(("R", REROLE + extra + after[_NEXT[state]], _NEXT[state]))
    return found


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a turn, given those after it."""
    own = [min(cost for _, cost, _ in _edits(symbol, state, after)) for state in range(4)]
    once = [_NEXT[state] for state in range(4)]
    return tuple(min(own[q], INSERT + own[once[q]], 2 * INSERT + own[once[once[q]]]) for q in range(4))


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], list[tuple[np.ndarray, np.ndarray]]]:
    """The normalised cost vectors, and per block length what each block makes of each vector and adds to it."""
    vectors, moves = [_END], []
    for vector in vectors:  # grows while it is read
        for symbol in range(SYMBOLS):
            costs = _before(symbol, vector)
            found = tuple(c - min(costs) for c in costs)
            if found not in vectors:
                vectors.append(found)
            moves.append((vectors.index(found), min(costs)))
    step, cost = (np.array(x).reshape(-1, SYMBOLS) for x in zip(*moves))
    tables = [(np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int))]
    for _ in range(BLOCK):
        then, spent = tables[-1]
        longer = step[then], spent[:, :, None] + cost[then]  # by vector, later turns and the turn before them
        tables.append(tuple(x.transpose(0, 2, 1).reshape(len(vectors), -1) for x in longer))
    return vectors, tables


@lru_cache(maxsize=1 << 16)
def _expand(block: tuple[int, ...], after: int, state: int) -> tuple[str, int]:
    """Edit letters of a block entered in ``state``, and the state behind it; ``after`` numbers the vector there."""
    vectors, tables = block_tables()
    behind = [after]
    for symbol in reversed(block[1:]):
        behind.append(int(tables[1][0][behind[-1], symbol]))
    letters = []
    for symbol, vector in zip(block, reversed(behind)):
        left = _before(symbol, vectors[vector])
        while True:
            options = [(letter, to) for letter, cost, to in _edits(symbol, state, vectors[vector]) if cost == left[state]]
            if INSERT + left[_NEXT[state]] == left[state]:
                options.append(("I", _NEXT[state]))
            letter, state = min(options)
            letters.append(letter)
            if letter != "I":
                break
    return "".join(letters), state


def cheapest_edits(symbols: list[int]) -> tuple[int, str]:
    """Cost and edit letters of the cheapest repair of a conversation, given the symbols of its turns."""
    _, tables = block_tables()
    blocks = [tuple(symbols[i : i + BLOCK]) for i in range(0, len(symbols), BLOCK)]
    vector, total, behind = 0, 0, []
    for block in reversed(blocks):
        behind.append(vector)
        step, cost = tables[len(block)]
        code = 0
        for symbol in block:
            code = code * SYMBOLS + symbol
        total += int(cost[vector, code])
        vector = int(step[vector, code])
    total += block_tables()[0][vector][START]
    letters, state = [], START
    for block, after in zip(blocks, reversed(behind)):
        found, state = _expand(block, after, state)
        letters.append(found)
    return total, "".join(letters) + "I" * (_END[state] // INSERT)


def apply_edits(edits: str, turns: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """The turns (role and text) that edit letters leave of a conversation."""
    rest, state, made = iter(turns), START, []
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter == "K":
            state = _KEPT[state, "sua".index(role[0])]
        else:
            state = _NEXT[state]
            role = "user" if state == USER else "assistant"
        made.append((role, text))
    return made


def _mark_faults(turns: DataFrame) -> DataFrame:
    """Turns with their order, first fault and symbol."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    ordered, same = Window.partitionBy("conv_id").orderBy(*order), Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial, stripped = F.left("role", F.lit(1)), F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(stripped == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
        .withColumn("place", F.row_number().over(ordered))
        .withColumn("pair", F.concat(F.lag(initial).over(ordered), initial))
        .withColumn("fault", fault)
        .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(kind + F.when(F.col("fault") == "truncated", 4).otherwise(0)))
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and repaired text of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. ``conversations`` may name more ids, for conversations that have lost every turn.
    Columns: ``conv_id``, ``gaps`` (numbers missing between the first and last turn),
    ``blank``, ``duplicate``, ``truncated`` (turns by first fault), ``illegal``
    (neighbours that may not follow each other), ``cost``, ``edits`` and ``repaired``
    (``role:text`` lines).
    """
    count = lambda condition: F.count(F.when(condition, 1))
    whole = (
        _mark_faults(turns)
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
            *(count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
            count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
            F.sort_array(F.collect_list(F.struct("place", "symbol", "role", "text"))).alias("turns"),
        )
    )
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
        whole = ids.join(whole, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("_id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in columns), "turns"
        )
    kept = ["conv_id", *columns]
    schema = whole.select(kept).schema.add("cost", "long").add("edits", "string").add("repaired", "string")

    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repaired = []
            for turns in batch.column("turns"):
                rows = turns.as_py() or []
                cost, edits = cheapest_edits([r["symbol"] for r in rows])
                lines = apply_edits(edits, ((r["role"], r["text"]) for r in rows))
                repaired.append((cost, edits, "\n".join(f"{role}:{text}" for role, text in lines)))
            cost, edits, text = zip(*repaired) if repaired else ((), (), ())
            yield pa.record_batch(
                [*(batch.column(c) for c in kept), pa.array(cost, pa.int64()), pa.array(edits, pa.string()), pa.array(text, pa.string())],
                names,
            )

    return whole.mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Like :func:`repair_conversations`, with a checksum (``repaired_sha256``) in place of the text and ``edits`` as ``audit``."""
    found = repair_conversations(turns, conversations)
    return found.withColumnRenamed("edits", "audit").withColumn("repaired_sha256", F.sha2("repaired", 256)).drop("repaired")
