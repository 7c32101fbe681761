"""Removal of repeated passages against a table of all 50-byte strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hirescope.llm.passages import remove_passages, sort_suffixes


def searched(docs: list[tuple[int, str | None]]) -> dict:
    """Removed stretches of each document, from the smallest id of every string."""
    owner, raw = {}, [(i, (text or "").encode()) for i, text in docs]
    for i, text in raw:
        for s in range(len(text) - 49):
            owner[text[s : s + 50]] = min(i, owner.get(text[s : s + 50], i))
    found = []
    for i, text in raw:
        gone = [False] * len(text)
        for s in range(len(text) - 49):
            if owner[text[s : s + 50]] < i:
                gone[s : s + 50] = [True] * 50
        found.append((i, bytes(b for b, x in zip(text, gone) if not x), sum(x and not y for x, y in zip(gone, [False, *gone]))))
    return sorted(found)


def test_suffixes_are_in_order():
    draw = np.random.default_rng(1)
    for letters, size in ((2, 3000), (1, 400), (200, 2000)):
        raw = draw.integers(0, letters, size).astype(np.uint8)
        raw[size // 2 : size // 2 + 200] = raw[:200]
        starts = draw.permutation(size - 64)
        order, new = sort_suffixes(raw, starts)
        strings = [raw[s : s + 50].tobytes() for s in starts[order]]
        assert strings == sorted(strings)
        assert new.tolist() == [True, *(a != b for a, b in zip(strings, strings[1:]))]


def documents() -> list[tuple[int, str | None]]:
    """Texts made up for the test: copies, shared lines with other text around them, and texts of one letter."""
    draw = random.Random(7)
    letters = lambda n: "".join(draw.choice("abcdefgh ä€") for _ in range(n))
    passages = [letters(n) for n in (20, 45, 49, 50, 51, 80, 300)]
    texts = [None, "", letters(49), "a" * 500, "a" * 70, "ab" * 100]
    for _ in range(150):
        texts.append("".join(draw.choice([letters(draw.randrange(60)), draw.choice(passages)]) for _ in range(draw.randrange(1, 8))))
    texts += draw.choices(texts, k=40)
    texts += [t[: len(t) // 2] + "x" + t[len(t) // 2 :] for t in texts[10:30]]
    ids = [*range(len(texts))]
    draw.shuffle(ids)
    return [(i - i % 9 // 8, text) for i, text in zip(ids, texts)]  # some ids twice


@pytest.mark.parametrize("crowded", [3, 5000])
def test_removed_passages(spark, crowded):
    docs = documents()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, block string")
    for block_bytes in (3000, 1 << 20):
        got = remove_passages(frame, block_bytes, crowded).collect()
        assert sorted((r["doc_id"], bytes(r["kept"]), len(r["spans"])) for r in got) == searched(docs)
        assert all(r["n_bytes"] == len(r["kept"]) + sum(s["length"] for s in r["spans"]) for r in got)


def test_an_empty_table_gives_no_rows(spark):
    assert remove_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
