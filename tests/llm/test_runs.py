"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.llm.runs import collapse_runs, find_runs, run_report


def searched(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by following each period along the text."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(12, 2 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def of_codes(texts: list[list[int]]) -> list[list[tuple[int, int, int]]]:
    found = find_runs(np.array([w for t in texts for w in t], np.int32), np.array([len(t) for t in texts]))
    return [[tuple(map(int, row[1:])) for row in found if row[0] == i] for i in range(len(texts))]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=80), min_size=1, max_size=4))
def test_runs_of_few_words(texts):
    assert of_codes(texts) == [searched(t) for t in texts]


def test_runs_with_long_periods_and_repeats():
    draw = random.Random(3)
    texts = []
    for _ in range(60):
        unit = [draw.randrange(9) for _ in range(draw.randrange(1, 40))]
        text = [draw.randrange(9) for _ in range(draw.randrange(30))] + unit * draw.randrange(1, 9) + unit[: draw.randrange(len(unit) + 1)]
        texts.append(text + [draw.randrange(9) for _ in range(draw.randrange(30))] + text[: draw.randrange(60)])
    assert of_codes(texts) == [searched(t) for t in texts]
    assert of_codes([[7] * 5000]) == [[(0, 5000, 1)]]


def test_documents(spark):
    # Texts made up for the test, some of them deliberately repetitive.
    texts = [None, "", " \n ", "a b " * 7 + "end", "one  two\nthree", "la " * 12 + "x " + "lo " * 12]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs long")
    runs = {r["doc_id"]: r for r in collapse_runs(docs, ["doc_id"]).collect()}
    assert [runs[i]["collapsed"] for i in range(6)] == ["", "", "", "a b end", "one two three", "la x lo"]
    report = {r["doc_id"]: r for r in run_report(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[3])[1:] == (1, 0, 14, 2, 7000, digest("0,14,2\n"), digest("a b end"))
    assert tuple(report[5])[1:] == (2, 0, 12, 1, 12000, digest("0,12,1\n13,12,1\n"), digest("la x lo"))
    assert tuple(report[0])[1:] == (0, None, None, None, None, digest(""), digest(""))


def test_an_empty_table_gives_no_rows(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
