"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period q (words q apart are
the same) of at least 12 words and two periods, which no neighbouring word extends.
Runs mark text that a template, a loop or a failing model has written.

They are found in a suffix array of the words with its LCP table (an enhanced suffix
array). The last two periods of a run are a square whose two halves agree for exactly
one period: two suffixes q places apart that part at depth q. So for every LCP interval
the suffixes of the smaller child are looked up, by the inverse suffix array, at a
distance of the interval's depth to either side; a hit in the other child is a square.
Each square is then rotated to the left as far as it goes, and squares that cover the
same stretch are one run. A suffix is in the smaller child at most log2(n) times, which
bounds the work, and no tree is built.

Texts are taken whole, some megabytes at a time. A null or empty text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.fertility import count_repeated_words
from hirescope.llm.words import map_texts, split_words, text_starts, texts_of

LEAST_WORDS, LEAST_PERIODS = 12, 2
#: Numbers compared or looked up at once.
AT_ONCE = 1 << 21
RUN_COLUMNS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length; the last symbol must be unique.

    Only suffixes that are still tied are sorted again.
    """
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(len(symbols), np.int64)
    new = np.append(True, np.diff(symbols[order]) != 0)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    open_at = np.flatnonzero(~(new & np.append(new[1:], True)))
    length = 1
    while len(open_at):
        tied = order[open_at]
        head, key = rank[tied], rank[tied + length]
        sort = np.lexsort((key, head))
        tied, head, key = tied[sort], head[sort], key[sort]
        order[open_at] = tied
        new = np.append(True, (np.diff(head) != 0) | (np.diff(key) != 0))
        rank[tied] = np.maximum.accumulate(np.where(new, open_at, 0))
        open_at = open_at[~(new & np.append(new[1:], True))]
        length *= 2
    return order


def agreeing(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
    """How many symbols agree from each pair of places on, forwards or (``step`` -1) backwards.

    Every pair must meet a difference before an end of ``symbols``.
    """
    found, active, width = np.zeros(len(a), np.int64), np.arange(len(a)), 8
    while len(active):
        unsettled = []
        for part in np.array_split(active, len(active) * width // AT_ONCE + 1):
            ahead = step * (found[part, None] + np.arange(width))
            same = symbols.take(a[part, None] + ahead, mode="clip") == symbols.take(b[part, None] + ahead, mode="clip")
            whole = same.all(1)
            found[part] += np.where(whole, width, same.argmin(1))
            unsettled.append(part[whole])
        active, width = np.concatenate(unsettled), min(2 * width, AT_ONCE)
    return found


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix in order shares with the one before it.

    Read along the text, such a length is one less than that of the suffix before,
    unless the symbols in front differ; only in these places are suffixes compared.
    """
    previous = np.full(len(symbols), -1)
    previous[order[1:]] = order[:-1]
    place = np.arange(len(symbols))
    compared = (place == 0) | (previous <= 0) | (symbols[place - 1] != symbols[previous - 1])
    shared = np.zeros(len(symbols), np.int64)
    real = np.flatnonzero(compared & (previous >= 0))
    shared[real] = agreeing(symbols, real, previous[real])
    last = np.maximum.accumulate(np.where(compared, place, 0))
    return (shared[last] - (place - last))[order]


def _splits(depths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """For every place where an LCP interval splits: its left end, the place, and its right end."""
    waiting: list[tuple[int, int, int]] = []  # depth, left end, place
    apart = 0  # the last place that nothing spans
    for place, depth in enumerate(depths.tolist()):
        while waiting and waiting[-1][0] > depth:
            _, left, at = waiting.pop()
            yield left, at, place
        if depth:
            waiting.append((depth, waiting[-1][2] if waiting else apart, place))
        else:
            apart = place


def _last_squares(order: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and half lengths of all squares that the next symbol breaks."""
    splits = np.fromiter((x for split in _splits(depths) for x in split), np.int64).reshape(-1, 3)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    left, at, right = splits.T
    smaller_left = at - left <= right - at
    first, size = np.where(smaller_left, left, at), np.minimum(at - left, right - at)
    other = np.where(smaller_left, at, left), np.where(smaller_left, right, at)
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    group = np.cumsum(size) // AT_ONCE
    for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(group)) + 1):
        split = np.repeat(part, size[part])
        within = np.arange(len(split)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        suffix, depth = order[first[split] + within], depths[at[split]]
        for partner, start in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            inside = (partner >= 0) & (partner < len(order))
            rank = inverse[np.where(inside, partner, 0)]
            hit = inside & (rank >= other[0][split]) & (rank < other[1][split])
            starts.append(start[hit])
            periods.append(depth[hit])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(codes: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Runs of texts given as word numbers: rows of text, start, length and period, in this order."""
    # A run repeats a block of half its least length, so other texts need no suffix array.
    texts = np.flatnonzero(count_repeated_words(codes, per_text, LEAST_WORDS // 2))
    if not len(texts):
        return np.empty((0, 4), np.int64)
    starts, sizes = text_starts(per_text)[texts], per_text[texts]
    text = np.repeat(np.arange(len(texts)), sizes)
    before = np.cumsum(sizes) - sizes
    words = codes[starts[text] + np.arange(len(text)) - before[text]].astype(np.int64)
    # Words of different texts get different symbols, and a symbol of its own stands before and after each text.
    _, inner = np.unique(text * (int(words.max()) + 1) + words, return_inverse=True)
    symbols = np.arange(len(text) + len(texts) + 1) + len(text)
    symbols[np.arange(len(text)) + text + 1] = inner
    order = suffix_array(symbols)
    square, period = _last_squares(order, common_prefixes(symbols, order))
    end = square + 2 * period
    start = square - agreeing(symbols, square - 1, square + period - 1, -1)
    long_enough = end - start >= LEAST_WORDS
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    sort = np.lexsort((period, end, start))
    start, end, period = start[sort], end[sort], period[sort]
    once = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[: len(start)]  # the smallest period of a stretch comes first
    start, end, period = start[once], end[once], period[once]
    own = np.searchsorted(before + np.arange(len(texts)) + 1, start, "right") - 1
    found = np.stack([texts[own], start - before[own] - own - 1, end - start, period], 1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse_runs(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with each text's runs and its words without the repeats, joined by spaces.

    A word is a repeat if a run contains it after the run's first period.
    """

    def measure(part: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        words = split_words(texts_of(part.column("text")), lower=False)
        found = find_runs(words.codes, words.per_text)
        starts = text_starts(words.per_text)
        edge = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(edge, starts[found[:, 0]] + found[:, 1] + found[:, 3], 1)
        np.add.at(edge, starts[found[:, 0]] + found[:, 1] + found[:, 2], -1)
        kept = np.cumsum(edge[:-1]) == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[starts]
        left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.distinct.take(pa.array(words.codes[kept])))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in found[:, 1:].T], ["start", "length", "period"])
        offsets = np.searchsorted(found[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
        return {
            "n_words": words.per_text,
            "runs": pa.ListArray.from_arrays(pa.array(offsets), runs),
            "collapsed": pc.binary_join(left, " "),
        }

    return map_texts(docs, measure, RUN_COLUMNS, keep)


def run_report(docs: DataFrame) -> DataFrame:
    """Per ``doc_id``: number of runs, the longest one, and checksums of all runs and of the collapsed text.

    The longest run is the first among equals; its columns are null without a run.
    ``exponent_milli`` is how often its period fits into it, in thousandths.
    """
    longest = F.element_at(F.sort_array(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (
        collapse_runs(docs, ["doc_id"])
        .withColumn("first", F.when(F.size("runs") > 0, longest))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "first.start",
            (-F.col("first.less")).alias("length"),
            "first.period",
            F.floor(-1000 * F.col("first.less") / F.col("first.period")).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
