"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the phrases into longer phrases, and so on. Where a
phrase begins follows from the few symbols before and after it, by deterministic coin
tossing, and its name is a hash of what it holds. Equal passages are therefore parsed
alike wherever they stand, except for a phrase or two at their edges, and texts can be
compared by the names of their phrases without aligning them.

A fingerprint keeps the smallest phrase name in each of SLOTS classes. Null and empty
texts have one fingerprint of their own, equal to each other and unlike all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.words import slices, texts_of
from hirescope.session import table_path

#: Rounds of parsing: a phrase spans about three phrases of the round before.
ROUNDS = 3
SLOTS = 64
_EMPTY = np.uint16(0xFFFF)
#: Id ranges that documents are dealt to at most; a range is streamed, never held.
MOST_RANGES = 2000
RANGE_DOCUMENTS = 5000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _runs_as_one(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name each run of equal symbols by symbol and length, so that neighbours differ."""
    first = np.ones(len(names), bool)
    first[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(first)
    length = np.diff(np.append(starts, len(names))).astype(np.uint64)
    names = names[starts]
    return np.where(length > 1, _mixed(names + length), names), text[starts]


def _toss(labels: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Shorten labels to the lowest bit in which each differs from its left neighbour, and its value."""
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[start] = ~labels[start]
    differing = labels ^ left
    lowest = np.bitwise_count((differing & (~differing + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
    return lowest << np.uint64(1) | (labels >> lowest & np.uint64(1))


def parse_round(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that symbols form, and each one's text."""
    names, text = _runs_as_one(names, text)
    start = np.ones(len(names), bool)
    start[1:] = text[1:] != text[:-1]
    labels = names
    for _ in range(3):  # 64 bits, then 7, 4 and 3: neighbours still differ
        labels = _toss(labels, start)
    small = labels.astype(np.int8)
    right = np.append(small[1:], np.int8(127))
    right[:-1][start[1:]] = 127  # nothing after a text's last symbol
    peak = start.copy()
    peak[1:] |= (small[1:] > small[:-1]) & (small > right)[1:]
    begins = np.flatnonzero(peak)
    position = np.arange(len(names)) - np.repeat(begins, np.diff(np.append(begins, len(names))))
    return np.add.reduceat(_mixed(names + position.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), begins), text[begins]


def fingerprint_texts(texts: pa.LargeStringArray) -> np.ndarray:
    """One row of SLOTS numbers per text."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    names = _mixed(np.arange(1, 257, dtype=np.uint64))[raw]
    for _ in range(ROUNDS if len(names) else 0):
        names, text = parse_round(names, text)
    found = np.full(len(texts) * SLOTS, _EMPTY)
    names = _mixed(names)
    np.minimum.at(found, text * np.int64(SLOTS) + (names & np.uint64(SLOTS - 1)).astype(np.int64), np.minimum(names >> np.uint64(48), np.uint64(0xFFFE)).astype(np.uint16))
    return found.reshape(-1, SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the classes filled in either fingerprint that agree; 1 for two empty ones."""
    filled = (a != _EMPTY) | (b != _EMPTY)
    return np.where(filled.any(1), ((a == b) & filled).sum(1) / np.maximum(filled.sum(1), 1), 1.0)


def as_text(fingerprints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in fingerprints.astype(">u2")], pa.string())


def with_followers(docs: DataFrame) -> DataFrame:
    """Deal ``doc_id`` and ``text`` to sorted id ranges, each followed by the next range's first row.

    Descending ids; after the last row comes the first. Rows that only follow have
    ``borrowed`` set. Null ids come last; equal ids are ordered by text.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "text")
    ranges = min(MOST_RANGES, ids.count() // RANGE_DOCUMENTS + 1)
    cuts = ids.select(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    before = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda c: c < F.col("id"))) if cuts else F.lit(0)
    dealt = ids.withColumn("range", before)
    tops = [(r["range"], r["id"]) for r in dealt.groupBy("range").agg(F.max("id").alias("id")).orderBy("range").collect()]
    if not tops:
        return dealt.withColumn("borrowed", F.lit(False))
    top_range = tops[-1][0]
    above = [r for r, _ in tops[1:]] + [tops[0][0]]  # where each range's first row is borrowed
    lent = docs.sparkSession.createDataFrame([(i, r) for (_, i), r in zip(tops, above)], "top long, lent int")
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("borrowed")), F.struct(F.col("lent").alias("range"), F.lit(True).alias("borrowed")))
    rows = dealt.join(F.broadcast(lent), F.col("id") == F.col("top"), "left").select("id", "text", F.explode(places).alias("place")).where("place.range IS NOT NULL")
    rows = rows.select("id", "text", "place.range", "place.borrowed")
    return rows.repartitionById(top_range + 1, "range").sortWithinPartitions("range", "borrowed", F.desc("id"), "text")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, which ends in the next text's beginning."""

    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(rows.column("text"))
        plain = texts.to_pylist()
        edited, sums = [], []
        for own, following in zip(plain, plain[1:]):
            third = len(own) // 3
            edited.append(own[: len(own) - third] + following[:third])
            sums.append(hashlib.sha256(edited[-1].encode()).hexdigest())
        own, changed = fingerprint_texts(texts), fingerprint_texts(pa.array(edited, pa.large_string()))
        columns = [rows.column("id")[:-1], pa.array([len(x) for x in plain[:-1]], pa.int64()), pa.array(sums, pa.string()), as_text(own[:-1]), as_text(changed), pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))]
        own_rows = pa.array(~rows.column("borrowed").to_numpy(zero_copy_only=False)[:-1])
        return pa.record_batch(columns, names).filter(own_rows)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in slices(batches):
            rows = part if last is None else pa.Table.from_batches([last, part]).combine_chunks().to_batches()[0]
            if rows.num_rows > 1:
                yield compare(rows)
            last = rows.slice(rows.num_rows - 1)

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    found = with_followers(docs).mapInArrow(run, kinds)
    return found.withColumn("doc_id", F.when(F.col("doc_id") > -(2**63), F.col("doc_id")))


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited copy and to the next document."""
    return compare_with_next(spark.read.parquet(table_path(sf_dir, "documents")))
