"""Packing of documents into fixed-length training sequences, shortest pack first.

A document's ids are cut into full sequences and one rest. The rests are packed
by their length histogram alone, which has at most one bin per length however
many documents there are: lengths are placed longest first, each into the
packing pattern that is shortest so far, and only the patterns' counts change.
The patterns then go back to the pieces by each piece's rank within its length.

Rows with a null text hold the end id only. Repeated rows, null ids and ties are
separate documents: each gets pieces of its own. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.tokens import encoder, vocabulary_path
from hirescope.llm.words import map_texts, slices, texts_of
from hirescope.session import new_work_dir, table_path

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 50_000


class Run(NamedTuple):
    """Pieces of one length, by rank from ``rank``, go to sequences from ``sequence`` at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that fit ``capacity``, with the number of sequences each stands for."""
    by_room: dict[int, list[tuple[list[int], int]]] = {}
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        left = counts[length]
        while left:
            room = max((r for r in by_room if r >= length), default=None)
            if room is None:  # no pattern has room: open sequences for this length alone
                room, pattern = capacity, []
                each = min(room // length, left)
                used = left // each
            else:
                pattern, available = by_room[room].pop()
                each = min(room // length, max(1, left // available))
                used = min(available, left // each)
                if used < available:
                    by_room[room].append((pattern, available - used))
                if not by_room[room]:
                    del by_room[room]
            by_room.setdefault(room - each * length, []).append((pattern + [length] * each, used))
            left -= each * used
    return [entry for room in sorted(by_room) for entry in by_room[room]]


def runs_of(patterns: list[tuple[list[int], int]]) -> list[Run]:
    """The patterns as ranges of ranks for each length, with gapless sequence numbers."""
    rank: dict[int, int] = {}
    runs, sequence = [], 0
    for lengths, count in patterns:
        offset = 0
        for n in lengths:
            runs.append(Run(n, rank.get(n, 0), count, sequence, offset))
            rank[n] = rank.get(n, 0) + count
            offset += n
        sequence += count
    return runs


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every whole document, with a checksum of their ids."""

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, starts = encoder(tokenizer)(texts_of(part.column("text")), END_ID)
        totals = np.diff(starts)
        pieces = -(-totals // capacity)
        row = np.repeat(np.arange(len(totals)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(capacity, totals[row] - start)
        first = starts[row] + start
        raw = memoryview(ids.astype("<u4").tobytes())
        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first, first + length)]
        return pa.record_batch(
            [part.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(totals[row])],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(cut, slices(batches))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` up to ``capacity``.

    Ranks within a length are counted in groups of about RANKED_TOGETHER rows, so
    a length that a third of all pieces share is ranked by many tasks.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    runs = pd.DataFrame(runs_of(pack_histogram(counts, capacity)), columns=Run._fields)
    runs = runs.sort_values(["length", "rank"])
    groups = max([1, *counts.values()]) // RANKED_TOGETHER + 1
    columns = pieces.columns
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
    before = (
        grouped.groupBy("length", "_group").count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count"))
        .drop("count")
    )
    ranked = (
        grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*columns)) - 1)
        .join(before, ["length", "_group"])
        .select(*columns, (F.col("_rank") + F.col("_before")).alias("_rank"))
    )
    step = int(runs["rank"].max() + runs["count"].max() + 1) if len(runs) else 1
    keys = (runs["length"] * step + runs["rank"]).to_numpy(np.int64)
    rank, sequence, offset = (runs[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.column("_rank").to_numpy()
            i = np.searchsorted(keys, b.column("length").to_numpy() * step + at, side="right") - 1
            yield pa.record_batch(
                [*(b.column(c) for c in columns), pa.array(sequence[i] + at - rank[i]), pa.array(offset[i])],
                [*columns, "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document lies: one row per piece.

    ``docs`` needs ``doc_id`` and ``text``. The pieces are stored in the session's
    shared folder before they are counted, so lost executors cost no encoding.
    """
    spark = docs.sparkSession
    stored = new_work_dir(spark, "packing")
    cut_documents(docs, tokenizer or vocabulary_path(), capacity).write.parquet(stored)
    return place_pieces(spark.read.parquet(stored), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(sf_dir, "documents")))
