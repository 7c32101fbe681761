"""Words of whole texts as arrays, for code that runs inside Spark tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are taken a few megabytes at a time, each
text whole, so a task's memory depends on the longest text and not on how many
rows Spark puts in a batch.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text taken at once; one longer text is taken alone.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 50_000


class Words(NamedTuple):
    """The words of some texts: ``distinct[codes[i]]`` is the i-th word."""

    codes: np.ndarray
    distinct: pa.Array
    per_text: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """A text column with empty text for nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size + np.arange(batch.num_rows) // SLICE_ROWS
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def _byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SPACE = _byte_table(b" \t\n\v\f\r")
_ALNUM = _byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = _byte_table(b".,;:!?%$&*#)")
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def split_words(texts: pa.LargeStringArray, lower: bool = True, marks: bool = False) -> Words:
    """Split texts into words; ``lower`` folds A-Z, and only these, first.

    With ``marks``, a punctuation mark after an ASCII letter or digit starts a new
    word, for uses that take "word" and "word," apart anyway.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if lower:
        raw = _LOWER[raw]
    inside = ~_SPACE[raw]
    cut = np.zeros(len(raw) + 1, bool)  # where a word may start though the byte before is no space
    cut[bounds] = True
    if marks:
        cut[1:-1] |= _MARKS[raw[1:]] & _ALNUM[raw[:-1]]
    edge = np.ones(len(raw) + 1, bool)
    edge[1:-1] = cut[1:-1] | ~inside[:-1]
    starts = np.flatnonzero(inside & edge[:-1])
    edge[:-1] = cut[:-1]
    edge[:-1] |= ~inside
    ends = np.flatnonzero(inside & edge[1:]) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw[inside]))
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, np.diff(np.searchsorted(starts, bounds)))


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    from pandas.util import hash_array

    return hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def text_starts(per_text: np.ndarray) -> np.ndarray:
    """Index of each text's first item, and the number of all items."""
    return np.concatenate([[0], np.cumsum(per_text, dtype=np.int64)])


def sum_by_text(values: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Sum of the items of each text, 0 for one without items."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[text_starts(per_text)])


class Memory(Protocol):
    def forget(self) -> None: ...


_memories: weakref.WeakSet[Memory] = weakref.WeakSet()
_stage: list[int] = []


def remember(memory: Memory) -> None:
    """Let ``memory`` be emptied when this Python process starts on another of Spark's stages.

    Spark keeps its Python processes, so what one stage remembers would otherwise take
    memory from all later ones.
    """
    _memories.add(memory)


def start_stage() -> None:
    """Empty what was remembered for an earlier stage."""
    stage = [TaskContext.get().stageId()]
    if _stage != stage:
        _stage[:] = stage
        for memory in _memories:
            memory.forget()


def map_texts(
    docs: DataFrame,
    measure: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray]],
    schema: str,
    keep: list[str],
    only_texts: bool = False,
) -> DataFrame:
    """Add columns that ``measure`` makes of slices of whole texts.

    ``keep`` names the input columns that stay beside the new ones in
    ``schema``; the others, the text included, do not leave the task. With
    ``only_texts``, for large columns to keep, these stay in Spark and only the texts go
    to Python.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    if only_texts:
        made = StructType.fromDDL(schema)
        own = to_arrow_schema(made)

        def run_array(texts: pa.Array) -> pa.Array:
            start_stage()
            parts = []
            for part in slices([pa.record_batch([texts], ["text"])]):
                found = measure(part)
                columns = [c if isinstance(c := found[f.name], pa.Array) else pa.array(c) for f in own]
                parts.append(pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, own)], fields=list(own)))
            return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(own)))

        run_array.__annotations__ = {"texts": pa.Array, "return": pa.Array}  # Spark reads these as types
        return docs.select(*keep, F.arrow_udf(run_array, made)("text").alias("_made")).select(*keep, "_made.*")

    fields = StructType([docs.schema[c] for c in keep] + StructType.fromDDL(schema).fields)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_stage()
        for part in slices(batches):
            made = measure(part)
            columns = [part.column(f.name) if f.name in keep else made[f.name] for f in arrow]
            columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
            yield pa.record_batch([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, fields)


def id_bucket(column: str, buckets: int) -> Column:
    """crc32 of an id written as text, modulo ``buckets``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % buckets
