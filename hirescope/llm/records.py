"""Token sequences as length-delimited binary records with an offset index.

A record file is a row of frames. Each frame holds one document:

    uint64  payload bytes
    uint32  masked crc32 of the eight length bytes
    payload int64 document id (the smallest int64 for null), uint8 bytes per token
            id (2, or 4 if an id needs them), then the ids
    uint32  masked crc32 of the payload

All numbers are little-endian; a crc is masked by rotating it right by 15 bits
and adding 0xa282ead8, so that checksums of data that hold checksums stay useful.
Beside each record file lies an index of int64 pairs (frame's byte offset, ids),
with which a reader takes any record without those before it.

Documents are range-partitioned by id, so the files in order hold them ascending;
null ids come first and repeated ids stay next to each other. Null texts hold the
end id only. An empty table gives no files. A task writes under a name of its own
attempt, and only the names that the finished job lists are read: a lost executor
leaves no half or double file in the result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.tokens import encoder, vocabulary_path
from hirescope.llm.words import slices, texts_of
from hirescope.session import new_work_dir, table_path

END_ID = 2
NO_ID = np.iinfo(np.int64).min


def arrow_uri(path: str) -> str:
    """A path of Spark's as pyarrow names it: ``s3a://`` is ``s3://``, and ``dbfs:/`` is mounted at ``/dbfs``."""
    for known, name in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "/dbfs/")):
        if path.startswith(known):
            return name + path[len(known) :].lstrip("/")
    return path


def masked(crc: int) -> int:
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record."""
    width = 4 if ids.max(initial=0) >> 16 else 2
    payload = np.int64(NO_ID if doc_id is None else doc_id).astype("<i8").tobytes() + bytes([width]) + ids.astype(f"<u{width}").tobytes()
    size = len(payload).to_bytes(8, "little")
    sums = (masked(zlib.crc32(x)).to_bytes(4, "little") for x in (size, payload))
    return b"".join([size, next(sums), payload, next(sums)])


def read_frame(file: pa.NativeFile) -> tuple[int | None, np.ndarray] | None:
    """The record at the file's position, or None at its end; raises ValueError if it is damaged."""
    head = file.read(12)
    if not head:
        return None
    size = int.from_bytes(head[:8], "little")
    if len(head) < 12 or masked(zlib.crc32(head[:8])) != int.from_bytes(head[8:], "little"):
        raise ValueError("a record's length is damaged")
    payload, crc = file.read(size), file.read(4)
    if len(payload) < size or masked(zlib.crc32(payload)) != int.from_bytes(crc, "little"):
        raise ValueError("a record's payload is damaged")
    doc_id = int(np.frombuffer(payload, "<i8", 1)[0])
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload, f"<u{payload[8]}", offset=9).astype("<u4")


def record_at(path: str, position: int) -> tuple[int | None, np.ndarray]:
    """The record at a position of a record file, found through its index."""
    store, name = fs.FileSystem.from_uri(arrow_uri(path))
    with store.open_input_file(f"{name}.index") as index:
        index.seek(16 * position)
        offset = int(np.frombuffer(index.read(16), "<i8")[0])
    with store.open_input_file(name) as file:
        file.seek(offset)
        return read_frame(file)


def write_records(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write ``doc_id`` and ``text`` as record files under ``folder``; returns their list.

    The list has ``part`` (the files' order), ``path``, ``records`` and ``tokens``,
    and is itself stored under ``folder``, so reading it again writes nothing.
    """
    vocabulary = tokenizer or vocabulary_path()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path = TaskContext.get().partitionId(), f"{folder}/records/{uuid.uuid4().hex}.bin"
        parts = slices(batches)
        first = next(parts, None)
        if first is None:
            return
        store, name = fs.FileSystem.from_uri(arrow_uri(path))
        store.create_dir(name.rpartition("/")[0], recursive=True)
        at = records = tokens = 0
        with store.open_output_stream(name) as data, store.open_output_stream(f"{name}.index") as index:
            for batch in (b for group in ([first], parts) for b in group):
                ids, starts = encoder(vocabulary)(texts_of(batch.column("text")), end_id)
                frames = [frame(d, ids[a:b]) for d, a, b in zip(batch.column("doc_id").to_pylist(), starts, starts[1:])]
                sizes = np.fromiter(map(len, frames), np.int64, len(frames))
                data.write(b"".join(frames))
                index.write(np.stack([at + np.cumsum(sizes) - sizes, np.diff(starts)], 1).astype("<i8").tobytes())
                at, records, tokens = at + int(sizes.sum()), records + len(frames), tokens + len(ids)
        yield pa.record_batch([[part], [path], [records], [tokens]], ["part", "path", "records", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part long, path string, records long, tokens long").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_records(files: DataFrame) -> DataFrame:
    """Per document of the listed files: ids before it, its number of ids and their crc32."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for b in batches for r in b.to_pylist()):
            store, name = fs.FileSystem.from_uri(arrow_uri(path))
            rows = []
            with store.open_input_stream(name, buffer_size=1 << 20) as file:
                while (record := read_frame(file)) is not None:
                    doc_id, ids = record
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
                    start += len(ids)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, so a single window over them stays small.
    starts = files.withColumn("start", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))
    spread = starts.select("part", "path", "start").repartition(max(1, files.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as record files and read back."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return read_records(write_records(docs, new_work_dir(spark, "records")))
