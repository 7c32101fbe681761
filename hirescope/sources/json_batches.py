"""Landed JSON files: parse, quarantine, and ingest incrementally.

Each row of ``raw_batches`` is one landed file whose body should be a JSON
array of posting objects. A body is parsed with an explicit schema; one that
is not a complete array adds no rows and is quarantined with its reason. A
single file is one row and so one task; scale comes from the number of files.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hirescope.schema import JSON_BODY_SCHEMA, POSTING_FIELDS

POSTING_KEYS = [f.name for f in POSTING_FIELDS.fields]
INGEST_COLUMNS = ["batch_id", "position"] + POSTING_KEYS
DONE_DDL = "batch_id bigint, chunk string"
# Chunks that one call makes of the pending files. Each chunk looks through the table
# of landed files again, so their number must not grow with that table.
MOST_CHUNKS = 8


def _parsed(batches: DataFrame) -> DataFrame:
    """Add ``postings`` and, for a body that is not one whole JSON array, ``reason``.

    The body is read as the only field of an object: text after the array, a
    second array or a stray bracket then break the object and are noticed.
    """
    text = F.regexp_replace(F.col("body"), r"^\uFEFF", "")
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"}
    wrapper = StructType([StructField("postings", JSON_BODY_SCHEMA), StructField("broken", StringType())])
    parsed = batches.withColumn("_parsed", F.from_json(F.concat(F.lit('{"postings":'), text, F.lit("}")), wrapper, options))
    reason: Column = (
        F.when(F.coalesce(~trimmed.startswith("["), F.lit(True)), F.lit("not a JSON array"))
        .when(~trimmed.endswith("]"), F.lit("truncated or trailing text"))
        .when(F.col("_parsed.broken").isNotNull() | F.col("_parsed.postings").isNull(), F.lit("malformed JSON"))
    )
    return parsed.withColumn("reason", reason).withColumn("postings", F.col("_parsed.postings")).drop("_parsed")


def ingest_json_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` from landed files.

    rows: one per array element (repeats included) with batch_id, its 0-based
    position and the posting keys as text; a missing key or JSON null is
    null, a JSON number its decimal text. quarantine: batch_id, run_id,
    file_name and reason for each body that is not one complete array. An
    empty array adds nothing and is not quarantined.
    """
    parsed = _parsed(batches)
    good = parsed.filter(F.col("reason").isNull())
    rows = good.select(
        "batch_id", "run_id", "landed_at", F.posexplode("postings").alias("position", "p")
    ).select("batch_id", "run_id", "landed_at", "position", *[F.col("p")[k].alias(k) for k in POSTING_KEYS])
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("batch_id", "run_id", "file_name", "reason")
    return rows, quarantine


def read_if_present(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    """The Parquet data at ``path`` with schema ``ddl``, or None when nothing is there yet."""
    try:
        df = spark.read.schema(ddl).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def resume_json_ingest(
    spark: SparkSession,
    batches: DataFrame,
    out_dir: str,
    files_per_chunk: int,
    max_chunks: int | None = None,
) -> int:
    """Ingest pending files a chunk at a time; safe to stop and restart at any point.

    A chunk has ``files_per_chunk`` files at most, or one part in MOST_CHUNKS of
    all pending files if that is more: then the time grows with the files.

    Each chunk's rows and quarantine entries are written first, tagged with
    the chunk name; then one small file naming the chunk's batches is
    appended to the commit log under ``done``. Readers keep only rows whose
    (batch_id, chunk) pair is in the log, so a chunk interrupted before its
    commit is ignored and redone, and no batch counts twice. Returns the
    number of chunks committed by this call.
    """
    done_path, rows_path, quarantine_path = f"{out_dir}/done", f"{out_dir}/rows", f"{out_dir}/quarantine"
    done = read_if_present(spark, done_path, DONE_DDL)
    pending = batches if done is None else batches.join(done, "batch_id", "left_anti")
    files = pending.select("batch_id").agg(F.count("batch_id")).first()[0]
    chunks = min(MOST_CHUNKS, math.ceil(files / files_per_chunk))
    if not chunks:
        return 0
    shares = [(i + 1) / chunks for i in range(chunks)]
    last = pending.agg(F.percentile_approx("batch_id", shares)).first()[0]
    ranges = list(zip([None, *last], last))[:max_chunks]
    for after, upto in ranges:
        inside = F.col("batch_id") <= upto
        part = pending.filter(inside if after is None else inside & (F.col("batch_id") > after))
        chunk = uuid.uuid4().hex  # of this attempt: rows of one that stopped stay uncommitted
        rows, quarantine = ingest_json_batches(part)
        rows.withColumn("chunk", F.lit(chunk)).write.mode("append").parquet(rows_path)
        quarantine.withColumn("chunk", F.lit(chunk)).write.mode("append").parquet(quarantine_path)
        log = part.select("batch_id").crossJoin(spark.createDataFrame([(chunk,)], "chunk string"))
        log.repartition(1).write.mode("append").parquet(done_path)
    return len(ranges)


ROWS_DDL = (
    "batch_id bigint, run_id bigint, landed_at timestamp_ntz, position int, job_id string, "
    "job_title string, company string, location string, work_type string, posted_at string, "
    "job_insights array<string>, applicant_count string, job_url string, chunk string"
)
QUARANTINE_DDL = "batch_id bigint, run_id bigint, file_name string, reason string, chunk string"


def committed_rows(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The accumulated ``(rows, quarantine)`` of committed chunks only."""
    done = read_if_present(spark, f"{out_dir}/done", DONE_DDL)
    found = []
    for name, ddl in (("rows", ROWS_DDL), ("quarantine", QUARANTINE_DDL)):
        written = read_if_present(spark, f"{out_dir}/{name}", ddl)
        if written is None or done is None:
            found.append(spark.createDataFrame([], ddl))
        else:
            found.append(written.join(done, ["batch_id", "chunk"], "left_semi"))
    return found[0].select(*INGEST_COLUMNS), found[1].drop("chunk")


# Check SQL (DuckDB) for the rows parsed from landed files, over a raw_batches view.
_ELEMENTS_SQL = """
WITH b AS (SELECT batch_id, landed_at, regexp_replace(body, '^\\x{FEFF}', '') AS t FROM raw_batches),
ok AS (SELECT * FROM b WHERE json_valid(t) AND json_type(t) = 'ARRAY'),
e AS (SELECT batch_id, landed_at, t, unnest(range(CAST(json_array_length(t) AS BIGINT))) AS i FROM ok),
o AS (SELECT batch_id, landed_at, CAST(i AS INTEGER) AS position, json_extract(t, '$[' || i || ']') AS o FROM e)
SELECT batch_id, position,
       json_extract_string(o, '$.job_id') AS job_id,
       json_extract_string(o, '$.job_title') AS job_title,
       json_extract_string(o, '$.company') AS company,
       json_extract_string(o, '$.location') AS location,
       json_extract_string(o, '$.work_type') AS work_type,
       json_extract_string(o, '$.posted_at') AS posted_at,
       from_json(json_extract(o, '$.job_insights'), '["VARCHAR"]') AS job_insights,
       json_extract_string(o, '$.applicant_count') AS applicant_count,
       json_extract_string(o, '$.job_url') AS job_url,
       landed_at
FROM o
"""

INGEST_JSON_BATCHES_SQL = f"SELECT * EXCLUDE (landed_at) FROM ({_ELEMENTS_SQL})"


def read_json_array_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` from JSON array files under ``path``, one file per task.

    Each file becomes one landed batch: batch_id is the file's rank in sorted
    path order, and ``ingest_seq`` is ``batch_id * 2**32 + position``, a stable
    arrival order that does not depend on how Spark splits the work. The
    rank is numbered over the names alone, one short row per file.
    """
    files = spark.read.text(path, wholetext=True)
    name = F.col("_metadata.file_path").alias("file_name")
    ranks = files.select(name).withColumn("batch_id", F.row_number().over(Window.orderBy("file_name")).cast("long"))
    batches = files.select(name, F.col("value").alias("body")).join(ranks, "file_name").select(
        "batch_id",
        F.lit(None).cast("long").alias("run_id"),
        "file_name",
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        "body",
    )
    rows, quarantine = ingest_json_batches(batches)
    seq = (F.col("batch_id") * F.lit(1 << 32) + F.col("position")).alias("ingest_seq")
    return rows.select(seq, *[c for c in rows.columns if c not in ("run_id", "landed_at")]), quarantine
