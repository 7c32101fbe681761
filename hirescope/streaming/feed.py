"""Structured Streaming over the raw posting feed.

The feed is a folder of Parquet files of raw postings, read in file order
with an explicit schema. Every query keeps its progress in a checkpoint
folder and writes through an exactly-once sink, so it can be stopped and
restarted at any point: a restart resumes from the last committed batch,
and a batch that was running when the stop came is redone, not doubled.

- :func:`hourly_arrivals` counts rows per hour of scrape time. It keeps no
  watermark, so a row counts in its own hour however late it arrives; the
  state holds one row per hour seen, which grows with time, not data.
- :func:`run_progress` keeps rows, first and last scrape time per run.
- :func:`first_arrivals_into` appends one row per job_id, the first to
  arrive, checking each batch's ids against those already appended.
- :func:`unseen_within_into` forgets ids not seen within a horizon of scrape
  time, so what it keeps stays bounded on an endless feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope.functions.columns import phrase_match
from hirescope.operators.cleaning import CLEAN_JOBS_SQL, derive_postings, first_arrival, with_jobs
from hirescope.schema import RAW_SCHEMA
from hirescope.sources.json_batches import read_if_present


# Every micro-batch saves its progress and looks at what is known from earlier ones, so
# a backlog is taken in few large batches, however many files it has.
BATCH_BYTES = 2 << 30


def read_feed(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw postings as a stream from ``path``, a Parquet file or a folder of them.

    A micro-batch takes files up to BATCH_BYTES, or ``files_per_batch`` files if that is given.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if store.exists(place) and store.getFileStatus(place).isFile():  # streams read folders only
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


def hourly_arrivals(feed: DataFrame) -> DataFrame:
    """Rows per one-hour window of scraped_at, start included, end excluded."""
    return feed.groupBy(F.window("scraped_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count")


def run_progress(feed: DataFrame) -> DataFrame:
    """Rows landed and the first and last scrape time of each run, updated as rows arrive."""
    return feed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )


KEYS_DDL = "job_id string, batch long"
SEEN_DDL = "job_id string, last_seen timestamp_ntz"


def first_arrivals_into(
    table_dir: str, keep: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that appends each job_id's first arrival exactly once.

    Per micro-batch: the batch's first row per job_id (smallest ingest_seq;
    null ids count as one id) by a window that Spark limits before the
    shuffle, then an anti-join against the ids of earlier batches, kept
    under ``keys``. The cleaned new rows, passed through ``keep``, go to
    ``rows/batch=<id>`` and their ids to ``keys/batch=<id>``, both replaced
    as a whole, so a batch that is redone after a failure writes the same
    files again and reads only earlier batches' ids. Everything runs in the
    JVM; the id table is read as one narrow column and is not shuffled.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_arrival(batch, "job_id", ["ingest_seq"])
        seen = read_if_present(spark, f"{table_dir}/keys", KEYS_DDL)
        if seen is not None:
            # Narrow the id table to this batch's ids first: the batch side is
            # small, so adaptive execution can broadcast it after measuring it,
            # and the growing id table is scanned but never shuffled.
            batch_ids = firsts.select(F.col("job_id").alias("batch_id_key"))
            earlier = (
                seen.filter(F.col("batch") < batch_id)
                .join(batch_ids, F.col("job_id").eqNullSafe(F.col("batch_id_key")), "left_semi")
                .select(F.col("job_id").alias("seen_id"))
            )
            firsts = firsts.join(earlier, F.col("job_id").eqNullSafe(F.col("seen_id")), "left_anti")
        rows_path = f"{table_dir}/rows/batch={batch_id}"
        firsts.write.mode("overwrite").parquet(f"{table_dir}/staged/batch={batch_id}")
        staged = spark.read.parquet(f"{table_dir}/staged/batch={batch_id}")
        cleaned = derive_postings(staged)
        (keep(cleaned) if keep else cleaned).write.mode("overwrite").parquet(rows_path)
        staged.select("job_id").write.mode("overwrite").parquet(f"{table_dir}/keys/batch={batch_id}")

    return write


def read_first_arrivals(spark: SparkSession, table_dir: str, columns: Sequence[str]) -> DataFrame:
    """The rows appended so far by :func:`first_arrivals_into`."""
    return spark.read.parquet(f"{table_dir}/rows").select(*columns)


def run_batches(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run ``write`` on every micro-batch of ``stream`` with progress kept in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def alert_filter(phrases: Sequence[str], location: str) -> Callable[[DataFrame], DataFrame]:
    """Keep cleaned first arrivals of non-null ids that fit a phrase and the location."""

    def keep(cleaned: DataFrame) -> DataFrame:
        hit = (
            F.col("job_id").isNotNull()
            & phrase_match("title", phrases)
            & F.coalesce(F.col("country").contains(location), F.lit(False))
        )
        return cleaned.filter(hit).select(*ALERT_COLUMNS)

    return keep


ALERT_COLUMNS = ["job_id", "title", "company", "city", "country", "posted_date", "ingest_seq"]


def unseen_within_into(table_dir: str, days: int = 30) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that appends rows whose job_id was not seen in the ``days`` before them.

    Time is ``scraped_at``; every sighting counts, so an id that keeps coming stays
    known. A row that arrives late, behind a newer sighting of its id, is a repeat.
    Null ids count as one id.

    The last sighting of each id is kept under ``seen`` and dropped once it lies
    ``days`` behind the newest row, so that table holds only the ids of the horizon.
    Batches write it to two places in turn: one that is redone finds the table
    of the batch before it as it was.
    """
    horizon = F.make_dt_interval(F.lit(days))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_if_present(spark, f"{table_dir}/seen/{(batch_id + 1) % 2}", SEEN_DDL) if batch_id else None
        seen = spark.createDataFrame([], SEEN_DDL) if seen is None else seen
        known = seen.select(F.col("job_id").alias("seen_id"), "last_seen")
        ids = batch.select(F.col("job_id").alias("batch_id_key")).distinct()
        known = known.join(ids, F.col("seen_id").eqNullSafe(F.col("batch_id_key")), "left_semi")
        rows = batch.join(known, batch["job_id"].eqNullSafe(known["seen_id"]), "left")
        earlier = Window.partitionBy("job_id").orderBy("scraped_at", "ingest_seq")
        before = F.greatest(F.lag("scraped_at").over(earlier), "last_seen")
        fresh = rows.withColumn("before", before).filter(F.col("before").isNull() | (F.col("scraped_at") > F.col("before") + horizon))
        fresh.select(*batch.columns).write.mode("overwrite").parquet(f"{table_dir}/rows/batch={batch_id}")
        sightings = seen.unionByName(batch.select("job_id", F.col("scraped_at").alias("last_seen")))
        newest = sightings.agg(F.max("last_seen").alias("newest"))
        last = sightings.groupBy("job_id").agg(F.max("last_seen").alias("last_seen"))
        held = last.join(F.broadcast(newest), F.col("last_seen") + horizon >= F.col("newest")).drop("newest")
        held.write.mode("overwrite").parquet(f"{table_dir}/seen/{batch_id % 2}")

    return write


def replace_each_batch(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a complete-mode aggregate's latest result as the Parquet table at ``path``.

    Each micro-batch carries the whole result and replaces the table, so a
    batch that is redone after a restart writes the same table again.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Check SQL (DuckDB) for the final results of the streams, over raw_postings
# and search_phrases views.
HOURLY_ARRIVALS_SQL = """
SELECT date_trunc('hour', scraped_at) AS window_start,
       date_trunc('hour', scraped_at) + INTERVAL 1 HOUR AS window_end, count(*) AS row_count
FROM raw_postings GROUP BY 1, 2
"""

RUN_PROGRESS_SQL = """
SELECT run_id, count(*) AS row_count, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM raw_postings GROUP BY run_id
"""

INGEST_POSTINGS_SQL = CLEAN_JOBS_SQL

NEW_MATCHES_GERMANY_SQL = with_jobs("""
SELECT j.job_id, j.title, j.company, j.city, j.country, j.posted_date, j.ingest_seq FROM jobs j
WHERE j.job_id IS NOT NULL AND contains(j.country, 'Germany') AND EXISTS (
  SELECT 1 FROM (SELECT regexp_split_to_array(lower(trim(phrase)), '\\s+') AS words
                 FROM search_phrases WHERE active) p
  WHERE len(p.words) > 0 AND j.title IS NOT NULL
    AND len(list_filter(p.words, lambda w: NOT contains(lower(j.title), w))) = 0)
""")
