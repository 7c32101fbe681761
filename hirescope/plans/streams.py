"""Streaming jobs over a folder's raw postings, run to completion and read back.

Each job streams the folder's ``raw_postings`` files, runs until the
available input is processed and returns the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators.listings import active_phrases
from hirescope.schema import CLEAN_COLUMNS, RAW_SCHEMA
from hirescope.session import new_work_dir, table_path
from hirescope.sources import tables
from hirescope.streaming import feed as fd

ALERT_LOCATION = "Germany"


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return fd.read_feed(spark, table_path(source_dir, "raw_postings"))


def stream_hourly_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream_hourly_arrivals")
    counts = fd.hourly_arrivals(_feed(spark, source_dir))
    fd.replace_each_batch(counts, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_run_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream_run_counts")
    progress = fd.run_progress(_feed(spark, source_dir))
    fd.replace_each_batch(progress, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_ingest_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream_ingest_postings")
    write = fd.first_arrivals_into(f"{out}/jobs")
    fd.run_batches(_feed(spark, source_dir), write, f"{out}/checkpoint").awaitTermination()
    return fd.read_first_arrivals(spark, f"{out}/jobs", CLEAN_COLUMNS)


def stream_new_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream_new_matches")
    phrases = [p for _, p in active_phrases(tables.search_phrases(spark, source_dir))]
    write = fd.first_arrivals_into(f"{out}/alerts", fd.alert_filter(phrases, ALERT_LOCATION))
    fd.run_batches(_feed(spark, source_dir), write, f"{out}/checkpoint").awaitTermination()
    return fd.read_first_arrivals(spark, f"{out}/alerts", fd.ALERT_COLUMNS)


def stream_dedup_bounded_state(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream_dedup_bounded_state")
    write = fd.unseen_within_into(f"{out}/postings", days=30)
    fd.run_batches(_feed(spark, source_dir), write, f"{out}/checkpoint").awaitTermination()
    return fd.read_first_arrivals(spark, f"{out}/postings", RAW_SCHEMA.fieldNames())
