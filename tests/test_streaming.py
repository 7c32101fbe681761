"""Streams over a feed split into files: restarts, late rows and first arrivals."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hirescope.operators.cleaning import clean_jobs
from hirescope.sources.tables import raw_postings
from hirescope.schema import CLEAN_COLUMNS, RAW_SCHEMA
from hirescope.streaming import feed as fd


def split_feed(spark, raw, parts: int) -> str:
    """Write ``raw`` as ``parts`` files in ingest_seq order, one file per slice."""
    folder = tempfile.mkdtemp(prefix="hirescope-feed-")
    bounds = raw.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        piece = raw.filter((F.col("ingest_seq") >= lo + i * step) & (F.col("ingest_seq") < lo + (i + 1) * step))
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i:03d}"))
    return folder


def stream_in_two_goes(spark, folder: str, build, sink, table: str, checkpoint: str) -> None:
    """Run a stream on the first files only, stop, then restart on all files twice."""
    landing = tempfile.mkdtemp(prefix="hirescope-landing-")
    names = sorted(os.listdir(folder))
    half = len(names) // 2

    def land(subset):
        for name in subset:
            src = os.path.join(folder, name)
            for f in os.listdir(src):
                if f.endswith(".parquet"):
                    os.link(os.path.join(src, f), os.path.join(landing, f"{name}-{f}"))

    land(names[:half])
    stream = build(fd.read_feed(spark, landing, files_per_batch=1))
    sink(stream, table, checkpoint).awaitTermination()
    land(names[half:])
    for _ in range(2):
        stream = build(fd.read_feed(spark, landing, files_per_batch=1))
        sink(stream, table, checkpoint).awaitTermination()


def test_stream_ingest_equals_batch_cleaning_after_restart(spark, data_root):
    raw = raw_postings(spark, os.path.join(data_root, "odd"))
    folder = split_feed(spark, raw, 4)
    out = tempfile.mkdtemp(prefix="hirescope-out-")
    write = fd.first_arrivals_into(f"{out}/jobs")
    stream_in_two_goes(spark, folder, lambda s: s, lambda s, _t, c: fd.run_batches(s, write, c), None, f"{out}/ckpt")
    got = fd.read_first_arrivals(spark, f"{out}/jobs", CLEAN_COLUMNS)
    want = clean_jobs(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_hourly_counts_keep_late_rows(spark):
    # Invented feed: the second file holds a row far behind the first file's times.
    rows = [
        (1, 1, "2026-01-01 10:15:00"), (2, 1, "2026-01-01 10:45:00"), (3, 1, "2026-01-03 11:00:00"),
        (4, 1, "2026-01-01 10:59:59"), (5, 2, "2026-01-03 11:30:00"),
    ]
    df = spark.createDataFrame(rows, "ingest_seq bigint, run_id bigint, scraped_at string").withColumn(
        "scraped_at", F.col("scraped_at").cast("timestamp_ntz")
    )
    raw = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                      for c, t in [(f.name, f.dataType) for f in RAW_SCHEMA.fields]])
    folder = tempfile.mkdtemp(prefix="hirescope-feed-")
    raw.filter("ingest_seq <= 3").coalesce(1).write.parquet(f"{folder}/p0")
    raw.filter("ingest_seq > 3").coalesce(1).write.parquet(f"{folder}/p1")
    out = tempfile.mkdtemp(prefix="hirescope-out-")
    stream_in_two_goes(spark, folder, fd.hourly_arrivals, fd.replace_each_batch, f"{out}/t", f"{out}/c")
    got = {(r["window_start"].isoformat(), r["row_count"]) for r in spark.read.parquet(f"{out}/t").collect()}
    assert got == {("2026-01-01T10:00:00", 3), ("2026-01-03T11:00:00", 2)}


def test_run_progress_after_restart(spark, data_root):
    raw = raw_postings(spark, os.path.join(data_root, "odd"))
    folder = split_feed(spark, raw, 3)
    out = tempfile.mkdtemp(prefix="hirescope-out-")
    stream_in_two_goes(spark, folder, fd.run_progress, fd.replace_each_batch, f"{out}/t", f"{out}/c")
    got = spark.read.parquet(f"{out}/t")
    want = raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_bounded_dedup_forgets_by_last_sighting(spark):
    # Invented feed, a file a row: "a" comes every 20 days and is known throughout; "b" stays away for 40 days.
    rows = [(1, "a", "2026-01-01"), (2, "b", "2026-01-02"), (3, "a", "2026-01-21"), (4, "a", "2026-02-10"),
            (5, "b", "2026-02-11"), (6, "a", "2026-03-02"), (7, None, "2026-03-02"), (8, None, "2026-03-03")]
    df = spark.createDataFrame(rows, "ingest_seq bigint, job_id string, scraped_at string").withColumn(
        "scraped_at", F.col("scraped_at").cast("timestamp_ntz")
    )
    raw = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in RAW_SCHEMA.fields])
    folder = tempfile.mkdtemp(prefix="hirescope-feed-")
    for i in range(8):
        raw.filter(F.col("ingest_seq") == i + 1).coalesce(1).write.parquet(f"{folder}/p{i}")
    out = tempfile.mkdtemp(prefix="hirescope-out-")
    write = fd.unseen_within_into(f"{out}/t", days=30)
    stream_in_two_goes(spark, folder, lambda s: s, lambda s, _t, c: fd.run_batches(s, write, c), None, f"{out}/c")
    kept = sorted(r["ingest_seq"] for r in fd.read_first_arrivals(spark, f"{out}/t", ["ingest_seq"]).collect())
    assert kept == [1, 2, 5, 7]
    seen = {r["job_id"] for r in spark.read.parquet(f"{out}/t/seen/1").collect()}
    assert seen == {"a", "b", None}


def test_a_backlog_of_small_files_is_one_batch(spark, data_root):
    landing, out, sizes = tempfile.mkdtemp(prefix="hirescope-landing-"), tempfile.mkdtemp(prefix="hirescope-out-"), []
    raw_postings(spark, os.path.join(data_root, "odd")).repartition(5).write.mode("overwrite").parquet(landing)
    fd.run_batches(fd.read_feed(spark, landing), lambda batch, _id: sizes.append(batch.count()), f"{out}/c").awaitTermination()
    assert sizes == [spark.read.parquet(landing).count()]
