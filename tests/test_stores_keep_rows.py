"""Stores, ingest and profile matching lose and repeat nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hirescope.operators.listings import keyword_match_counts, search_profile
from hirescope.operators.runs import merge_contributions, run_contributions
from hirescope.operators.sketches import scrape_latency_quantiles
from hirescope.plans import streams
from hirescope.sources import jobs_store
from hirescope.sources import json_batches as jb
from hirescope.sources.tables import raw_postings, scrape_runs
from tests.test_io import fresh_dir


def test_late_rows_of_a_merged_run_are_taken(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw, runs = raw_postings(spark, folder), scrape_runs(spark, folder)
    store = fresh_dir()
    jobs_store.merge_runs(spark, store, raw.filter("ingest_seq % 2 = 0"), runs)
    merged = jobs_store.merge_runs(spark, store, raw, runs)
    at_once = jobs_store.jobs_of(merge_contributions(None, run_contributions(raw, runs)))
    assert merged.count() == at_once.count()
    assert merged.exceptAll(at_once).count() == 0


def test_bodies_that_are_not_one_array_are_quarantined(spark):
    # Bodies made up for this test.
    bodies = ['[{"job_id":"1"}]', '[{"job_id":"1"}]]', '[{"job_id":"1"}] [{"job_id":"2"}]', '[{"job_id":"1"}] junk ]', "[{'job_id':'1'}]", None]
    batches = spark.createDataFrame([(i, 1, "f", None, b) for i, b in enumerate(bodies)], "batch_id long, run_id long, file_name string, landed_at timestamp_ntz, body string")
    rows, quarantine = jb.ingest_json_batches(batches)
    assert [(r["batch_id"], r["job_id"]) for r in rows.collect()] == [(0, "1")]
    assert sorted(r["batch_id"] for r in quarantine.collect()) == [1, 2, 3, 4, 5]


def test_ingest_stopped_before_its_log_repeats_no_row(spark, monkeypatch):
    batches = spark.createDataFrame([(i, 1, "f", None, f'[{{"job_id":"{i}"}}]') for i in range(4)], "batch_id long, run_id long, file_name string, landed_at timestamp_ntz, body string")
    out = fresh_dir()
    rows, _ = jb.committed_rows(spark, out)
    assert rows.count() == 0

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # the rows are written, their log is not
        m.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(KeyboardInterrupt):
            jb.resume_json_ingest(spark, batches, out, files_per_chunk=2)
    jb.resume_json_ingest(spark, batches, out, files_per_chunk=2)
    rows, _ = jb.committed_rows(spark, out)
    assert sorted(r["job_id"] for r in rows.collect()) == ["0", "1", "2", "3"]


def test_profile_may_have_many_phrases(spark):
    from datetime import datetime

    jobs = spark.sql(
        "SELECT 1L ingest_seq, '1' job_id, 'Junior Product Owner' title, 'c' company, 'Berlin' city, 'Germany' country, "
        "TIMESTAMP_NTZ '2026-01-02' posted_date, false is_internship, false is_remote"
    )
    phrases = [(i, f"word{i}") for i in range(1000)] + [(1000, "product junior")]
    assert search_profile(jobs, [p for _, p in phrases], "Germany", datetime(2026, 1, 3)).count() == 1
    counts = {r["phrase_id"]: r["matches"] for r in keyword_match_counts(jobs, phrases).collect()}
    assert len(counts) == 1001 and counts[1000] == 1 and sum(counts.values()) == 1


def test_latency_ignores_the_session_time_zone(spark):
    raw = spark.sql("SELECT 'Germany' location, '2026-03-29 00:00:00' posted_at, TIMESTAMP_NTZ '2026-03-29 02:30:00' scraped_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert scrape_latency_quantiles(raw).first()["p50_hours"] == 2.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streams_read_a_table_of_several_files(spark, data_root):
    folder = fresh_dir()
    raw = raw_postings(spark, os.path.join(data_root, "odd"))
    raw.repartition(3).write.parquet(f"{folder}/raw_postings.parquet")
    assert streams.stream_run_counts(spark, folder).agg(F.sum("row_count")).first()[0] == raw.count()
