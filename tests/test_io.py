"""Sinks and ingest: round trips, quarantine, resumable ingest and idempotent merges."""

from __future__ import annotations

import contextlib
import csv
import glob
import io
import json
import os
import tempfile

from pyspark.sql import functions as F

from hirescope.operators.cleaning import clean_jobs
from hirescope.operators.runs import merge_contributions, run_contributions
from hirescope.schema import RAW_SCHEMA
from hirescope.sources import jobs_store, sinks
from hirescope.sources import json_batches as jb
from hirescope.sources.tables import raw_postings, scrape_runs


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="hirescope-io-")


def test_backup_reads_back_identical(spark, data_root):
    raw = raw_postings(spark, os.path.join(data_root, "odd"))
    out = fresh_dir()
    sinks.backup_raw_json(raw, out)
    sinks.backup_raw_json(raw, out)
    back = sinks.read_raw_json_lines(spark, out)
    assert back.schema == RAW_SCHEMA or [f.dataType for f in back.schema] == [f.dataType for f in RAW_SCHEMA]
    assert back.count() == raw.count()
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    first = open(sorted(glob.glob(f"{out}/part-*"))[0], encoding="utf-8").readline()
    assert set(json.loads(first)) == {f.name for f in RAW_SCHEMA}


def test_csv_export_follows_text_conventions(spark):
    # Invented postings with commas, quotes, line breaks, spaces and Unicode.
    rows = [
        (1, "1", 'Sales, "Senior"', "Acme ", "Köln, NRW, Germany", None, "2024-01-02 03:04:05", ["A"], None, ""),
        (2, "2", "line\nbreak", None, None, "Remote", "bad", [], "5 applicants", "u"),
        (3, "3", "#1 Sales", "a\rb", "Paris", None, None, None, None, None),
    ]
    raw = spark.createDataFrame(
        rows,
        "ingest_seq bigint, job_id string, job_title string, company string, location string, work_type string, "
        "posted_at string, job_insights array<string>, applicant_count string, job_url string",
    )
    out = fresh_dir()
    lines = {r["ingest_seq"]: r["line"] for r in sinks.export_clean_csv(clean_jobs(raw), out).collect()}
    assert lines[1] == '1,"Sales, ""Senior""",Acme ,Köln,Germany,2024-01-02 03:04:05,A,False,False,,'
    assert lines[2] == '2,"line\nbreak",,,,,,False,True,5 applicants,u'
    assert lines[3] == '3,#1 Sales,"a\rb",Paris,Paris,,,False,False,,'
    text = "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{out}/part-*.csv")))
    header = ",".join(sinks.CSV_COLUMNS)
    for path in glob.glob(f"{out}/part-*.csv"):
        with open(path, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == header
    records = list(csv.reader(io.StringIO(text)))
    assert sorted(tuple(r) for r in records if r != sinks.CSV_COLUMNS) == sorted(
        tuple(next(csv.reader(io.StringIO(v)))) for v in lines.values()
    )


# Invented landed files: BOM, escaped Unicode, numbers, missing and extra keys,
# a repeated object, a truncated body, a single object and an empty array.
BODIES = [
    (1, 10, "landing/run=10/jobs_raw_0.json", "\ufeff" + json.dumps([
        {"job_id": "1", "job_title": "Café", "applicant_count": 25, "extra": 1},
        {"job_id": "1", "job_title": "Café", "applicant_count": 25, "extra": 1},
    ])),
    (2, 10, "landing/run=10/jobs_raw_1.json", '[{"job_id": "2", "job_title": "Caf\\u00e9", "job_insights": ["x"]}]'),
    (3, 10, "landing/run=10/jobs_raw_2.json", '[{"job_id": "3", "job_title": "trunc'),
    (4, 11, "landing/run=11/jobs_raw_0.json", '{"job_id": "4"}'),
    (5, 11, "landing/run=11/jobs_raw_1.json", "[]"),
    (6, 11, "landing/run=11/jobs_raw_2.json", ' [ {"job_id": null} ] \n'),
]


def batches_df(spark):
    return spark.createDataFrame(
        [(b, r, f, "2024-01-01 00:00:0" + str(b), body) for b, r, f, body in BODIES],
        "batch_id bigint, run_id bigint, file_name string, landed_at string, body string",
    ).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def test_json_ingest_parses_and_quarantines(spark):
    rows, quarantine = jb.ingest_json_batches(batches_df(spark))
    got = sorted((r["batch_id"], r["position"], r["job_id"], r["job_title"], r["applicant_count"]) for r in rows.collect())
    assert got == [
        (1, 0, "1", "Café", "25"),
        (1, 1, "1", "Café", "25"),
        (2, 0, "2", "Café", None),
        (6, 0, None, None, None),
    ]
    assert sorted(r["batch_id"] for r in quarantine.collect()) == [3, 4]


def test_resume_ingest_survives_stops_and_orphans(spark):
    batches = batches_df(spark)
    out = fresh_dir()
    assert jb.resume_json_ingest(spark, batches, out, files_per_chunk=2, max_chunks=1) == 1
    # An interrupted chunk: rows written, commit log never appended.
    orphan, _ = jb.ingest_json_batches(batches.filter("batch_id = 6"))
    orphan.withColumn("chunk", F.lit("6-6-1")).write.mode("append").parquet(f"{out}/rows")
    jb.resume_json_ingest(spark, batches, out, files_per_chunk=4)
    assert jb.resume_json_ingest(spark, batches, out, files_per_chunk=4) == 0
    rows, quarantine = jb.committed_rows(spark, out)
    expected, _ = jb.ingest_json_batches(batches)
    assert sorted(rows.collect()) == sorted(expected.select(*jb.INGEST_COLUMNS).collect())
    assert sorted(r["batch_id"] for r in quarantine.collect()) == [3, 4]


def test_merging_runs_is_incremental_and_idempotent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw, runs = raw_postings(spark, folder), scrape_runs(spark, folder)
    ids = [r["run_id"] for r in runs.orderBy("started_at", "run_id").collect()]
    store = fresh_dir()
    jobs_store.merge_runs(spark, store, raw, runs, ids[: len(ids) // 2])
    jobs_store.merge_runs(spark, store, raw, runs, ids[len(ids) // 3:])
    again = jobs_store.merge_runs(spark, store, raw, runs, ids[:5])
    at_once = jobs_store.jobs_of(merge_contributions(None, run_contributions(raw, runs)))
    assert again.count() == at_once.count()
    assert again.exceptAll(at_once).count() == 0


def test_clustered_table_keeps_rows_and_empty_countries(spark):
    raw = spark.createDataFrame(
        [(i, str(i), "t", f"c{i % 3}", loc, None, None, None, None, None)
         for i, loc in enumerate(["Berlin, ", "Paris, France", None, "", "Oslo, Norway"] * 20)],
        "ingest_seq bigint, job_id string, job_title string, company string, location string, work_type string, "
        "posted_at string, job_insights array<string>, applicant_count string, job_url string",
    )
    jobs = clean_jobs(raw)
    back = sinks.write_clustered_jobs(jobs, fresh_dir())
    assert back.exceptAll(jobs).count() == 0 and jobs.exceptAll(back).count() == 0
    assert back.filter(F.col("country") == "").count() == 20


def test_clustered_lookup_reads_few_files(spark, data_root):
    jobs = clean_jobs(raw_postings(spark, os.path.join(data_root, "sf0.01")))
    out = fresh_dir()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        back = sinks.write_clustered_jobs(jobs, out, files=16)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = len(glob.glob(f"{out}/part-*.parquet"))
    hit = back.filter((F.col("country") == "Austria") & (F.col("posted_date") >= "2026-03-01"))
    touched = hit.select(F.input_file_name()).distinct().count()
    assert files >= 8 and touched <= files // 2
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        hit.explain()
    assert "PushedFilters: [IsNotNull(country), IsNotNull(posted_date), EqualTo(country,Austria)" in buf.getvalue()


def test_run_sql_takes_parameters(spark, data_root):
    jobs = clean_jobs(raw_postings(spark, os.path.join(data_root, "sf0.001")))
    out = sinks.run_sql(spark, jobs, "SELECT count(*) AS n FROM jobs WHERE country = :c", {"c": "Germany's"})
    assert out.first()["n"] == 0


def test_json_array_files_get_stable_arrival_order(spark):
    folder = fresh_dir()
    # Invented landed files: one array, one truncated body.
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps([{"job_id": "1"}, {"job_id": "2", "applicant_count": 7}], indent=2))
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"job_id": "3"')
    rows, quarantine = jb.read_json_array_files(spark, folder)
    got = sorted((r["ingest_seq"], r["job_id"], r["applicant_count"]) for r in rows.collect())
    assert got == [((1 << 32), "1", None), ((1 << 32) + 1, "2", "7")]
    assert [r["batch_id"] for r in quarantine.collect()] == [2]


def test_jobs_table_is_created_once_with_load_time_default(spark):
    name = "jobs_ddl_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    sinks.create_jobs_table(spark, name)
    sinks.create_jobs_table(spark, name)
    spark.sql(f"INSERT INTO {name} (job_id, title, ingest_seq) VALUES ('1', 't', 1)")
    row = spark.table(name).first()
    assert row["job_id"] == "1" and row["created_at"] is not None
    spark.sql(f"DROP TABLE {name}")
