"""Company spellings and posting lifetimes on rows made up for these tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from hirescope.operators.insights import applicant_growth, company_variants, posting_attributes, time_to_fill
from hirescope.operators.similarity import near_duplicate_titles
from hirescope.schema import RAW_SCHEMA


def test_company_variants(spark):
    names = ["Acme", "ACME", "Acme ", "Acme", "Solo ", None, " Acme", "Bolt\t", "bolt"]
    got = company_variants(spark.createDataFrame([(n,) for n in names], "company string")).collect()
    assert sorted(map(tuple, got)) == [("acme", "ACME", 1), ("acme", "Acme", 2), ("acme", "Acme ", 1)]


def test_time_to_fill(spark):
    rows = [
        (1, 1, "a", "X", "2026-01-01 00:00:00"), (2, 2, "a", "Y", "2026-01-03 12:00:00"), (3, 1, "b", "X", "2026-01-01 00:00:00"),
        (4, 3, "c", "X", "2026-01-01 00:00:00"), (5, 4, "c", "X", "2026-01-02 00:00:00"), (6, 4, None, "X", "2026-01-09 00:00:00"),
        (7, 4, "d", None, "2026-01-09 00:00:00"),
    ]
    raw = spark.createDataFrame(rows, "ingest_seq long, run_id long, job_id string, company string, at string")
    got = {r["company"]: tuple(r)[1:] for r in time_to_fill(raw.selectExpr("*", "CAST(at AS timestamp_ntz) AS scraped_at")).collect()}
    assert got == {"X": (3, 2, 3.5 / 3, 1.75), None: (1, 0, 0.0, None)}


def test_applicant_growth(spark):
    # Made-up sightings.
    rows = [
        (1, "a", "10 applicants", "2026-01-01 00:00:00"), (2, "a", None, "2026-01-09 00:00:00"), (3, "a", "over 16", "2026-01-01 12:00:00"),
        (4, "b", "5", "2026-01-01 00:00:00"), (5, "b", "9", "2026-01-01 00:00:00"), (6, None, "1", "2026-01-01 00:00:00"),
        (7, None, "2", "2026-01-05 00:00:00"),
    ]
    raw = spark.createDataFrame(rows, "ingest_seq long, job_id string, applicant_count string, at string")
    got = applicant_growth(raw.selectExpr("*", "CAST(at AS timestamp_ntz) AS scraped_at")).collect()
    assert list(map(tuple, got)) == [("a", 10, 16, 0.5, 12.0)]


def test_posting_attributes(spark):
    # Made-up labels.
    rows = [
        (1, "a", [" hybrid", None, "Remote", "FULL-TIME", "51-200 employees", "Skills: SQL, Sales,, sql, +3 more", "skills:Python,SALES"]),
        (2, "a", ["Remote"]), (3, "b", None), (4, None, ["Entry level"]),
    ]
    frame = spark.createDataFrame(rows, "ingest_seq long, job_id string, job_insights array<string>")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields if f.name not in frame.columns]
    got = {r["job_id"]: tuple(r)[1:] for r in posting_attributes(frame.select("*", *missing)).collect()}
    assert got == {
        "a": ("Hybrid", "Full-time", "51-200", ["SQL", "Sales", "Python"]), "b": (None, None, None, []), None: (None, None, None, []),
    }


def test_alike_titles_are_found_once_without_comparing_pairs(spark):
    titles = ["senior sales manager for the north", "senior sales manager for the north region", "junior sales manager"]
    jobs = spark.createDataFrame([("Acme", t) for t in titles], "company string, title string")
    pairs = near_duplicate_titles(jobs)
    assert [tuple(r)[:3] for r in pairs.collect()] == [("Acme", titles[0], titles[1])]
    plan = near_duplicate_titles(jobs)._jdf.queryExecution().executedPlan().toString()
    assert re.findall("Aggregate|Join", plan)[0] == "Join"  # nothing is grouped after the pairs are made
