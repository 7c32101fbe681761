"""Sketches against exact answers, classifiers on held-out labels, row numbering, plan shape."""

from __future__ import annotations

import contextlib
import io
import math
import os

import pytest
from pyspark.sql import functions as F

from hirescope.functions.columns import parse_applicants
from hirescope.operators import aggregates as agg
from hirescope.operators import classify as cl
from hirescope.operators import sketches as sk
from hirescope.operators.cleaning import clean_jobs
from hirescope.operators.numbering import number_rows
from hirescope.sources.tables import posting_reviews, raw_postings


@pytest.fixture(scope="module")
def jobs(spark, data_root):
    return clean_jobs(raw_postings(spark, os.path.join(data_root, "sf0.01"))).cache()


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_approx_companies_within_bounds(jobs):
    exact = {r["country"]: r["n"] for r in jobs.groupBy("country").agg(F.count_distinct("company").alias("n")).collect()}
    approx = {r["country"]: r["companies_approx"] for r in sk.approx_companies_by_country(jobs).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(2, 0.1 * n), k


def _rank_ok(values: list[float], reported: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - target) <= slack for r in ranks)


def test_applicant_quartiles_within_rank_error(jobs):
    vals = {}
    for r in jobs.select("country", parse_applicants("applicant_count").alias("a")).collect():
        if r["a"] is not None:
            vals.setdefault(r["country"], []).append(r["a"])
    rows = sk.applicant_quantiles(jobs).collect()
    assert {r["country"] for r in rows} == set(vals)
    for r in rows:
        v = vals[r["country"]]
        assert r["postings"] == len(v)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(v, r[col], q), (r["country"], col)


def test_heavy_hitters_meet_bounds(jobs):
    n = jobs.count()
    exact = {r["company"]: r["c"] for r in jobs.filter(F.col("company").isNotNull()).groupBy("company")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["company"]: r["job_count_est"] for r in sk.heavy_hitter_companies(jobs.repartition(7)).collect()}
    for company, c in exact.items():
        if c >= 0.01 * n:
            assert company in got
    for company, est in got.items():
        assert exact[company] >= 0.005 * n
        assert abs(est - exact[company]) <= 0.001 * n


def test_heavy_hitters_among_more_companies_than_counters(spark):
    # Invented company stream: one heavy company, many light ones, some nulls, few counters.
    rows = [("heavy",)] * 4000 + [(f"c{i}",) for i in range(5900)] + [(None,)] * 100
    df = spark.createDataFrame(rows, "company string").repartition(4)
    got = {r["company"]: r["job_count_est"] for r in sk.heavy_hitter_companies(df, share=0.2, counters=100).collect()}
    assert set(got) == {"heavy"} and 4000 <= got["heavy"] <= 4000 + 10_000 * 4 / 100


def test_row_numbers_are_consecutive_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), F.col("id")).repartition(13)
    numbered = number_rows(df, [F.desc("v"), F.asc("id")], "n").collect()
    by_n = sorted(numbered, key=lambda r: r["n"])
    assert [r["n"] for r in by_n] == list(range(1, 5001))
    assert [r["v"] for r in by_n] == sorted((r["v"] for r in numbered), reverse=True)


@pytest.mark.parametrize(
    "label,floor", [("relevant", 0.85), ("role_family", 0.85), ("seniority", 0.80)]
)
def test_classifiers_reach_held_out_accuracy(spark, data_root, jobs, label, floor):
    reviews = posting_reviews(spark, os.path.join(data_root, "sf0.01"))
    trained = cl.train(jobs, cl.majority_labels(reviews, jobs, label), categorical=label != "relevant")
    assert trained.holdout_size >= 0.2 * cl.majority_labels(reviews, jobs, label).count()
    assert trained.accuracy >= floor
    if label == "relevant":
        scores = cl.relevance_scores(jobs, trained)
        assert scores.count() == jobs.filter(F.col("job_id").isNotNull()).count()
        bad = scores.filter((F.col("relevance_score") < 0) | (F.col("relevance_score") > 1)
                            | (F.col("is_relevant") != (F.col("relevance_score") >= 0.5)))
        assert bad.count() == 0
    else:
        scores = cl.class_scores(jobs, trained, label)
        allowed = {"role_family": {"product", "sales", "other"},
                   "seniority": {"intern", "working_student", "junior", "experienced"}}[label]
        assert {r[label] for r in scores.select(label).distinct().collect()} <= allowed


def _invented_jobs(spark, titles):
    # Invented postings, forty for each title.
    rows = [(f"{i}-{k}", title, "Full-time", False, False) for i, title in enumerate(titles) for k in range(40)]
    return spark.createDataFrame(rows, "job_id string, title string, employment_type string, is_internship boolean, is_remote boolean")


def test_only_role_families_from_the_labels_are_assigned(spark):
    jobs = _invented_jobs(spark, ["Sales Manager", "Baker"])
    labels = jobs.select("job_id", F.lit("sales").alias("label"))
    scores = cl.class_scores(jobs, cl.train(jobs, labels, categorical=True), "role_family").collect()
    assert len(scores) == 80 and {r["role_family"] for r in scores} == {"sales"}


def test_seniority_seen_only_in_held_out_labels_is_a_miss(spark):
    jobs = _invented_jobs(spark, ["Junior Baker", "Baker"])
    level = F.when(cl._holdout(), "intern").when(F.col("title") == "Baker", "experienced").otherwise("junior")
    trained = cl.train(jobs, jobs.select("job_id", level.alias("label")), categorical=True)
    assert trained.holdout_size > 0 and trained.accuracy == 0 and trained.model.stages[-1].numClasses == 2
    found = {r["seniority"] for r in cl.class_scores(jobs, trained, "seniority").collect()}
    assert found == {"experienced", "junior"}


def test_majority_labels_count_repeats_once(spark):
    # Invented reviews: a repeated review must not outvote two distinct reviewers.
    reviews = spark.createDataFrame(
        [("1", "r1", "sales"), ("1", "r1", "sales"), ("1", "r1", "sales"), ("1", "r2", "product"), ("1", "r3", "product")],
        "job_id string, reviewer string, role_family string",
    )
    jobs = spark.createDataFrame([("1",)], "job_id string")
    assert cl.majority_labels(reviews, jobs, "role_family").first()["label"] == "product"


def test_plans_stay_in_the_jvm_and_share_scans(jobs):
    assert "EvalPython" not in plan_of(agg.summary_stats(jobs))
    assert plan_of(agg.jobs_per_company(jobs, 10)).count("TakeOrderedAndProject") == 1


def test_dedup_limits_groups_before_the_shuffle(spark, data_root):
    raw = raw_postings(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(clean_jobs(raw))
    before, _, after = plan.partition("Exchange hashpartitioning(job_id")
    assert "WindowGroupLimit" in after and "WindowGroupLimit" in before
    assert "ReadSchema: struct<ingest_seq:bigint,job_id:string" in plan


def test_summary_stats_scans_raw_once(spark, data_root):
    raw = raw_postings(spark, os.path.join(data_root, "sf0.001"))
    assert plan_of(agg.summary_stats(clean_jobs(raw))).count("FileScan parquet") == 1


def test_top_per_country_limits_before_shuffle(jobs):
    plan = plan_of(agg.company_rank_by_country(jobs, 10))
    assert plan.count("WindowGroupLimit") >= 2


def test_scrape_latency_quantiles_within_rank_error(spark, data_root):
    from hirescope.functions.columns import extract_country, parse_posted_date

    raw = raw_postings(spark, os.path.join(data_root, "sf0.01"))
    hours = F.timestamp_diff("MICROSECOND", parse_posted_date("posted_at"), F.col("scraped_at")) / 3.6e9
    vals = {}
    for r in raw.select(extract_country("location").alias("c"), hours.alias("h")).collect():
        if r["h"] is not None:
            vals.setdefault(r["c"], []).append(r["h"])
    rows = sk.scrape_latency_quantiles(raw).collect()
    assert {r["country"] for r in rows} == set(vals)
    for r in rows:
        v = vals[r["country"]]
        assert r["row_count"] == len(v)
        assert _rank_ok(v, r["p50_hours"], 0.5) and _rank_ok(v, r["p90_hours"], 0.9), r["country"]
