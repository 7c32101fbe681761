"""Approximate aggregates for the full feed: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ and quantiles Spark's mergeable quantile
summaries, heavy hitters its frequent-items sketch; all are partial
aggregates of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.columns import (
    elapsed_micros,
    extract_country,
    parse_applicants,
    parse_posted_date,
)


def approx_companies_by_country(jobs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``country, companies_approx``: estimated distinct non-null companies per country."""
    return jobs.groupBy("country").agg(
        F.approx_count_distinct("company", rsd).cast("long").alias("companies_approx")
    )


def scrape_latency_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``country, row_count, p50_hours, p90_hours`` of hours from posting to scrape.

    Every raw row counts, repeats included; rows whose posted_at does not
    parse are left out. Negative latencies stay.
    """
    posted = parse_posted_date("posted_at")
    hours = elapsed_micros(posted, F.col("scraped_at")) / F.lit(3_600_000_000.0)
    rows = raw.select(extract_country("location").alias("country"), hours.alias("h")).filter(
        F.col("h").isNotNull()
    )
    q = F.percentile_approx("h", [0.5, 0.9], accuracy)
    return rows.groupBy("country").agg(F.count(F.lit(1)).alias("row_count"), q.alias("q")).select(
        "country", "row_count", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")
    )


def applicant_quantiles(jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``country, postings, p25, p50, p75`` of parsed applicant counts, nulls left out."""
    rows = jobs.select("country", parse_applicants("applicant_count").alias("a")).filter(F.col("a").isNotNull())
    q = F.percentile_approx("a", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("country").agg(F.count(F.lit(1)).alias("postings"), q.alias("q")).select(
        "country",
        "postings",
        F.col("q")[0].cast("long").alias("p25"),
        F.col("q")[1].cast("long").alias("p50"),
        F.col("q")[2].cast("long").alias("p75"),
    )


def heavy_hitter_companies(jobs: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """``company, job_count_est`` for every company with at least ``share`` of all postings.

    The sketch follows at most ``counters`` companies, so its memory is bounded.
    An estimate is never below the true count and above it by a few postings in
    every ``counters`` at most, so no company with the share is missed.
    """
    listed = int(1 / share) + 1
    found = jobs.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(company, {listed}, {max(counters, listed)}) FILTER (WHERE company IS NOT NULL)").alias("top"),
    )
    return (
        found.select("n", F.explode("top").alias("t"))
        .filter(F.col("t.count") >= F.col("n") * share)
        .select(F.col("t.item").alias("company"), F.col("t.count").alias("job_count_est"))
    )
