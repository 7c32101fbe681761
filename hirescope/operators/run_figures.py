"""Headline figures for any range of scrape runs, from one small summary of each run.

Distinct counts do not add up: a posting seen in two runs is one posting. So a summary holds
a sketch of each set of values, and sketches of several runs merge into the sketch of all of
them. The relative error of a count is about 0.8 %; small counts are exact or nearly so. Applicants
are summed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.columns import extract_country, flag_internship, flag_remote, parse_applicants

#: Binary logarithm of a sketch's cells; each one more halves the squared error and doubles the size.
PRECISION = 14
COUNTS = ["total_jobs", "internship_count", "remote_count", "unique_companies", "unique_countries"]


def _sketch(value: str | Column) -> Column:
    # The sketch skips empty text, which is a value of its own here.
    return F.hll_sketch_agg(F.concat(F.lit("="), value), F.lit(PRECISION))


def summarise_runs(raw: DataFrame) -> DataFrame:
    """One row per ``run_id``: a sketch for each distinct count, and the sum and number of applicant counts."""
    rows = raw.select(
        "run_id", "job_id", "company",
        extract_country("location").alias("country"),
        F.when(flag_internship("job_title"), F.col("job_id")).alias("internship"),
        F.when(flag_remote("location", "work_type"), F.col("job_id")).alias("remote"),
        parse_applicants("applicant_count").cast("decimal(38,0)").alias("applicants"),
    )
    values = zip(COUNTS, ["job_id", "internship", "remote", "company", "country"])
    return rows.groupBy("run_id").agg(
        *(_sketch(F.col(column)).alias(name) for name, column in values),
        F.sum("applicants").alias("applicants"),
        F.count("applicants").alias("with_applicants"),
    )


def _merged(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*by).agg(
        F.sum("runs").alias("runs"), *(F.hll_union_agg(c).alias(c) for c in COUNTS),
        F.sum("applicants").alias("applicants"), F.sum("with_applicants").alias("with_applicants"),
    )


def figures_by_months(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """The headline figures of every range of calendar months in which summarised runs started.

    ``from_month, to_month, runs``, the five distinct counts and ``avg_applicants``. Runs are
    merged by month first, so a range merges one row for each of its months.
    """
    month = F.trunc("started_at", "month").alias("month")
    months = _merged(summaries.join(runs.select("run_id", month), "run_id").withColumn("runs", F.lit(1)), "month")
    first, last = months.select(F.col("month").alias("from_month")), months.select(F.col("month").alias("to_month"))
    ranges = first.join(last, F.col("from_month") <= F.col("to_month"))  # a row for each row of the result
    merged = _merged(months.join(ranges, F.col("month").between(F.col("from_month"), F.col("to_month"))), "from_month", "to_month")
    mean = F.try_divide(F.col("applicants").cast("double"), F.col("with_applicants"))
    return merged.select(
        "from_month", "to_month", "runs", *(F.hll_sketch_estimate(c).alias(c) for c in COUNTS),
        F.bround(F.coalesce(mean, F.lit(0.0)), 1).alias("avg_applicants"),
    )
