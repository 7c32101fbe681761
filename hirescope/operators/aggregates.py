"""Counting queries over the cleaned jobs table.

Group keys are exact text and a null key forms its own group. Count rankings
break ties by the group keys, descending with null last, so every result is
deterministic. All of them are partial-then-final hash aggregates; the top-n
ones finish with a per-task top-n instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.columns import NUMBER_PATTERN, leading_number, parse_applicants
from hirescope.operators.cleaning import with_jobs
from hirescope.operators.common import count_rows, ranked_top


def jobs_per_country(jobs: DataFrame) -> DataFrame:
    """``country, job_count`` for every country value, largest first."""
    return (
        jobs.groupBy("country")
        .agg(count_rows().alias("job_count"))
        .orderBy(F.desc("job_count"), F.desc_nulls_last("country"))
    )


def jobs_per_company(jobs: DataFrame, limit: int | None = 10) -> DataFrame:
    """``rank, company, job_count`` for the companies with most postings."""
    counts = jobs.groupBy("company").agg(count_rows().alias("job_count"))
    return ranked_top(
        counts, [F.desc("job_count"), F.desc_nulls_last("company")], limit, ["company", "job_count"]
    )


def posting_trends(jobs: DataFrame) -> DataFrame:
    """``date, posts``: postings per calendar day of posted_date, ascending; empty days absent."""
    return (
        jobs.filter(F.col("posted_date").isNotNull())
        .groupBy(F.col("posted_date").cast("date").alias("date"))
        .agg(count_rows().alias("posts"))
        .orderBy("date")
    )


def remote_ratio(jobs: DataFrame) -> DataFrame:
    """One row ``remote_count, onsite_count, total, remote_percentage``.

    Hybrid counts as on-site. The percentage is rounded to one decimal with
    halves away from zero. Empty input gives ``(null, null, 0, null)``.
    """
    sums = jobs.agg(
        F.sum(F.when(F.col("is_remote"), 1).otherwise(0)).cast("long").alias("remote_count"),
        F.sum(F.when(F.col("is_remote"), 0).otherwise(1)).cast("long").alias("onsite_count"),
        count_rows().alias("total"),
    )
    pct = F.try_divide(F.col("remote_count").cast("decimal(20,0)") * 100, F.col("total"))
    return sums.withColumn("remote_percentage", F.round(pct, 1).cast("double"))


def jobs_by_city_in_country(jobs: DataFrame, country: str, limit: int | None = 15) -> DataFrame:
    """``rank, city, job_count`` within one country (exact, case-sensitive match)."""
    counts = (
        jobs.filter(F.col("country") == F.lit(country))
        .groupBy("city")
        .agg(count_rows().alias("job_count"))
    )
    return ranked_top(
        counts, [F.desc("job_count"), F.desc_nulls_last("city")], limit, ["city", "job_count"]
    )


def jobs_by_city(jobs: DataFrame, limit: int | None = 15) -> DataFrame:
    """``rank, city, country, job_count`` over all (city, country) pairs."""
    counts = jobs.groupBy("city", "country").agg(count_rows().alias("job_count"))
    order = [F.desc("job_count"), F.desc_nulls_last("city"), F.desc_nulls_last("country")]
    return ranked_top(counts, order, limit, ["city", "country", "job_count"])


def _headline(jobs: DataFrame, applicant_value) -> DataFrame:
    return jobs.agg(
        count_rows().alias("total_jobs"),
        F.count_if(F.col("is_internship")).alias("internship_count"),
        F.count_if(F.col("is_remote")).alias("remote_count"),
        F.count_distinct("company").alias("unique_companies"),
        F.count_distinct("country").alias("unique_countries"),
        F.bround(F.coalesce(F.avg(applicant_value), F.lit(0.0)), 1).alias("avg_applicants"),
    )


def summary_stats(jobs: DataFrame) -> DataFrame:
    """The report's six headline figures in one scan.

    avg_applicants averages each applicant text's leading number (0 for text
    that does not start with one), as a SQL store averages a text column,
    rounded half to even to one decimal.
    """
    return _headline(jobs, leading_number("applicant_count"))


def summary_stats_parsed(jobs: DataFrame) -> DataFrame:
    """The six headline figures, averaging applicant counts parsed to integers."""
    return _headline(jobs, parse_applicants("applicant_count"))


def country_breakdown(jobs: DataFrame) -> DataFrame:
    """``country, job_count, internships, remote_jobs``, largest first."""
    return (
        jobs.groupBy("country")
        .agg(
            count_rows().alias("job_count"),
            F.count_if(F.col("is_internship")).alias("internships"),
            F.count_if(F.col("is_remote")).alias("remote_jobs"),
        )
        .orderBy(F.desc("job_count"), F.desc_nulls_last("country"))
    )


def top_companies(jobs: DataFrame, limit: int | None = 10) -> DataFrame:
    """``rank, company, job_count, locations`` for the top hiring companies.

    locations joins the company's distinct non-null cities with "," in the
    order each city first appeared (smallest ingest_seq). Cities are
    collected only for the ``limit`` winners.
    """
    per_city = jobs.groupBy("company", "city").agg(
        count_rows().alias("n"), F.min("ingest_seq").alias("first_seq")
    )
    counts = per_city.groupBy("company").agg(F.sum("n").cast("long").alias("job_count"))
    top = ranked_top(
        counts, [F.desc("job_count"), F.desc_nulls_last("company")], limit, ["company", "job_count"]
    )
    winners = top.select(F.col("company").alias("w_company"))
    cities = (
        per_city.filter(F.col("city").isNotNull())
        .join(winners, F.col("company").eqNullSafe(F.col("w_company")))
        .groupBy("w_company")
        .agg(F.array_sort(F.collect_list(F.struct("first_seq", "city"))).alias("seen"))
        .select("w_company", F.array_join(F.transform("seen", lambda x: x["city"]), ",").alias("locations"))
    )
    return (
        top.join(cities, top["company"].eqNullSafe(cities["w_company"]), "left")
        .select("rank", "company", "job_count", "locations")
        .orderBy("rank")
    )


def employment_type_counts(jobs: DataFrame) -> DataFrame:
    """``employment_type, job_count``: how often each first insight label occurs, unnormalised."""
    return (
        jobs.groupBy("employment_type")
        .agg(count_rows().alias("job_count"))
        .orderBy(F.desc("job_count"), F.desc_nulls_last("employment_type"))
    )


def repost_candidates(jobs: DataFrame) -> DataFrame:
    """Groups of postings with equal title, company, city and country under several ids.

    ``title, company, city, country, job_ids, first_posted, last_posted``;
    groups with a null in any of the four keys are left out.
    """
    keys = ["title", "company", "city", "country"]
    cond = F.col("job_id").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        jobs.filter(cond)
        .groupBy(*keys)
        .agg(
            F.count_distinct("job_id").alias("job_ids"),
            F.min("posted_date").alias("first_posted"),
            F.max("posted_date").alias("last_posted"),
        )
        .filter(F.col("job_ids") >= 2)
    )


def top_cities_per_country(jobs: DataFrame, limit: int = 15) -> DataFrame:
    """``country, rank, city, job_count``: each country's top cities.

    Rows with a null country or city are left out. The rank filter is planned
    as a group limit applied before the shuffle, so a dominant country sends
    only its top rows per task.
    """
    counts = (
        jobs.filter(F.col("country").isNotNull() & F.col("city").isNotNull())
        .groupBy("country", "city")
        .agg(count_rows().alias("job_count"))
    )
    w = Window.partitionBy("country").orderBy(F.desc("job_count"), F.desc("city"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= limit)
        .select("country", "rank", "city", "job_count")
    )


def company_rank_by_country(jobs: DataFrame, limit: int = 10) -> DataFrame:
    """``country, rank, company, job_count``: the top companies of every country."""
    counts = jobs.groupBy("country", "company").agg(count_rows().alias("job_count"))
    w = Window.partitionBy("country").orderBy(F.desc("job_count"), F.desc_nulls_last("company"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= limit)
        .select("country", "rank", "company", "job_count")
    )


# Check SQL (DuckDB) for the counting queries, over a raw_postings view.
JOBS_PER_COUNTRY_SQL = with_jobs("""
SELECT country, count(*) AS job_count FROM jobs GROUP BY country
ORDER BY job_count DESC, country DESC NULLS LAST
""")

JOBS_PER_COMPANY_SQL = with_jobs("""
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, company DESC NULLS LAST) AS INTEGER) AS rank,
       company, job_count
FROM (SELECT company, count(*) AS job_count FROM jobs GROUP BY company)
ORDER BY rank LIMIT 10
""")

POSTING_TRENDS_SQL = with_jobs("""
SELECT CAST(posted_date AS DATE) AS date, count(*) AS posts FROM jobs
WHERE posted_date IS NOT NULL GROUP BY 1 ORDER BY 1
""")

REMOTE_RATIO_SQL = with_jobs("""
SELECT CAST(sum(CASE WHEN is_remote THEN 1 ELSE 0 END) AS BIGINT) AS remote_count,
       CAST(sum(CASE WHEN is_remote THEN 0 ELSE 1 END) AS BIGINT) AS onsite_count,
       count(*) AS total,
       CAST(round(sum(CASE WHEN is_remote THEN 1 ELSE 0 END) * 100.0 / nullif(count(*), 0), 1) AS DOUBLE)
         AS remote_percentage
FROM jobs
""")

JOBS_BY_CITY_IN_GERMANY_SQL = with_jobs("""
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, city DESC NULLS LAST) AS INTEGER) AS rank,
       city, job_count
FROM (SELECT city, count(*) AS job_count FROM jobs WHERE country = 'Germany' GROUP BY city)
ORDER BY rank LIMIT 15
""")

JOBS_BY_CITY_SQL = with_jobs("""
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, city DESC NULLS LAST, country DESC NULLS LAST)
            AS INTEGER) AS rank, city, country, job_count
FROM (SELECT city, country, count(*) AS job_count FROM jobs GROUP BY city, country)
ORDER BY rank LIMIT 15
""")

_HEADLINE_SQL = """
SELECT count(*) AS total_jobs,
       CAST(count_if(is_internship) AS BIGINT) AS internship_count,
       CAST(count_if(is_remote) AS BIGINT) AS remote_count,
       count(DISTINCT company) AS unique_companies,
       count(DISTINCT country) AS unique_countries,
       round_even(coalesce(avg({value}), 0.0), 1) AS avg_applicants
FROM jobs
"""

SUMMARY_STATS_SQL = with_jobs(_HEADLINE_SQL.format(value=(
    "CASE WHEN applicant_count IS NOT NULL THEN coalesce(CAST(nullif(regexp_extract("
    f"applicant_count, '{NUMBER_PATTERN}', 1), '') AS DOUBLE), 0.0) END")))

SUMMARY_STATS_PARSED_SQL = with_jobs(_HEADLINE_SQL.format(value=(
    "CAST(nullif(regexp_extract(applicant_count, '([0-9]+)', 1), '') AS BIGINT)")))

COUNTRY_BREAKDOWN_SQL = with_jobs("""
SELECT country, count(*) AS job_count, CAST(count_if(is_internship) AS BIGINT) AS internships,
       CAST(count_if(is_remote) AS BIGINT) AS remote_jobs
FROM jobs GROUP BY country ORDER BY job_count DESC, country DESC NULLS LAST
""")

TOP_COMPANIES_SQL = with_jobs("""
WITH per_city AS (
  SELECT company, city, count(*) AS n, min(ingest_seq) AS first_seq FROM jobs GROUP BY company, city
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY sum(n) DESC, company DESC NULLS LAST) AS INTEGER) AS rank,
         company, CAST(sum(n) AS BIGINT) AS job_count
  FROM per_city GROUP BY company
)
SELECT r.rank, r.company, r.job_count,
       (SELECT string_agg(p.city, ',' ORDER BY p.first_seq) FROM per_city p
        WHERE p.company IS NOT DISTINCT FROM r.company AND p.city IS NOT NULL) AS locations
FROM ranked r WHERE r.rank <= 10 ORDER BY r.rank
""")

EMPLOYMENT_TYPE_COUNTS_SQL = with_jobs("""
SELECT employment_type, count(*) AS job_count FROM jobs GROUP BY employment_type
ORDER BY job_count DESC, employment_type DESC NULLS LAST
""")

REPOST_CANDIDATES_SQL = with_jobs("""
SELECT title, company, city, country, count(DISTINCT job_id) AS job_ids,
       min(posted_date) AS first_posted, max(posted_date) AS last_posted
FROM jobs
WHERE job_id IS NOT NULL AND title IS NOT NULL AND company IS NOT NULL
  AND city IS NOT NULL AND country IS NOT NULL
GROUP BY title, company, city, country HAVING count(DISTINCT job_id) >= 2
""")

TOP_CITIES_PER_COUNTRY_SQL = with_jobs("""
SELECT country, CAST(rank AS INTEGER) AS rank, city, job_count FROM (
  SELECT country, city, job_count,
         row_number() OVER (PARTITION BY country ORDER BY job_count DESC, city DESC) AS rank
  FROM (SELECT country, city, count(*) AS job_count FROM jobs
        WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY country, city)
) WHERE rank <= 15
""")

COMPANY_RANK_BY_COUNTRY_SQL = with_jobs("""
SELECT country, CAST(rank AS INTEGER) AS rank, company, job_count FROM (
  SELECT country, company, job_count,
         row_number() OVER (PARTITION BY country ORDER BY job_count DESC, company DESC NULLS LAST) AS rank
  FROM (SELECT country, company, count(*) AS job_count FROM jobs GROUP BY country, company)
) WHERE rank <= 10
""")

PARSE_APPLICANTS_SQL = with_jobs("""
SELECT job_id, applicant_count,
       CAST(nullif(regexp_extract(applicant_count, '([0-9]+)', 1), '') AS BIGINT) AS applicants
FROM jobs
""")
