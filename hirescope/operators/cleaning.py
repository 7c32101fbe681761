"""Cleaning: first-arrival deduplication and the derived posting columns.

The jobs table keeps one row per distinct ``job_id`` (compared exactly, null
ids forming one row), taken from its earliest arrival. Nothing is trimmed or
re-cased. Deduplication is ``row_number() == 1`` over the key ordered by
arrival; Spark plans it with a partial group limit before the shuffle, so a
hot key sends at most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.columns import (
    INTERNSHIP_KEYWORDS,
    POSTED_AT_PATTERN,
    REMOTE_KEYWORD,
    employment_type,
    extract_city,
    extract_country,
    flag_internship,
    flag_remote,
    parse_posted_date,
)
from hirescope.schema import RAW_SCHEMA, conform_raw


def first_arrival(
    df: DataFrame, key: str | Sequence[str] = "job_id", order: Sequence[str | Column] = ("ingest_seq",)
) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order``; all columns unchanged.

    ``order`` must be a strict order (end it with a unique column) for the
    result to be deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__first", F.row_number().over(w)).filter("__first = 1").drop("__first")


def dedup_postings(raw: DataFrame) -> DataFrame:
    """Raw postings deduplicated by job_id, keeping the smallest ingest_seq.

    Reposts under a different id stay. Idempotent.
    """
    return first_arrival(conform_raw(raw), "job_id", ["ingest_seq"])


def derive_postings(
    df: DataFrame,
    extra: Sequence[str] = ("ingest_seq",),
    internship_keywords: Sequence[str] = INTERNSHIP_KEYWORDS,
    remote_keyword: str = REMOTE_KEYWORD,
) -> DataFrame:
    """Project raw posting columns to the cleaned layout, row by row.

    title and url are renamed from job_title and job_url; city and country
    are split out of location; posted_date is parsed; employment_type is the
    first insight; the two flags are substring tests. ``extra`` columns are
    carried at the end unchanged.
    """
    return df.select(
        F.col("job_id"),
        F.col("job_title").alias("title"),
        F.col("company"),
        extract_city("location").alias("city"),
        extract_country("location").alias("country"),
        parse_posted_date("posted_at").alias("posted_date"),
        employment_type("job_insights").alias("employment_type"),
        flag_internship("job_title", internship_keywords).alias("is_internship"),
        flag_remote("location", "work_type", remote_keyword).alias("is_remote"),
        F.col("applicant_count"),
        F.col("job_url").alias("url"),
        *[F.col(c) for c in extra],
    )


def clean_jobs(
    raw: DataFrame,
    internship_keywords: Sequence[str] = INTERNSHIP_KEYWORDS,
    remote_keyword: str = REMOTE_KEYWORD,
) -> DataFrame:
    """The cleaned jobs table from raw postings: first arrival per job_id, derived columns.

    Missing optional raw columns are read as null. Derivation runs after the
    deduplication, on the smaller side of the shuffle. Of the insights, which are
    long, only the first is needed and shuffled.
    """
    rows = conform_raw(raw).withColumn("job_insights", F.slice("job_insights", 1, 1))
    firsts = first_arrival(rows, "job_id", ["ingest_seq"])
    return derive_postings(firsts, ("ingest_seq",), internship_keywords, remote_keyword)


def raw_columns() -> list[str]:
    return [f.name for f in RAW_SCHEMA.fields]


def clean_jobs_sql(
    source: str = "raw_postings", key: str = "job_id", order: str = "ingest_seq", extra: str = "ingest_seq"
) -> str:
    """Check SQL (DuckDB) for cleaning ``source``: first row per ``key`` by ``order``."""
    return f"""
SELECT job_id, job_title AS title, company,
  CASE WHEN location IS NULL OR location = '' THEN NULL
       ELSE split_part(location, ', ', 1) END AS city,
  CASE WHEN location IS NULL OR location = '' THEN NULL
       ELSE list_extract(string_split(location, ', '), -1) END AS country,
  CASE WHEN regexp_matches(posted_at, '{POSTED_AT_PATTERN}')
       THEN try_cast(regexp_extract(posted_at, '{POSTED_AT_PATTERN}', 1)
            || coalesce(' ' || nullif(regexp_extract(posted_at, '{POSTED_AT_PATTERN}', 2), ''), '')
            AS TIMESTAMP) END AS posted_date,
  job_insights[1] AS employment_type,
  coalesce(contains(lower(job_title), 'intern') OR contains(lower(job_title), 'praktikum')
           OR contains(lower(job_title), 'praktikant'), false) AS is_internship,
  coalesce(contains(lower(location), 'remote'), false)
    OR coalesce(contains(lower(work_type), 'remote'), false) AS is_remote,
  applicant_count, job_url AS url, {extra}
FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM {source}
) WHERE rn = 1
"""


# Check SQL (DuckDB) for the cleaned jobs table over a raw_postings view;
# the other check queries build on it as a common table expression.
CLEAN_JOBS_SQL = clean_jobs_sql()

# Check SQL (DuckDB) for first-arrival deduplication of raw postings.
DEDUP_POSTINGS_SQL = """
SELECT ingest_seq, run_id, scraped_at, job_id, job_title, company, location, work_type,
       posted_at, job_insights, applicant_count, job_url
FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq) AS rn
  FROM raw_postings
) WHERE rn = 1
"""


def with_jobs(sql: str) -> str:
    """Prefix a check query with the cleaned jobs table as CTE ``jobs``."""
    body = sql.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH jobs AS ({CLEAN_JOBS_SQL}),\n{body[5:]}"
    return f"WITH jobs AS ({CLEAN_JOBS_SQL})\n{body}"
