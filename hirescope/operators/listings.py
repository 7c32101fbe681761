"""Listings: search, internships, newest openings and low-competition postings.

Row listings end their order with ``ingest_seq`` so equal rows from different
ids come out in arrival order. Limited listings are per-task top-n; the
unlimited ones are distributed sorts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.columns import (
    ascii_lower,
    like_literal_backslash,
    parse_applicants,
    has_all_words,
    phrase_match,
    phrase_words,
)
from hirescope.operators.cleaning import with_jobs
from hirescope.operators.common import ranked_top
from hirescope.schema import LISTING_COLUMNS

def active_phrases(search_phrases: DataFrame) -> list[tuple[int, str]]:
    """``(phrase_id, phrase)`` of the active phrases, ordered by id.

    The profile is configuration that people write; its phrases become
    literals of the queries that match them.
    """
    rows = search_phrases.filter(F.col("active")).select("phrase_id", "phrase").orderBy("phrase_id").collect()
    return [(r["phrase_id"], r["phrase"]) for r in rows]


def search_jobs(jobs: DataFrame, keyword: str) -> DataFrame:
    """Title search, case-insensitive for A-Z only, newest first.

    The keyword is a LIKE fragment: % and _ are wildcards, a backslash is
    literal. Returns ``title, company, city, country, posted_date``.
    """
    pattern = like_literal_backslash(keyword)
    return (
        jobs.filter(ascii_lower("title").like(pattern))
        .orderBy(F.desc_nulls_last("posted_date"), F.asc("ingest_seq"))
        .select("title", "company", "city", "country", "posted_date")
    )


def internships_only(jobs: DataFrame) -> DataFrame:
    """Every internship, newest first, with the columns the report shows."""
    return (
        jobs.filter(F.col("is_internship"))
        .orderBy(F.desc_nulls_last("posted_date"), F.asc("ingest_seq"))
        .select(
            "title", "company", "city", "country", "posted_date", "is_remote", "applicant_count", "url"
        )
    )


def with_parsed_applicants(jobs: DataFrame) -> DataFrame:
    """The jobs table with applicant_count replaced by its parsed integer."""
    return jobs.withColumn("applicant_count", parse_applicants("applicant_count"))


def top_opportunities(jobs: DataFrame, limit: int | None = 20) -> DataFrame:
    """The newest postings; among equal times the fewest applicants first.

    applicant_count compares by its own type: as text by code point when it
    is text (nulls first), as numbers after :func:`with_parsed_applicants`.
    """
    order = [F.desc_nulls_last("posted_date"), F.asc_nulls_first("applicant_count"), F.asc("ingest_seq")]
    return ranked_top(jobs, order, limit, LISTING_COLUMNS)


def low_competition(jobs: DataFrame, max_applicants: int = 50, limit: int | None = 15) -> DataFrame:
    """Postings with at most ``max_applicants`` applicants, fewest first.

    For a text column the test compares text, as a SQL store does with a text
    column against a number: '100 applicants' <= '50' holds and '6
    applicants' does not. For a numeric column it is plain arithmetic.
    """
    count = F.col("applicant_count")
    numeric = dict(jobs.dtypes)["applicant_count"] != "string"
    bound = F.lit(max_applicants) if numeric else F.lit(str(max_applicants))
    order = [F.asc("applicant_count"), F.desc_nulls_last("posted_date"), F.asc("ingest_seq")]
    return ranked_top(jobs.filter(count.isNotNull() & (count <= bound)), order, limit, LISTING_COLUMNS)


def search_profile(
    jobs: DataFrame,
    phrases: Sequence[str],
    location: str,
    as_of: datetime,
    days: int = 30,
    limit: int | None = 100,
) -> DataFrame:
    """Postings matching the saved search: any phrase, one location, a recent window.

    A posting matches when its lower-cased title contains every word of some
    phrase, its country contains ``location`` (case-sensitive) and its
    posted_date lies in ``[as_of - days, as_of]``. Newest first, then
    arrival; ranked and cut to ``limit``.
    """
    start = (as_of - timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S.%f")
    end = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    posted = F.col("posted_date")
    cond = (
        phrase_match("title", phrases)
        & F.col("country").contains(location)
        & (posted >= F.lit(start).cast("timestamp_ntz"))
        & (posted <= F.lit(end).cast("timestamp_ntz"))
    )
    order = [F.desc_nulls_last("posted_date"), F.asc("ingest_seq")]
    cols = ["job_id", "title", "company", "city", "country", "posted_date", "is_internship", "is_remote"]
    return ranked_top(jobs.filter(F.coalesce(cond, F.lit(False))), order, limit, cols)


def keyword_match_counts(jobs: DataFrame, phrases: Sequence[tuple[int, str]]) -> DataFrame:
    """``phrase_id, phrase, matches``: cleaned postings each phrase matches, in one scan.

    A posting may count for several phrases; a phrase without a match counts 0.
    """
    schema = "phrase_id bigint, phrase string, words array<string>"
    wanted = jobs.sparkSession.createDataFrame([(i, p, phrase_words(p)) for i, p in phrases], schema)
    if not phrases:
        return wanted.select("phrase_id", "phrase", F.lit(0).cast("long").alias("matches"))
    lists = F.array(*[
        F.struct(F.lit(i).cast("long").alias("phrase_id"), F.array(*map(F.lit, phrase_words(p))).alias("words"))
        for i, p in phrases
        if phrase_words(p)
    ] or [F.struct(F.lit(None).cast("long").alias("phrase_id"), F.array(F.lit("")).alias("words"))])
    lowered = F.lower("title")
    hits = jobs.filter(F.col("title").isNotNull()).select(
        F.explode(F.filter(lists, lambda p: has_all_words(lowered, p["words"]))["phrase_id"]).alias("phrase_id")
    )
    counts = hits.groupBy("phrase_id").agg(F.count(F.lit(1)).alias("matches"))
    return wanted.join(counts, "phrase_id", "left").select("phrase_id", "phrase", F.coalesce("matches", F.lit(0)).alias("matches"))


_LISTING_SQL_COLUMNS = (
    "title, company, city, country, posted_date, is_internship, is_remote, applicant_count, url"
)

# Check SQL (DuckDB) for the listings, over a raw_postings view.
SEARCH_JOBS_PRODUCT_MANAGER_SQL = with_jobs("""
SELECT title, company, city, country, posted_date FROM jobs
WHERE translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      LIKE '%product manager%' ESCAPE '\\'
ORDER BY posted_date DESC NULLS LAST, ingest_seq
""")

INTERNSHIPS_ONLY_SQL = with_jobs("""
SELECT title, company, city, country, posted_date, is_remote, applicant_count, url FROM jobs
WHERE is_internship ORDER BY posted_date DESC NULLS LAST, ingest_seq
""")

TOP_OPPORTUNITIES_SQL = with_jobs(f"""
SELECT CAST(row_number() OVER (ORDER BY posted_date DESC NULLS LAST, applicant_count ASC NULLS FIRST,
            ingest_seq) AS INTEGER) AS rank, {_LISTING_SQL_COLUMNS}
FROM jobs ORDER BY rank LIMIT 20
""")

TOP_OPPORTUNITIES_PARSED_SQL = with_jobs(f"""
SELECT CAST(row_number() OVER (ORDER BY posted_date DESC NULLS LAST, applicant_count ASC NULLS FIRST,
            ingest_seq) AS INTEGER) AS rank, {_LISTING_SQL_COLUMNS}
FROM (SELECT * REPLACE (CAST(nullif(regexp_extract(applicant_count, '([0-9]+)', 1), '') AS BIGINT)
                        AS applicant_count) FROM jobs)
ORDER BY rank LIMIT 20
""")

LOW_COMPETITION_SQL = with_jobs(f"""
SELECT CAST(row_number() OVER (ORDER BY applicant_count, posted_date DESC NULLS LAST, ingest_seq)
            AS INTEGER) AS rank, {_LISTING_SQL_COLUMNS}
FROM jobs WHERE applicant_count IS NOT NULL AND applicant_count <= '50'
ORDER BY rank LIMIT 15
""")

LOW_COMPETITION_PARSED_SQL = with_jobs(f"""
SELECT CAST(row_number() OVER (ORDER BY applicant_count, posted_date DESC NULLS LAST, ingest_seq)
            AS INTEGER) AS rank, {_LISTING_SQL_COLUMNS}
FROM (SELECT * REPLACE (CAST(nullif(regexp_extract(applicant_count, '([0-9]+)', 1), '') AS BIGINT)
                        AS applicant_count) FROM jobs)
WHERE applicant_count IS NOT NULL AND applicant_count <= 50
ORDER BY rank LIMIT 15
""")

_PHRASE_MATCH_SQL = """
  SELECT j.ingest_seq, p.phrase_id FROM jobs j, (
    SELECT phrase_id, phrase, regexp_split_to_array(lower(trim(phrase)), '\\s+') AS words
    FROM search_phrases WHERE active) p
  WHERE j.title IS NOT NULL AND len(p.words) > 0
    AND len(list_filter(p.words, lambda w: NOT contains(lower(j.title), w))) = 0
"""

KEYWORD_MATCH_COUNTS_SQL = with_jobs(f"""
WITH m AS ({_PHRASE_MATCH_SQL})
SELECT p.phrase_id, p.phrase, count(m.ingest_seq) AS matches
FROM search_phrases p LEFT JOIN m ON p.phrase_id = m.phrase_id
WHERE p.active GROUP BY p.phrase_id, p.phrase
""")

SEARCH_PROFILE_GERMANY_SQL = with_jobs(f"""
WITH m AS ({_PHRASE_MATCH_SQL}),
hits AS (SELECT * FROM jobs WHERE ingest_seq IN (SELECT ingest_seq FROM m))
SELECT CAST(row_number() OVER (ORDER BY posted_date DESC NULLS LAST, ingest_seq) AS INTEGER) AS rank,
       job_id, title, company, city, country, posted_date, is_internship, is_remote
FROM hits
WHERE contains(country, 'Germany')
  AND posted_date BETWEEN TIMESTAMP '2026-05-02 00:00:00' AND TIMESTAMP '2026-06-01 00:00:00'
ORDER BY rank LIMIT 100
""")
