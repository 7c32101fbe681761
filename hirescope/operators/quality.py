"""Data-quality checks on the raw feed: validation, dedup accounting, stale postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.columns import POSTED_AT_PATTERN, parse_posted_date
from hirescope.operators.cleaning import DEDUP_POSTINGS_SQL, first_arrival
from hirescope.schema import conform_raw

# Problem labels, in the order they are reported.
PROBLEMS = ("missing_job_id", "missing_title", "missing_location", "bad_posted_at", "missing_insights")


def problems_column() -> F.Column:
    """The list of problems a raw row has, in :data:`PROBLEMS` order; empty when none."""
    checks = [
        F.col("job_id").isNull() | F.col("job_id").rlike(r"^\s*\z"),
        F.col("job_title").isNull(),
        F.col("location").isNull() | (F.col("location") == ""),
        parse_posted_date("posted_at").isNull(),
        F.col("job_insights").isNull(),
    ]
    found = F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, PROBLEMS)])
    return F.filter(found, lambda x: x.isNotNull())


def validate_raw_postings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into ``(passed, quarantine)``.

    ``passed`` holds the rows with no problem, unchanged. ``quarantine`` holds
    ``ingest_seq, job_id, problems`` for every other row; repeated rows are
    judged separately. Both come from one scan when written together.
    """
    judged = conform_raw(raw).withColumn("problems", problems_column())
    passed = judged.filter(F.size("problems") == 0).drop("problems")
    quarantine = judged.filter(F.size("problems") > 0).select("ingest_seq", "job_id", "problems")
    return passed, quarantine


def dedup_stats(raw: DataFrame) -> DataFrame:
    """One row: raw rows, rows with null ids, distinct ids, rows kept and rows dropped."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("job_id").isNull()).alias("null_id_rows"),
        F.count_distinct("job_id").alias("distinct_ids"),
    )
    cleaned = F.col("distinct_ids") + F.when(F.col("null_id_rows") > 0, 1).otherwise(0)
    return counts.select(
        "raw_rows",
        "null_id_rows",
        "distinct_ids",
        cleaned.cast("long").alias("cleaned_rows"),
        (F.col("raw_rows") - cleaned).cast("long").alias("dropped_rows"),
    )


def stale_postings(raw: DataFrame, max_age_days: int = 30) -> DataFrame:
    """First sightings scraped more than ``max_age_days`` whole days after posting.

    age_days is the whole number of days from posted_date to scraped_at,
    rounded toward zero; rows whose posted_at does not parse are left out.
    """
    firsts = first_arrival(conform_raw(raw).filter(F.col("job_id").isNotNull()), "job_id", ["ingest_seq"])
    dated = firsts.select(
        "job_id", "job_title", "company", parse_posted_date("posted_at").alias("posted_date"), "scraped_at"
    ).filter(F.col("posted_date").isNotNull())
    age = F.extract(F.lit("DAY"), F.col("scraped_at") - F.col("posted_date")).cast("long")
    return dated.withColumn("age_days", age).filter(F.col("age_days") > max_age_days)


_POSTED_SQL = (
    f"CASE WHEN regexp_matches(posted_at, '{POSTED_AT_PATTERN}') "
    f"THEN try_cast(regexp_extract(posted_at, '{POSTED_AT_PATTERN}', 1) "
    f"|| coalesce(' ' || nullif(regexp_extract(posted_at, '{POSTED_AT_PATTERN}', 2), ''), '') "
    f"AS TIMESTAMP) END"
)

# Check SQL (DuckDB) for the quality checks, over a raw_postings view.
VALIDATE_RAW_POSTINGS_SQL = f"""
SELECT ingest_seq, job_id, problems FROM (
  SELECT ingest_seq, job_id, list_filter([
    CASE WHEN job_id IS NULL OR regexp_matches(job_id, '^\\s*$') THEN 'missing_job_id' END,
    CASE WHEN job_title IS NULL THEN 'missing_title' END,
    CASE WHEN location IS NULL OR location = '' THEN 'missing_location' END,
    CASE WHEN ({_POSTED_SQL}) IS NULL THEN 'bad_posted_at' END,
    CASE WHEN job_insights IS NULL THEN 'missing_insights' END], lambda x: x IS NOT NULL) AS problems
  FROM raw_postings)
WHERE len(problems) > 0
"""

DEDUP_STATS_SQL = """
SELECT count(*) AS raw_rows, count(*) - count(job_id) AS null_id_rows,
       count(DISTINCT job_id) AS distinct_ids,
       count(DISTINCT job_id) + CASE WHEN count(*) > count(job_id) THEN 1 ELSE 0 END AS cleaned_rows,
       count(*) - count(DISTINCT job_id) - CASE WHEN count(*) > count(job_id) THEN 1 ELSE 0 END
         AS dropped_rows
FROM raw_postings
"""

STALE_POSTINGS_SQL = f"""
SELECT job_id, job_title, company, posted_date, scraped_at,
       CAST(trunc(date_diff('microsecond', posted_date, scraped_at) / 86400000000.0) AS BIGINT) AS age_days
FROM (SELECT *, {_POSTED_SQL} AS posted_date FROM ({DEDUP_POSTINGS_SQL}) WHERE job_id IS NOT NULL)
WHERE posted_date IS NOT NULL
  AND trunc(date_diff('microsecond', posted_date, scraped_at) / 86400000000.0) > 30
"""


def field_forms(raw: DataFrame) -> DataFrame:
    """``field, form, value_count, first_seen, last_seen, example`` for every form of the fields that cleaning reads.

    A form is a text with every digit written as 9, so a new one shows that the scraper
    delivers a field in another way. Null and empty values have forms of their own. The
    example is the value that arrived first.

    Equal values are counted first. That needs numbers and times alone, which Spark adds up
    in place; examples are then chosen among distinct values instead of sorting all of them.
    """
    plain = [F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"), F.lit(-1).alias("at")) for c in ("work_type", "posted_at", "applicant_count")]
    label = lambda v, i: F.struct(F.lit("job_insights").alias("field"), v.alias("value"), i.alias("at"))
    labels = F.transform(F.coalesce("job_insights", F.array().cast("array<string>")), label)
    values = raw.select("ingest_seq", "scraped_at", F.explode(F.concat(F.array(*plain), labels)).alias("v"))
    arrival = F.coalesce("ingest_seq", F.lit(-(2**63)))  # a row without a number counts as the first
    distinct = values.groupBy("v.field", "v.value", "v.at").agg(
        F.count("*").alias("times"), F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"), F.min(arrival).alias("arrival")
    )
    return distinct.groupBy("field", F.regexp_replace("value", "[0-9]", "9").alias("form")).agg(
        F.sum("times").alias("value_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min_by("value", F.struct("arrival", "at")).alias("example"),
    )
