"""Time series over the cleaned jobs table: weekly country trends and rolling daily counts.

Both aggregate first, so the windows that follow run over one row per
(country, week) or (country, day); a dominant country contributes one row
per period, not one per posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.cleaning import with_jobs


def weekly_country_trend(jobs: DataFrame) -> DataFrame:
    """Postings, internships and remote postings per (Monday week, country), with the weekly change.

    change is this week's postings minus the same country's postings in the
    week starting seven days earlier, 0 when that week has none.
    """
    dated = jobs.filter(F.col("posted_date").isNotNull()).withColumn(
        "week_start", F.trunc(F.col("posted_date").cast("date"), "week")
    )
    weekly = dated.groupBy("week_start", "country").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("is_internship")).alias("internships"),
        F.count_if(F.col("is_remote")).alias("remote_jobs"),
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("p_week"), F.col("country").alias("p_country"), F.col("postings").alias("p_postings")
    )
    joined = weekly.join(
        prev, (F.col("week_start") == F.col("p_week")) & F.col("country").eqNullSafe(F.col("p_country")), "left"
    )
    return joined.select(
        "week_start",
        "country",
        "postings",
        "internships",
        "remote_jobs",
        (F.col("postings") - F.coalesce("p_postings", F.lit(0))).cast("long").alias("change"),
    )


def country_daily_rolling(jobs: DataFrame, days: int = 7) -> DataFrame:
    """Daily postings per country and the trailing ``days``-day total ending that day."""
    daily = (
        jobs.filter(F.col("posted_date").isNotNull())
        .groupBy("country", F.col("posted_date").cast("date").alias("date"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("country").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select("country", "date", "posts", F.sum("posts").over(w).cast("long").alias("posts_7d"))


# Check SQL (DuckDB) for the time series, over a raw_postings view.
WEEKLY_COUNTRY_TREND_SQL = with_jobs("""
WITH w AS (
  SELECT CAST(date_trunc('week', posted_date) AS DATE) AS week_start, country, count(*) AS postings,
         CAST(count_if(is_internship) AS BIGINT) AS internships,
         CAST(count_if(is_remote) AS BIGINT) AS remote_jobs
  FROM jobs WHERE posted_date IS NOT NULL GROUP BY 1, 2)
SELECT a.week_start, a.country, a.postings, a.internships, a.remote_jobs,
       a.postings - coalesce(b.postings, 0) AS change
FROM w a LEFT JOIN w b
  ON b.week_start = a.week_start - INTERVAL 7 DAY AND b.country IS NOT DISTINCT FROM a.country
""")

COUNTRY_DAILY_ROLLING_SQL = with_jobs("""
WITH d AS (
  SELECT country, CAST(posted_date AS DATE) AS date, count(*) AS posts
  FROM jobs WHERE posted_date IS NOT NULL GROUP BY 1, 2)
SELECT country, date, posts,
       CAST(sum(posts) OVER (PARTITION BY country ORDER BY date
                             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS posts_7d
FROM d
""")
