"""Named queries over a folder of posting tables.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame. Parameters are the standing ones of the weekly report
(Germany as the search location, the 100 newest profile matches, and so on).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from hirescope.operators import aggregates as agg
from hirescope.operators import insights as ins
from hirescope.operators import listings as lst
from hirescope.operators import market as mk
from hirescope.operators import profile as pf
from hirescope.operators import quality as qa
from hirescope.operators import runs as rn
from hirescope.operators import similarity as sim
from hirescope.operators import sketches as sk
from hirescope.operators import trends as tr
from hirescope.operators.cleaning import clean_jobs as _clean
from hirescope.operators.cleaning import dedup_postings as _dedup
from hirescope.functions.columns import parse_applicants
from hirescope.sources import tables

# Standing parameters of the search profile and the report.
SEARCH_LOCATION = "Germany"
PROFILE_AS_OF = datetime(2026, 6, 1)
PROFILE_DAYS = 30
PROFILE_LIMIT = 100
SEARCH_KEYWORD = "product manager"


def jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned jobs table derived from the folder's raw postings."""
    return _clean(tables.raw_postings(spark, source_dir))


def clean_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs(spark, source_dir)


def dedup_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dedup(tables.raw_postings(spark, source_dir))


def parse_applicants_query(spark: SparkSession, source_dir: str) -> DataFrame:
    j = jobs(spark, source_dir)
    return j.select("job_id", "applicant_count", parse_applicants("applicant_count").alias("applicants"))


def jobs_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.jobs_per_country(jobs(spark, source_dir))


def jobs_per_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.jobs_per_company(jobs(spark, source_dir), 10)


def posting_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.posting_trends(jobs(spark, source_dir))


def remote_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.remote_ratio(jobs(spark, source_dir))


def jobs_by_city_in_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.jobs_by_city_in_country(jobs(spark, source_dir), SEARCH_LOCATION, 15)


def jobs_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.jobs_by_city(jobs(spark, source_dir), 15)


def summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.summary_stats(jobs(spark, source_dir))


def summary_stats_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.summary_stats_parsed(jobs(spark, source_dir))


def country_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.country_breakdown(jobs(spark, source_dir))


def top_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.top_companies(jobs(spark, source_dir), 10)


def employment_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.employment_type_counts(jobs(spark, source_dir))


def repost_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.repost_candidates(jobs(spark, source_dir))


def top_cities_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.top_cities_per_country(jobs(spark, source_dir), 15)


def company_rank_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.company_rank_by_country(jobs(spark, source_dir), 10)


def search_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return lst.search_jobs(jobs(spark, source_dir), SEARCH_KEYWORD)


def internships_only(spark: SparkSession, source_dir: str) -> DataFrame:
    return lst.internships_only(jobs(spark, source_dir))


def top_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return lst.top_opportunities(jobs(spark, source_dir), 20)


def top_opportunities_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return lst.top_opportunities(lst.with_parsed_applicants(jobs(spark, source_dir)), 20)


def low_competition(spark: SparkSession, source_dir: str) -> DataFrame:
    return lst.low_competition(jobs(spark, source_dir), 50, 15)


def low_competition_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return lst.low_competition(lst.with_parsed_applicants(jobs(spark, source_dir)), 50, 15)


def search_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    phrases = [p for _, p in lst.active_phrases(tables.search_phrases(spark, source_dir))]
    return lst.search_profile(
        jobs(spark, source_dir), phrases, SEARCH_LOCATION, PROFILE_AS_OF, PROFILE_DAYS, PROFILE_LIMIT
    )


def keyword_match_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    phrases = lst.active_phrases(tables.search_phrases(spark, source_dir))
    return lst.keyword_match_counts(jobs(spark, source_dir), phrases)


def approx_companies_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return sk.approx_companies_by_country(jobs(spark, source_dir))


def scrape_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sk.scrape_latency_quantiles(tables.raw_postings(spark, source_dir))


def applicant_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sk.applicant_quantiles(jobs(spark, source_dir))


def heavy_hitter_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return sk.heavy_hitter_companies(jobs(spark, source_dir))


def weekly_country_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return tr.weekly_country_trend(jobs(spark, source_dir))


def country_daily_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    return tr.country_daily_rolling(jobs(spark, source_dir))


def dedup_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.dedup_stats(tables.raw_postings(spark, source_dir))


def stale_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.stale_postings(tables.raw_postings(spark, source_dir))


def run_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    return rn.run_yield(tables.raw_postings(spark, source_dir), tables.scrape_runs(spark, source_dir))


def run_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return rn.run_diff(tables.raw_postings(spark, source_dir), tables.scrape_runs(spark, source_dir))


def near_duplicate_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sim.near_duplicate_titles(jobs(spark, source_dir), 0.8)


def salary_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return ins.salary_ranges(tables.raw_postings(spark, source_dir))


def company_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return ins.company_variants(jobs(spark, source_dir))


def time_to_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return ins.time_to_fill(tables.raw_postings(spark, source_dir))


def applicant_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return ins.applicant_growth(tables.raw_postings(spark, source_dir))


def posting_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ins.posting_attributes(tables.raw_postings(spark, source_dir))


def open_postings_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return mk.open_postings_by_week(tables.raw_postings(spark, source_dir))


def posting_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return mk.posting_survival(tables.raw_postings(spark, source_dir), tables.place_names(spark, source_dir))


def search_profile_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    phrases = lst.active_phrases(tables.search_phrases(spark, source_dir))
    return pf.profile_quality(jobs(spark, source_dir), tables.posting_reviews(spark, source_dir), phrases)


def phrase_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    phrases = [p for _, p in lst.active_phrases(tables.search_phrases(spark, source_dir))]
    return pf.phrase_suggestions(jobs(spark, source_dir), tables.posting_reviews(spark, source_dir), phrases)


def field_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.field_forms(tables.raw_postings(spark, source_dir))
