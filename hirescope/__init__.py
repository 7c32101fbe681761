"""hirescope: job-posting analytics on Spark.

Raw scraped postings go in; a cleaned, deduplicated jobs table, standing
queries, CSV and JSON exports, a Markdown report and streaming monitors come
out. Every operator takes and returns DataFrames and triggers no action; only
the sinks in :mod:`hirescope.sources` and the jobs in :mod:`hirescope.plans`
write anything.
"""

from hirescope.operators.cleaning import clean_jobs, dedup_postings, first_arrival

__all__ = ["clean_jobs", "dedup_postings", "first_arrival"]
