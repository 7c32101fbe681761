"""Jobs that write durable output: backups, exports, stored tables, merges and the refresh.

Each function takes a session and the folder holding the source tables,
writes under a fresh folder of the session's checkpoint root (see
:mod:`hirescope.session`) and returns what it stored, read back.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import aggregates as agg
from hirescope.operators import openings as op
from hirescope.operators import quality as qa
from hirescope.operators import report as rp
from hirescope.operators import run_figures as rf
from hirescope.operators import runs as rn
from hirescope.operators import search as se
from hirescope.operators.cleaning import clean_jobs, clean_jobs_sql, derive_postings, first_arrival
from hirescope.operators.listings import active_phrases, with_parsed_applicants
from hirescope.schema import CLEAN_COLUMNS
from hirescope.session import new_work_dir
from hirescope.sources import jobs_store, run_summaries, sinks, tables
from hirescope.sources import json_batches as jb
from hirescope.sources.versions import replace_table, stored_table

log = logging.getLogger(__name__)

# Columns of the jobs table built from landed JSON files.
JSON_JOBS_COLUMNS = [c for c in CLEAN_COLUMNS if c != "ingest_seq"] + ["batch_id", "position"]

def backup_raw_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back up raw postings as JSON Lines and return the backup read back."""
    out = new_work_dir(spark, "raw_backup")
    sinks.backup_raw_json(tables.raw_postings(spark, source_dir), out)
    return sinks.read_raw_json_lines(spark, out)


def export_clean_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export cleaned postings as CSV and return each posting's data line."""
    out = new_work_dir(spark, "jobs_csv")
    return sinks.export_clean_csv(clean_jobs(tables.raw_postings(spark, source_dir)), out)


def clustered_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the jobs table clustered for lookups and return it read back."""
    out = new_work_dir(spark, "jobs_clustered")
    jobs = replace_table(clean_jobs(tables.raw_postings(spark, source_dir)), f"{out}/cleaned")
    return sinks.write_clustered_jobs(jobs, f"{out}/jobs")


# The standing ad-hoc query of the console summary, run through run_sql.
STANDING_SQL = (
    "SELECT country, COUNT(*) AS job_count, COUNT_IF(is_internship) AS internships "
    "FROM jobs WHERE posted_date IS NOT NULL GROUP BY country ORDER BY job_count DESC, country DESC"
)


def run_sql(spark: SparkSession, source_dir: str, query: str = STANDING_SQL, args: dict | None = None) -> DataFrame:
    """Run a SQL statement over the cleaned jobs table."""
    return sinks.run_sql(spark, clean_jobs(tables.raw_postings(spark, source_dir)), query, args)


def latest_run_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the jobs table with the latest run's cleaned rows and return it."""
    out = new_work_dir(spark, "jobs_latest_run")
    raw = tables.raw_postings(spark, source_dir)
    return replace_table(rn.latest_run_jobs(raw, tables.scrape_runs(spark, source_dir)), out)


def upsert_jobs_by_run(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Merge the folder's runs into the jobs table kept at ``store``."""
    store = store or new_work_dir(spark, "jobs_store")
    return jobs_store.merge_runs(spark, store, tables.raw_postings(spark, source_dir), tables.scrape_runs(spark, source_dir))


def jobs_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the versioned change history of every posting and return it."""
    out = new_work_dir(spark, "jobs_history")
    history = rn.jobs_history(tables.raw_postings(spark, source_dir), tables.scrape_runs(spark, source_dir))
    return replace_table(history, out)


def validate_raw_postings(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Store the rows without problems under ``out``/passed, the others' problems under ``out``/quarantine.

    Returns the quarantine table.
    """
    out = out or new_work_dir(spark, "raw_validated")
    passed, quarantine = qa.validate_raw_postings(tables.raw_postings(spark, source_dir))
    replace_table(passed, f"{out}/passed")
    return replace_table(quarantine, f"{out}/quarantine")


def ingest_json_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every landed file into raw posting rows; broken files go to quarantine."""
    out = new_work_dir(spark, "json_ingest")
    rows, quarantine = jb.ingest_json_batches(tables.raw_batches(spark, source_dir))
    replace_table(quarantine, f"{out}/quarantine")
    return replace_table(rows.select(*jb.INGEST_COLUMNS), f"{out}/rows")


def resume_json_ingest(
    spark: SparkSession, source_dir: str, out: str | None = None, files_per_chunk: int = 200
) -> DataFrame:
    """Ingest the landed files that ``out`` does not hold yet, some at a time; return all rows in it."""
    out = out or new_work_dir(spark, "json_resume")
    jb.resume_json_ingest(spark, tables.raw_batches(spark, source_dir), out, files_per_chunk)
    rows, _ = jb.committed_rows(spark, out)
    return rows


def refresh_from_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refresh from landed JSON files: parse, quarantine, clean, replace the table, export CSV."""
    out = new_work_dir(spark, "json_refresh")
    rows, quarantine = jb.ingest_json_batches(tables.raw_batches(spark, source_dir))
    replace_table(quarantine, f"{out}/quarantine")
    firsts = first_arrival(rows, "job_id", ["landed_at", "batch_id", "position"])
    cleaned = derive_postings(firsts, ("batch_id", "position")).select(*JSON_JOBS_COLUMNS)
    stored = replace_table(cleaned, f"{out}/jobs")
    sinks.export_clean_csv(stored.withColumn("ingest_seq", F.lit(None).cast("long")), f"{out}/jobs_csv")
    return stored


# Check SQL (DuckDB) for the jobs table built from landed files, over a raw_batches view.
REFRESH_FROM_JSON_SQL = clean_jobs_sql(
    f"({jb.INGEST_JSON_BATCHES_SQL.replace('EXCLUDE (landed_at)', '')})",
    "job_id",
    "landed_at, batch_id, position",
    "batch_id, position",
)


def markdown_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render and write the report over the cleaned jobs table; return its lines."""
    out = new_work_dir(spark, "report")
    jobs = replace_table(clean_jobs(tables.raw_postings(spark, source_dir)), f"{out}/jobs")
    report = rp.markdown_report(jobs, datetime.now())
    stored = replace_table(report, f"{out}/lines")
    sinks.write_report(stored, f"{out}/report_md")
    return stored


def load_jobs(raw: DataFrame, place: str, integer_applicants: bool = True) -> DataFrame:
    """Clean a raw batch and make it the jobs table at ``place``, which later sessions read.

    ``integer_applicants`` stores the number in each applicant text instead of the text.
    """
    jobs = clean_jobs(raw)
    return replace_table(with_parsed_applicants(jobs) if integer_applicants else jobs, place)


def lasting_jobs_table(spark: SparkSession, source_dir: str, place: str | None = None) -> DataFrame:
    """Load the folder's postings into the jobs table at ``place`` and read it from there."""
    place = place or new_work_dir(spark, "jobs_table")
    load_jobs(tables.raw_postings(spark, source_dir), place)
    return stored_table(spark, place)


def query_jobs(spark: SparkSession, place: str, query: str = STANDING_SQL, args: dict | None = None) -> DataFrame:
    """Run a SQL statement over the jobs table stored at ``place``."""
    return sinks.run_sql(spark, stored_table(spark, place), query, args)


def report_jobs(spark: SparkSession, place: str, out: str, as_of: datetime | None = None) -> None:
    """Write the report on the jobs table stored at ``place`` to ``out``."""
    sinks.write_report(rp.markdown_report(stored_table(spark, place), as_of or datetime.now()), out)


def weekly_refresh(spark: SparkSession, source_dir: str, out: str | None = None, integer_applicants: bool = False) -> DataFrame:
    """The weekly job over the folder's raw postings; see :func:`refresh_batch`."""
    out = out or new_work_dir(spark, "weekly_refresh")
    return refresh_batch(tables.raw_postings(spark, source_dir), out, integer_applicants=integer_applicants)


def refresh_batch(raw: DataFrame, out: str, as_of: datetime | None = None, integer_applicants: bool = False) -> DataFrame:
    """Back up the raw batch, clean it, replace the jobs table, export, summarise and report.

    Returns the stored jobs table. Every output under ``out`` is replaced,
    never appended, so a rerun leaves the same rows and a new batch leaves
    only its own. An empty batch gives an empty table. The backup is gzipped, as its lines
    repeat the column names and would be most of what the job writes.
    """
    sinks.backup_raw_json(raw, f"{out}/raw_backup", "gzip")
    stored = load_jobs(raw, f"{out}/jobs", integer_applicants)
    sinks.export_clean_csv(stored, f"{out}/jobs_csv")
    replace_table(agg.jobs_per_country(stored), f"{out}/console/jobs_per_country")
    replace_table(agg.jobs_per_company(stored, 10), f"{out}/console/jobs_per_company")
    ratio = replace_table(agg.remote_ratio(stored), f"{out}/console/remote_ratio").first()
    log.info("weekly refresh: %s", ratio.asDict() if ratio else {})
    sinks.write_report(rp.markdown_report(stored, as_of or datetime.now()), f"{out}/report")
    return stored


def distinct_openings(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """The opening that each posting advertises, across reposts and spellings."""
    raw, names = tables.raw_postings(spark, source_dir), tables.place_names(spark, source_dir)
    return op.distinct_openings(raw, names, work_dir or new_work_dir(spark, "openings"))


def ranked_search(spark: SparkSession, source_dir: str, place: str | None = None) -> DataFrame:
    """Store the index of all titles at ``place`` and answer every active search phrase from it.

    A later session searches with ``search_titles(stored_table(spark, place), [(1, "any text")])``.
    """
    place = place or new_work_dir(spark, "title_index")
    index = replace_table(se.title_index(clean_jobs(tables.raw_postings(spark, source_dir))), place)
    return se.search_titles(index, active_phrases(tables.search_phrases(spark, source_dir)))


def figures_by_run_range(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Add the folder's runs to the summaries at ``store`` and answer every range of months from these."""
    store = store or new_work_dir(spark, "run_figures")
    summaries = run_summaries.add_runs(spark, store, tables.raw_postings(spark, source_dir))
    return rf.figures_by_months(summaries, tables.scrape_runs(spark, source_dir))


def _classifier(spark: SparkSession, source_dir: str, label: str, job: str):
    from hirescope.operators import classify as cl

    out = new_work_dir(spark, job)
    jobs = replace_table(clean_jobs(tables.raw_postings(spark, source_dir)), f"{out}/jobs")
    labels = cl.majority_labels(tables.posting_reviews(spark, source_dir), jobs, label)
    trained = cl.train(jobs, labels, categorical=(label != "relevant"))
    trained.model.write().overwrite().save(f"{out}/model")
    metrics = spark.createDataFrame(
        [(label, float(trained.accuracy), trained.holdout_size)], "label string, holdout_accuracy double, holdout_rows long"
    )
    metrics.write.mode("overwrite").json(f"{out}/metrics")
    log.info("%s: held-out accuracy %.3f on %d postings", job, trained.accuracy, trained.holdout_size)
    return cl, jobs, trained


def relevance_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn relevance from reviews, store the model and metrics, score every posting."""
    cl, jobs, trained = _classifier(spark, source_dir, "relevant", "relevance_classifier")
    return cl.relevance_scores(jobs, trained)


def role_family_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn the role family from reviews and assign one to every posting."""
    cl, jobs, trained = _classifier(spark, source_dir, "role_family", "role_family_classifier")
    return cl.class_scores(jobs, trained, "role_family")


def seniority_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn the seniority level from reviews and assign one to every posting."""
    cl, jobs, trained = _classifier(spark, source_dir, "seniority", "seniority_classifier")
    return cl.class_scores(jobs, trained, "seniority")
