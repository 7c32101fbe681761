"""Scrape-run views of the feed: yield, run-to-run changes, latest run, merges, history.

Runs are ordered by ``started_at`` then ``run_id``. The per-run row of a
posting is its smallest ``ingest_seq`` within the run. Joins to the runs
table are left to the optimizer: the table grows with the number of runs,
not with their rows, and adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.cleaning import clean_jobs, clean_jobs_sql, derive_postings, first_arrival
from hirescope.schema import CLEAN_COLUMNS, conform_raw

TRACKED_FIELDS = ["job_title", "company", "location", "work_type", "posted_at", "applicant_count"]


def run_yield(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: reported items against landed rows, distinct ids and ids first seen in it.

    A posting is new in the run holding its smallest ingest_seq over the
    whole feed. Runs with nothing landed show zeros.
    """
    per_run = raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_distinct("job_id").alias("distinct_ids")
    )
    first_run = (
        raw.filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min_by("run_id", "ingest_seq").alias("run_id"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    return (
        runs.select("run_id", "status", "started_at", "reported_items")
        .join(per_run, "run_id", "left")
        .join(first_run, "run_id", "left")
        .select(
            "run_id",
            "status",
            "started_at",
            "reported_items",
            F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
            F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
            F.coalesce("new_ids", F.lit(0)).cast("long").alias("new_ids"),
        )
    )


def _runs_with_rows(raw: DataFrame, runs: DataFrame) -> DataFrame:
    return runs.join(raw.select("run_id").distinct(), "run_id", "left_semi")


def run_diff(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Postings that appeared, disappeared or stayed between consecutive runs of one location.

    Only runs with landed rows take part. The join that finds kept ids is on
    (run, job_id) pairs, which are unique, so no key is hot.
    """
    pairs = raw.filter(F.col("job_id").isNotNull()).select("run_id", "job_id").distinct()
    w = Window.partitionBy("search_location").orderBy("started_at", "run_id")
    ordered = _runs_with_rows(raw, runs).select(
        "run_id", "search_location", F.lag("run_id").over(w).alias("previous_run_id")
    )
    sizes = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    prev_pairs = pairs.select(F.col("run_id").alias("previous_run_id"), "job_id")
    kept = (
        pairs.join(ordered.select("run_id", "previous_run_id"), "run_id")
        .join(prev_pairs, ["previous_run_id", "job_id"])
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    prev_sizes = sizes.select(F.col("run_id").alias("previous_run_id"), F.col("n").alias("n_prev"))
    out = (
        ordered.join(sizes, "run_id", "left")
        .join(prev_sizes, "previous_run_id", "left")
        .join(kept, "run_id", "left")
    )
    a = F.coalesce("n", F.lit(0))
    b = F.coalesce("n_prev", F.lit(0))
    k = F.coalesce("kept", F.lit(0))
    return out.select(
        "run_id",
        "previous_run_id",
        "search_location",
        (a - k).cast("long").alias("new_ids"),
        (b - k).cast("long").alias("gone_ids"),
        k.cast("long").alias("kept_ids"),
    )


def latest_run(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """One row holding the run_id of the latest run that landed any rows."""
    return _runs_with_rows(raw, runs).agg(
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id")
    )


def latest_run_jobs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """The cleaned jobs table of the latest run's rows alone, as a full replace leaves it."""
    latest = latest_run(raw, runs).filter(F.col("run_id").isNotNull())
    return clean_jobs(raw.join(F.broadcast(latest), "run_id", "left_semi"))


def run_contributions(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (job_id, run): the run's first row of the posting, cleaned, with its run order key."""
    firsts = first_arrival(
        conform_raw(raw).filter(F.col("job_id").isNotNull()), ["job_id", "run_id"], ["ingest_seq"]
    )
    cleaned = derive_postings(firsts, ("ingest_seq", "run_id"))
    keyed = cleaned.join(runs.select("run_id", "started_at"), "run_id")
    return keyed.withColumn("run_key", F.struct("started_at", "run_id")).drop("started_at")


MERGE_STATE_COLUMNS = CLEAN_COLUMNS + ["first_run_id", "last_run_id", "runs_seen", "first_key", "last_key"]


def merge_contributions(state: DataFrame | None, contributions: DataFrame) -> DataFrame:
    """Fold per-run contributions into a jobs state table.

    The cleaned columns come from the latest run by run order; first and last
    run and the number of runs are kept alongside. A partial aggregate per
    job_id runs before the shuffle, so a posting seen in many runs does not
    pile up in one task.
    """
    fresh = contributions.select(
        *CLEAN_COLUMNS,
        F.col("run_id").alias("first_run_id"),
        F.col("run_id").alias("last_run_id"),
        F.lit(1).cast("long").alias("runs_seen"),
        F.col("run_key").alias("first_key"),
        F.col("run_key").alias("last_key"),
    )
    rows = fresh if state is None else state.select(*MERGE_STATE_COLUMNS).unionByName(fresh)
    values = F.struct(*[c for c in CLEAN_COLUMNS if c != "job_id"], "last_run_id")
    merged = rows.groupBy("job_id").agg(
        F.max_by(values, "last_key").alias("v"),
        F.min_by("first_run_id", "first_key").alias("first_run_id"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.sum("runs_seen").cast("long").alias("runs_seen"),
    )
    return merged.select(
        "job_id",
        *[F.col("v")[c].alias(c) for c in CLEAN_COLUMNS if c != "job_id"],
        "first_run_id",
        F.col("v")["last_run_id"].alias("last_run_id"),
        "runs_seen",
        "first_key",
        "last_key",
    )


def jobs_history(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Change history per posting: a new version at each run whose tracked fields differ.

    Columns: job_id, version, run_id, valid_from, valid_to and the tracked
    fields; valid_to is the next version's start, null for the open version.
    """
    firsts = first_arrival(
        conform_raw(raw).filter(F.col("job_id").isNotNull()), ["job_id", "run_id"], ["ingest_seq"]
    ).select("job_id", "run_id", *TRACKED_FIELDS)
    sightings = firsts.join(runs.select("run_id", "started_at"), "run_id")
    w = Window.partitionBy("job_id").orderBy("started_at", "run_id")
    same = None
    for c in TRACKED_FIELDS:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else (same & eq)
    first = F.row_number().over(w) == 1
    starts = sightings.withColumn("changed", first | ~same).filter("changed")
    v = Window.partitionBy("job_id").orderBy("started_at", "run_id")
    return starts.select(
        "job_id",
        F.row_number().over(v).alias("version"),
        "run_id",
        F.col("started_at").alias("valid_from"),
        F.lead("started_at").over(v).alias("valid_to"),
        *TRACKED_FIELDS,
    )


# Check SQL (DuckDB) for the run views, over raw_postings and scrape_runs views.
RUN_YIELD_SQL = """
WITH per_run AS (
  SELECT run_id, count(*) AS landed_rows, count(DISTINCT job_id) AS distinct_ids
  FROM raw_postings GROUP BY run_id),
firsts AS (
  SELECT arg_min(run_id, ingest_seq) AS run_id FROM raw_postings WHERE job_id IS NOT NULL GROUP BY job_id),
new AS (SELECT run_id, count(*) AS new_ids FROM firsts GROUP BY run_id)
SELECT r.run_id, r.status, r.started_at, r.reported_items,
       coalesce(p.landed_rows, 0) AS landed_rows, coalesce(p.distinct_ids, 0) AS distinct_ids,
       coalesce(n.new_ids, 0) AS new_ids
FROM scrape_runs r LEFT JOIN per_run p USING (run_id) LEFT JOIN new n USING (run_id)
"""

RUN_DIFF_SQL = """
WITH pairs AS (SELECT DISTINCT run_id, job_id FROM raw_postings WHERE job_id IS NOT NULL),
taking AS (SELECT * FROM scrape_runs WHERE run_id IN (SELECT run_id FROM raw_postings)),
ordered AS (
  SELECT run_id, search_location,
         lag(run_id) OVER (PARTITION BY search_location ORDER BY started_at, run_id) AS previous_run_id
  FROM taking),
sizes AS (SELECT run_id, count(*) AS n FROM pairs GROUP BY run_id),
kept AS (
  SELECT o.run_id, count(*) AS k FROM ordered o
  JOIN pairs a ON a.run_id = o.run_id
  JOIN pairs b ON b.run_id = o.previous_run_id AND b.job_id = a.job_id
  GROUP BY o.run_id)
SELECT o.run_id, o.previous_run_id, o.search_location,
       coalesce(s.n, 0) - coalesce(k.k, 0) AS new_ids,
       coalesce(ps.n, 0) - coalesce(k.k, 0) AS gone_ids,
       coalesce(k.k, 0) AS kept_ids
FROM ordered o LEFT JOIN sizes s ON s.run_id = o.run_id
LEFT JOIN sizes ps ON ps.run_id = o.previous_run_id LEFT JOIN kept k ON k.run_id = o.run_id
"""

LATEST_RUN_JOBS_SQL = clean_jobs_sql(
    "(SELECT * FROM raw_postings WHERE run_id = (SELECT arg_max(run_id, (started_at, run_id)) "
    "FROM scrape_runs WHERE run_id IN (SELECT run_id FROM raw_postings)))"
)

_PER_RUN_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, run_id ORDER BY ingest_seq) AS rn_run
  FROM raw_postings WHERE job_id IS NOT NULL) WHERE rn_run = 1
"""

UPSERT_JOBS_BY_RUN_SQL = f"""
WITH per_run AS ({_PER_RUN_SQL}),
keyed AS (SELECT p.*, r.started_at FROM per_run p JOIN scrape_runs r USING (run_id)),
cleaned AS ({clean_jobs_sql("keyed", "job_id, run_id", "ingest_seq", "ingest_seq, run_id, started_at")}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY started_at DESC, run_id DESC) AS latest,
         first_value(run_id) OVER (PARTITION BY job_id ORDER BY started_at, run_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_run_id,
         count(*) OVER (PARTITION BY job_id) AS runs_seen
  FROM cleaned)
SELECT job_id, title, company, city, country, posted_date, employment_type, is_internship, is_remote,
       applicant_count, url, ingest_seq, first_run_id, run_id AS last_run_id, runs_seen
FROM ranked WHERE latest = 1
"""

JOBS_HISTORY_SQL = f"""
WITH per_run AS ({_PER_RUN_SQL}),
s AS (SELECT p.*, r.started_at FROM per_run p JOIN scrape_runs r USING (run_id)),
c AS (
  SELECT *, row_number() OVER w AS k,
         (lag(job_title) OVER w IS NOT DISTINCT FROM job_title
          AND lag(company) OVER w IS NOT DISTINCT FROM company
          AND lag(location) OVER w IS NOT DISTINCT FROM location
          AND lag(work_type) OVER w IS NOT DISTINCT FROM work_type
          AND lag(posted_at) OVER w IS NOT DISTINCT FROM posted_at
          AND lag(applicant_count) OVER w IS NOT DISTINCT FROM applicant_count) AS same
  FROM s WINDOW w AS (PARTITION BY job_id ORDER BY started_at, run_id)),
v AS (SELECT * FROM c WHERE k = 1 OR NOT same)
SELECT job_id,
       CAST(row_number() OVER (PARTITION BY job_id ORDER BY started_at, run_id) AS INTEGER) AS version,
       run_id, started_at AS valid_from,
       lead(started_at) OVER (PARTITION BY job_id ORDER BY started_at, run_id) AS valid_to,
       job_title, company, location, work_type, posted_at, applicant_count
FROM v
"""
