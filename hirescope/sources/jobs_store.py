"""A persistent jobs table that scrape runs are merged into.

The store keeps one contribution per posting and run: the posting's first row in
that run. A merge appends those it does not hold yet, and the table is folded from
them on reading. Merging a run again adds nothing, rows of a run that arrive late
are taken by the next merge, and a merge that stops half-way is simply repeated:
contributions that were written twice count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.cleaning import first_arrival
from hirescope.operators.runs import merge_contributions, run_contributions
from hirescope.schema import CLEAN_COLUMNS
from hirescope.sources.json_batches import read_if_present

UPSERT_COLUMNS = CLEAN_COLUMNS + ["first_run_id", "last_run_id", "runs_seen"]
_KEY = ["job_id", "run_id", "ingest_seq"]


def merge_runs(
    spark: SparkSession,
    store_dir: str,
    raw: DataFrame,
    runs: DataFrame,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Merge the given runs (all when None) into the store and return its jobs table.

    New ids are inserted; known ids take the values of the latest run by
    (started_at, run_id); first and last run and the count of runs are kept.
    """
    if run_ids is not None:
        runs = runs.filter(F.col("run_id").isin(list(run_ids)))
    new = run_contributions(raw, runs)
    held = read_if_present(spark, f"{store_dir}/contributions", _ddl(new))
    if held is not None:
        new = new.join(held.select(*_KEY), _KEY, "left_anti")
    new.write.mode("append").parquet(f"{store_dir}/contributions")
    return read_jobs(spark, store_dir)


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)


def read_jobs(spark: SparkSession, store_dir: str) -> DataFrame:
    """The jobs table that the store's contributions give."""
    held = spark.read.parquet(f"{store_dir}/contributions")
    return jobs_of(merge_contributions(None, first_arrival(held, ["job_id", "run_id"], ["ingest_seq"])))


def jobs_of(state: DataFrame) -> DataFrame:
    """The jobs table without bookkeeping columns."""
    return state.select(*UPSERT_COLUMNS)
