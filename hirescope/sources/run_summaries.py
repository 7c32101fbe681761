"""A store with one small summary of each scrape run, to which runs are added as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators.run_figures import summarise_runs
from hirescope.sources.json_batches import read_if_present


def add_runs(spark: SparkSession, store: str, raw: DataFrame) -> DataFrame:
    """Summarise the runs in ``raw`` that ``store`` lacks, and return all summaries in it.

    ``raw`` need only hold new runs, each of them whole; no row of an earlier run is read
    again. A summary is one row, so a load that was cut short is finished by the next call.
    """
    known = read_if_present(spark, store, "run_id long")
    if known is not None:
        raw = raw.join(known, "run_id", "left_anti")
    summarise_runs(raw).write.mode("append").parquet(store)
    return spark.read.parquet(store)
