"""Where jobs keep durable intermediate and output data.

Everything durable goes under the cluster's shared checkpoint folder, the one
named by ``spark.checkpoint.dir``. On a local master with no such setting a
private temporary folder is taken instead, so tests and laptops work; on a
cluster the setting is required, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, as the session names it."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="hirescope-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        f"{_CONF_KEY} is not set; point it at a folder every executor can reach"
    )


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/hirescope/{job}/{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark remove the shuffle files of each query when it ends, for jobs of many passes.

    Otherwise they stay until the driver happens to collect its garbage.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def dealt_checkpoint(rows: DataFrame, parts: int, key: str, made: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> DataFrame:
    """A checkpoint of rows dealt by ``key``, which later grouping by it reads without a shuffle.

    ``made`` may turn the dealt rows into others before they are kept, as long as these still have the key.
    Spark only remembers how rows are dealt if the plan that dealt them was not adaptive.
    """
    checkpoint_root(rows.sparkSession)
    with _setting(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return made(rows.repartition(parts, key)).checkpoint()


def table_path(source_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
