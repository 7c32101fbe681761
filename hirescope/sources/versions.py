"""Tables that stay in one place while their contents are replaced.

Each load writes a folder of its own and then names it in an empty marker file.
The marker with the highest number is the current version, so a reader always
finds one whole table: before the marker the old rows, after it the new. A load
that fails leaves no marker. A marker can only be created once; of two loads that
end together the later one takes the next number.

A process removes what it wrote itself once two newer versions stand above it, so
frames read just before a replace stay readable. Versions of earlier processes are
never removed here; :func:`superseded` lists them for the table's owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKERS = "_current"
#: Folders that this process wrote, by place, oldest first.
_own: dict[str, list[str]] = {}


def _store(spark: SparkSession, place: str):
    """The place's file system, and a function that makes its paths."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path(place).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _versions(spark: SparkSession, place: str) -> list[tuple[int, str]]:
    """Number and folder name of every complete version, oldest first."""
    store, path = _store(spark, place)
    if not store.exists(path(f"{place}/{_MARKERS}")):
        return []
    names = (f.getPath().getName() for f in store.listStatus(path(f"{place}/{_MARKERS}")))
    return sorted((int(number), folder) for number, _, folder in (name.partition(".") for name in names))


def replace_table(df: DataFrame, place: str) -> DataFrame:
    """Replace the table at ``place`` with ``df`` and return it read back."""
    spark, folder = df.sparkSession, f"rows-{uuid.uuid4().hex}"
    store, path = _store(spark, place)
    try:
        df.write.parquet(f"{place}/{folder}")
    except BaseException:
        store.delete(path(f"{place}/{folder}"), True)
        raise
    number = 1 + max((n for n, _ in _versions(spark, place)), default=0)
    while not store.createNewFile(path(f"{place}/{_MARKERS}/{number:012d}.{folder}")):
        number += 1
    written = _own.setdefault(place, [])
    written.append(folder)
    for old in written[:-2]:
        store.delete(path(f"{place}/{old}"), True)
    del written[:-2]
    return spark.read.parquet(f"{place}/{folder}")


def has_table(spark: SparkSession, place: str) -> bool:
    return bool(_versions(spark, place))


def stored_table(spark: SparkSession, place: str) -> DataFrame:
    """The current rows of the table at ``place``, in this or any later session."""
    found = _versions(spark, place)
    if not found:
        raise FileNotFoundError(f"no table at {place}")
    return spark.read.parquet(f"{place}/{found[-1][1]}")


def superseded(spark: SparkSession, place: str) -> list[str]:
    """Folders at ``place`` that hold neither the current rows nor those before them."""
    store, path = _store(spark, place)
    folders = (f"{place}/{folder}" for _, folder in _versions(spark, place)[:-2])
    return [f for f in folders if store.exists(path(f))]
