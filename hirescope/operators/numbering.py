"""Global row numbers over a sorted DataFrame without a single-task window.

A window with no partition key moves every row into one task. Instead the
rows are range-partitioned and sorted by Spark, each row is tagged with its
partition and its position inside it, the tagged rows are checkpointed so the
tags stay fixed even if a task is retried, and each partition's starting
offset comes from a running sum over the per-partition counts. That table has
one row per partition, so broadcasting it is bounded by the partition count,
not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import checkpoint_root

_PART_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[str | Column], name: str = "row_no", start: int = 1, keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with a consecutive ``name`` column (from ``start``) following ``order``.

    ``keep`` names the columns to return; the others are not stored on the way.

    ``order`` must be strict (end it with a unique column) for the numbers to
    be deterministic. The result is not sorted; order by ``name`` if needed.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).select(*(keep or df.columns), F.monotonically_increasing_id().alias("__mid"))
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("__part", F.shiftright("__mid", _PART_BITS)).withColumn(
        "__pos", F.col("__mid") - F.shiftleft(F.col("__part"), _PART_BITS)
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__offset") + F.col("__pos") + F.lit(start))
        .drop("__mid", "__part", "__pos", "__offset")
    )
