"""Small helpers shared by operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.numbering import number_rows


def ranked_top(
    df: DataFrame, order: Sequence[Column], n: int | None, columns: Sequence[str] | None = None
) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column in front.

    Planned as ``TakeOrderedAndProject`` (a per-task top-n, then a merge of at
    most n rows per task), so no global sort of the input is needed; the rank
    is numbered over the n surviving rows only. ``n`` of None or below zero
    means no limit, in which case the rank comes from a distributed sort.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    if n is None or n < 0:
        numbered = number_rows(df, order, "rank")
        return numbered.select(F.col("rank").cast("int").alias("rank"), *cols).orderBy("rank")
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *cols).orderBy("rank")


def count_rows() -> Column:
    return F.count(F.lit(1))
