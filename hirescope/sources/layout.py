"""A file layout in which lookups by any of several columns skip most files.

Sorting by one column leaves the others scattered. Here each column's values are cut
into ranges that hold about equally many rows, and the binary digits of a row's range
numbers are interleaved into one key (a space-filling curve, the Z-order). Rows with
near keys are near in every column, so the smallest and largest values that Parquet
keeps for each file are close together for all of them.

The ranges come from a sample of bounded size. They only steer which file a row goes to;
no result depends on them.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows from which the ranges of each column are drawn, about, and binary digits of a range's number.
SAMPLED, DIGITS = 6_000, 6


def _range_number(column: str, values: list) -> Column:
    """Which of 2**``DIGITS`` ranges of the sampled values a row falls into; a frequent value fills several, and gets the last."""
    ends = {values[len(values) * i // 2**DIGITS]: i for i in range(1, 2**DIGITS)} if values else {}
    cuts, numbers = list(ends), [0, *ends.values()]

    def search(low: int, high: int) -> Column:
        """The range of a row's value, of which at least ``low`` and at most ``high`` cuts are no greater."""
        if low == high:
            return F.lit(numbers[low])
        middle = (low + high) // 2
        return F.when(F.col(column) < F.lit(cuts[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return F.when(F.col(column).isNull(), 0).otherwise(search(0, len(cuts)))


def curve_key(df: DataFrame, columns: list[str]) -> Column:
    """The place of a row on the curve through ``columns``, the first of which counts most."""
    share = min(1.0, 1.2 * SAMPLED / max(1, df.count()))
    rows = df.select(*columns).sample(share, 7).limit(SAMPLED).collect()
    numbers = [_range_number(c, sorted(r[c] for r in rows if r[c] is not None)) for c in columns]
    digits = [
        F.shiftleft(F.shiftright(number, digit).bitwiseAND(1), digit * len(columns) + len(columns) - 1 - i)
        for i, number in enumerate(numbers)
        for digit in range(DIGITS)
    ]
    return reduce(add, digits)
