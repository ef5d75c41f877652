"""Even value ranges of a column, so that ordered work spreads over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, column: Column, parts: int) -> list:
    """Up to ``parts`` values of ``column`` that cut its rows into ranges of about equal size.

    The last is the largest value. Ranges follow the rows, not the values, so
    one value far from the others moves no bound. Empty if no value is set.
    """
    cuts = [n / parts for n in range(1, parts)] or [1.0]
    low, high = df.agg(F.percentile_approx(column, cuts, 10 * max(parts, 1000)), F.max(column)).first()
    return sorted({*(low or []), high} - {None})


def range_of(value: Column, bounds: list) -> Column:
    """How many bounds lie below ``value``: the number of its range, found by halving."""
    steps = [1 << n for n in reversed(range(len(bounds).bit_length()))]
    listed = F.array(*[F.lit(b) for b in bounds])
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]) if steps else F.array().cast("array<int>"),
        F.lit(0),
        lambda low, step: F.when(F.get(listed, low + step - 1) < value, low + step).otherwise(low),
    )
