"""Unbroken ranges of whole numbers, found without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers that one task may order; ranges are joined at the borders of these blocks.
BLOCK = 1 << 18


def _joined(ranges: DataFrame, group: list[str], sums: list) -> DataFrame:
    """Join neighbours among the ranges of each group that have no number between them."""
    in_order = Window.partitionBy(*group).orderBy("first")
    follows = F.coalesce(F.lag("last").over(in_order) == F.try_subtract("first", F.lit(1)), F.lit(False))
    numbered = ranges.withColumn("_begins", (~follows).cast("int")).withColumn("_range", F.sum("_begins").over(in_order))
    return numbered.groupBy(*group, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums)


def unbroken_ranges(numbers: DataFrame, group: list[str], number: str, sums: list, block: int = BLOCK) -> DataFrame:
    """The longest ranges of consecutive ``number`` values in each group: the group, first, last and ``sums``.

    ``numbers`` has each number of a group once. ``sums`` are aggregates of its
    other columns that keep a column's name and can be taken in steps, such as
    a sum or a minimum. Ranges inside a block of numbers are final; only those
    that reach its border, two at most, go on to be joined across blocks.
    """
    start = F.floor(F.col(number) / block)
    single = numbers.withColumn("_block", start).withColumn("first", F.col(number)).withColumn("last", F.col(number))
    local = _joined(single, [*group, "_block"], sums)
    at_border = (F.pmod("first", F.lit(block)) == 0) | (F.pmod("last", F.lit(block)) == block - 1)
    across = _joined(local.where(at_border), group, sums)
    columns = [*group, "first", "last", *[c for c in numbers.columns if c not in (*group, number)]]
    return local.where(~at_border).select(*columns).unionByName(across.select(*columns))
