"""Dense ranks of counts without a single-task global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_dense_ranks(
    counts: DataFrame, count_col: str, k: int, by: list[str] | None = None
) -> DataFrame:
    """Rows of ``counts`` whose dense rank of ``count_col`` (highest first) is <= k.

    A dense rank is 1 + the number of distinct greater counts, so it depends
    only on the distinct count values. Those are few (at most about the
    square root of twice the total), so they are ranked instead of the rows:
    the distinct values are found in parallel, the top ``k`` per group are
    kept, and that table of at most ``k`` rows per group is joined back.
    With no grouping the joined side has at most ``k`` rows and is
    broadcast; the rows being ranked are never gathered into one task.
    """
    by = by or []
    values = counts.select(*by, count_col).distinct()
    if by:
        w = Window.partitionBy(*by).orderBy(F.desc(count_col))
        top = values.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        return counts.join(top, [*by, count_col])
    top = values.orderBy(F.desc(count_col)).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc(count_col)))
    )
    return counts.join(F.broadcast(ranked), count_col)
