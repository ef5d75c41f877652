"""Scans in a global order without gathering the rows into one task.

A global running aggregate (a position, a running maximum) written as an
unpartitioned window moves every row into one task. Here the order column
is cut into ranges ("buckets") that hold about as many rows each. Each
bucket is scanned in parallel, and a small table with one row per bucket
carries the total of all earlier buckets into the next. The bucket table
has one row per bucket, at most MAX_BUCKETS, so it is broadcast. Buckets
are computed from the data values, not from partition ids, so a
recomputed task after a lost executor gets the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.ranges import range_bounds, range_of

MIN_BUCKETS = 64
MAX_BUCKETS = 10_000


def bucket_count(df: DataFrame) -> int:
    """Buckets scaled to the input: two per input split, within fixed bounds.

    Input splits are sized by ``spark.sql.files.maxPartitionBytes``, so a
    bucket holds about half a split whatever the data size; the bucket
    table stays below MAX_BUCKETS rows and is safe to broadcast.
    """
    return max(MIN_BUCKETS, min(MAX_BUCKETS, 2 * df.rdd.getNumPartitions()))


def _bucketed(df: DataFrame, order_value: Column, buckets: int | None) -> DataFrame:
    """Number the ranges of ``order_value``; rows without a value come first, as in an ascending sort."""
    bounds = range_bounds(df, order_value, buckets or bucket_count(df))
    return df.withColumn("_bucket", range_of(order_value, bounds))


def positions(df: DataFrame, order: list[str], buckets: int | None = None, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (ascending, unique).

    The first order column must be numeric or a timestamp; it decides the
    bucket.
    """
    first = F.col(order[0])
    if dict(df.dtypes)[order[0]].startswith("timestamp"):
        first = F.unix_micros(first)
    b = _bucketed(df, first, buckets)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        b.withColumn("_within", within)
        .join(F.broadcast(before), "_bucket")
        .withColumn(name, (F.col("_before") + F.col("_within")).cast("long"))
        .drop("_bucket", "_within", "_before")
    )


def running_max_before(
    df: DataFrame, order: str, value: str, buckets: int | None = None, name: str = "high_mark"
) -> DataFrame:
    """Add, per row, the greatest ``value`` among rows with a smaller ``order``."""
    b = _bucketed(df, F.col(order), buckets)
    tops = b.groupBy("_bucket").agg(F.max(value).alias("_top"))
    carried = tops.select(
        "_bucket",
        F.max("_top")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
    )
    inside = F.max(value).over(
        Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        b.withColumn("_inside", inside)
        .join(F.broadcast(carried), "_bucket")
        .withColumn(name, F.greatest(F.col("_carried"), F.col("_inside")))
        .drop("_bucket", "_inside", "_carried")
    )
