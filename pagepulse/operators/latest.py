"""Latest row per key: the upsert rule of every keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared in order).

    Expressed as an aggregate (``max_by`` of the whole row), which Spark
    combines map-side before the shuffle: a key written a million times
    contributes one row per task, so a hot key cannot swamp one reducer.
    Rows equal in ``order`` are exact replays and interchangeable.
    """
    others = [c for c in rows.columns if c not in key]
    order_col = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct(*others), order_col).alias("_latest"))
        .select(*key, *[F.col("_latest")[c].alias(c) for c in others])
    )
