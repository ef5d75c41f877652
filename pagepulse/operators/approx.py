"""Approximate statistics for dashboards over very large logs.

Each uses a bounded-memory Spark aggregate: HyperLogLog++ sketches for
distinct counts, a Greenwald-Khanna summary for quantiles, a frequent-items
sketch for heavy hitters and Bernoulli sampling for quick estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_creators(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct named creators per day and domain (HLL++ sketches).

    A group without named creators has an empty sketch and estimates 0.
    """
    return events.groupBy(F.to_date("rev_timestamp").alias("day"), "domain").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_creators")
    )


def approx_top_users(events: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Users with the most records over the whole log, found with bounded memory.

    Each task keeps a frequent-items sketch of ``tracked`` users at most, however
    many there are, and the sketches are merged. With 10,000 tracked users an
    estimate is off by less than 0.1% of all records.
    """
    named = events.where(F.col("user_id").isNotNull())
    found = named.agg(F.call_function("approx_top_k", F.col("user_id"), F.lit(k), F.lit(tracked)).alias("top"))
    return found.select(F.inline("top")).toDF("user_id", "est_count")


def approx_pages_per_user_quantiles(events: DataFrame, quantiles: list[float] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of records per named user; each value is a count that occurs.

    ``accuracy`` bounds the rank error to 1/accuracy of the number of users.
    """
    qs = quantiles or QUANTILES
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    found = per_user.agg(
        F.percentile_approx("c", qs, accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return found.select(F.explode(pairs).alias("_p")).select(
        F.col("_p")["q"].alias("q"), F.col("_p")["value"].cast("bigint").alias("value")
    )


def approx_hourly_domain_counts(events: DataFrame, p: float = 0.01, seed: int = 42) -> DataFrame:
    """Hourly pages per domain estimated from a Bernoulli sample of rate ``p``.

    Each row is kept independently; kept rows per group divided by ``p``
    estimate the count with standard deviation sqrt(n (1 - p) / p).
    """
    kept = events.sample(withReplacement=False, fraction=p, seed=seed)
    return kept.groupBy(F.date_trunc("hour", "rev_timestamp").alias("hour"), "domain").agg(
        (F.count(F.lit(1)) / F.lit(p)).alias("est_count")
    )
