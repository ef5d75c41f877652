"""Hourly reports and top-author rankings over the last full hours.

Each report counts log records, replays included: it describes what the
log carried, not the deduplicated page tables. The window bounds are
computed once on the driver and enter the plan as literals, so Catalyst
folds them and the time filter reaches the Parquet scan as a range.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.operators.ranking import top_dense_ranks
from pagepulse.schema import EVENT_TIME_FORMAT
from pagepulse.session import hour_window


def in_window(events: DataFrame, start: datetime, end: datetime, col: str = "rev_timestamp") -> DataFrame:
    """Rows with ``start <= col < end``."""
    return events.where((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))


def in_trailing_hours(events: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """Rows in the last ``hours`` full hours before ``as_of``."""
    start, end = hour_window(as_of, hours)
    return in_window(events, start, end)


def _hourly(events: DataFrame, count_name: str) -> DataFrame:
    slot = F.date_trunc("hour", F.col("rev_timestamp"))
    return (
        events.groupBy(slot.alias("time_start"), "domain")
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(
            "time_start",
            (F.col("time_start") + F.expr("INTERVAL 1 HOUR")).alias("time_end"),
            "domain",
            count_name,
        )
    )


def hourly_domain_counts(events: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """Pages per domain in each one-hour slot of the window.

    One scan and one shuffle for all slots; the partial aggregate runs
    before the shuffle, so a domain holding a tenth of the log costs one
    row per task and slot.
    """
    return _hourly(in_trailing_hours(events, as_of, hours), "page_count")


def bots_only(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_is_bot"))


def hourly_bot_counts(events: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """Pages created by bots per domain and slot; a domain with none has no row."""
    return _hourly(bots_only(in_trailing_hours(events, as_of, hours)), "created_by_bots")


def trailing_user_counts(events: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """Records per known user over the window; anonymous rows are left out."""
    return (
        in_trailing_hours(events, as_of, hours)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("page_count"))
    )


def top_ranked_users(counts: DataFrame, k: int = 20) -> DataFrame:
    """Users in the top ``k`` dense ranks of ``page_count``; ties share a rank."""
    return top_dense_ranks(counts, "page_count", k).select(
        "user_id", "page_count", F.col("rank").cast("int").alias("rank")
    )


def top_user_pages(
    events: DataFrame,
    as_of,
    hours: int = 6,
    k: int = 20,
    titles: str = "all",
    ident: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Rows of the top-ranked users, with the window's bounds.

    ``titles="all"`` lists every row of a kept user in the whole log;
    ``titles="window"`` lists only the rows inside the window. The kept
    users come from the window alone; adaptive execution broadcasts them if
    they are few, and then the log is joined without a shuffle.
    ``ident`` names the columns that identify a record in the output.
    """
    start, end = hour_window(as_of, hours)
    if titles not in ("all", "window"):
        raise ValueError("titles must be 'all' or 'window'")
    kept = top_ranked_users(trailing_user_counts(events, as_of, hours), k).select("user_id")
    rows = events if titles == "all" else in_window(events, start, end)
    out = [
        "user_name",
        "user_id",
        F.lit(start).alias("time_start"),
        F.lit(end).alias("time_end"),
        "page_title",
    ]
    if ident == ("seq",):
        return rows.join(kept, "user_id").select(*out, "seq")
    return rows.join(kept, "user_id").select(*ident, *out)


def hour_slots(spark, as_of, hours: int = 6) -> DataFrame:
    """The consecutive one-hour slots of the window, oldest first."""
    start, _ = hour_window(as_of, hours)
    base = int(start.timestamp())
    return spark.range(hours).select(
        F.timestamp_seconds(F.lit(base) + F.col("id") * 3600).alias("time_start"),
        F.timestamp_seconds(F.lit(base) + (F.col("id") + 1) * 3600).alias("time_end"),
    )


def nest_domain_report(counts: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """One row per slot with a sorted list of one-entry {domain: count} maps.

    Every slot of the window appears; an empty hour has an empty list. The
    per-slot lists hold one entry per domain, so they are bounded by the
    number of domains, not by the number of records.
    """
    return _nest_domain_counts(counts, hour_slots(counts.sparkSession, as_of, hours))


def _nest_domain_counts(counts: DataFrame, slots: DataFrame) -> DataFrame:
    per_slot = counts.groupBy("time_start").agg(
        F.array_sort(F.collect_list(F.struct("domain", "page_count"))).alias("_items")
    )
    maps = F.transform(F.col("_items"), lambda s: F.create_map(s["domain"], s["page_count"]))
    empty = F.array().cast(T.ArrayType(T.MapType(T.StringType(), T.LongType())))
    return slots.join(per_slot, "time_start", "left").select(
        "time_start",
        "time_end",
        F.coalesce(maps, empty).alias("statistics"),
    )


def nest_domain_report_history(events: DataFrame) -> DataFrame:
    """The nested domain report for every hour from the first to the last
    event hour of the log, empty hours included.

    The hour slots are generated from the log's own time span inside the
    plan (one row per hour of the span, not per record), so no bound
    passes through the driver. They come in blocks of 1000 hours, so that a
    record with a far-off clock makes more rows but no long array. Rows
    without a domain cannot be a map key and are left out; rows without an
    event time fall in no hour.
    """
    counts = _hourly(events.where(F.col("domain").isNotNull()), "page_count")
    span = counts.agg(F.min("time_start").alias("lo"), F.max("time_start").alias("hi"))
    blocks = span.where(F.col("lo").isNotNull()).select(
        "hi", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1000 HOURS"))).alias("first")
    )
    last = F.least("hi", F.col("first") + F.expr("INTERVAL 999 HOURS"))
    slots = blocks.select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 HOUR"))).alias("time_start")).select(
        "time_start", (F.col("time_start") + F.expr("INTERVAL 1 HOUR")).alias("time_end")
    )
    return _nest_domain_counts(counts, slots)


BOT_ITEM = T.StructType(
    [T.StructField("domain", T.StringType()), T.StructField("created_by_bots", T.LongType())]
)


def nest_bot_report(counts: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """One row per slot with a sorted list of {domain, created_by_bots}."""
    spark = counts.sparkSession
    per_slot = counts.groupBy("time_start").agg(
        F.array_sort(F.collect_list(F.struct("domain", "created_by_bots"))).alias("_items")
    )
    empty = F.array().cast(T.ArrayType(BOT_ITEM))
    return (
        hour_slots(spark, as_of, hours)
        .join(per_slot, "time_start", "left")
        .select(
            "time_start",
            "time_end",
            F.coalesce(F.col("_items").cast(T.ArrayType(BOT_ITEM)), empty).alias("statistics"),
        )
    )


def results_as_json(report: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each row rendered as one JSON document, times as ISO-8601 UTC text.

    Null fields are written out so every document has the same keys.
    ``keep`` names columns to carry next to the document unchanged.
    """
    fields = []
    for f in report.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            fields.append(F.date_format(F.col(f.name), EVENT_TIME_FORMAT).alias(f.name))
        else:
            fields.append(F.col(f.name))
    return report.select(
        *(keep or []),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"),
    )
