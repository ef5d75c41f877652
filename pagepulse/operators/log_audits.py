"""Audits of the message log and of the captured feed.

These answer operational questions: where a consumer may restart, which
records a producer wrote twice, how late events arrive, and which feed
events were sent again after a reconnect. All are grouped aggregates with
map-side combining; none gathers a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions import feed as FD
from pagepulse.functions.records import decode_values
from pagepulse.operators.intervals import unbroken_ranges
from pagepulse.sources.tables import distinct_records


def _valid_times(records: DataFrame) -> DataFrame:
    """Domain, event time and log time of valid records, each stored record once."""
    valid = decode_values(records).where(F.col("reason").isNull())
    return distinct_records(valid.select("log_partition", "log_offset", "domain", "rev_timestamp", "log_time"))


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per log partition: records, offset range, time range and keyed records."""
    return records.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("log_offset").alias("min_offset"),
        F.max("log_offset").alias("max_offset"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
        F.count("msg_key").alias("keyed"),
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Groups of records with the same partition, key and value bytes."""
    return (
        records.where(F.col("msg_value").isNotNull())
        .groupBy("log_partition", "msg_key", "msg_value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
    )


def arrival_delay(records: DataFrame) -> DataFrame:
    """Delay from event time to log time of valid records, per domain and event hour."""
    valid = _valid_times(records)
    delay = F.unix_micros("log_time") - F.unix_micros("rev_timestamp")
    return (
        valid.select(
            "domain",
            F.date_trunc("hour", "rev_timestamp").alias("hour"),
            (delay / F.lit(1_000_000.0)).alias("_delay"),
        )
        .groupBy("domain", "hour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.max("_delay").alias("max_delay_seconds"),
            F.count(F.when(F.col("_delay") > 3600, F.lit(1))).alias("late_records"),
        )
    )


def delay_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of the delay from event time
    to log time of valid records, per domain and event hour.

    Each task keeps one bounded quantile sketch per group and the sketches
    merge after the shuffle, so a domain with a third of the log costs one
    sketch per task, never its rows in one place. Each value is a delay
    that occurs, within a rank error of 1/``accuracy`` of the group's
    records (exact for groups smaller than ``accuracy``).
    """
    valid = _valid_times(records)
    delay = (F.unix_micros("log_time") - F.unix_micros("rev_timestamp")) / F.lit(1_000_000.0)
    found = (
        valid.select("domain", F.date_trunc("hour", "rev_timestamp").alias("hour"), delay.alias("_delay"))
        .groupBy("domain", "hour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.percentile_approx("_delay", [0.5, 0.99], accuracy).alias("_q"),
        )
    )
    return found.select(
        "domain",
        "hour",
        "records",
        F.col("_q")[0].alias("median_delay_seconds"),
        F.col("_q")[1].alias("p99_delay_seconds"),
    )


def key_mismatches(records: DataFrame) -> DataFrame:
    """Keyed valid records whose key text differs from the decoded page id."""
    valid = decode_values(records.where(F.col("msg_key").isNotNull())).where(F.col("reason").isNull())
    key_text = F.decode(F.col("msg_key"), "UTF-8")
    found = valid.select(
        "log_partition", "log_offset", key_text.alias("key_text"), "page_id"
    ).where(~(F.col("key_text") == F.col("page_id").cast("string")))
    return distinct_records(found)


def feed_line_kinds(lines: DataFrame) -> DataFrame:
    """Lines per connection and kind, with the first and last line of each."""
    return (
        lines.withColumn("kind", FD.line_kind(F.col("line_text")))
        .groupBy("connection_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def resent_events(lines: DataFrame) -> DataFrame:
    """Feed events (by meta.id) delivered on two or more payload lines."""
    parsed = FD.parse_payloads(FD.payload_lines(lines))
    complete = parsed.where(
        (F.col("reason").isNull() | (F.col("reason") != F.lit("malformed_json")))
        & F.col("event_id").isNotNull()
    )
    return (
        complete.groupBy(F.col("event_id"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count_distinct("connection_id").alias("connections"),
        )
        .where(F.col("copies") >= 2)
    )


def connection_health(lines: DataFrame) -> DataFrame:
    """Per feed connection: receipt span, lines, payloads, rejects, resent
    events and whether the connection ended in a cut-off payload.

    An event counts as resent on a connection when its first delivery (by
    line id) was on another connection; the per-event first delivery is a
    grouped aggregate joined back by event id.
    """
    spans = lines.groupBy("connection_id").agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("lines"),
    )
    parsed = FD.parse_payloads(FD.payload_lines(lines))
    first = (
        parsed.where(F.col("event_id").isNotNull() & (F.coalesce(F.col("reason"), F.lit("")) != F.lit("malformed_json")))
        .groupBy("event_id")
        .agg(F.min_by("connection_id", "line_id").alias("_first_connection"))
    )
    marked = parsed.join(first, "event_id", "left").withColumn(
        "_resent",
        F.col("_first_connection").isNotNull() & (F.col("_first_connection") != F.col("connection_id")),
    )
    per_connection = marked.groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("_resent"), F.lit(1))).alias("resent"),
        (F.coalesce(F.max_by("reason", "line_id"), F.lit("")) == F.lit("malformed_json")).alias("ends_cut_off"),
    )
    return spans.join(per_connection, "connection_id", "left").select(
        "connection_id",
        "first_received",
        "last_received",
        "lines",
        F.coalesce("payloads", F.lit(0)).alias("payloads"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        F.coalesce("resent", F.lit(0)).alias("resent"),
        F.coalesce("ends_cut_off", F.lit(False)).alias("ends_cut_off"),
    )


def received_ranges(lines: DataFrame) -> DataFrame:
    """Unbroken ranges of feed offsets received, per topic and partition; what lies between two was never received.

    Deliveries of an offset are counted before the ranges are formed, so an
    event sent again and again costs one row per task.
    """
    offsets = FD.payload_offsets(FD.payload_lines(lines)).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")
    )
    sums = [F.sum("deliveries").alias("deliveries"), F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received")]
    ranges = unbroken_ranges(offsets, ["topic", "partition"], "offset", sums)
    return ranges.withColumnsRenamed({"first": "first_offset", "last": "last_offset"})


def report_restatements(events: DataFrame, hours: int = 6) -> DataFrame:
    """Hourly domain counts that changed after they were first reported.

    ``events`` has the log_time of each record. first_count was known when the
    hour closed, last_count when it left the report on the last ``hours`` full
    hours; what final_count has more than that appeared in no report.
    """
    hour = F.date_trunc("hour", "rev_timestamp")
    known = lambda after: F.count_if(F.unix_micros("log_time") < F.unix_micros(hour) + after * 3_600_000_000)
    counts = events.groupBy(hour.alias("hour"), "domain").agg(
        known(1).alias("first_count"), known(1 + hours).alias("last_count"), F.count(F.lit(1)).alias("final_count")
    )
    return counts.where(F.col("first_count") != F.col("final_count"))
