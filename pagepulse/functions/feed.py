"""Parsing of server-sent event feed lines into page-creation records.

The feed is a sequence of text lines: ``:ok`` when a connection opens,
``: heartbeat`` comments, ``event:``, ``id:`` and ``data:`` fields and a
blank line after each event. Only ``data:`` lines carry an event payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions.fields import (
    decode_once,
    integer_value,
    is_one_json_object,
    json_objects,
    parse_bot_flag,
    parse_event_time,
    parse_id,
    text_value,
)
from pagepulse.schema import FEED_PAYLOAD

PAYLOAD_PREFIX = "data:"

# Reject reasons of feed payloads, in the order they are checked.
FEED_REJECT_REASONS = ["malformed_json", "missing_domain", "missing_page_id", "bad_timestamp"]


def payload_lines(lines: DataFrame) -> DataFrame:
    """Keep ``data:`` lines and strip the prefix and at most one space.

    The prefix must start the line; ``data:`` inside an ``id:`` line does not
    count. The filter is a plain starts-with, which the Parquet scan can use.
    """
    return lines.where(F.col("line_text").startswith(PAYLOAD_PREFIX)).withColumn(
        "payload", F.regexp_replace(F.col("line_text"), r"^data: ?", "")
    )


def feed_payloads(lines: DataFrame) -> DataFrame:
    """``line_id`` and payload text of every payload line."""
    return payload_lines(lines).select("line_id", "payload")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add typed event fields and a reject ``reason`` to payload rows.

    ``reason`` is null for an accepted payload; otherwise the first failing
    check of FEED_REJECT_REASONS.
    """
    parsed = payloads.withColumn("_j", json_objects(F.col("payload"), FEED_PAYLOAD))
    jc = F.get("_j", F.lit(0))
    domain = jc["meta"]["domain"]
    page_id = parse_id(jc["page_id"])
    ts = parse_event_time(jc["rev_timestamp"])
    reason = (
        F.when(~is_one_json_object(F.col("payload"), F.col("_j")), F.lit("malformed_json"))
        .when(domain.isNull() | (domain == F.lit("")), F.lit("missing_domain"))
        .when(page_id.isNull(), F.lit("missing_page_id"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    return decode_once(parsed, list(payloads.columns), [
        domain.alias("domain"),
        ts.alias("rev_timestamp"),
        jc["page_title"].alias("page_title"),
        page_id.alias("page_id"),
        parse_id(jc["performer"]["user_id"]).alias("user_id"),
        jc["performer"]["user_text"].alias("user_name"),
        parse_bot_flag(jc["performer"]["user_is_bot"]).alias("user_is_bot"),
        text_value(jc["meta"]["id"]).alias("event_id"),
        reason.alias("reason"),
    ])


OFFSET_FIELDS = T.StructType(
    [T.StructField("meta", T.StructType([T.StructField(name, T.VariantType()) for name in ("topic", "partition", "offset")]))]
)


def payload_offsets(payloads: DataFrame) -> DataFrame:
    """Where the feed's own log holds each payload: received_at, topic, partition, offset.

    Payloads that aren't one complete object or don't say so are left out;
    those that fail another check were received all the same.
    """
    parsed = payloads.withColumn("_j", json_objects(F.col("payload"), OFFSET_FIELDS))
    meta = F.get("_j", F.lit(0))["meta"]
    whole = is_one_json_object(F.col("payload"), F.col("_j"))
    found = decode_once(parsed, ["received_at"], [
        F.when(whole, text_value(meta["topic"])).alias("topic"),
        integer_value(meta["partition"]).alias("partition"),
        integer_value(meta["offset"]).alias("offset"),
    ])
    return found.dropna(subset=["topic", "partition", "offset"])


ACCEPTED_COLUMNS = [
    "line_id",
    "domain",
    "rev_timestamp",
    "page_title",
    "page_id",
    "user_id",
    "user_name",
    "user_is_bot",
]


def parse_feed_payloads(lines: DataFrame) -> DataFrame:
    """Accepted payload lines projected onto the canonical fields."""
    return (
        parse_payloads(payload_lines(lines))
        .where(F.col("reason").isNull())
        .select(*ACCEPTED_COLUMNS)
    )


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Rejected payload lines with their first failing reason."""
    return (
        parse_payloads(payload_lines(lines))
        .where(F.col("reason").isNotNull())
        .select("line_id", "reason", "payload")
    )


def _quoted_name(name: str) -> str:
    return r"\Q" + f'"{name}":' + r"\E"


def text_field(payload: Column, name: str) -> Column:
    """Raw text of the first ``"name":"..."`` with a non-empty value, at any depth.

    Needs no schema and works on cut-off or damaged JSON. Escapes stay as
    written.
    """
    return F.nullif(
        F.regexp_extract(payload, _quoted_name(name) + r'"([^"]+)"', 1), F.lit("")
    )


def scalar_field(payload: Column, name: str) -> Column:
    """Text of the first unquoted ``"name":value`` up to a comma or closing brace."""
    return F.nullif(
        F.regexp_extract(payload, _quoted_name(name) + r'(?!")([^,}]*)', 1), F.lit("")
    )


def extract_text_fields(payloads: DataFrame, names: list[str]) -> DataFrame:
    """One row per payload with a salvaged text column per name."""
    return payloads.select(
        "line_id", *[text_field(F.col("payload"), n).alias(n) for n in names]
    )


def extract_scalar_fields(payloads: DataFrame, names: list[str]) -> DataFrame:
    """One row per payload with a salvaged scalar column per name."""
    return payloads.select(
        "line_id", *[scalar_field(F.col("payload"), n).alias(n) for n in names]
    )


def line_kind(text: Column) -> Column:
    """Kind of a feed line: open, comment, event, id, data, blank or other."""
    return (
        F.when(text == F.lit(":ok"), F.lit("open"))
        .when(text.startswith(":"), F.lit("comment"))
        .when(text.startswith("event:"), F.lit("event"))
        .when(text.startswith("id:"), F.lit("id"))
        .when(text.startswith("data:"), F.lit("data"))
        .when(text == F.lit(""), F.lit("blank"))
        .otherwise(F.lit("other"))
    )
