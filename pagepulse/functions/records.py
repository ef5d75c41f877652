"""Decoding and encoding of message-log records.

A log record carries the page id as its key and one flat JSON object as its
value. Decoding parses the JSON once with a declared all-text schema and
types each field afterwards, so a malformed or oddly typed value can never
fail the job: it becomes a reject with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions.fields import (
    decode_once,
    is_one_json_object,
    json_objects,
    parse_bot_flag,
    parse_event_time,
    parse_id,
)
from pagepulse.schema import EVENT_TIME_FORMAT, TOPIC_VALUE

EVENT_COLUMNS = [
    "domain",
    "rev_timestamp",
    "page_title",
    "page_id",
    "user_id",
    "user_name",
    "user_is_bot",
]


def decode_values(records: DataFrame, value_col: str = "msg_value", mend_old: bool = False) -> DataFrame:
    """Add the typed event fields and a reject ``reason`` to log records.

    ``reason`` is null for a valid record; otherwise the first failing check
    wins: empty_value, malformed_json, missing_domain, missing_page_id,
    bad_timestamp. The raw text of the value is kept as ``raw``.

    ``mend_old`` adds ``old``, true for values without a user_name field, even
    a null one, as an earlier producer wrote them, and drops the stray braces
    that end some of their ids.
    """
    raw = F.col(value_col).cast("string")
    struct = T.StructType([T.StructField(f.name, T.VariantType() if mend_old and f.name == "user_name" else f.dataType) for f in TOPIC_VALUE.fields])
    parsed = records.withColumn("raw", raw).withColumn("_j", json_objects(raw, struct))
    jc = F.get("_j", F.lit(0))
    old = jc["user_name"].isNull()
    number = lambda name: parse_id(F.when(old, F.regexp_replace(jc[name], r"\}+\z", "")).otherwise(jc[name]) if mend_old else jc[name])
    page_id = number("page_id")
    reason = (
        F.when(F.col(value_col).isNull(), F.lit("empty_value"))
        .when(~is_one_json_object(F.col("raw"), F.col("_j")), F.lit("malformed_json"))
        .when(jc["domain"].isNull(), F.lit("missing_domain"))
        .when(page_id.isNull(), F.lit("missing_page_id"))
        .when(parse_event_time(jc["rev_timestamp"]).isNull(), F.lit("bad_timestamp"))
    )
    return decode_once(parsed, [*records.columns, "raw"], [
        jc["domain"].alias("domain"),
        parse_event_time(jc["rev_timestamp"]).alias("rev_timestamp"),
        jc["page_title"].alias("page_title"),
        page_id.alias("page_id"),
        number("user_id").alias("user_id"),
        jc["user_name"].cast("string").alias("user_name"),
        parse_bot_flag(jc["user_is_bot"]).alias("user_is_bot"),
        reason.alias("reason"),
        *([old.alias("old")] if mend_old else []),
    ])


def decode_records(records: DataFrame) -> DataFrame:
    """Valid log records as canonical rows, keeping the log position.

    Retries are separate records and each yields its own row; invalid
    records yield nothing (see ``topic_rejects`` for them).
    """
    return decode_values(records).where(F.col("reason").isNull()).select(
        "log_partition", "log_offset", *EVENT_COLUMNS
    )


def topic_rejects(records: DataFrame) -> DataFrame:
    """Log records that cannot become page-creation rows, with the reason."""
    return decode_values(records).where(F.col("reason").isNotNull()).select(
        "log_partition", "log_offset", "reason", "raw"
    )


def event_value_json(
    domain: Column,
    rev_timestamp: Column,
    page_title: Column,
    page_id: Column,
    user_id: Column,
    user_is_bot: Column,
    user_name: Column,
) -> Column:
    """One flat JSON object of an event: ids as text, nulls written out."""
    return F.to_json(
        F.struct(
            domain.alias("domain"),
            F.date_format(rev_timestamp, EVENT_TIME_FORMAT).alias("rev_timestamp"),
            page_title.alias("page_title"),
            page_id.cast("string").alias("page_id"),
            user_id.cast("string").alias("user_id"),
            user_is_bot.alias("user_is_bot"),
            user_name.alias("user_name"),
        ),
        {"ignoreNullFields": "false"},
    )


def encode_records(events: DataFrame) -> DataFrame:
    """Canonical rows as log records: UTF-8 page-id key and JSON value."""
    return events.select(
        "seq",
        F.col("page_id").cast("string").cast("binary").alias("msg_key"),
        event_value_json(
            F.col("domain"),
            F.col("rev_timestamp"),
            F.col("page_title"),
            F.col("page_id"),
            F.col("user_id"),
            F.col("user_is_bot"),
            F.col("user_name"),
        )
        .cast("binary")
        .alias("msg_value"),
    )


def key_partition(page_id: Column, partitions: int) -> Column:
    """The log partition of a page: every record of one page goes to one partition."""
    return F.pmod(F.xxhash64(page_id), F.lit(partitions)).cast("int")


def as_log_records(events: DataFrame, partitions: int, offset_col: str, time_col: str | None = None) -> DataFrame:
    """Canonical rows as log records with partition, offset and log time.

    The partition is chosen by page id; ``offset_col`` (an arrival
    sequence) becomes the offset; ``time_col`` the log time, or the time of
    writing when absent.
    """
    log_time = F.col(time_col) if time_col else F.current_timestamp()
    return events.select(
        key_partition(F.col("page_id"), partitions).alias("log_partition"),
        F.col(offset_col).cast("bigint").alias("log_offset"),
        log_time.alias("log_time"),
        F.col("page_id").cast("string").cast("binary").alias("msg_key"),
        event_value_json(
            F.col("domain"),
            F.col("rev_timestamp"),
            F.col("page_title"),
            F.col("page_id"),
            F.col("user_id"),
            F.col("user_is_bot"),
            F.col("user_name"),
        )
        .cast("binary")
        .alias("msg_value"),
    )
