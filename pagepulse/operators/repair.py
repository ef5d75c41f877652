"""Repair of log records that an earlier producer wrote.

Those records lack the creator's name, say nearly always that the creator is
a bot, and end some ids in a stray brace. What they lack is taken from the
last newer record of the same account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.records import EVENT_COLUMNS, event_value_json
from pagepulse.operators.latest import latest_per_key

POSITION = ["log_partition", "log_offset"]


def repaired_records(decoded: DataFrame) -> DataFrame:
    """Valid log records with the flags and names of old ones mended, and ``repaired`` true for those.

    ``decoded`` has each record once, with log_time and the columns of
    ``decode_values(..., mend_old=True)``. Old records of unknown or anonymous
    accounts get no name and no bot flag. One row per account is joined to the
    old records alone; the records of a busy account stay where they are if
    the accounts are few, and else are split by adaptive execution.
    """
    newer = decoded.where(~F.col("old"))
    accounts = newer.where(F.col("user_id").isNotNull()).select("user_id", "user_name", "user_is_bot", "log_time", *POSITION)
    known = latest_per_key(accounts, ["user_id"], ["log_time", *POSITION]).select(
        F.col("user_id").alias("account"), F.col("user_name").alias("name"), F.col("user_is_bot").alias("is_bot")
    )
    old = decoded.where("old").join(known, F.col("user_id") == F.col("account"), "left")
    mended = old.withColumn("user_name", F.col("name")).withColumn("user_is_bot", F.coalesce("is_bot", F.lit(False)))
    columns = [*POSITION, "log_time", *EVENT_COLUMNS, F.col("old").alias("repaired")]
    return newer.select(*columns).unionByName(mended.select(*columns))


def as_newer_records(events: DataFrame) -> DataFrame:
    """Records in the present form, keyed by page id, at the positions they had; ``repaired`` stays beside them."""
    value = event_value_json(*[F.col(c) for c in ("domain", "rev_timestamp", "page_title", "page_id", "user_id", "user_is_bot", "user_name")])
    return events.select(*POSITION, "log_time", F.col("page_id").cast("string").cast("binary").alias("msg_key"), value.cast("binary").alias("msg_value"), "repaired")
