"""Readers of the event tables under their declared schemas.

Each reader takes the folder that holds the tables; the table is
``<root>/<name>.parquet``. Declared schemas mean no inference pass over the
files and a stable column set; Catalyst still prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse import schema
from pagepulse.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_page_creations(spark: SparkSession, root: str) -> DataFrame:
    """The typed page-creation log, one row per log record."""
    configure(spark)
    return spark.read.schema(schema.PAGE_CREATIONS).parquet(table_path(root, "page_creations"))


def read_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """The message log as stored, one row per stored row."""
    configure(spark)
    return spark.read.schema(schema.TOPIC_RECORDS).parquet(table_path(root, "topic_records"))


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Captured feed lines, one row per received line, nothing filtered."""
    configure(spark)
    return spark.read.schema(schema.FEED_LINES).parquet(table_path(root, "feed_lines"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per log record: stored copies of one (partition, offset) collapse.

    The aggregate combines map-side, so a record stored many times costs
    one row per task in the shuffle.
    """
    return records.dropDuplicates(["log_partition", "log_offset"])
