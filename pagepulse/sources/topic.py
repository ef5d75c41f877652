"""The message log: reading from Kafka or Parquet, appending to it.

Kafka's own columns are renamed to the log's names (``partition`` to
``log_partition`` and so on), so every job sees one shape whether the log
comes from a broker or from files with the same columns. The Kafka path
needs the Kafka connector on the classpath; it is not exercised by the
test suite, which uses Parquet logs.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse import schema
from pagepulse.session import configure
from pagepulse.sources import keyed
from pagepulse.sources.tables import distinct_records

_KAFKA_RENAMES = {
    "partition": "log_partition",
    "offset": "log_offset",
    "timestamp": "log_time",
    "key": "msg_key",
    "value": "msg_value",
}


def from_offsets(starting_offsets: dict[int, int] | None) -> Column | None:
    """Rows at or after the start of their partition; unnamed partitions start
    at their earliest record. A disjunction of plain comparisons, so it
    reaches the Parquet scan."""
    if not starting_offsets:
        return None
    named = [int(p) for p in starting_offsets]
    cond = ~F.col("log_partition").isin(named)
    for p, o in starting_offsets.items():
        cond = cond | ((F.col("log_partition") == F.lit(int(p))) & (F.col("log_offset") >= F.lit(int(o))))
    return cond


def kafka_offsets(topic: str, partitions: int, starting_offsets: dict[int, int] | None) -> str:
    """The connector's ``startingOffsets``: it asks for every partition, and -2 is its earliest record."""
    if not starting_offsets:
        return "earliest"
    named = {str(p): -2 for p in range(max(partitions, max(starting_offsets) + 1))}
    return json.dumps({topic: named | {str(p): int(o) for p, o in starting_offsets.items()}})


def kafka_rows(records: DataFrame) -> DataFrame:
    """Log records under Kafka's column names, one task for each partition, in the order of their offsets."""
    ordered = records.repartition("log_partition").sortWithinPartitions("log_partition", "log_offset")
    return ordered.select(*[F.col(new).alias(old) for old, new in _KAFKA_RENAMES.items() if old in ("key", "value", "partition")])


def read_topic(
    spark: SparkSession,
    source: str,
    starting_offsets: dict[int, int] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """One row per log record from the given starting offsets (earliest by default).

    For ``fmt="kafka"``, ``options`` holds the connector options (servers,
    topic), ``partitions`` is the topic's number of partitions and the offsets
    become ``startingOffsets``.
    """
    configure(spark)
    if fmt == "kafka":
        reader = spark.read.format("kafka").options(**(options or {}))
        topic = (options or {}).get("subscribe", "")
        df = reader.option("startingOffsets", kafka_offsets(topic, partitions, starting_offsets)).load()
        for old, new in _KAFKA_RENAMES.items():
            df = df.withColumnRenamed(old, new)
        return df.select(*[f.name for f in schema.TOPIC_RECORDS.fields])
    df = spark.read.schema(schema.TOPIC_RECORDS).parquet(source)
    cond = from_offsets(starting_offsets)
    if cond is not None:
        df = df.where(cond)
    return distinct_records(df)


def write_topic(records: DataFrame, sink: str, batch_id: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append log records to the log.

    On Parquet each call adds one batch folder partitioned by log
    partition and sorted by offset; a rerun of a batch writes rows equal to
    ones already present, and readers see each (partition, offset) once.
    On Kafka each partition's records are sent by one task in offset order.
    """
    if fmt == "kafka":
        kafka_rows(records).write.format("kafka").options(**(options or {})).save()
        return
    keyed.append_batch(
        records.select(*[f.name for f in schema.TOPIC_RECORDS.fields]),
        sink,
        batch_id or keyed.new_batch_id(),
        partition_by=["log_partition"],
        sort_by=["log_partition", "log_offset"],
    )


def read_log(spark: SparkSession, sink: str) -> DataFrame:
    """Records of a log written by ``write_topic``, each (partition, offset) once."""
    rows = keyed.read_batches(spark, sink, schema.TOPIC_RECORDS).drop(keyed.BATCH_COLUMN)
    return distinct_records(rows)
