"""Feed streams whose log records keep the identity of what they came from.

``stream_feed_text`` reads captured text: a record is known by its file and
line. ``stream_feed_events_once`` writes an event once, however often the feed
sends it. Each micro-batch is written in one go, rejected payloads beside the
records with their reason in place of a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions import feed as FD
from pagepulse.functions import records as RC
from pagepulse.operators.pages import KeyedTable
from pagepulse.plans.defaults import LOG_PARTITIONS
from pagepulse.sources import keyed, snapshots
from pagepulse.sources.feed_text import CAPTURE_KEY
from pagepulse.streaming.jobs import start_batches

RECORD = [
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
]
CAPTURED = T.StructType([T.StructField("capture", T.StringType()), T.StructField("line_no", T.LongType()), *RECORD])

#: Folders by which event ids are divided; a micro-batch looks only into those of its own ids.
BUCKETS = 64
EVENT_RECORDS = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("event_id", T.StringType()), *RECORD, T.StructField("bucket", T.IntegerType())]
)
EVENT_LOG = KeyedTable("events", EVENT_RECORDS, ["line_id"], ["bucket"], ["bucket", "event_id"], ("line_id",))


def _as_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Parsed payloads as log records; a rejected one has its reason and payload instead of a key and value."""
    accepted = lambda c: F.when(F.col("reason").isNull(), c)
    value = RC.event_value_json(*[F.col(c) for c in ("domain", "rev_timestamp", "page_title", "page_id", "user_id", "user_is_bot", "user_name")])
    return parsed.select(
        *keep,
        accepted(RC.key_partition(F.col("page_id"), LOG_PARTITIONS)).alias("log_partition"),
        accepted(F.col("page_id").cast("string").cast("binary")).alias("msg_key"),
        accepted(value.cast("binary")).alias("msg_value"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
    )


def _decoded(stored: DataFrame, key: list[str]) -> DataFrame:
    records = stored.where(F.col("reason").isNull()).select(*key, "msg_value")
    return RC.decode_values(records).select(*key, *RC.EVENT_COLUMNS)


# Captured text ------------------------------------------------------------------


def stream_captures_to_topic(lines: DataFrame, log_sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Numbered lines of captured files become log records; several such streams can share a log.

    Payloads sent again stay separate records. Within a page, records follow
    the order of their file and line.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = _as_records(FD.parse_payloads(FD.payload_lines(batch)), CAPTURE_KEY)
        keyed.append_batch(rows, log_sink, keyed.new_batch_id(epoch))

    return start_batches(lines, checkpoint, handle, "append", available_now)


def read_capture_log(spark: SparkSession, log_sink: str) -> DataFrame:
    """The log decoded: capture, line_no and the event's fields, each captured line once."""
    return _decoded(keyed.read_batches(spark, log_sink, CAPTURED), CAPTURE_KEY).dropDuplicates(CAPTURE_KEY)


def read_capture_rejects(spark: SparkSession, log_sink: str) -> DataFrame:
    """Rejected payload lines of the captures with their reason, each once."""
    rejects = keyed.read_batches(spark, log_sink, CAPTURED).where(F.col("reason").isNotNull())
    return rejects.select(*CAPTURE_KEY, "reason", "payload").dropDuplicates(CAPTURE_KEY)


# Each event once ----------------------------------------------------------------


def stream_feed_events_once(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each feed event to the log under ``root`` once, although the feed sends events again.

    Lines must reach the stream in the order of ``line_id``; the first accepted
    line of an event stays, however far apart the copies lie. The log serves
    as its own index: it is divided by event id, and a micro-batch reads the
    ids in the buckets that it touches. A line without a text id is an event
    of its own. ``compact_event_log`` keeps the log in few files.
    """
    spark = lines.sparkSession
    own_line = F.when(F.col("event_id").isNull(), F.col("line_id"))
    bucket = F.pmod(F.xxhash64("event_id", own_line), F.lit(BUCKETS)).cast("int")

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = FD.parse_payloads(FD.payload_lines(batch))
        # a rejected line never stands for its event
        event_id = F.when(F.col("reason").isNull(), F.col("event_id"))
        events = _as_records(parsed.withColumn("event_id", event_id), ["line_id", "event_id"]).withColumn("bucket", bucket)
        first = events.groupBy("event_id", own_line.alias("own_line")).agg(F.min_by(F.struct(*EVENT_RECORDS.fieldNames()), "line_id").alias("first")).select("first.*")
        touched = [r[0] for r in events.select("bucket").distinct().collect()]
        known = written_ids(spark, root, touched)
        new = first.join(known, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in ("bucket", "event_id")] + [own_line.eqNullSafe(F.col("known_line"))], "left_anti")
        version = max(snapshots.versions(spark, root, since_base=True), default=-1) + 1
        folder = snapshots.new_folder(root, EVENT_LOG.name, version)
        keyed.write_rows(new, folder, EVENT_LOG.partition_by, EVENT_LOG.sort_by)
        snapshots.commit(spark, root, version, {EVENT_LOG.name: folder})

    return start_batches(lines, checkpoint, handle, "append", available_now)


def written_ids(spark: SparkSession, root: str, buckets: list[int]) -> DataFrame:
    """Event ids in some buckets of the log, and the line of each event without one; no other folder is read."""
    rows = _event_rows(spark, root).where(F.col("bucket").isin(buckets))
    line = F.when(F.col("event_id").isNull(), F.col("line_id"))
    return rows.select(F.col("bucket").alias("known_bucket"), F.col("event_id").alias("known_event_id"), line.alias("known_line"))


def compact_event_log(spark: SparkSession, root: str) -> None:
    """Write the log anew in few files, beside the running stream if need be."""
    snapshots.add_base(spark, root, [EVENT_LOG])


def _event_rows(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.read_folders(spark, snapshots.folders_at(spark, root).get(EVENT_LOG.name, []), EVENT_RECORDS)


def read_event_log(spark: SparkSession, root: str) -> DataFrame:
    """The log decoded: line_id, event_id and the event's fields."""
    return _decoded(_event_rows(spark, root), ["line_id", "event_id"])


def read_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected payload lines with their reason."""
    return _event_rows(spark, root).where(F.col("reason").isNotNull()).select("line_id", "reason", "payload")
