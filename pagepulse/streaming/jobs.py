"""Continuous jobs: the batch transforms run under Structured Streaming.

Every job takes a streaming DataFrame, a sink folder and a checkpoint
folder, starts the query and returns it. Progress lives in the checkpoint,
so a job stopped at any point resumes where it ended. Sinks are written in
``foreachBatch`` as new batch folders tagged with the micro-batch id; a
micro-batch that Spark runs again after a failure writes rows equal to
those already present, and every reader takes one row per key, so replays
change nothing a reader sees.

Event-time state is bounded by watermarks. A record matters to the
six-hour reports only while its hour is in the window, less than seven
hours after its event time, so the hourly counts keep seven hours of
state. Records after the reporting clock are dropped before the watermark
so that a skewed clock cannot push it forward.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagepulse import schema
from pagepulse.functions import feed as FD
from pagepulse.operators import pages as PG
from pagepulse.operators import reports as R
from pagepulse.operators.latest import latest_per_key
from pagepulse.plans import feed as feed_plans
from pagepulse.plans import topic as topic_plans
from pagepulse.session import configure, hour_window, to_utc
from pagepulse.sources import keyed

ALLOWANCE = "7 hours"


def read_stream(spark: SparkSession, source: str, struct: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream under a declared schema.

    A micro-batch takes all files that have arrived, unless ``files_per_batch``
    bounds it.
    """
    configure(spark)
    reader = spark.readStream.schema(struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def read_topic_stream(spark: SparkSession, options: dict[str, str], starting_offsets: str = "earliest") -> DataFrame:
    """The message log read continuously from Kafka, under the log's column names.

    Needs the Kafka connector on the classpath; ``options`` holds the
    connector options (``kafka.bootstrap.servers``, ``subscribe``).
    """
    configure(spark)
    df = (
        spark.readStream.format("kafka")
        .options(**options)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    renames = {"partition": "log_partition", "offset": "log_offset", "timestamp": "log_time", "key": "msg_key", "value": "msg_value"}
    for old, new in renames.items():
        df = df.withColumnRenamed(old, new)
    return df.select(*[f.name for f in schema.TOPIC_RECORDS.fields])


def start_batches(frame: DataFrame, checkpoint: str, handle, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Hand each micro-batch to ``handle``: once with all that has arrived, or every minute."""
    writer = frame.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Hourly counts ------------------------------------------------------------------

HOURLY_SINK = T.StructType(
    [
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def stream_hourly_counts(
    events: DataFrame, sink: str, checkpoint: str, as_of, bots: bool = False, available_now: bool = True
) -> StreamingQuery:
    """Pages (or bot pages) per domain and event hour, kept current in ``sink``.

    Update mode emits the changed (hour, domain) counts of each
    micro-batch; the sink keeps the count of the latest micro-batch per key.
    """
    clock = to_utc(as_of)
    rows = events.where(F.col("rev_timestamp") <= F.lit(clock))
    if bots:
        rows = rows.where(F.col("user_is_bot"))
    counts = (
        rows.withWatermark("rev_timestamp", ALLOWANCE)
        .groupBy(F.window("rev_timestamp", "1 hour").alias("w"), "domain")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("time_start"),
            F.col("w.end").alias("time_end"),
            "domain",
            "count",
        )
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        keyed.append_batch(batch.withColumn("epoch", F.lit(epoch).cast("long")), sink, keyed.new_batch_id(epoch))

    return start_batches(counts, checkpoint, handle, "update", available_now)


def read_hourly_counts(spark: SparkSession, sink: str, as_of, hours: int = 6, count_name: str = "page_count") -> DataFrame:
    """The sink's current counts for the slots of the window."""
    start, end = hour_window(as_of, hours)
    stored = keyed.read_batches(spark, sink, HOURLY_SINK).drop(keyed.BATCH_COLUMN)
    latest = latest_per_key(stored, ["time_start", "domain"], ["epoch"])
    return latest.where((F.col("time_start") >= F.lit(start)) & (F.col("time_start") < F.lit(end))).select(
        "time_start", "time_end", "domain", F.col("count").alias(count_name)
    )


# Feed to log ----------------------------------------------------------------------


def stream_feed_to_topic(lines: DataFrame, log_sink: str, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Feed lines become log records and quarantined rejects, batch by batch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        feed_plans.ingest(batch, log_sink, quarantine, batch_id=keyed.new_batch_id(epoch))

    return start_batches(lines, checkpoint, handle, "append", available_now)


def read_feed_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rejected lines, each line once however often it was delivered."""
    stored = keyed.read_batches(spark, quarantine, feed_plans.FEED_QUARANTINE).drop(keyed.BATCH_COLUMN)
    return stored.dropDuplicates(["line_id"])


# Log to tables --------------------------------------------------------------------


def stream_topic_to_page_tables(records: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Fan each log record out to the three keyed tables; rejects to a quarantine.

    The micro-batch is decoded once and its typed columns are kept in memory
    for the four writes, then released. Each write drops stored copies itself.
    """
    tables = topic_plans.log_tables()
    roots = {t.name: f"{root}/{t.name}" for t in tables}

    def handle(batch: DataFrame, epoch: int) -> None:
        decoded = topic_plans.typed_records(batch).persist()
        try:
            bid = keyed.new_batch_id(epoch)
            topic_plans.quarantine(decoded, f"{root}/quarantine", bid)
            topic_plans.fan_out(decoded, tables, roots, bid)
        finally:
            decoded.unpersist()

    return start_batches(records, checkpoint, handle, "append", available_now)


def read_page_tables(spark: SparkSession, root: str) -> DataFrame:
    tables = topic_plans.log_tables()
    return topic_plans.tables_as_rows(spark, tables, {t.name: f"{root}/{t.name}" for t in tables})


def stream_page_tables(events: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Fan canonical rows out to the three keyed tables, micro-batch by micro-batch.

    The batch is kept in memory for the three upserts. While a batch is
    being written the tables can disagree; after it ends they agree, and a
    replayed batch writes rows equal to ones present.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.persist()
        try:
            bid = keyed.new_batch_id(epoch)
            for t in PG.TABLES:
                PG.upsert(rows, t, f"{root}/{t.name}", bid)
        finally:
            rows.unpersist()

    return start_batches(events, checkpoint, handle, "append", available_now)


# Reject counts ----------------------------------------------------------------------

REJECT_SINK = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


def stream_feed_reject_counts(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store each rejected payload's line id, hour of receipt and reason, for ``read_reject_counts``.

    Rejects are few and are counted on reading, so the job needs no state and
    no order: files may reach the stream in any order, and a line delivered
    twice counts once.
    """
    rejects = FD.parse_payloads(FD.payload_lines(lines)).where(F.col("reason").isNotNull())
    rows = rejects.select("line_id", F.date_trunc("hour", "received_at").alias("hour"), "reason")

    def handle(batch: DataFrame, epoch: int) -> None:
        keyed.append_batch(batch, sink, keyed.new_batch_id(epoch))

    return start_batches(rows, checkpoint, handle, "append", available_now)


def read_reject_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Rejected payloads per hour of receipt and reason."""
    stored = keyed.read_batches(spark, sink, REJECT_SINK).dropDuplicates(["line_id"])
    return stored.groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("rejects"))


# Distinct domains ---------------------------------------------------------------------

DOMAIN_SINK = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("first_time", T.TimestampType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def stream_distinct_domains(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The set of domains with their first sighting; state is one row per domain."""
    first = (
        events.groupBy("domain")
        .agg(F.min(F.struct("seq", "rev_timestamp")).alias("_first"))
        .select("domain", F.col("_first.seq").alias("first_seq"), F.col("_first.rev_timestamp").alias("first_time"))
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        keyed.append_batch(batch.withColumn("epoch", F.lit(epoch).cast("long")), sink, keyed.new_batch_id(epoch))

    return start_batches(first, checkpoint, handle, "update", available_now)


def read_distinct_domains(spark: SparkSession, sink: str) -> DataFrame:
    stored = keyed.read_batches(spark, sink, DOMAIN_SINK).drop(keyed.BATCH_COLUMN)
    return (
        stored.groupBy("domain")
        .agg(F.min(F.struct("first_seq", "first_time")).alias("_f"))
        .select("domain", F.col("_f.first_seq").alias("first_seq"), F.col("_f.first_time").alias("first_time"))
    )


# Per-day user counts from pages_by_timestamp ------------------------------------------


def stream_pages_by_timestamp(events: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into pages_by_timestamp."""

    def handle(batch: DataFrame, epoch: int) -> None:
        PG.upsert(batch, PG.BY_TIMESTAMP, table_root, keyed.new_batch_id(epoch))

    return start_batches(events, checkpoint, handle, "append", available_now)


def user_daily_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Per event date and known user: rows of pages_by_timestamp and latest name."""
    rows = PG.read_table(spark, PG.BY_TIMESTAMP, table_root, columns=["event_date", "user_id", "user_name", "seq"])
    return (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(F.max_by("user_name", "seq").alias("name"), F.count(F.lit(1)).alias("page_count"))
    )


# Top users, recomputed as the hour moves ------------------------------------------------

REPORT_SINK = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("report_id", T.StringType()),
    ]
)
LANDED = T.StructType(list(schema.PAGE_CREATIONS.fields) + [T.StructField("event_date", T.DateType())])


def stream_top_user_pages(
    events: DataFrame,
    landing: str,
    report_sink: str,
    checkpoint: str,
    clock: Callable[[], datetime],
    hours: int = 6,
    k: int = 20,
    available_now: bool = True,
) -> StreamingQuery:
    """Land records by event date and keep the top-users report current.

    Each micro-batch is appended to the landing table (partitioned by
    event date). The report is recomputed when the clock's hour changes or
    when the batch holds records inside the current window; otherwise the
    last report stands. Without new records no micro-batch runs, so call
    ``refresh_top_user_report`` once an hour to move the report on in a
    quiet hour as well.
    """
    spark = events.sparkSession
    state = {"hour": None}

    def handle(batch: DataFrame, epoch: int) -> None:
        now = to_utc(clock())
        start, end = hour_window(now, hours)
        bid = keyed.new_batch_id(epoch)
        landed = batch.withColumn("event_date", F.to_date("rev_timestamp"))
        keyed.append_batch(landed, landing, bid, partition_by=["event_date"], sort_by=["rev_timestamp"], like=landed)
        touches = R.in_window(batch, start, end).limit(1).count() > 0
        if state["hour"] == end and not touches:
            return
        state["hour"] = end
        refresh_top_user_report(spark, landing, report_sink, now, hours, k, bid)

    return start_batches(events, checkpoint, handle, "append", available_now)


def refresh_top_user_report(
    spark: SparkSession, landing: str, report_sink: str, as_of, hours: int = 6, k: int = 20, batch_id: str | None = None
) -> None:
    """Write the top-users report as of a time, from the landed dates of its window, a bounded slice."""
    start, end = hour_window(as_of, hours)
    bid = batch_id or keyed.new_batch_id()
    window_rows = keyed.read_batches(spark, landing, LANDED).where(
        F.col("event_date").between(F.lit(start.date()), F.lit(end.date()))
    ).drop(keyed.BATCH_COLUMN, "event_date").dropDuplicates(["seq"])
    report = R.top_user_pages(window_rows, as_of, hours, k, titles="window")
    # a row without a seq marks the report, so that an empty one replaces the one before it
    mark = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in REPORT_SINK.fields[:-1]])
    rows = report.select(*mark.columns).unionByName(mark).withColumn("report_id", F.lit(f"{end.isoformat()}|{bid}"))
    keyed.append_batch(rows, report_sink, bid)


def read_top_user_report(spark: SparkSession, report_sink: str) -> DataFrame:
    """The most recent report in the sink."""
    stored = keyed.read_batches(spark, report_sink, REPORT_SINK)
    latest = stored.agg(F.max("report_id")).first()[0]
    rows = stored.where((F.col("report_id") == F.lit(latest)) & F.col("seq").isNotNull())
    return rows.drop("report_id", keyed.BATCH_COLUMN)
