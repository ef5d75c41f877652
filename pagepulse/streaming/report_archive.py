"""Publish the hourly reports on the hour, and keep them as published.

The record stream keeps counts by hour of arrival and hour of the event. A
report adds up six hours of counts that had arrived by its time, so it costs
the same however much the log holds, and records read since then don't
change it. Reports are due when a record of a later hour arrives, or when the
clock says so: ``stream_clock`` ticks on its own, so the reports go on in
hours without records.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions import records as RC
from pagepulse.session import configure, to_utc
from pagepulse.sources import snapshots
from pagepulse.sources.keyed import write_rows
from pagepulse.streaming.jobs import start_batches

#: Records and bots among them, by account or by domain. Hours are counted from 1970-01-01.
COUNTS = T.StructType(
    [
        T.StructField("arrived", T.LongType()),
        T.StructField("hour", T.LongType()),
        T.StructField("by_user", T.BooleanType()),
        T.StructField("domain", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("pages", T.LongType()),
        T.StructField("bots", T.LongType()),
    ]
)
REPORTS = T.StructType(
    [
        T.StructField("report_time", T.TimestampType()),
        T.StructField("report", T.StringType()),
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("page_count", T.LongType()),
    ]
)
HOURS = 6
TOP = 20
#: Reports published together at most, after a long stop.
AT_ONCE = 100
#: Both streams publish, one at a time.
_publishing = threading.Lock()


def _hour_number(time: datetime) -> int:
    return int(to_utc(time).timestamp()) // 3600


def _counts(events: DataFrame) -> DataFrame:
    """Records and bots per hour of arrival, event hour and domain, and the same per account."""
    hour = lambda c: F.floor(F.unix_seconds(c) / 3600).alias("arrived" if c == "log_time" else "hour")
    rows = events.select(hour("log_time"), hour("rev_timestamp"), "domain", "user_id", F.col("user_is_bot").cast("long").alias("bot"))
    rows = rows.where(F.col("hour") > F.col("arrived") - HOURS)
    sums = [F.count(F.lit(1)).alias("pages"), F.sum("bot").alias("bots")]
    both = rows.groupingSets([["arrived", "hour", "domain"], ["arrived", "hour", "user_id"]], "arrived", "hour", "domain", "user_id")
    counted = both.agg(F.grouping("domain").cast("boolean").alias("by_user"), *sums)
    return counted.where(~F.col("by_user") | F.col("user_id").isNotNull()).select(*COUNTS.fieldNames())


def stream_report_archive(records: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Count log records, read in the order they were logged, and publish each report that is due.

    The job keeps its counts, its progress and the archive under ``root``.
    """
    spark = records.sparkSession
    counts = f"{root}/counts"

    def handle(batch: DataFrame, epoch: int) -> None:
        done = max(snapshots.versions(spark, counts, since_base=True), default=-1)
        if epoch > done:
            events = RC.decode_values(batch.dropDuplicates(["log_partition", "log_offset"])).where(F.col("reason").isNull())
            folder = snapshots.new_folder(counts, "counts", epoch)
            write_rows(_counts(events), folder, sort_by=["hour"])
            snapshots.commit(spark, counts, epoch, {"counts": folder})
        newest = _kept_counts(spark, root).agg(F.max("arrived")).first()[0]
        if newest is not None:
            publish_due(spark, root, newest)

    return start_batches(records, f"{root}/checkpoint", handle, "append", available_now)


def stream_clock(spark: SparkSession, root: str, clock: Callable[[], datetime], delay: timedelta = timedelta(minutes=2), tick: str = "1 minute") -> StreamingQuery:
    """Publish the reports of full hours as they pass, with or without records.

    ``delay`` leaves the record stream time to read what was logged before the hour.
    """
    ticks = configure(spark).readStream.format("rate").option("rowsPerSecond", "1").load()
    handle = lambda batch, epoch: publish_due(spark, root, _hour_number(clock() - delay))
    return ticks.writeStream.trigger(processingTime=tick).foreachBatch(handle).start()


def _kept_counts(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.read_folders(spark, snapshots.folders_at(spark, f"{root}/counts").get("counts", []), COUNTS)


def publish_through(spark: SparkSession, root: str, time: datetime | str) -> None:
    """Publish all reports up to the last full hour before or at ``time`` that are not in the archive yet."""
    publish_due(spark, root, _hour_number(to_utc(time)))


def publish_due(spark: SparkSession, root: str, through: int) -> None:
    """Publish the reports of all hours up to ``through`` that are not in the archive yet, each once."""
    archive = f"{root}/archive"
    with _publishing:
        counts = _kept_counts(spark, root)
        last = max(snapshots.versions(spark, archive, since_base=True), default=None)
        if last is None:
            last = counts.where(F.col("arrived") < through).agg(F.min("arrived")).first()[0]
        while last is not None and last < through:
            upto = min(through, last + AT_ONCE)
            folder = snapshots.new_folder(archive, "reports", upto)
            write_rows(hourly_reports(counts, last + 1, upto), folder)
            snapshots.commit(spark, archive, upto, {"reports": folder})
            last = upto


def hourly_reports(counts: DataFrame, first: int, last: int) -> DataFrame:
    """The three reports of each hour from ``first`` to ``last``: per slot and domain, all and bots, and the top accounts."""
    # a count belongs to the reports of six hours, but for those that were out before it arrived
    due = F.sequence(F.greatest(F.col("hour") + 1, F.col("arrived") + 1, F.lit(first)), F.least(F.col("hour") + HOURS, F.lit(last)))
    near = counts.where((F.col("hour") >= first - HOURS) & (F.col("hour") < last) & (F.col("arrived") < last))
    near = near.where(F.greatest(F.col("hour") + 1, F.col("arrived") + 1, F.lit(first)) <= F.least(F.col("hour") + HOURS, F.lit(last)))
    rows = near.select("*", F.explode(due).alias("at"))

    slots = rows.where(~F.col("by_user")).groupBy("at", "hour", "domain").agg(F.sum("pages").alias("pages"), F.sum("bots").alias("bots"))
    both = F.array(*[F.struct(F.lit(name).alias("report"), F.col(c).alias("page_count")) for name, c in (("pages_by_domain", "pages"), ("pages_by_bots", "bots"))])
    domains = slots.select("at", F.col("hour").alias("start"), (F.col("hour") + 1).alias("end"), "domain", F.lit(None).cast("long").alias("user_id"), F.inline(both))

    users = rows.where("by_user").groupBy("at", "user_id").agg(F.sum("pages").alias("page_count"))
    # only distinct counts are ranked, which are few even if accounts are many
    ranked = users.select("at", "page_count").distinct().withColumn("place", F.row_number().over(Window.partitionBy("at").orderBy(F.desc("page_count"))))
    least = ranked.where(F.col("place") <= TOP).groupBy("at").agg(F.min("page_count").alias("least"))
    top = users.join(least, "at").where(F.col("page_count") >= F.col("least"))
    top = top.select("at", (F.col("at") - HOURS).alias("start"), F.col("at").alias("end"), F.lit(None).cast("string").alias("domain"), "user_id", F.lit("top_20_users").alias("report"), "page_count")

    time = lambda c: F.timestamp_seconds(F.col(c) * 3600)
    found = domains.where("page_count > 0").unionByName(top)
    return found.select(time("at").alias("report_time"), "report", time("start").alias("time_start"), time("end").alias("time_end"), "domain", "user_id", "page_count")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All reports as published."""
    return snapshots.read_folders(spark, snapshots.folders_at(spark, f"{root}/archive").get("reports", []), REPORTS)


def drop_old_counts(spark: SparkSession, root: str) -> None:
    """Write the counts that later reports need in few files; run it from time to time, beside the streams if need be."""
    counts = f"{root}/counts"
    known = snapshots.versions(spark, counts, since_base=True)
    published = max(snapshots.versions(spark, f"{root}/archive", since_base=True), default=None)
    if len(known) < 2 or published is None:
        return
    rows = snapshots.read_folders(spark, snapshots.folders_at(spark, counts, known[-1])["counts"], COUNTS).where(F.col("hour") > published - HOURS)
    keys = [c for c in COUNTS.fieldNames() if c not in ("pages", "bots")]
    folder = snapshots.new_folder(counts, "counts", known[-1])
    write_rows(rows.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bots").alias("bots")), folder, sort_by=["hour"])
    snapshots.set_base(spark, counts, known[-1], {"counts": folder})
