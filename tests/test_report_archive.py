"""Reports are published on the hour, once, with or without records, and never change."""

import json
import time
from datetime import datetime, timedelta, timezone

from pagepulse import schema
from pagepulse.session import new_run_dir
from pagepulse.sources import snapshots
from pagepulse.streaming import jobs
from pagepulse.streaming.report_archive import drop_old_counts, publish_through, read_archive, stream_clock, stream_report_archive

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def record(offset, logged, created, domain="a", user=1, bot=False):
    """A log record made up for the test; times are hours after the start."""
    at = (START + timedelta(hours=created)).strftime("%Y-%m-%dT%H:%M:%SZ")
    value = {"domain": domain, "rev_timestamp": at, "page_id": str(offset), "user_id": user and str(user), "user_is_bot": bot}
    return 0, offset, START + timedelta(hours=logged), None, json.dumps(value).encode()


def deliver(spark, run, rows):
    spark.createDataFrame(rows, schema.TOPIC_RECORDS).write.mode("append").parquet(f"{run}/source")
    stream_report_archive(jobs.read_stream(spark, f"{run}/source", schema.TOPIC_RECORDS), f"{run}/reports").awaitTermination()


def published(spark, run):
    """Rows of the archive as (report hour, report, first hour, domain or account, count)."""
    hour = lambda t: int((t.astimezone(timezone.utc) - START).total_seconds() // 3600)
    rows = read_archive(spark, f"{run}/reports").collect()
    return sorted((hour(r["report_time"]), r["report"].split("_")[-1], hour(r["time_start"]), r["domain"] or r["user_id"], r["page_count"]) for r in rows)


def test_reports_stay_as_published_and_go_on_without_records(spark):
    run = new_run_dir(spark, "archive")
    deliver(spark, run, [record(1, 0.1, 0.05), record(2, 0.2, -3.5, "b", None, True), record(3, 0.3, -9), record(4, 0.4, 4.5, "future")])
    assert published(spark, run) == []
    # a record of hour 2 comes late for the report of hour 1
    deliver(spark, run, [record(5, 2.5, 0.5)])
    first = [(h, report, start, who, 1) for h in (1, 2) for report, start, who in (("bots", -4, "b"), ("domain", -4, "b"), ("domain", 0, "a"), ("users", h - 6, 1))]
    assert published(spark, run) == sorted(first)
    drop_old_counts(spark, f"{run}/reports")
    publish_through(spark, f"{run}/reports", START + timedelta(hours=3, minutes=59))
    third = [(3, "domain", 0, "a", 2), (3, "users", -3, 1, 2)]
    assert published(spark, run) == sorted(first + third)

    # the clock alone publishes what is missing, each hour once
    now = {"hour": 5}
    clock = stream_clock(spark, f"{run}/reports", lambda: START + timedelta(hours=now["hour"]), delay=timedelta(0), tick="0 seconds")
    try:
        for hour in (5, 7, 200):
            now["hour"] = hour
            until = time.time() + 60
            number = int(START.timestamp()) // 3600 + hour
            while max(snapshots.versions(spark, f"{run}/reports/archive", since_base=True)) < number and time.time() < until:
                time.sleep(0.2)
    finally:
        clock.stop()
    later = [(h, "domain", 0, "a", 2) for h in (4, 5, 6)] + [(h, "domain", 4, "future", 1) for h in range(5, 11)]
    later += [(4, "users", -2, 1, 2)] + [(h, "users", h - 6, 1, 3) for h in (5, 6)] + [(h, "users", h - 6, 1, 1) for h in range(7, 11)]
    assert published(spark, run) == sorted(first + third + later)
