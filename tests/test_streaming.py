"""Streaming jobs over hand-made batches, restarted from their checkpoints."""

import glob
import json
import os
import shutil
import uuid
from datetime import datetime

from pyspark.sql import functions as F

from helpers import normalized
from test_plans import plan
from test_reports import AS_OF, EDGE_ROWS, edge_events
from pagepulse import schema
from pagepulse.operators import reports as R
from pagepulse.plans import topic
from pagepulse.session import new_run_dir
from pagepulse.sources import keyed
from pagepulse.streaming import jobs


def deliver(df, source):
    staging = f"{source}_staging/{uuid.uuid4().hex}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(source, exist_ok=True)
    for part in glob.glob(f"{staging}/part-*.parquet"):
        shutil.copyfile(part, f"{source}/{uuid.uuid4().hex}.parquet")


def run_batches(spark, batches, start, struct=schema.PAGE_CREATIONS):
    run = new_run_dir(spark, "stream_test")
    for rows in batches:
        deliver(rows, f"{run}/source")
        start(jobs.read_stream(spark, f"{run}/source", struct), run, f"{run}/checkpoint").awaitTermination()
    return run


def by_seq(spark, lo, hi):
    return edge_events(spark).where((F.col("seq") >= lo) & (F.col("seq") <= hi))


def test_hourly_counts_across_restarts_and_late_batch(spark):
    late = spark.createDataFrame(
        [(11, "a", datetime(2024, 1, 1, 12, 0, 0), "Late", 7, 10, "u10", False)], schema.PAGE_CREATIONS
    )
    batches = [by_seq(spark, 1, 4), by_seq(spark, 5, 7), by_seq(spark, 8, 10), late]
    run = run_batches(spark, batches, lambda s, run, ck: jobs.stream_hourly_counts(s, f"{run}/sink", ck, AS_OF))
    got = normalized(jobs.read_hourly_counts(spark, f"{run}/sink", AS_OF).collect())
    assert got == normalized(R.hourly_domain_counts(edge_events(spark), AS_OF).collect())
    everything = jobs.read_hourly_counts(spark, f"{run}/sink", "2024-01-02 04:00:00", hours=24).collect()
    assert all(r.time_start.hour != 12 for r in everything)


def test_records_after_the_clock_do_not_move_the_watermark(spark):
    future = spark.createDataFrame(
        [(11, "a", datetime(2025, 1, 1), "Future", 7, 10, "u10", False)], schema.PAGE_CREATIONS
    )
    batches = [future, by_seq(spark, 1, 10)]
    run = run_batches(spark, batches, lambda s, run, ck: jobs.stream_hourly_counts(s, f"{run}/sink", ck, AS_OF))
    got = normalized(jobs.read_hourly_counts(spark, f"{run}/sink", AS_OF).collect())
    assert got == normalized(R.hourly_domain_counts(edge_events(spark), AS_OF).collect())


def test_distinct_domains_stream_with_replay(spark):
    batches = [by_seq(spark, 1, 4), by_seq(spark, 5, 10), by_seq(spark, 5, 10)]
    run = run_batches(spark, batches, lambda s, run, ck: jobs.stream_distinct_domains(s, f"{run}/sink", ck))
    got = {r.domain: r.first_seq for r in jobs.read_distinct_domains(spark, f"{run}/sink").collect()}
    assert got == {"a": 1, "b": 3, "c": 9}


def test_pages_by_timestamp_stream_replay_changes_nothing(spark):
    batches = [by_seq(spark, 1, 5), by_seq(spark, 6, 10), by_seq(spark, 6, 10)]
    run = run_batches(spark, batches, lambda s, run, ck: jobs.stream_pages_by_timestamp(s, f"{run}/table", ck))
    got = sorted((str(r.event_date), r.user_id, r.name, r.page_count) for r in jobs.user_daily_counts(spark, f"{run}/table").collect())
    assert got == [("2024-01-01", 10, "u10", 3), ("2024-01-01", 20, "u20", 2), ("2024-01-02", 30, "u30", 3)]
    assert len(EDGE_ROWS) == 10


def test_page_tables_stream_equals_batch_upserts(spark):
    from pagepulse.operators import pages as PG

    batches = [by_seq(spark, 1, 4), by_seq(spark, 5, 7), by_seq(spark, 8, 10), by_seq(spark, 5, 7)]
    run = run_batches(spark, batches, lambda s, run, ck: jobs.stream_page_tables(s, f"{run}/tables", ck))
    for table in PG.TABLES:
        batch_root = new_run_dir(spark, table.name)
        PG.upsert(edge_events(spark), table, batch_root)
        streamed = PG.read_table(spark, table, f"{run}/tables/{table.name}")
        assert normalized(streamed.collect()) == normalized(PG.read_table(spark, table, batch_root).collect())


def log_record(offset, page, user=None, damaged=False):
    """A log record, made up for the test; a damaged one lacks the end of its text."""
    value = json.dumps({"domain": "a.example", "rev_timestamp": "2026-02-27T13:31:42Z", "page_title": f"T{offset}", "page_id": page, "user_id": user})
    return 0, offset, datetime(2026, 3, 1, 0, offset), None, (value[:-5] if damaged else value).encode()


def test_log_payloads_are_decoded_where_they_are_read(spark, monkeypatch):
    """Payloads are neither shuffled nor kept, and copies of a record count once, in one batch or over several."""
    records = [log_record(1, 1, 10), log_record(2, 1), log_record(3, None), log_record(4, 2, 10, damaged=True), (0, 5, datetime(2026, 3, 1), None, None)]
    batches = [spark.createDataFrame(rows, schema.TOPIC_RECORDS).repartition(3) for rows in (records * 3, records[:1], records[:0])]
    kept, fan_out = [], topic.fan_out
    monkeypatch.setattr(topic, "fan_out", lambda decoded, *args: (kept.append((decoded.columns, plan(decoded))), fan_out(decoded, *args)))
    run = run_batches(spark, batches, lambda s, run, ck: jobs.stream_topic_to_page_tables(s, f"{run}/tables", ck), schema.TOPIC_RECORDS)
    assert all("msg_value" not in columns and "Exchange" not in p for columns, p in kept) and kept
    rows = jobs.read_page_tables(spark, f"{run}/tables").select("table_name", "page_id", "user_id", "page_title")
    assert sorted(tuple(r) for r in rows.collect()) == [("by_domain", 1, None, "T2"), ("by_timestamp", 1, None, "T2"), ("by_user", 1, 10, None)]
    rejects = keyed.read_batches(spark, f"{run}/tables/quarantine", topic.QUARANTINE).select("log_offset", "reason", F.length("raw") > 0)
    assert sorted(tuple(r) for r in rejects.collect()) == [(3, "missing_page_id", True), (4, "malformed_json", True), (5, "empty_value", None)]
