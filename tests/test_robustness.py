"""Faults that a small or tidy table does not show: many files, odd JSON, far-off times, large counts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import data_root, normalized
from pagepulse import schema
from pagepulse.functions import feed as FD
from pagepulse.functions import records as RC
from pagepulse.operators import activity as A
from pagepulse.operators import reports as R
from pagepulse.operators.log_audits import key_mismatches
from pagepulse.operators.models import busy_span
from pagepulse.operators.sequence import positions
from pagepulse.plans import feed, topic
from pagepulse.session import new_run_dir
from pagepulse.sources import keyed
from pagepulse.sources import topic as log
from pagepulse.sources.tables import read_feed_lines, read_page_creations, read_topic_records
from pagepulse.streaming import jobs

AS_OF = "2026-03-01 03:17:00"
GOOD = '{"domain":"a.example","rev_timestamp":"2026-02-27T13:31:42Z","page_id":"7","user_id":"-7","user_is_bot":false}'


def streamed(spark, rows, struct, start):
    """Run a job over a table of twelve files in no order, one file at a time."""
    run = new_run_dir(spark, "files")
    rows.repartition(12).write.parquet(f"{run}/source")
    start(jobs.read_stream(spark, f"{run}/source", struct, files_per_batch=1), run, f"{run}/checkpoint").awaitTermination()
    return run


def test_streams_of_twelve_files_equal_batches(spark):
    root = data_root()
    lines, events, records = (read(spark, root) for read in (read_feed_lines, read_page_creations, read_topic_records))
    run = streamed(spark, lines, schema.FEED_LINES, lambda s, run, ck: jobs.stream_feed_reject_counts(s, f"{run}/sink", ck))
    batch = FD.parse_payloads(FD.payload_lines(lines)).where("reason is not null")
    batch = batch.groupBy(F.date_trunc("hour", "received_at").alias("hour"), "reason").count()
    assert normalized(jobs.read_reject_counts(spark, f"{run}/sink").collect()) == normalized(batch.collect())

    run = streamed(spark, lines, schema.FEED_LINES, lambda s, run, ck: jobs.stream_feed_to_topic(s, f"{run}/log", f"{run}/rejects", ck))
    got = feed.log_as_feed_rows(spark, f"{run}/log").select(*FD.ACCEPTED_COLUMNS)
    assert normalized(got.collect()) == normalized(FD.parse_feed_payloads(lines).collect())

    run = streamed(spark, records, schema.TOPIC_RECORDS, lambda s, run, ck: jobs.stream_topic_to_page_tables(s, f"{run}/tables", ck))
    assert normalized(jobs.read_page_tables(spark, f"{run}/tables").collect()) == normalized(topic.run_build_page_tables(spark, root).collect())

    run = streamed(spark, events, schema.PAGE_CREATIONS, lambda s, run, ck: jobs.stream_hourly_counts(s, f"{run}/sink", ck, AS_OF))
    assert normalized(jobs.read_hourly_counts(spark, f"{run}/sink", AS_OF).collect()) == normalized(R.hourly_domain_counts(events, AS_OF).collect())


def test_an_empty_window_gives_an_empty_report(spark):
    """The clock moves on to hours in which nothing was created."""
    events = read_page_creations(spark, data_root()).where("rev_timestamp < '2026-03-03'")
    run = new_run_dir(spark, "quiet")
    clock = {}
    for now, part, empty in ((AS_OF, "page_id % 2 = 0", False), ("2026-03-20 10:00:00", "page_id % 2 = 1", True)):
        clock["now"] = datetime.fromisoformat(now)
        events.where(part).write.mode("append").parquet(f"{run}/source")
        source = jobs.read_stream(spark, f"{run}/source", schema.PAGE_CREATIONS)
        jobs.stream_top_user_pages(source, f"{run}/landing", f"{run}/report", f"{run}/checkpoint", lambda: clock["now"]).awaitTermination()
        assert jobs.read_top_user_report(spark, f"{run}/report").isEmpty() == empty


def test_the_top_users_report_moves_on_without_new_records(spark):
    events = read_page_creations(spark, data_root())
    run = new_run_dir(spark, "quiet")
    events.write.parquet(f"{run}/source")
    source = jobs.read_stream(spark, f"{run}/source", schema.PAGE_CREATIONS)
    jobs.stream_top_user_pages(source, f"{run}/landing", f"{run}/report", f"{run}/checkpoint", lambda: AS_OF).awaitTermination()
    later = "2026-03-01 05:10:00"
    jobs.refresh_top_user_report(spark, f"{run}/landing", f"{run}/report", later)
    expected = R.top_user_pages(events, later, titles="window")
    got = jobs.read_top_user_report(spark, f"{run}/report")
    assert not got.isEmpty() and normalized(got.select(expected.columns).collect()) == normalized(expected.collect())


#: Texts made up for the test that are not one JSON object.
DAMAGED = [GOOD + GOOD, GOOD + "," + GOOD, GOOD + "}", GOOD + " junk}", GOOD.replace('"', "'"), GOOD[:-9], "{}]", "[" + GOOD + "]", "null", ""]
DAMAGED += [GOOD + tail for tail in ("]", "] {}", "],{}", "] junk }", "],[{}", "]}", ",{}", "/**/{}")]
DAMAGED += [GOOD.replace('"7"', number) for number in ("NaN", "Infinity", "-INF", "07", "+7")]


def test_only_one_complete_json_object_is_valid(spark):
    texts = [GOOD, f" {GOOD}\n", *DAMAGED]
    rows = spark.createDataFrame([(0, n, None, None, t.encode()) for n, t in enumerate(texts)], schema.TOPIC_RECORDS)
    got = {r["log_offset"]: r for r in RC.decode_values(rows).collect()}
    assert [got[n]["reason"] for n in range(len(texts))] == [None, None, *["malformed_json"] * len(DAMAGED)]
    assert (got[0]["page_id"], got[0]["user_id"]) == (7, -7)
    lines = spark.createDataFrame([(n, t) for n, t in enumerate(DAMAGED)], "line_id long, payload string")
    assert {r["reason"] for r in FD.parse_payloads(lines).collect()} == {"malformed_json"}


def test_keys_that_differ_from_the_page_id(spark):
    """Keys and values made up for the test."""
    keys = {1: b"7", 2: b"8", 3: b"07", 4: None, 5: b"", 6: b"7 ", 7: b"8"}
    rows = [(0, n, None, key, (GOOD[:-9] if n == 7 else GOOD).encode()) for n, key in keys.items()]
    rows = spark.createDataFrame([*rows, rows[1]], schema.TOPIC_RECORDS)
    got = sorted(tuple(r) for r in key_mismatches(rows).collect())
    assert got == [(0, 2, "8", 7), (0, 3, "07", 7), (0, 5, "", 7), (0, 6, "7 ", 7)]


@pytest.mark.parametrize("job", ["topic_rejects", "topic_arrival_delay", "topic_key_mismatches", "hourly_delay_percentiles"])
def test_payloads_are_not_shuffled(spark, job):
    plan = getattr(topic, f"run_{job}")(spark, data_root())._jdf.queryExecution().executedPlan().toString()
    below = [line for line in plan.splitlines() if "Aggregate" in line]
    assert below and not any("msg_value" in line for line in below)


def test_copies_of_records_change_no_report(spark):
    root, run = data_root(), new_run_dir(spark, "copies")
    records = read_topic_records(spark, root)
    records.unionAll(records).write.parquet(f"{run}/topic_records.parquet")
    for job in (topic.run_domain_hourly_report, topic.run_topic_rejects, topic.run_topic_arrival_delay, topic.run_topic_key_mismatches, topic.run_top_users_report):
        assert normalized(job(spark, run).collect()) == normalized(job(spark, root).collect())


def test_positions_with_a_far_off_and_a_missing_time(spark):
    start = datetime(2026, 3, 1)
    rows = [(start + timedelta(seconds=n), n) for n in range(500)] + [(datetime(2036, 1, 1), 500), (None, -1)]
    got = positions(spark.createDataFrame(rows, "t timestamp, n int"), ["t", "n"], buckets=16).orderBy("position").collect()
    assert [r["n"] for r in got] == list(range(-1, 501)) and [r["position"] for r in got] == list(range(1, 503))


def test_spikes_of_billions_of_pages(spark, monkeypatch):
    """Four billion pages an hour, given as a weight for each row of the test."""
    hours = [(datetime(2026, 3, 1) + timedelta(hours=h), "a.example") for h in range(30)]
    monkeypatch.setattr(A.F, "count", lambda _: F.sum(F.lit(4_000_000_000)))
    events = spark.createDataFrame(hours, "rev_timestamp timestamp, domain string")
    assert A.domain_volume_spikes(events, "2026-03-01 00:00:00").collect() == []


def test_busy_span_of_another_month(spark):
    times = [datetime(2025, 7, 1) + timedelta(minutes=n) for n in range(3000)] + [datetime(2031, 1, 1)]
    events = spark.createDataFrame([(t,) for t in times], "rev_timestamp timestamp")
    start, end = busy_span(events)
    assert (start.isoformat(), end.isoformat()) == ("2025-07-01T00:00:00+00:00", "2025-07-03T02:00:00+00:00")


def test_kafka_offsets_and_rows(spark):
    assert log.kafka_offsets("pages", 3, {1: 40}) == '{"pages": {"0": -2, "1": 40, "2": -2}}'
    assert log.kafka_offsets("pages", 3, None) == "earliest"
    rows = [(p, o, None, None, str(o).encode()) for o in range(50, 0, -1) for p in (0, 1)]
    sent = log.kafka_rows(spark.createDataFrame(rows, schema.TOPIC_RECORDS).repartition(5)).collect()
    for p in (0, 1):
        assert [int(r["value"]) for r in sent if r["partition"] == p] == list(range(1, 51))


def test_staged_log_keeps_the_text_of_invalid_records_only(spark):
    staged = topic.stage_decoded(spark, read_topic_records(spark, data_root()), f"{new_run_dir(spark, 'staged')}/decoded")
    assert "msg_value" not in staged.columns and staged.where("reason is null and raw is not null").isEmpty()
    assert not staged.where("reason = 'malformed_json' and raw is not null").isEmpty()


def test_a_page_lookup_skips_row_groups_by_their_filters(spark):
    """Each file spans all page ids, so their least and greatest values tell nothing."""
    rows = spark.range(0, 400_000, 2, 4).select(F.col("id").alias("page_id"), F.concat(F.lit("d"), F.col("id") % 7).alias("domain"))

    def rows_read(look_up):
        path = f"{new_run_dir(spark, 'filters')}/t"
        keyed.write_rows(rows, path, sort_by=["domain"], look_up=look_up)
        found = spark.read.parquet(path).where("page_id = 100001")
        assert found.collect() == []
        plan = found._jdf.queryExecution().executedPlan()
        return plan.collectLeaves().head().metrics().get("numOutputRows").get().value()

    assert rows_read([]) > 0 and rows_read(["page_id"]) == 0
