"""Page history, log repair and received ranges against slow versions, with hot keys and odd rows."""

import json
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_root, normalized
from pagepulse import schema
from pagepulse.operators.intervals import unbroken_ranges
from pagepulse.operators.log_audits import received_ranges
from pagepulse.operators.versions import state_versions
from pagepulse.plans import feed, tables, topic
from pagepulse.session import new_run_dir
from pagepulse.sources import keyed
from pagepulse.sources.tables import read_topic_records


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_jobs_equal_sql(spark, sf):
    assert_same_rows(tables.run_page_version_history(spark, data_root(sf)), tables.PAGE_VERSION_HISTORY_SQL, sf)
    assert_same_rows(topic.run_repair_old_log_records(spark, data_root(sf)), topic.REPAIR_OLD_LOG_RECORDS_SQL, sf)
    assert_same_rows(feed.run_feed_received_ranges(spark, data_root(sf)), feed.FEED_RECEIVED_RANGES_SQL, sf)


@pytest.mark.parametrize("piece_rows", [7, 90, 10**6])
def test_versions_of_a_hot_key(spark, piece_rows):
    """One key has most rows; runs of equal state are long, short, and end in equal states."""
    draw = random.Random(4)
    rows = [(draw.choice([1, 1, 1, 2, None, 3 + n]), n, draw.choice(["a", "a", "b", None]) if n % 200 > 60 else "a") for n in range(900)]
    got = state_versions(spark.createDataFrame(rows, "k int, n long, s string"), ["k"], "n", ["s"], piece_rows).collect()
    expected = []
    for key in {r[0] for r in rows}:
        own = [(n, s) for k, n, s in rows if k == key]
        runs = [(s, next(run)[0]) for s, run in groupby(own, lambda r: r[1])]
        ends = [start for _, start in runs[1:]] + [None]
        expected += [(key, v, s, start, end) for v, ((s, start), end) in enumerate(zip(runs, ends), 1)]
    assert normalized(got) == normalized(expected)


def test_current_versions_are_the_page_table(spark):
    history = tables.run_page_version_history(spark, data_root()).where("until_seq is null")
    columns = ["page_id", "domain", "rev_timestamp", "page_title", "user_id", "user_is_bot"]
    assert normalized(history.select(columns).collect()) == normalized(tables.run_upsert_pages_by_domain(spark, data_root()).select(columns).collect())


def test_repairing_a_repaired_log_changes_nothing(spark):
    root, first, second = data_root(), new_run_dir(spark, "log"), new_run_dir(spark, "log")
    topic.repair_log(spark, read_topic_records(spark, root), first)
    again = keyed.read_batches(spark, first, schema.TOPIC_RECORDS).drop(keyed.BATCH_COLUMN)
    topic.repair_log(spark, again, second)
    rows = [keyed.read_batches(spark, sink, topic.REPAIRED) for sink in (first, second)]
    columns = [f.name for f in schema.TOPIC_RECORDS.fields]
    assert normalized(rows[0].select(columns).collect()) == normalized(rows[1].select(columns).collect())
    assert not rows[0].where("repaired").isEmpty() and rows[1].where("repaired").isEmpty()


def test_repair_takes_the_last_newer_record(spark):
    """Records made up for the test: ids in braces, accounts that only old records know, a newer null name."""
    def value(page, user, **more):
        return json.dumps({"domain": "a.example", "rev_timestamp": "2026-02-27T13:31:42Z", "page_id": page, "user_id": user, "user_is_bot": True, **more}).encode()

    start = datetime(2026, 3, 1)
    values = [
        value("1}", "5}}"), value("2", "5", user_name="Ann", user_is_bot=False), value("3", "5", user_name=None, user_is_bot=True),
        value("4", "6"), value("5", None), value("6", "5}", user_name="braces stay"), value("7", "7", user_name="Bo", user_is_bot="FALSE"), value("8", "7"), value("9}x", "7"),
    ]
    rows = [(0, n, start + timedelta(seconds=n), None, v) for n, v in enumerate(values)]
    sink = new_run_dir(spark, "log")
    topic.repair_log(spark, spark.createDataFrame([*rows, rows[0]], schema.TOPIC_RECORDS), sink)
    stored = keyed.read_batches(spark, sink, topic.REPAIRED)
    got = topic.RC.decode_values(stored).orderBy("log_offset").collect()
    assert [(r["page_id"], r["user_id"], r["user_name"], r["user_is_bot"], r["repaired"]) for r in got] == [
        (1, 5, None, True, True), (2, 5, "Ann", False, False), (3, 5, None, True, False), (4, 6, None, False, True),
        (5, None, None, False, True), (6, None, "braces stay", True, False), (7, 7, "Bo", False, False), (8, 7, "Bo", False, True),
    ]
    assert all(r["msg_key"].decode() == str(r["page_id"]) for r in got)


@pytest.mark.parametrize("block", [1, 2, 10, 10**6])
def test_ranges_across_blocks(spark, block):
    draw = random.Random(block)
    numbers = {(g, n) for g in "ab" for n in draw.sample(range(-60, 60), 80)} | {("c", 2**63 - 1), ("c", -(2**63)), ("c", 2**63 - 2)}
    rows = spark.createDataFrame([(g, n, 1) for g, n in numbers], "g string, n long, hits long")
    got = unbroken_ranges(rows, ["g"], "n", [F.sum("hits").alias("hits")], block).collect()
    firsts = sorted((g, n) for g, n in numbers if (g, n - 1) not in numbers)
    lasts = sorted((g, n) for g, n in numbers if (g, n + 1) not in numbers)
    assert sorted(tuple(r) for r in got) == [(g, a, b, b - a + 1) for (g, a), (_, b) in zip(firsts, lasts)]


def test_only_typed_offsets_count(spark):
    """Payloads made up for the test; the last one fails another check of ingestion, but was received."""
    metas = [
        {"topic": "t", "partition": 0, "offset": 5}, {"topic": "t", "partition": 0, "offset": 6}, {"topic": "t", "partition": 0, "offset": 6},
        {"topic": "t", "partition": 0, "offset": "7"}, {"topic": 1, "partition": 0, "offset": 7}, {"topic": "t", "partition": 0, "offset": 7.0},
        {"topic": "t", "partition": None, "offset": 7}, {"topic": "T", "partition": 0, "offset": 7}, {"topic": "t", "partition": 0, "offset": 8},
    ]
    lines = ["data: " + json.dumps({"meta": m}) for m in metas] + ['data: {"meta":{"topic":"t","partition":0,"offset":7}', "data: [1]", "id: data:"]
    at = datetime(2026, 3, 1)
    rows = spark.createDataFrame([(n, n % 2, at + timedelta(seconds=n), t) for n, t in enumerate(lines)], schema.FEED_LINES)
    got = sorted(tuple(r)[:5] for r in received_ranges(rows).collect())
    assert got == [("T", 0, 7, 7, 1), ("t", 0, 5, 6, 3), ("t", 0, 8, 8, 1)]
