"""Feed streams into logs that keep the identity of lines and events."""

import json

from pyspark.sql import functions as F

from pagepulse import schema
from pagepulse.session import new_run_dir
from pagepulse.sources import snapshots
from pagepulse.sources.feed_text import read_feed_text, stream_feed_text
from pagepulse.streaming import feed_log, jobs


def payload(event, page=1, **meta):
    """One event of the feed, made up for the tests; ``event`` is its id, left out if it is ``...``."""
    meta = {"domain": "a.example", **({} if event is ... else {"id": event}), **meta}
    return "data: " + json.dumps({"meta": meta, "page_id": page, "rev_timestamp": "2026-02-27T13:31:42Z", "page_title": f"T{page}"})


def test_lines_end_at_any_line_end(spark, tmp_path):
    texts = {"a": b"one\ntwo\r\n\r\nfour\rfive\r\rseven\n", "b": b"cut off", "c": b"", "d": b"\n", "e": "x\x0b\x85 y\n\n".encode()}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text)
    got = {}
    for r in read_feed_text(spark, str(tmp_path)).orderBy("line_no").collect():
        got.setdefault(r["capture"][-1], []).append((r["line_no"], r["line_text"]))
    lines = {name: [line for _, line in own] for name, own in got.items()}
    assert lines == {"a": ["one", "two", "", "four", "five", "", "seven"], "b": ["cut off"], "d": [""], "e": ["x\x0b\x85 y", ""]}
    assert all([n for n, _ in own] == list(range(1, len(own) + 1)) for own in got.values())


def test_captures_with_equal_names_and_lines_stay_apart(spark, tmp_path):
    run = new_run_dir(spark, "captures")
    for part in range(2):
        for folder in ("one", "two"):
            (tmp_path / folder).mkdir(exist_ok=True)
            text = f":ok\r{payload('e1')}\r\r{payload('e1')}\rdata: {{\r"
            (tmp_path / folder / f"capture{part}.txt").write_bytes(text.encode())
            lines = stream_feed_text(spark, str(tmp_path / folder))
            feed_log.stream_captures_to_topic(lines, f"{run}/log", f"{run}/{folder}").awaitTermination()
    got = feed_log.read_capture_log(spark, f"{run}/log").collect()
    assert len({r["capture"] for r in got}) == 4 and sorted(r["line_no"] for r in got) == [2] * 4 + [4] * 4
    rejects = feed_log.read_capture_rejects(spark, f"{run}/log").collect()
    assert [(r["line_no"], r["reason"], r["payload"]) for r in rejects] == [(5, "malformed_json", "{")] * 4


def events_once(spark, batches):
    run = new_run_dir(spark, "once")
    for n, rows in enumerate(batches):
        lines = spark.createDataFrame([(i, 1, None, t) for i, t in rows], schema.FEED_LINES)
        lines.write.mode("append").parquet(f"{run}/source")
        source = jobs.read_stream(spark, f"{run}/source", schema.FEED_LINES)
        feed_log.stream_feed_events_once(source, f"{run}/log", f"{run}/checkpoint").awaitTermination()
        if n == 1:
            feed_log.compact_event_log(spark, f"{run}/log")
    return f"{run}/log"


def test_each_event_is_written_once(spark):
    first = [(1, payload("e1", 1)), (2, payload("e1", 2)), (3, payload(..., 3)), (4, payload(None, 4)), (5, payload(7, 5))]
    cut_off = (6, payload("e2", 6)[:-9])
    second = [(7, payload("e2", 7)), (8, payload("E1", 8)), (9, payload("9", 9)), (10, payload(..., 3))]
    last = [(11, payload("e1", 11)), (12, payload("e2", 12)), (13, payload("e3", 13)), (14, payload("3", 14))]
    root = events_once(spark, [[*first, cut_off], second, second, last])
    got = sorted((r["line_id"], r["event_id"], r["page_id"]) for r in feed_log.read_event_log(spark, root).collect())
    assert got == [
        (1, "e1", 1), (3, None, 3), (4, None, 4), (5, None, 5), (7, "e2", 7), (8, "E1", 8), (9, "9", 9), (10, None, 3), (13, "e3", 13), (14, "3", 14)
    ]
    assert [tuple(r)[:2] for r in feed_log.read_event_rejects(spark, root).collect()] == [(6, "malformed_json")]
    plan = feed_log.written_ids(spark, root, [3, 5])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan and "msg_value" not in plan


def test_one_event_sent_again_and_again(spark):
    """A third of all lines are one event, over several batches."""
    rows = [(n, payload("hot" if n % 3 == 0 else f"e{n}", n)) for n in range(3000)]
    root = events_once(spark, [rows[:1000], rows[1000:2000], rows[2000:]])
    got = feed_log.read_event_log(spark, root)
    assert got.count() == 2001 and got.where("event_id = 'hot'").first()["line_id"] == 0


def test_commits_of_an_empty_or_unknown_set(spark):
    root = new_run_dir(spark, "set")
    assert snapshots.versions(spark, root) == [] and snapshots.folders_at(spark, root) == {}
    snapshots.commit(spark, root, 5, {})
    snapshots.commit(spark, root, 5 + snapshots.BLOCK - 1, {"t": "folder"})
    assert snapshots.versions(spark, root) == [5, 4 + snapshots.BLOCK]
    assert snapshots.folders_at(spark, root) == {"t": ["folder"]} and snapshots.folders_at(spark, root, 5) == {}
