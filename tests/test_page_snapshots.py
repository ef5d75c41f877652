"""The page tables change together, and earlier states stay readable."""

import json
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from helpers import normalized
from test_plans import plan
from pagepulse import schema
from pagepulse.plans.topic import TABLE_LABELS, log_tables
from pagepulse.session import new_run_dir
from pagepulse.sources import keyed, snapshots
from pagepulse.streaming import jobs, page_snapshots


def record(offset, hours, page, user=None, damaged=False):
    """A log record so many hours after the start of March 2026, made up for the test."""
    value = json.dumps({"domain": "a.example", "rev_timestamp": "2026-02-27T13:31:42Z", "page_title": f"T{offset}", "page_id": str(page), "user_id": user and str(user)})
    return 0, offset, datetime(2026, 3, 1) + timedelta(hours=hours), None, (value[:-5] if damaged else value).encode()


def test_commits_follow_the_days_of_the_log(spark, monkeypatch):
    run = new_run_dir(spark, "days")
    root = f"{run}/pages"
    batches = [
        [record(1, 1, 1, 10), record(2, 2, 2)],
        [record(3, 3, 1, 11), record(4, 25, 3, 10), record(5, 26, 9, damaged=True)],
        [record(3, 3, 1, 11), record(2, 2, 2)],  # delivered again
        [record(6, 74, 1, 12), record(7, 23, 4)],  # a day without records; one record comes late, before the day after its own is over
    ]
    during = []
    write = keyed.write_rows

    def watched(*args, **kwargs):
        write(*args, **kwargs)
        during.append({name: rows.count() for name, rows in snapshots.read_tables(spark, f"{root}/tables", log_tables()).items()})

    monkeypatch.setattr(snapshots, "write_rows", watched)
    for rows in batches:
        spark.createDataFrame(rows, schema.TOPIC_RECORDS).write.mode("append").parquet(f"{run}/source")
        source = jobs.read_stream(spark, f"{run}/source", schema.TOPIC_RECORDS)
        page_snapshots.stream_page_snapshots(source, root, f"{run}/checkpoint").awaitTermination()
    page_snapshots.commit_days(spark, root, through=date(2026, 3, 4))
    page_snapshots.commit_days(spark, root, through=date(2026, 3, 4))
    # readers saw only whole commits while the three tables were written
    first, second = ({"pages_by_domain": d, "pages_by_user": u, "pages_by_timestamp": d} for d, u in ((2, 2), (4, 3)))
    assert during == [dict.fromkeys(first, 0)] * 3 + [first] * 3 + [second] * 3

    expected = [
        (date(2026, 3, 1), "by_domain", 2, 2, 1), (date(2026, 3, 1), "by_timestamp", 2, 2, 1), (date(2026, 3, 1), "by_user", 2, 1, 0),
        (date(2026, 3, 2), "by_domain", 4, 4, 2), (date(2026, 3, 2), "by_timestamp", 4, 4, 2), (date(2026, 3, 2), "by_user", 3, 2, 0),
        (date(2026, 3, 4), "by_domain", 4, 4, 2), (date(2026, 3, 4), "by_timestamp", 4, 4, 2), (date(2026, 3, 4), "by_user", 4, 2, 0),
    ]
    history = lambda: sorted(tuple(r)[:5] for r in page_snapshots.snapshot_history(spark, root).collect())
    assert history() == expected
    before = {n: normalized(r.collect()) for n, r in snapshots.read_tables(spark, f"{root}/tables", log_tables()).items()}
    page_snapshots.compact_snapshots(spark, root)
    page_snapshots.compact_snapshots(spark, root)
    assert history() == expected
    after = snapshots.read_tables(spark, f"{root}/tables", log_tables())
    assert {n: normalized(r.collect()) for n, r in after.items()} == before
    assert all(len(f) == 1 for f in snapshots.folders_at(spark, f"{root}/tables").values())
    assert [tuple(r)[1:3] for r in page_snapshots.read_quarantine(spark, root).collect()] == [(5, "malformed_json")]


def test_history_reads_each_commit_once(spark):
    """Accounts come and go from rows, records come late or again; the figures are those of each state read by itself."""
    root = new_run_dir(spark, "history")
    events = "log_time timestamp, log_partition int, log_offset long, domain string, rev_timestamp timestamp, page_title string, page_id long, user_id long, user_name string, user_is_bot boolean"
    event = lambda minute, page, user, domain="a": (datetime(2026, 3, 1, 0, minute), 0, minute, domain, datetime(2026, 2, 1, page % 2), None, page, user, None, False)
    commits = [
        [event(5, 1, None), event(6, 2, None)],
        [event(1, 1, 10), event(7, 2, 11), event(5, 1, None)],
        [event(8, 2, None, "b"), event(9, 1, 12)],
        [event(9, 1, 12)],
        [event(11, 2, None), event(10, 3, None), event(12, 3, 12)],
    ]
    assert page_snapshots.snapshot_history(spark, root).isEmpty()
    for day, rows in enumerate([[], *commits], 1):
        snapshots.upsert_all(spark, f"{root}/tables", day, log_tables(), spark.createDataFrame(rows, events))
        if day in (3, 6):
            page_snapshots.compact_snapshots(spark, root)
    expected = []
    for day in snapshots.versions(spark, f"{root}/tables"):
        for name, rows in snapshots.read_tables(spark, f"{root}/tables", log_tables(), day).items():
            state = rows.collect()
            last = max((r.log_time for r in state), default=None)
            expected.append((date(1970, 1, 1) + timedelta(day), TABLE_LABELS[name], len(state), len({r.page_id for r in state}), sum(r.user_id is None for r in state), last))
    history = page_snapshots.snapshot_history(spark, root)
    assert plan(history).count("FileScan") == 9  # three tables, before, between and after the compactions
    assert normalized(history.collect()) == normalized(expected) and len(expected) == 18
