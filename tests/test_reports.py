from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_root
from pagepulse.operators import reports as R
from pagepulse.plans import reports as P
from pagepulse.schema import PAGE_CREATIONS

AS_OF = "2024-01-02 03:17:00"

# Hand-made rows around the window [2024-01-01 21:00, 2024-01-02 03:00).
EDGE_ROWS = [
    (1, "a", "2024-01-01 20:59:59", "Before", 1, 10, "u10", False),
    (2, "a", "2024-01-01 21:00:00", "Start", 2, 10, "u10", False),
    (3, "b", "2024-01-01 21:59:59", "Twin", 2, 20, "u20", True),
    (4, "a", "2024-01-01 22:00:00", "Replay", 3, 20, "u20", True),
    (5, "a", "2024-01-01 22:00:00", "Replay", 3, 20, "u20", True),
    (6, "b", "2024-01-01 23:59:59", "Anon", 4, None, None, False),
    (7, "a", "2024-01-02 02:59:59", "Old", 5, 30, "u30", False),
    (8, "a", "2024-01-01 23:59:59", "New", 5, 10, "u10", False),
    (9, "c", "2024-01-02 03:00:00", "After", 6, 30, "u30", False),
    (10, "b", "2024-01-02 00:00:00", "Midnight", 6, 30, "u30", False),
]


def edge_events(spark):
    rows = [
        (s, d, datetime.fromisoformat(t), title, p, u, n, b)
        for s, d, t, title, p, u, n, b in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, PAGE_CREATIONS)


def test_window_bounds(spark):
    got = sorted(r.seq for r in R.in_trailing_hours(edge_events(spark), AS_OF).collect())
    assert got == [2, 3, 4, 5, 6, 7, 8, 10]


def test_hourly_domain_counts_edge(spark):
    got = {
        (r.time_start.hour, r.domain): r.page_count
        for r in R.hourly_domain_counts(edge_events(spark), AS_OF).collect()
    }
    assert got == {(21, "a"): 1, (21, "b"): 1, (22, "a"): 2, (23, "a"): 1, (23, "b"): 1, (0, "b"): 1, (2, "a"): 1}


def test_hourly_bot_counts_edge(spark):
    got = {
        (r.time_start.hour, r.domain): r.created_by_bots
        for r in R.hourly_bot_counts(edge_events(spark), AS_OF).collect()
    }
    assert got == {(21, "b"): 1, (22, "a"): 2}


def test_ranks_and_ties(spark):
    counts = R.trailing_user_counts(edge_events(spark), AS_OF)
    got = {r.user_id: (r.page_count, r.rank) for r in R.top_ranked_users(counts, 20).collect()}
    assert got == {20: (3, 1), 10: (2, 2), 30: (2, 2)}


def test_top_user_pages_modes(spark):
    ev = edge_events(spark)
    assert R.top_user_pages(ev, AS_OF, k=1, titles="window").count() == 3
    assert R.top_user_pages(ev, AS_OF, k=2, titles="window").count() == 7
    assert R.top_user_pages(ev, AS_OF, k=2, titles="all").count() == 9


def test_nest_domain_report_has_empty_hours(spark):
    counts = R.hourly_domain_counts(edge_events(spark), AS_OF)
    rows = R.nest_domain_report(counts, AS_OF).orderBy("time_start").collect()
    assert len(rows) == 6
    assert rows[0].statistics == [{"a": 1}, {"b": 1}]
    assert rows[4].statistics == []


def test_report_json_round_trip(spark):
    counts = R.hourly_domain_counts(edge_events(spark), AS_OF)
    report = R.nest_domain_report(counts, AS_OF)
    docs = R.results_as_json(report, keep=["time_start"])
    first = docs.orderBy("time_start").first()
    assert first.json == '{"time_start":"2024-01-01T21:00:00Z","time_end":"2024-01-01T22:00:00Z","statistics":[{"a":1},{"b":1}]}'


def test_hourly_domain_counts_matches_sql(spark):
    assert_same_rows(P.run_hourly_domain_counts(spark, data_root()), P.HOURLY_DOMAIN_COUNTS_SQL)


def test_hourly_bot_counts_matches_sql(spark):
    assert_same_rows(P.run_hourly_bot_counts(spark, data_root()), P.HOURLY_BOT_COUNTS_SQL)


def test_trailing_and_ranked_match_sql(spark):
    assert_same_rows(P.run_trailing_user_counts(spark, data_root()), P.TRAILING_USER_COUNTS_SQL)
    assert_same_rows(P.run_top_ranked_users(spark, data_root()), P.TOP_RANKED_USERS_SQL)


def test_top_user_pages_match_sql(spark):
    assert_same_rows(P.run_top_user_pages(spark, data_root()), P.TOP_USER_PAGES_SQL)
    assert_same_rows(P.run_top_user_window_pages(spark, data_root()), P.TOP_USER_WINDOW_PAGES_SQL)


def test_bot_counts_never_exceed_page_counts(spark):
    root = data_root()
    pages = P.run_hourly_domain_counts(spark, root)
    bots = P.run_hourly_bot_counts(spark, root)
    bad = bots.join(pages, ["time_start", "domain"], "left").where(
        F.col("page_count").isNull() | (F.col("created_by_bots") > F.col("page_count"))
    )
    assert bad.count() == 0


def test_nested_reports_match_sql(spark):
    assert_same_rows(P.run_nest_domain_report(spark, data_root()), P.NEST_DOMAIN_REPORT_SQL)
    assert_same_rows(P.run_nest_bot_report(spark, data_root()), P.NEST_BOT_REPORT_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_history_matches_sql(spark, sf):
    assert_same_rows(P.run_nest_domain_report_history(spark, data_root(sf)), P.NEST_DOMAIN_REPORT_HISTORY_SQL, sf)


def test_report_history_keeps_empty_hours_and_skips_odd_rows(spark):
    t = datetime(2026, 3, 1, 10, 5)
    rows = [
        ("b.example", t),
        ("a.example", t + timedelta(minutes=20)),
        ("a.example", t + timedelta(minutes=30)),
        ("a.example", t + timedelta(hours=2)),
        (None, t + timedelta(hours=5)),
        ("c.example", None),
    ]
    events = spark.createDataFrame(rows, "domain string, rev_timestamp timestamp")
    got = R.nest_domain_report_history(events).orderBy("time_start").collect()
    assert [r.time_start for r in got] == [datetime(2026, 3, 1, h) for h in (10, 11, 12)]
    assert [r.statistics for r in got] == [[{"a.example": 2}, {"b.example": 1}], [], [{"a.example": 1}]]
