"""Audits of pages, reports and creators against SQL, and on rows made up for the tests."""

from datetime import datetime

import pytest

from helpers import assert_same_rows, data_root
from pagepulse import schema
from pagepulse.operators.page_audits import duplicate_titles, stale_rows
from pagepulse.plans import activity, tables, topic

AUDITS = {
    "duplicate titles": (tables.run_duplicate_page_titles, tables.DUPLICATE_PAGE_TITLES_SQL),
    "stale rows": (tables.run_stale_page_table_rows, tables.STALE_PAGE_TABLE_ROWS_SQL),
    "restatements": (topic.run_hourly_report_restatements, topic.HOURLY_REPORT_RESTATEMENTS_SQL),
    "retention": (activity.run_creator_retention, activity.CREATOR_RETENTION_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", AUDITS)
def test_audit_equals_sql(spark, name, sf):
    job, sql = AUDITS[name]
    assert_same_rows(job(spark, data_root(sf)), sql, sf)


def pages(spark, rows):
    at = datetime(2026, 3, 1)
    return spark.createDataFrame([(seq, d, at.replace(hour=h), title, page, user, None, False) for seq, d, h, title, page, user in rows], schema.PAGE_CREATIONS)


def test_titles_match_but_for_case_and_spacing(spark):
    titles = ["Old_Town", " old  town_", "ÉCOLE", "école", "ecole", "_", " ", None, None, "Draft:old town", "OLD TOWN"]
    rows = [(n, "b" if n == 10 else "a", 0, t, n, 1) for n, t in enumerate(titles)] + [(20, "a", 0, "old town", 4, 1), (21, "a", 0, "other", 3, 1)]
    got = sorted((r["page_id"], r["first_page_id"], r["pages"]) for r in duplicate_titles(pages(spark, rows)).collect())
    assert got == [(0, 0, 3), (1, 0, 3), (4, 0, 3), (5, 5, 2), (6, 5, 2)]


def test_rows_left_behind_by_a_page_that_was_created_again(spark):
    rows = [(1, "a", 1, "x", 1, 10), (2, "a", 1, "x", 1, 10), (3, "a", 2, "y", 1, None), (4, "b", 1, "x", 1, 11), (5, "a", 5, "z", 2, 10), (6, "a", 5, "z", 2, 12)]
    got = sorted((r["table_name"], r["seq"], r["current_seq"]) for r in stale_rows(pages(spark, rows)).collect())
    assert got == [("by_user", 2, 3), ("by_user", 5, 6)]
