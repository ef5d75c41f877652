"""Keyed tables are reduced and laid out in one shuffle, whatever their keys."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from helpers import data_root
from test_plans import plan
from pagepulse import schema
from pagepulse.operators import pages as PG
from pagepulse.plans import tables
from pagepulse.session import configure, new_run_dir
from pagepulse.streaming import jobs


def log(spark, page_id):
    """3,000 records of three days, made up for the test."""
    values = {
        "domain": F.concat(F.lit("d"), page_id % 3), "rev_timestamp": F.timestamp_seconds(F.lit(1_772_150_400) + page_id % 3 * 86400),
        "page_title": F.concat(F.lit("T"), "seq"), "page_id": page_id, "user_id": page_id % 7, "user_name": F.lit("u"),
        "user_is_bot": F.lit(False),
    }
    return spark.range(0, 3000, 1, 4).withColumnRenamed("id", "seq").withColumns(values).select(*schema.PAGE_CREATIONS.fieldNames())


def upsert_plan(monkeypatch, events, table, root) -> str:
    """Upsert the events; the plan of the rows written."""
    plans, write = [], DataFrameWriter.parquet
    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", lambda self, path: (plans.append(plan(self._df)), write(self, path)))
        PG.upsert(events, table, root)
    return plans[0]


@pytest.mark.parametrize("table", PG.TABLES, ids=[t.name for t in PG.TABLES])
def test_one_shuffle_reduces_and_lays_out(spark, monkeypatch, table):
    configure(spark)
    events, root = log(spark, F.col("seq")), new_run_dir(spark, "one_shuffle")
    p = upsert_plan(monkeypatch, events, table, root)
    assert p.count("Exchange ") == 1 and "Exchange rangepartitioning" in p
    assert PG.read_table(spark, table, root, compacted=True).exceptAll(PG.table_rows(events, table)).isEmpty()
    assert PG.read_stored(spark, table, root).count() == 3000


@pytest.mark.parametrize("table", PG.TABLES, ids=[t.name for t in PG.TABLES])
def test_copies_of_a_frequent_key_are_combined_before_they_meet(spark, monkeypatch, table):
    configure(spark)
    events, root = log(spark, F.when(F.col("seq") < 2000, 5000).otherwise(F.col("seq"))), new_run_dir(spark, "frequent_key")
    p = upsert_plan(monkeypatch, events, table, root)
    assert "Exchange hashpartitioning" in p
    stored = PG.read_stored(spark, table, root)
    assert sorted(r.seq for r in stored.select("seq").collect()) == list(range(1999, 3000))


def test_a_table_just_written_is_not_reduced_again(spark):
    assert plan(tables.run_user_page_counts(spark, data_root("sf0.001"))).count("Exchange ") == 1


def test_daily_counts_leave_titles_unread(spark):
    configure(spark)
    root = new_run_dir(spark, "daily_counts")
    PG.upsert(log(spark, F.col("seq")), PG.BY_TIMESTAMP, root)
    counts = jobs.user_daily_counts(spark, root)
    assert "page_title" not in plan(counts)
    assert counts.agg(F.sum("page_count")).first()[0] == 3000


def test_stored_rows_are_shuffled_before_they_are_sorted(spark):
    """Batches hold a key once; the latest of them counts, also if one is written again, and keys may be null."""
    configure(spark)
    root = new_run_dir(spark, "batches")
    events = log(spark, F.when(F.col("seq") % 10 > 0, F.col("seq") % 100))
    for low in (0, 1000, 2000, 1000):
        PG.upsert(events.where(F.col("seq").between(low, low + 999)), PG.BY_DOMAIN, root)
    table = PG.read_table(spark, PG.BY_DOMAIN, root)
    below = plan(table).partition("Exchange hashpartitioning")[2]
    assert below and "Aggregate" not in below and "Sort" not in below
    expected = events.groupBy("page_id", "domain").agg(F.max("seq").alias("seq"))
    assert sorted(map(str, table.select("page_id", "domain", "seq").collect())) == sorted(map(str, expected.collect()))
