"""Laws that tie queries to each other and round trips through the log."""

import json

from pyspark.sql import functions as F

from helpers import data_root, normalized
from pagepulse.functions import records as RC
from pagepulse.plans import reports, tables, topic
from pagepulse.sources.tables import read_page_creations


def test_published_log_decodes_to_the_rows_and_keeps_page_order(spark):
    root = data_root()
    log = topic.run_publish_page_events(spark, root).cache()
    assert log.count() == read_page_creations(spark, root).count()
    assert log.groupBy(F.col("msg_key")).agg(F.count_distinct("log_partition").alias("n")).where("n > 1").count() == 0
    records = log.select("log_partition", "log_offset", F.current_timestamp().alias("log_time"), "msg_key", "msg_value")
    back = RC.decode_records(records).select(
        F.col("log_offset").alias("seq"), "domain", "rev_timestamp", "page_title", "page_id", "user_id", "user_name", "user_is_bot"
    )
    assert normalized(back.collect()) == normalized(read_page_creations(spark, root).collect())


def test_report_json_parses_back_to_the_report(spark):
    root = data_root()
    docs = {r.time_start: json.loads(r.json) for r in reports.run_hourly_report_json(spark, root).collect()}
    nested = reports.run_nest_domain_report(spark, root).collect()
    assert len(docs) == len(nested) == 6
    for r in nested:
        d = docs[r.time_start]
        assert d["time_start"] == r.time_start.strftime("%Y-%m-%dT%H:%M:%SZ")
        assert d["time_end"] == r.time_end.strftime("%Y-%m-%dT%H:%M:%SZ")
        assert d["statistics"] == [dict(m) for m in r.statistics]


def test_domain_counts_agree_with_one_domain_lookup(spark):
    root = data_root()
    counts = {r.domain: r.page_count for r in tables.run_domain_page_counts(spark, root).collect()}
    for domain in sorted(counts)[:3] + ["media.commonshelf.example"]:
        assert tables.run_domain_page_count(spark, root, domain).first().page_count == counts[domain]


def test_window_pages_are_within_all_pages(spark):
    root = data_root()
    window = reports.run_top_user_window_pages(spark, root)
    everything = reports.run_top_user_pages(spark, root)
    assert window.join(everything, "seq", "left_anti").count() == 0


def test_hourly_counts_sum_to_window_rows(spark):
    root = data_root()
    total = reports.run_hourly_domain_counts(spark, root).agg(F.sum("page_count")).first()[0]
    events = read_page_creations(spark, root)
    assert total == reports.R.in_trailing_hours(events, reports.DEFAULT_AS_OF).count()
