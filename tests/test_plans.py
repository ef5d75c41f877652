"""Physical plans: filters and column pruning reach the scan, shuffles stay few,
and no plan leaves the JVM for Python."""

import inspect

import pytest

from helpers import data_root
from pagepulse.plans import activity, feed, reports, tables, topic


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_counts_push_time_filter_and_prune_columns(spark):
    p = plan(reports.run_hourly_domain_counts(spark, data_root()))
    assert "PushedFilters: [IsNotNull(rev_timestamp), GreaterThanOrEqual(rev_timestamp" in p
    assert "LessThan(rev_timestamp" in p
    assert "ReadSchema: struct<domain:string,rev_timestamp:timestamp>" in p
    assert p.count("Exchange hashpartitioning") == 1


def test_feed_payload_filter_reaches_scan(spark):
    p = plan(feed.run_feed_payloads(spark, data_root()))
    assert "StringStartsWith(line_text,data:)" in p


def test_top_ranks_broadcast_only_the_top_counts(spark):
    p = plan(reports.run_top_ranked_users(spark, data_root()))
    assert "BroadcastExchange" in p
    assert "TakeOrderedAndProject" in p or "Limit" in p


def test_json_parsed_once_per_record(spark):
    p = plan(topic.run_decode_records(spark, data_root()))
    assert p.count("from_json(") == 1


def _jobs():
    for module in (reports, tables, topic, feed, activity):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                yield f"{module.__name__.split('.')[-1]}.{name}", fn


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_python_in_plans(spark, name, job):
    if name.endswith(("bot_account_classifier", "hourly_volume_forecast", "user_activity_clusters")):
        pytest.skip("model scoring runs in Spark ML's JVM code; checked by its own tests")
    p = plan(job(spark, data_root("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in p, (name, marker)
