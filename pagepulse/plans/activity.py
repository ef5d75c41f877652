"""Jobs for activity statistics, audits and estimates over the page-creation log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.operators import activity as A
from pagepulse.operators import approx as X
from pagepulse.plans.defaults import DEFAULT_HOURS, DEFAULT_TOP_K, SPAN_END, SPAN_START
from pagepulse.session import new_run_dir
from pagepulse.sources import keyed
from pagepulse.sources.tables import read_page_creations

BACKFILL = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("page_count", T.LongType()),
        T.StructField("bot_count", T.LongType()),
        T.StructField("anonymous_count", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


def run_hourly_domain_counts_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Hourly page, bot and anonymous counts over the whole log, written by date."""
    counts = A.hourly_backfill(read_page_creations(spark, root)).withColumn("date", F.to_date("hour"))
    dest = new_run_dir(spark, "hourly_backfill")
    keyed.append_batch(counts, dest, keyed.new_batch_id(), partition_by=["date"], sort_by=["hour", "domain"], like=counts)
    return keyed.read_batches(spark, dest, BACKFILL).select(
        "hour", "domain", "page_count", "bot_count", "anonymous_count"
    )


def run_title_prefix_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.title_prefix_counts(read_page_creations(spark, root))


def run_bot_share_by_domain_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.bot_share_by_hour(read_page_creations(spark, root))


def run_daily_domain_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_domain_summary(read_page_creations(spark, root))


def run_domain_rank_by_day(spark: SparkSession, root: str) -> DataFrame:
    return A.domain_rank_by_day(read_page_creations(spark, root))


def run_anonymous_share_by_domain(spark: SparkSession, root: str) -> DataFrame:
    return A.anonymous_share(read_page_creations(spark, root))


def run_hourly_distinct_creators(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_distinct_creators(read_page_creations(spark, root))


def run_user_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return A.user_activity_span(read_page_creations(spark, root))


def run_user_name_history(spark: SparkSession, root: str) -> DataFrame:
    return A.user_name_history(read_page_creations(spark, root))


def run_pages_in_several_domains(spark: SparkSession, root: str) -> DataFrame:
    return A.pages_in_several_domains(read_page_creations(spark, root))


def run_replayed_records(spark: SparkSession, root: str) -> DataFrame:
    return A.replayed_records(read_page_creations(spark, root))


def run_late_records(spark: SparkSession, root: str, cutoff=SPAN_END, allowance_hours: int = 7) -> DataFrame:
    return A.late_records(read_page_creations(spark, root), cutoff, allowance_hours)


def run_creator_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    return A.creator_sessions(read_page_creations(spark, root), gap_seconds)


# The default range covers every whole hour of the span with a full window.
DEFAULT_FIRST_END = "2026-02-27 06:00:00"
DEFAULT_LAST_END = SPAN_END


def run_top_users_every_hour(
    spark: SparkSession,
    root: str,
    first_end=DEFAULT_FIRST_END,
    last_end=DEFAULT_LAST_END,
    hours: int = DEFAULT_HOURS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    return A.top_users_every_hour(read_page_creations(spark, root), first_end, last_end, hours, k)


def run_domain_volume_spikes(spark: SparkSession, root: str, start=SPAN_START) -> DataFrame:
    return A.domain_volume_spikes(read_page_creations(spark, root), start)


def run_creator_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many creators come back on later days, by the day they were first seen."""
    return A.creator_retention(read_page_creations(spark, root))


def run_approx_distinct_creators(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_distinct_creators(read_page_creations(spark, root))


def run_approx_top_users(spark: SparkSession, root: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    return X.approx_top_users(read_page_creations(spark, root), k)


def run_approx_pages_per_user_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_pages_per_user_quantiles(read_page_creations(spark, root))


def run_approx_hourly_domain_counts(spark: SparkSession, root: str, p: float = 0.01) -> DataFrame:
    return X.approx_hourly_domain_counts(read_page_creations(spark, root), p)


HOURLY_DOMAIN_COUNTS_BACKFILL_SQL = """
SELECT date_trunc('hour', rev_timestamp) AS hour, domain,
       count(*) AS page_count,
       count(*) FILTER (WHERE user_is_bot) AS bot_count,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_count
FROM page_creations GROUP BY 1, 2
"""

BOT_SHARE_BY_DOMAIN_HOUR_SQL = """
SELECT date_trunc('hour', rev_timestamp) AS hour, domain,
       count(*) AS pages,
       count(*) FILTER (WHERE user_is_bot) AS bot_pages,
       CAST(count(*) FILTER (WHERE user_is_bot) AS DOUBLE) / count(*) AS bot_share
FROM page_creations GROUP BY 1, 2
"""

DAILY_DOMAIN_SUMMARY_SQL = """
SELECT CAST(rev_timestamp AS DATE) AS day, domain,
       count(*) AS records,
       count(DISTINCT page_id) AS pages,
       count(DISTINCT user_id) AS creators,
       count(*) FILTER (WHERE user_is_bot) AS bot_records,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_records
FROM page_creations GROUP BY 1, 2
"""

DOMAIN_RANK_BY_DAY_SQL = """
SELECT day, domain, records,
       CAST(dense_rank() OVER (PARTITION BY day ORDER BY records DESC) AS INTEGER) AS rank
FROM (SELECT CAST(rev_timestamp AS DATE) AS day, domain, count(*) AS records
      FROM page_creations GROUP BY 1, 2)
"""

ANONYMOUS_SHARE_BY_DOMAIN_SQL = """
SELECT domain, count(*) AS records,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_records,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS DOUBLE) / count(*) AS anonymous_share
FROM page_creations GROUP BY domain
"""

HOURLY_DISTINCT_CREATORS_SQL = """
SELECT date_trunc('hour', rev_timestamp) AS hour, domain,
       count(DISTINCT user_id) AS creators, count(*) AS records
FROM page_creations GROUP BY 1, 2
"""

USER_ACTIVITY_SPAN_SQL = """
SELECT user_id,
       arg_max_null(user_name, seq) AS name,
       arg_max_null(user_is_bot, seq) AS is_bot,
       count(*) AS records,
       count(DISTINCT (page_id, domain)) AS pages,
       count(DISTINCT domain) AS domains,
       min(rev_timestamp) AS first_time,
       max(rev_timestamp) AS last_time
FROM page_creations WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_NAME_HISTORY_SQL = """
WITH named AS (
  SELECT * FROM page_creations WHERE user_id IS NOT NULL AND user_name IS NOT NULL
), latest AS (
  SELECT user_id, arg_max(user_name, seq) AS latest_name FROM named GROUP BY user_id
)
SELECT n.user_id, n.user_name, count(*) AS records,
       min(n.rev_timestamp) AS first_seen, max(n.rev_timestamp) AS last_seen,
       any_value(n.user_name = l.latest_name) AS is_latest
FROM named n JOIN latest l USING (user_id)
GROUP BY n.user_id, n.user_name
"""

PAGES_IN_SEVERAL_DOMAINS_SQL = """
SELECT page_id, count(*) AS domains, min(domain) AS first_domain,
       list_sort(list(domain)) AS domain_list
FROM (SELECT DISTINCT page_id, domain FROM page_creations)
GROUP BY page_id HAVING count(*) >= 2
"""

REPLAYED_RECORDS_SQL = """
SELECT min(seq) AS first_seq, count(*) AS copies, max(seq) AS last_seq
FROM page_creations
GROUP BY domain, rev_timestamp, page_title, page_id, user_id, user_name, user_is_bot
HAVING count(*) >= 2
"""

LATE_RECORDS_SQL = """
WITH kept AS (
  SELECT seq, rev_timestamp FROM page_creations
  WHERE rev_timestamp <= TIMESTAMPTZ '2026-03-03 00:00:00+00'
), marked AS (
  SELECT seq, rev_timestamp,
         max(rev_timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM kept
)
SELECT seq, rev_timestamp, high_mark,
       CAST((epoch_us(high_mark) - epoch_us(rev_timestamp)) // 1000000 AS BIGINT) AS lag_seconds
FROM marked WHERE rev_timestamp < high_mark - INTERVAL 7 HOURS
"""

CREATOR_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, rev_timestamp, domain,
         lag(rev_timestamp) OVER (PARTITION BY user_id ORDER BY rev_timestamp) AS prev
  FROM page_creations WHERE user_id IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR rev_timestamp - prev > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY rev_timestamp ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT user_id, min(rev_timestamp) AS session_start, max(rev_timestamp) AS session_end,
       count(*) AS records, count(DISTINCT domain) AS domains
FROM s GROUP BY user_id, sid
"""

TOP_USERS_EVERY_HOUR_SQL = """
WITH ends AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-27 06:00:00+00',
                                TIMESTAMPTZ '2026-03-03 00:00:00+00', INTERVAL 1 HOUR)) AS window_end
), counts AS (
  SELECT e.window_end, p.user_id, count(*) AS page_count
  FROM ends e JOIN page_creations p
    ON p.rev_timestamp >= e.window_end - INTERVAL 6 HOURS AND p.rev_timestamp < e.window_end
  WHERE p.user_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT window_end, user_id, page_count, rank FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY window_end ORDER BY page_count DESC) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 20
"""

DOMAIN_VOLUME_SPIKES_SQL = """
WITH hourly AS (
  SELECT date_trunc('hour', rev_timestamp) AS hour, domain, count(*) AS page_count
  FROM page_creations WHERE rev_timestamp >= TIMESTAMPTZ '2026-02-27 00:00:00+00'
  GROUP BY 1, 2
), base AS (
  SELECT h.hour, h.domain, h.page_count,
         coalesce(sum(p.page_count), 0) AS s,
         coalesce(sum(p.page_count * p.page_count), 0) AS ss
  FROM hourly h LEFT JOIN hourly p
    ON p.domain = h.domain AND p.hour >= h.hour - INTERVAL 24 HOURS AND p.hour < h.hour
  WHERE h.hour >= TIMESTAMPTZ '2026-02-28 00:00:00+00'
  GROUP BY 1, 2, 3
)
SELECT hour, domain, page_count, s / 24.0 AS baseline_mean,
       sqrt(greatest((ss - s * s / 24.0) / 24.0, 0.0)) AS baseline_stddev
FROM base
WHERE page_count >= 10 AND page_count > s / 24.0 + 3 * sqrt(greatest((ss - s * s / 24.0) / 24.0, 0.0))
"""


def run_bot_account_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Bot probability for every named account, with held-out accounts marked."""
    from pagepulse.operators.models import bot_account_classifier

    return bot_account_classifier(read_page_creations(spark, root))


def run_hourly_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each hour's pages per domain over the log's span, and the hour after it.

    The last quarter of the span, a day at most, tests the model. An empty log
    gives an empty forecast.
    """
    from pagepulse.operators.models import FORECAST, busy_span, hourly_volume_forecast

    events = read_page_creations(spark, root)
    span = busy_span(events)
    if span is None:
        return spark.createDataFrame([], FORECAST)
    start, end = span
    return hourly_volume_forecast(events, start, end, end - min((end - start) / 4, timedelta(days=1)))


def run_user_activity_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Behaviour cluster of every named account."""
    from pagepulse.operators.models import user_activity_clusters

    return user_activity_clusters(read_page_creations(spark, root), k)

TITLE_PREFIX_COUNTS_SQL = """
SELECT CAST(rev_timestamp AS DATE) AS day, domain,
       coalesce(regexp_extract(page_title, '^([^:_][^:]*):', 1), '') AS prefix,
       count(*) AS records
FROM page_creations GROUP BY 1, 2, 3
"""

CREATOR_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(rev_timestamp AS DATE) AS day FROM page_creations WHERE user_id IS NOT NULL),
firsts AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM days),
sizes AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM firsts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, cohort_size, count(*) AS active_creators,
       count(*) / cohort_size AS retention
FROM firsts JOIN sizes USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""
