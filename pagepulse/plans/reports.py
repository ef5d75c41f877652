"""Report jobs over the typed page-creation log.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame. The SQL constants state the same results for DuckDB over
the same Parquet tables (views named after the tables, session zone UTC);
the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import reports as R
from pagepulse.plans.defaults import DEFAULT_AS_OF, DEFAULT_HOURS, DEFAULT_TOP_K
from pagepulse.sources.tables import read_page_creations


def run_hourly_domain_counts(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Pages per domain in each of the last full hours before ``as_of``."""
    return R.hourly_domain_counts(read_page_creations(spark, root), as_of, hours)


def run_hourly_bot_counts(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Pages created by bots per domain in each of the last full hours."""
    return R.hourly_bot_counts(read_page_creations(spark, root), as_of, hours)


def run_trailing_user_counts(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Records per known user over the last full hours."""
    return R.trailing_user_counts(read_page_creations(spark, root), as_of, hours)


def run_top_ranked_users(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Users in the top ``k`` dense ranks of their trailing counts."""
    counts = R.trailing_user_counts(read_page_creations(spark, root), as_of, hours)
    return R.top_ranked_users(counts, k)


def run_top_user_pages(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Every row, from the whole log, of the top-ranked users."""
    return R.top_user_pages(read_page_creations(spark, root), as_of, hours, k, titles="all")


def run_top_user_window_pages(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rows inside the window of the top-ranked users."""
    return R.top_user_pages(read_page_creations(spark, root), as_of, hours, k, titles="window")


def run_nest_domain_report(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """One row per slot with a sorted list of {domain: count} maps."""
    counts = R.hourly_domain_counts(read_page_creations(spark, root), as_of, hours)
    return R.nest_domain_report(counts, as_of, hours)


def run_nest_domain_report_history(spark: SparkSession, root: str) -> DataFrame:
    """The nested domain report for every hour the log spans, for report archives."""
    return R.nest_domain_report_history(read_page_creations(spark, root))


def run_nest_bot_report(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """One row per slot with a sorted list of {domain, created_by_bots}."""
    counts = R.hourly_bot_counts(read_page_creations(spark, root), as_of, hours)
    return R.nest_bot_report(counts, as_of, hours)


def run_hourly_report_json(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """The hourly domain report as one JSON document per slot."""
    report = run_nest_domain_report(spark, root, as_of, hours)
    return R.results_as_json(report, keep=["time_start"])


# Window of the default clock: [2026-02-28 21:00, 2026-03-01 03:00) UTC.
HOURLY_DOMAIN_COUNTS_SQL = """
SELECT date_trunc('hour', rev_timestamp) AS time_start,
       date_trunc('hour', rev_timestamp) + INTERVAL 1 HOUR AS time_end,
       domain,
       count(*) AS page_count
FROM page_creations
WHERE rev_timestamp >= TIMESTAMPTZ '2026-02-28 21:00:00+00'
  AND rev_timestamp <  TIMESTAMPTZ '2026-03-01 03:00:00+00'
GROUP BY 1, 2, 3
"""

HOURLY_BOT_COUNTS_SQL = """
SELECT date_trunc('hour', rev_timestamp) AS time_start,
       date_trunc('hour', rev_timestamp) + INTERVAL 1 HOUR AS time_end,
       domain,
       count(*) AS created_by_bots
FROM page_creations
WHERE rev_timestamp >= TIMESTAMPTZ '2026-02-28 21:00:00+00'
  AND rev_timestamp <  TIMESTAMPTZ '2026-03-01 03:00:00+00'
  AND user_is_bot
GROUP BY 1, 2, 3
"""

TRAILING_USER_COUNTS_SQL = """
SELECT user_id, count(*) AS page_count
FROM page_creations
WHERE rev_timestamp >= TIMESTAMPTZ '2026-02-28 21:00:00+00'
  AND rev_timestamp <  TIMESTAMPTZ '2026-03-01 03:00:00+00'
  AND user_id IS NOT NULL
GROUP BY user_id
"""

TOP_RANKED_USERS_SQL = f"""
SELECT user_id, page_count, rank FROM (
  SELECT user_id, page_count,
         CAST(dense_rank() OVER (ORDER BY page_count DESC) AS INTEGER) AS rank
  FROM ({TRAILING_USER_COUNTS_SQL})
) WHERE rank <= 20
"""

TOP_USER_PAGES_SQL = f"""
SELECT p.user_name, p.user_id,
       TIMESTAMPTZ '2026-02-28 21:00:00+00' AS time_start,
       TIMESTAMPTZ '2026-03-01 03:00:00+00' AS time_end,
       p.page_title, p.seq
FROM page_creations p JOIN ({TOP_RANKED_USERS_SQL}) t USING (user_id)
"""

TOP_USER_WINDOW_PAGES_SQL = f"""
SELECT p.user_name, p.user_id,
       TIMESTAMPTZ '2026-02-28 21:00:00+00' AS time_start,
       TIMESTAMPTZ '2026-03-01 03:00:00+00' AS time_end,
       p.page_title, p.seq
FROM page_creations p JOIN ({TOP_RANKED_USERS_SQL}) t USING (user_id)
WHERE p.rev_timestamp >= TIMESTAMPTZ '2026-02-28 21:00:00+00'
  AND p.rev_timestamp <  TIMESTAMPTZ '2026-03-01 03:00:00+00'
"""

NEST_DOMAIN_REPORT_SQL = """
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-28 21:00:00+00', TIMESTAMPTZ '2026-03-01 02:00:00+00',
                                INTERVAL 1 HOUR)) AS time_start
), counts AS (
  SELECT date_trunc('hour', rev_timestamp) AS time_start, domain, count(*) AS c
  FROM page_creations
  WHERE rev_timestamp >= TIMESTAMPTZ '2026-02-28 21:00:00+00'
    AND rev_timestamp <  TIMESTAMPTZ '2026-03-01 03:00:00+00'
  GROUP BY 1, 2
)
SELECT s.time_start, s.time_start + INTERVAL 1 HOUR AS time_end,
       coalesce(list(map([c.domain], [c.c]) ORDER BY c.domain) FILTER (WHERE c.domain IS NOT NULL), []) AS statistics
FROM slots s LEFT JOIN counts c USING (time_start)
GROUP BY 1, 2
"""

NEST_DOMAIN_REPORT_HISTORY_SQL = """
WITH counts AS (
  SELECT date_trunc('hour', rev_timestamp) AS time_start, domain, count(*) AS c
  FROM page_creations
  WHERE domain IS NOT NULL AND rev_timestamp IS NOT NULL
  GROUP BY 1, 2
), slots AS (
  SELECT unnest(generate_series(min(time_start), max(time_start), INTERVAL 1 HOUR)) AS time_start
  FROM counts
)
SELECT s.time_start, s.time_start + INTERVAL 1 HOUR AS time_end,
       coalesce(list(map([coalesce(c.domain, '')], [c.c]) ORDER BY c.domain) FILTER (WHERE c.domain IS NOT NULL), []) AS statistics
FROM slots s LEFT JOIN counts c USING (time_start)
GROUP BY 1, 2
"""

NEST_BOT_REPORT_SQL = """
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-28 21:00:00+00', TIMESTAMPTZ '2026-03-01 02:00:00+00',
                                INTERVAL 1 HOUR)) AS time_start
), counts AS (
  SELECT date_trunc('hour', rev_timestamp) AS time_start, domain, count(*) AS c
  FROM page_creations
  WHERE rev_timestamp >= TIMESTAMPTZ '2026-02-28 21:00:00+00'
    AND rev_timestamp <  TIMESTAMPTZ '2026-03-01 03:00:00+00'
    AND user_is_bot
  GROUP BY 1, 2
)
SELECT s.time_start, s.time_start + INTERVAL 1 HOUR AS time_end,
       coalesce(list({'domain': c.domain, 'created_by_bots': c.c} ORDER BY c.domain)
                FILTER (WHERE c.domain IS NOT NULL), []) AS statistics
FROM slots s LEFT JOIN counts c USING (time_start)
GROUP BY 1, 2
"""
