import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_root, duck
from pagepulse.plans import activity as P

EXACT = [
    ("run_hourly_domain_counts_backfill", "HOURLY_DOMAIN_COUNTS_BACKFILL_SQL"),
    ("run_bot_share_by_domain_hour", "BOT_SHARE_BY_DOMAIN_HOUR_SQL"),
    ("run_daily_domain_summary", "DAILY_DOMAIN_SUMMARY_SQL"),
    ("run_domain_rank_by_day", "DOMAIN_RANK_BY_DAY_SQL"),
    ("run_anonymous_share_by_domain", "ANONYMOUS_SHARE_BY_DOMAIN_SQL"),
    ("run_hourly_distinct_creators", "HOURLY_DISTINCT_CREATORS_SQL"),
    ("run_user_activity_span", "USER_ACTIVITY_SPAN_SQL"),
    ("run_user_name_history", "USER_NAME_HISTORY_SQL"),
    ("run_pages_in_several_domains", "PAGES_IN_SEVERAL_DOMAINS_SQL"),
    ("run_replayed_records", "REPLAYED_RECORDS_SQL"),
    ("run_late_records", "LATE_RECORDS_SQL"),
    ("run_creator_sessions", "CREATOR_SESSIONS_SQL"),
    ("run_top_users_every_hour", "TOP_USERS_EVERY_HOUR_SQL"),
    ("run_domain_volume_spikes", "DOMAIN_VOLUME_SPIKES_SQL"),
]


@pytest.mark.parametrize("job,sql", EXACT)
def test_matches_sql(spark, job, sql):
    df = getattr(P, job)(spark, data_root())
    assert_same_rows(df, getattr(P, sql))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sessions_and_late_records_other_tables(spark, sf):
    root = data_root(sf)
    assert_same_rows(P.run_creator_sessions(spark, root), P.CREATOR_SESSIONS_SQL, sf)
    assert_same_rows(P.run_late_records(spark, root), P.LATE_RECORDS_SQL, sf)


def test_approx_distinct_creators_within_bounds(spark):
    got = {(r.day, r.domain): r.approx_creators for r in P.run_approx_distinct_creators(spark, data_root()).collect()}
    exact = {(r.day, r.domain): r.creators for r in P.run_daily_domain_summary(spark, data_root()).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n == 0:
            assert got[key] == 0
        else:
            assert abs(got[key] - n) <= 0.1 * n


def test_approx_top_users_covers_heavy_hitters(spark):
    con = duck()
    exact = dict(con.execute("SELECT user_id, count(*) FROM page_creations WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r.user_id: r.est_count for r in P.run_approx_top_users(spark, data_root()).collect()}
    assert len(got) <= 40
    kth = sorted(exact.values(), reverse=True)[19]
    for u, c in exact.items():
        if c > kth + 0.002 * total:
            assert u in got
    for u, c in got.items():
        assert abs(c - exact[u]) <= 0.001 * total


def test_approx_quantiles_rank_error(spark):
    con = duck()
    counts = sorted(c for (c,) in con.execute("SELECT count(*) FROM page_creations WHERE user_id IS NOT NULL GROUP BY user_id").fetchall())
    n = len(counts)
    rows = P.run_approx_pages_per_user_quantiles(spark, data_root()).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert ranks, r
        target = r.q * n
        assert min(abs(x - target) for x in ranks) <= 0.01 * n + 1


def test_sampled_counts_calibrated(spark):
    # Kept rows per hour follow a binomial law. Hours hold a few rows at this
    # scale, where one kept row is already far from the mean, so the
    # estimate is checked where the normal bound applies: per domain over
    # all hours (for domains with n * p >= 10) and for the whole log.
    p = 0.01
    est = {(r.hour, r.domain): r.est_count for r in P.run_approx_hourly_domain_counts(spark, data_root(), p).collect()}
    exact = {(r.hour, r.domain): r.page_count for r in P.run_hourly_domain_counts_backfill(spark, data_root()).collect()}
    assert est
    assert set(est) <= set(exact)
    by_domain_est, by_domain = {}, {}
    for (h, d), n in exact.items():
        by_domain[d] = by_domain.get(d, 0) + n
        by_domain_est[d] = by_domain_est.get(d, 0.0) + est.get((h, d), 0.0)
    checked = [d for d, n in by_domain.items() if n * p >= 10]
    assert checked
    for d in checked:
        n = by_domain[d]
        assert abs(by_domain_est[d] - n) <= 5 * math.sqrt(n * (1 - p) / p)
    total = sum(exact.values())
    assert abs(sum(est.values()) - total) <= 5 * math.sqrt(total * (1 - p) / p)


def test_title_prefix_counts_match_sql(spark):
    assert_same_rows(P.run_title_prefix_counts(spark, data_root()), P.TITLE_PREFIX_COUNTS_SQL)
