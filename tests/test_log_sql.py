import math
from datetime import datetime, timezone

import pytest

from helpers import assert_same_rows, data_root, duck
from pagepulse.plans import feed as FE
from pagepulse.plans import topic as TP

CASES = [
    (TP.run_read_topic, TP.READ_TOPIC_SQL),
    (TP.run_decode_records, TP.DECODE_RECORDS_SQL),
    (TP.run_topic_rejects, TP.TOPIC_REJECTS_SQL),
    (TP.run_topic_partition_offsets, TP.TOPIC_PARTITION_OFFSETS_SQL),
    (TP.run_topic_retry_duplicates, TP.TOPIC_RETRY_DUPLICATES_SQL),
    (TP.run_topic_arrival_delay, TP.TOPIC_ARRIVAL_DELAY_SQL),
    (TP.run_topic_key_mismatches, TP.TOPIC_KEY_MISMATCHES_SQL),
    (TP.run_land_topic_records, TP.LAND_TOPIC_RECORDS_SQL),
    (TP.run_build_page_tables, TP.BUILD_PAGE_TABLES_SQL),
    (TP.run_top_users_report, TP.TOP_USERS_REPORT_SQL),
    (TP.run_domain_hourly_report, TP.DOMAIN_HOURLY_REPORT_SQL),
    (TP.run_bot_hourly_report, TP.BOT_HOURLY_REPORT_SQL),
    (FE.run_read_feed_lines, FE.READ_FEED_LINES_SQL),
    (FE.run_feed_payloads, FE.FEED_PAYLOADS_SQL),
    (FE.run_parse_feed_payloads, FE.PARSE_FEED_PAYLOADS_SQL),
    (FE.run_feed_rejects, FE.FEED_REJECTS_SQL),
    (FE.run_feed_resent_events, FE.FEED_RESENT_EVENTS_SQL),
    (FE.run_feed_connection_health, FE.FEED_CONNECTION_HEALTH_SQL),
    (FE.run_feed_line_kinds, FE.FEED_LINE_KINDS_SQL),
    (FE.run_extract_text_fields, FE.EXTRACT_TEXT_FIELDS_SQL),
    (FE.run_extract_scalar_fields, FE.EXTRACT_SCALAR_FIELDS_SQL),
    (FE.run_ingest_feed_to_topic, FE.PARSE_FEED_PAYLOADS_SQL),
    (FE.run_feed_to_page_tables, FE.FEED_TO_PAGE_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, sf):
    assert_same_rows(job(spark, data_root(sf)), sql, sf)


def _naive_utc(t: datetime) -> datetime:
    return t.astimezone(timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_delay_percentiles_match_exact_ranks(spark, sf):
    # Brute force: every group's delays, sorted, from the log decoding rules in SQL.
    exact = {
        (d, _naive_utc(h)): v
        for d, h, v in duck(sf).execute(f"""
            SELECT domain, date_trunc('hour', rev_timestamp),
                   list((epoch_us(log_time) - epoch_us(rev_timestamp)) / 1000000.0 ORDER BY log_time, rev_timestamp)
            FROM ({TP.DECODED_LOG_SQL}) WHERE reason IS NULL GROUP BY 1, 2
        """).fetchall()
    }
    rows = TP.run_hourly_delay_percentiles(spark, data_root(sf)).collect()
    assert rows and len(rows) == len(exact)
    for r in rows:
        values = sorted(exact[(r.domain, _naive_utc(r.hour))])
        n = len(values)
        assert r.records == n
        for q, got in ((0.5, r.median_delay_seconds), (0.99, r.p99_delay_seconds)):
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, abs_tol=1e-6)]
            assert ranks, (r, q)
            assert min(abs(x - q * n) for x in ranks) <= n / 10_000 + 1, (r, q)
