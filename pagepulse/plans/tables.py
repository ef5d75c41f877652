"""Jobs that write the keyed page tables and answer lookups from them.

Every job writes its tables into a fresh folder under the shared working
folder (``spark.checkpoint.dir``) and reads them back, so a lookup always
goes through the keyed table, never the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import pages as PG
from pagepulse.operators.page_audits import duplicate_titles, stale_rows
from pagepulse.operators.versions import state_versions
from pagepulse.plans.defaults import (
    DEFAULT_DOMAIN,
    DEFAULT_END_DATE,
    DEFAULT_START_DATE,
    DEFAULT_USER_ID,
)
from pagepulse.session import new_run_dir
from pagepulse.sources import keyed
from pagepulse.sources.tables import read_page_creations


def build_table(spark: SparkSession, root: str, table: PG.KeyedTable) -> str:
    """Upsert the whole page-creation log into a new keyed table; its folder."""
    table_root = new_run_dir(spark, table.name)
    PG.upsert(read_page_creations(spark, root), table, table_root)
    return table_root


def run_upsert_pages_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """pages_by_domain written from the log and read back."""
    return PG.read_table(spark, PG.BY_DOMAIN, build_table(spark, root, PG.BY_DOMAIN), compacted=True)


def run_upsert_pages_by_user(spark: SparkSession, root: str) -> DataFrame:
    """pages_by_user written from the log and read back."""
    return PG.read_table(spark, PG.BY_USER, build_table(spark, root, PG.BY_USER), compacted=True)


def run_upsert_pages_by_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """pages_by_timestamp written from the log, by event date, and read back."""
    return PG.read_table(spark, PG.BY_TIMESTAMP, build_table(spark, root, PG.BY_TIMESTAMP), compacted=True)


def run_page_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state that the rows of pages_by_domain ever had, with the arrivals between which it held."""
    state = ["rev_timestamp", "page_title", "user_id", "user_is_bot"]
    return state_versions(read_page_creations(spark, root), PG.BY_DOMAIN.key, "seq", state)


def run_duplicate_page_titles(spark: SparkSession, root: str) -> DataFrame:
    """Pages of one domain with the same title apart from case and spacing, as candidates for merging."""
    return duplicate_titles(read_page_creations(spark, root))


def run_stale_page_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows under former creators and times that pages left behind when they were created again."""
    return stale_rows(read_page_creations(spark, root))


def run_distinct_domains(spark: SparkSession, root: str) -> DataFrame:
    return PG.distinct_domains(spark, build_table(spark, root, PG.BY_DOMAIN))


def run_user_page_ids(spark: SparkSession, root: str, user_id: int = DEFAULT_USER_ID) -> DataFrame:
    return PG.user_page_ids(spark, build_table(spark, root, PG.BY_USER), user_id)


def run_domain_page_count(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    return PG.domain_page_count(spark, build_table(spark, root, PG.BY_DOMAIN), domain)


def run_domain_page_counts(spark: SparkSession, root: str) -> DataFrame:
    return PG.domain_page_counts(spark, build_table(spark, root, PG.BY_DOMAIN))


def run_page_by_id(spark: SparkSession, root: str, page_id: int | None = None) -> DataFrame:
    """Lookup of one page by id. Without an id, the smallest id held by two
    or more domains is looked up, the case the lowest-domain rule decides."""
    table_root = build_table(spark, root, PG.BY_DOMAIN)
    if page_id is None:
        page_id = _ambiguous_page_id(spark, table_root)
    return PG.page_by_id(spark, table_root, page_id)


def _ambiguous_page_id(spark: SparkSession, table_root: str) -> int:
    rows = PG.read_stored(spark, PG.BY_DOMAIN, table_root)
    shared = (
        rows.groupBy("page_id")
        .agg(F.count_distinct("domain").alias("n"))
        .where(F.col("n") >= 2)
        .agg(F.min("page_id"))
        .first()[0]
    )
    if shared is not None:
        return int(shared)
    return int(rows.agg(F.min("page_id")).first()[0] or 0)


def run_user_page_counts(
    spark: SparkSession,
    root: str,
    start_date: str = DEFAULT_START_DATE,
    end_date: str = DEFAULT_END_DATE,
) -> DataFrame:
    table_root = build_table(spark, root, PG.BY_TIMESTAMP)
    return PG.user_page_counts(spark, table_root, start_date, end_date, compacted=True)


def run_user_page_list_chunks(spark: SparkSession, root: str, chunk_size: int = 1000) -> DataFrame:
    """Every account's sorted page ids in bounded chunks, from pages_by_user."""
    return PG.user_page_list_chunks(spark, build_table(spark, root, PG.BY_USER), chunk_size)


def seq_cut_points(events: DataFrame, fractions: list[float]) -> list[int]:
    """Cut points at fractions of the highest seq (one small aggregate)."""
    top = events.agg(F.max("seq")).first()[0] or 0
    return [int(top * f) for f in fractions]


def run_merge_page_table_batches(
    spark: SparkSession, root: str, cuts: list[int] | None = None, replay: int = 1
) -> DataFrame:
    """Merge the log into pages_by_domain batch by batch, replay one batch,
    compact to a new location and read the compacted table back."""
    events = read_page_creations(spark, root)
    if cuts is None:
        cuts = seq_cut_points(events, [1 / 3, 2 / 3])
    bounds = [None, *cuts, None]
    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("seq") < F.lit(hi))
        batches.append(events.where(cond))
    table_root = new_run_dir(spark, "pages_by_domain")
    for epoch, batch in enumerate(batches):
        PG.upsert(batch, PG.BY_DOMAIN, table_root, keyed.new_batch_id(epoch))
    if batches:
        replayed = min(replay, len(batches) - 1)
        PG.upsert(batches[replayed], PG.BY_DOMAIN, table_root, keyed.new_batch_id(replayed))
    compacted = keyed.compact(
        spark,
        table_root,
        new_run_dir(spark, "pages_by_domain_compacted"),
        PG.BY_DOMAIN.struct,
        PG.BY_DOMAIN.key,
        ["seq"],
        PG.BY_DOMAIN.partition_by,
        PG.BY_DOMAIN.sort_by,
    )
    return PG.read_table(spark, PG.BY_DOMAIN, compacted, compacted=True)


def run_page_table_changes(spark: SparkSession, root: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Keys inserted or replaced by the arrivals with ``a <= seq < b``.

    Without cut points, the batch spans the arrivals between half and
    three fifths of the highest seq.
    """
    events = read_page_creations(spark, root)
    if a is None or b is None:
        a, b = seq_cut_points(events, [0.5, 0.6])
    return PG.key_changes(events, a, b)


def run_page_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return PG.key_conflicts(read_page_creations(spark, root))


UPSERT_PAGES_BY_DOMAIN_SQL = """
SELECT page_id, domain,
       arg_max_null(rev_timestamp, seq) AS rev_timestamp,
       arg_max_null(page_title, seq) AS page_title,
       arg_max_null(user_id, seq) AS user_id,
       arg_max_null(user_is_bot, seq) AS user_is_bot,
       max(seq) AS seq
FROM page_creations GROUP BY page_id, domain
"""

UPSERT_PAGES_BY_USER_SQL = """
SELECT page_id, user_id,
       arg_max_null(domain, seq) AS domain,
       arg_max_null(rev_timestamp, seq) AS rev_timestamp,
       arg_max_null(user_is_bot, seq) AS user_is_bot,
       max(seq) AS seq
FROM page_creations WHERE user_id IS NOT NULL GROUP BY page_id, user_id
"""

UPSERT_PAGES_BY_TIMESTAMP_SQL = """
SELECT page_id, rev_timestamp,
       arg_max_null(page_title, seq) AS page_title,
       arg_max_null(user_id, seq) AS user_id,
       arg_max_null(user_name, seq) AS user_name,
       CAST(rev_timestamp AS DATE) AS event_date,
       max(seq) AS seq
FROM page_creations GROUP BY page_id, rev_timestamp
"""

DISTINCT_DOMAINS_SQL = "SELECT DISTINCT domain FROM page_creations"

USER_PAGE_IDS_SQL = "SELECT DISTINCT page_id FROM page_creations WHERE user_id = 1001"

DOMAIN_PAGE_COUNT_SQL = """
SELECT count(DISTINCT page_id) AS page_count
FROM page_creations WHERE domain = 'media.commonshelf.example'
"""

DOMAIN_PAGE_COUNTS_SQL = """
SELECT domain, count(DISTINCT page_id) AS page_count FROM page_creations GROUP BY domain
"""

PAGE_BY_ID_SQL = """
WITH t AS (
  SELECT page_id, domain, arg_max_null(page_title, seq) AS title, arg_max_null(user_id, seq) AS user_id
  FROM page_creations GROUP BY page_id, domain
), shared AS (
  SELECT min(page_id) AS page_id FROM (
    SELECT page_id FROM t GROUP BY page_id HAVING count(*) >= 2)
)
SELECT page_id, title, CAST(NULL AS VARCHAR) AS content, user_id, domain
FROM t WHERE page_id = (SELECT page_id FROM shared)
ORDER BY domain LIMIT 1
"""

USER_PAGE_COUNTS_SQL = """
WITH t AS (
  SELECT page_id, rev_timestamp,
         arg_max_null(user_id, seq) AS user_id, arg_max_null(user_name, seq) AS user_name, max(seq) AS seq
  FROM page_creations GROUP BY page_id, rev_timestamp
)
SELECT user_id, arg_max_null(user_name, seq) AS name, count(*) AS page_count
FROM t
WHERE CAST(rev_timestamp AS DATE) BETWEEN DATE '2026-02-28' AND DATE '2026-03-01'
  AND user_id IS NOT NULL
GROUP BY user_id
"""

PAGE_KEY_CONFLICTS_SQL = """
SELECT page_id, domain, count(*) AS records, count(DISTINCT page_title) AS distinct_titles,
       max(seq) AS winning_seq, arg_max_null(page_title, seq) AS winning_title,
       min(rev_timestamp) AS earliest_time, max(rev_timestamp) AS latest_time
FROM page_creations GROUP BY page_id, domain HAVING count(*) >= 2
"""

USER_PAGE_LIST_CHUNKS_SQL = """
SELECT user_id, CAST((rn - 1) // 1000 AS INTEGER) AS chunk, list(page_id ORDER BY page_id) AS page_ids, count(*) AS pages
FROM (SELECT user_id, page_id, row_number() OVER (PARTITION BY user_id ORDER BY page_id) AS rn
      FROM (SELECT DISTINCT user_id, page_id FROM page_creations WHERE user_id IS NOT NULL))
GROUP BY 1, 2
"""

PAGE_VERSION_HISTORY_SQL = """
WITH seen AS (
  SELECT *, (rev_timestamp, coalesce('t' || page_title, ''), coalesce(CAST(user_id AS VARCHAR), ''), user_is_bot) AS state FROM page_creations
), changes AS (
  SELECT * FROM seen
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY page_id, domain ORDER BY seq)
)
SELECT page_id, domain, row_number() OVER (PARTITION BY page_id, domain ORDER BY seq) AS version,
       rev_timestamp, page_title, user_id, user_is_bot, seq AS from_seq,
       lead(seq) OVER (PARTITION BY page_id, domain ORDER BY seq) AS until_seq
FROM changes
"""

DUPLICATE_PAGE_TITLES_SQL = """
WITH latest AS (
  SELECT * FROM page_creations QUALIFY row_number() OVER (PARTITION BY page_id, domain ORDER BY seq DESC) = 1
), titled AS (
  SELECT domain, page_id, page_title, lower(trim(regexp_replace(page_title, '[_ ]+', ' ', 'g'), ' ')) AS plain
  FROM latest WHERE page_title IS NOT NULL
)
SELECT domain, page_id, page_title, min(page_id) OVER same AS first_page_id, count(*) OVER same AS pages
FROM titled WINDOW same AS (PARTITION BY domain, plain) QUALIFY count(*) OVER same > 1
"""

STALE_PAGE_TABLE_ROWS_SQL = """
WITH cur AS (
  SELECT * FROM page_creations QUALIFY row_number() OVER (PARTITION BY page_id, domain ORDER BY seq DESC) = 1
), by_user AS (
  SELECT * FROM page_creations WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY page_id, user_id ORDER BY seq DESC) = 1
), by_timestamp AS (
  SELECT * FROM page_creations QUALIFY row_number() OVER (PARTITION BY page_id, rev_timestamp ORDER BY seq DESC) = 1
)
SELECT 'by_user' AS table_name, r.seq, r.page_id, r.domain, r.user_id, r.rev_timestamp, cur.seq AS current_seq
FROM by_user r JOIN cur USING (page_id, domain) WHERE r.user_id IS DISTINCT FROM cur.user_id
UNION ALL
SELECT 'by_timestamp', r.seq, r.page_id, r.domain, r.user_id, r.rev_timestamp, cur.seq
FROM by_timestamp r JOIN cur USING (page_id, domain) WHERE r.rev_timestamp <> cur.rev_timestamp
"""
