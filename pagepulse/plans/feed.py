"""Jobs over the captured feed: parse, validate, audit and ingest.

Ingest turns accepted payload lines into log records keyed by page id:
the partition is chosen by page id, the offset is the line id (so log
order is receipt order inside a partition) and the log time is the time
the line was received. Rejected lines go to a quarantine with their reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions import feed as FD
from pagepulse.functions import records as RC
from pagepulse.operators import log_audits as LA
from pagepulse.plans.defaults import LOG_PARTITIONS
from pagepulse.plans.topic import tables_as_rows
from pagepulse.operators import pages as PG
from pagepulse.session import new_run_dir
from pagepulse.sources import keyed
from pagepulse.sources.tables import read_feed_lines
from pagepulse.sources.topic import read_log, write_topic

TEXT_FIELDS = ["domain", "rev_timestamp", "page_title", "user_text"]
SCALAR_FIELDS = ["page_id", "user_id", "user_is_bot"]

FEED_QUARANTINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def run_read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every captured line under the declared schema; line_id restores receipt order."""
    return read_feed_lines(spark, root).select("line_id", "connection_id", "line_text")


def run_feed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return FD.feed_payloads(read_feed_lines(spark, root))


def run_parse_feed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return FD.parse_feed_payloads(read_feed_lines(spark, root))


def run_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return FD.feed_rejects(read_feed_lines(spark, root))


def run_extract_text_fields(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    return FD.extract_text_fields(FD.feed_payloads(read_feed_lines(spark, root)), names or TEXT_FIELDS)


def run_extract_scalar_fields(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    return FD.extract_scalar_fields(FD.feed_payloads(read_feed_lines(spark, root)), names or SCALAR_FIELDS)


def run_feed_line_kinds(spark: SparkSession, root: str) -> DataFrame:
    return LA.feed_line_kinds(read_feed_lines(spark, root))


def run_feed_resent_events(spark: SparkSession, root: str) -> DataFrame:
    return LA.resent_events(read_feed_lines(spark, root))


def run_feed_connection_health(spark: SparkSession, root: str) -> DataFrame:
    """Health of every feed connection: span, volume, rejects, resends, cut-off end."""
    return LA.connection_health(read_feed_lines(spark, root))


def run_feed_received_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of feed offsets received without a gap, to see what has to be fetched again."""
    return LA.received_ranges(read_feed_lines(spark, root))


def ingest(
    lines: DataFrame, log_sink: str, quarantine: str, partitions: int = LOG_PARTITIONS, batch_id: str | None = None, staging: str | None = None
) -> None:
    """Append accepted payload lines to the log and rejects to the quarantine.

    Both writes share one batch id, so a replayed batch is recognisable in
    both places; readers see each line once either way. Each payload is parsed
    once: the parsed lines are written to the folder ``staging`` and read from
    there. Without it, for micro-batches, they are kept in memory and on local
    disk, and a lost block is parsed again.
    """
    spark = lines.sparkSession
    parsed = FD.parse_payloads(FD.payload_lines(lines)).drop("line_text", "connection_id")
    if staging:
        payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
        parsed.withColumn("payload", payload).write.parquet(staging)
        parsed = spark.read.parquet(staging)
    else:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = batch_id or keyed.new_batch_id()
        accepted = parsed.where(F.col("reason").isNull())
        write_topic(RC.as_log_records(accepted, partitions, "line_id", "received_at"), log_sink, batch)
        rejects = parsed.where(F.col("reason").isNotNull()).select("line_id", "reason", "payload")
        keyed.append_batch(rejects, quarantine, batch)
    finally:
        if not staging:
            parsed.unpersist()


def log_as_feed_rows(spark: SparkSession, log_sink: str) -> DataFrame:
    """The log written by ``ingest``, decoded; the offset is the line id."""
    decoded = RC.decode_records(read_log(spark, log_sink))
    return decoded.select(F.col("log_offset").alias("line_id"), *RC.EVENT_COLUMNS)


def run_ingest_feed_to_topic(spark: SparkSession, root: str, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Feed lines to a new log and quarantine; the log is read back."""
    run = new_run_dir(spark, "feed_ingest")
    ingest(read_feed_lines(spark, root), f"{run}/log", f"{run}/quarantine", partitions, staging=f"{run}/parsed")
    return log_as_feed_rows(spark, f"{run}/log").select(*FD.ACCEPTED_COLUMNS)


def feed_tables() -> list[PG.KeyedTable]:
    """The three page tables ordered by feed receipt (line id)."""
    return [t.ordered_by([T.StructField("line_id", T.LongType())]) for t in PG.TABLES]


def run_feed_to_page_tables(spark: SparkSession, root: str, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Feed lines to the log, then the log to the three keyed tables."""
    run = new_run_dir(spark, "feed_tables")
    ingest(read_feed_lines(spark, root), f"{run}/log", f"{run}/quarantine", partitions, staging=f"{run}/parsed")
    rows = log_as_feed_rows(spark, f"{run}/log")
    tables = feed_tables()
    roots = {t.name: f"{run}/{t.name}" for t in tables}
    for t in tables:
        PG.upsert(rows, t, roots[t.name])
    return tables_as_rows(spark, tables, roots, extra=["line_id"])


# DuckDB statement of the feed parsing rules, shared by the SQL checks below.
PARSED_FEED_SQL = """
WITH lines AS (
  SELECT line_id, connection_id, received_at, regexp_replace(line_text, '^data: ?', '') AS payload
  FROM feed_lines WHERE starts_with(line_text, 'data:')
), valid AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM lines
), parsed AS (
  SELECT *,
         coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         json_extract_string(j, '$.meta.domain') AS j_domain,
         json_extract_string(j, '$.meta.id') AS j_event,
         json_extract_string(j, '$.page_id') AS j_page,
         json_extract_string(j, '$.page_title') AS j_title,
         json_extract_string(j, '$.rev_timestamp') AS j_ts,
         json_extract_string(j, '$.performer.user_id') AS j_user,
         json_extract_string(j, '$.performer.user_text') AS j_name,
         json_extract_string(j, '$.performer.user_is_bot') AS j_bot
  FROM valid
), typed AS (
  SELECT line_id, connection_id, received_at, payload, is_object,
         CASE WHEN is_object THEN j_domain END AS domain,
         CASE WHEN is_object AND regexp_full_match(j_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(j_ts, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END AS rev_timestamp,
         CASE WHEN is_object THEN j_title END AS page_title,
         CASE WHEN is_object AND regexp_full_match(j_page, '-?[0-9]+') THEN TRY_CAST(j_page AS BIGINT) END AS page_id,
         CASE WHEN is_object AND regexp_full_match(j_user, '-?[0-9]+') THEN TRY_CAST(j_user AS BIGINT) END AS user_id,
         CASE WHEN is_object THEN j_name END AS user_name,
         coalesce(is_object AND lower(j_bot) = 'true', false) AS user_is_bot,
         CASE WHEN is_object THEN j_event END AS event_id
  FROM parsed
)
SELECT *,
       CASE WHEN NOT is_object THEN 'malformed_json'
            WHEN domain IS NULL OR domain = '' THEN 'missing_domain'
            WHEN page_id IS NULL THEN 'missing_page_id'
            WHEN rev_timestamp IS NULL THEN 'bad_timestamp' END AS reason
FROM typed
"""

READ_FEED_LINES_SQL = "SELECT line_id, connection_id, line_text FROM feed_lines"

FEED_PAYLOADS_SQL = """
SELECT line_id, regexp_replace(line_text, '^data: ?', '') AS payload
FROM feed_lines WHERE starts_with(line_text, 'data:')
"""

PARSE_FEED_PAYLOADS_SQL = f"""
SELECT line_id, domain, rev_timestamp, page_title, page_id, user_id, user_name, user_is_bot
FROM ({PARSED_FEED_SQL}) WHERE reason IS NULL
"""

FEED_REJECTS_SQL = f"""
SELECT line_id, reason, payload FROM ({PARSED_FEED_SQL}) WHERE reason IS NOT NULL
"""

FEED_RESENT_EVENTS_SQL = f"""
SELECT event_id, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(DISTINCT connection_id) AS connections
FROM ({PARSED_FEED_SQL}) WHERE is_object AND event_id IS NOT NULL
GROUP BY event_id HAVING count(*) >= 2
"""

FEED_LINE_KINDS_SQL = """
SELECT connection_id,
       CASE WHEN line_text = ':ok' THEN 'open'
            WHEN starts_with(line_text, ':') THEN 'comment'
            WHEN starts_with(line_text, 'event:') THEN 'event'
            WHEN starts_with(line_text, 'id:') THEN 'id'
            WHEN starts_with(line_text, 'data:') THEN 'data'
            WHEN line_text = '' THEN 'blank'
            ELSE 'other' END AS kind,
       count(*) AS lines, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM feed_lines GROUP BY 1, 2
"""

EXTRACT_TEXT_FIELDS_SQL = """
SELECT line_id,
       nullif(regexp_extract(payload, '"domain":"([^"]+)"', 1), '') AS domain,
       nullif(regexp_extract(payload, '"rev_timestamp":"([^"]+)"', 1), '') AS rev_timestamp,
       nullif(regexp_extract(payload, '"page_title":"([^"]+)"', 1), '') AS page_title,
       nullif(regexp_extract(payload, '"user_text":"([^"]+)"', 1), '') AS user_text
FROM (SELECT line_id, regexp_replace(line_text, '^data: ?', '') AS payload
      FROM feed_lines WHERE starts_with(line_text, 'data:'))
"""

EXTRACT_SCALAR_FIELDS_SQL = """
SELECT line_id,
       nullif(regexp_extract(payload, '"page_id":(?:([^",}][^,}]*)|[,}]|$)', 1), '') AS page_id,
       nullif(regexp_extract(payload, '"user_id":(?:([^",}][^,}]*)|[,}]|$)', 1), '') AS user_id,
       nullif(regexp_extract(payload, '"user_is_bot":(?:([^",}][^,}]*)|[,}]|$)', 1), '') AS user_is_bot
FROM (SELECT line_id, regexp_replace(line_text, '^data: ?', '') AS payload
      FROM feed_lines WHERE starts_with(line_text, 'data:'))
"""

FEED_TO_PAGE_TABLES_SQL = f"""
WITH v AS (SELECT * FROM ({PARSED_FEED_SQL}) WHERE reason IS NULL)
SELECT 'by_domain' AS table_name, page_id, domain, arg_max_null(user_id, line_id) AS user_id,
       arg_max_null(rev_timestamp, line_id) AS rev_timestamp, arg_max_null(page_title, line_id) AS page_title,
       arg_max_null(user_is_bot, line_id) AS user_is_bot, max(line_id) AS line_id
FROM v GROUP BY page_id, domain
UNION ALL
SELECT 'by_user', page_id, arg_max_null(domain, line_id), user_id, arg_max_null(rev_timestamp, line_id),
       CAST(NULL AS VARCHAR), arg_max_null(user_is_bot, line_id), max(line_id)
FROM v WHERE user_id IS NOT NULL GROUP BY page_id, user_id
UNION ALL
SELECT 'by_timestamp', page_id, CAST(NULL AS VARCHAR), arg_max_null(user_id, line_id), rev_timestamp,
       arg_max_null(page_title, line_id), CAST(NULL AS BOOLEAN), max(line_id)
FROM v GROUP BY page_id, rev_timestamp
"""

FEED_CONNECTION_HEALTH_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_FEED_SQL})),
first AS (
  SELECT event_id, arg_min(connection_id, line_id) AS first_connection
  FROM p WHERE is_object AND event_id IS NOT NULL GROUP BY event_id
),
per_connection AS (
  SELECT p.connection_id, count(*) AS payloads,
         count(*) FILTER (WHERE p.reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE f.first_connection IS NOT NULL AND f.first_connection <> p.connection_id) AS resent,
         coalesce(arg_max_null(p.reason, p.line_id), '') = 'malformed_json' AS ends_cut_off
  FROM p LEFT JOIN first f USING (event_id) GROUP BY p.connection_id
),
spans AS (
  SELECT connection_id, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS lines
  FROM feed_lines GROUP BY connection_id
)
SELECT s.connection_id, s.first_received, s.last_received, s.lines,
       coalesce(c.payloads, 0) AS payloads, coalesce(c.rejected, 0) AS rejected,
       coalesce(c.resent, 0) AS resent, coalesce(c.ends_cut_off, false) AS ends_cut_off
FROM spans s LEFT JOIN per_connection c USING (connection_id)
"""

FEED_RECEIVED_RANGES_SQL = """
WITH payloads AS (
  SELECT received_at, regexp_replace(line_text, '^data: ?', '') AS payload FROM feed_lines WHERE starts_with(line_text, 'data:')
), valid AS (
  SELECT received_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM payloads
), typed AS (
  SELECT json_extract_string(j, '$.meta.topic') AS topic,
         CAST(json_extract_string(j, '$.meta.partition') AS BIGINT) AS "partition",
         CAST(json_extract_string(j, '$.meta.offset') AS BIGINT) AS "offset", received_at
  FROM valid
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.meta.topic') = 'VARCHAR'
    AND json_type(j, '$.meta.partition') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.meta.offset') IN ('BIGINT', 'UBIGINT')
), numbers AS (
  SELECT topic, "partition", "offset", count(*) AS n, min(received_at) AS a, max(received_at) AS b FROM typed GROUP BY ALL
), islands AS (
  SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS island FROM numbers
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, CAST(sum(n) AS BIGINT) AS deliveries,
       min(a) AS first_received, max(b) AS last_received
FROM islands GROUP BY topic, "partition", island
"""
