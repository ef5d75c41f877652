"""Jobs over the message log: decode, quarantine, publish, land, fan out, report.

The log is read as records identified by (log_partition, log_offset); its
arrival order is (log_time, log_partition, log_offset). Values are decoded
once per job with a declared schema and typed with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse import schema
from pagepulse.functions import records as RC
from pagepulse.operators import log_audits as LA
from pagepulse.operators import pages as PG
from pagepulse.operators import reports as R
from pagepulse.operators.repair import as_newer_records, repaired_records
from pagepulse.operators.sequence import positions
from pagepulse.plans.defaults import DEFAULT_AS_OF, DEFAULT_HOURS, DEFAULT_TOP_K, LOG_PARTITIONS
from pagepulse.session import new_run_dir
from pagepulse.sources import keyed
from pagepulse.sources.tables import distinct_records, read_page_creations, read_topic_records, table_path
from pagepulse.sources.topic import read_log, read_topic, write_topic

LOG_ORDER_FIELDS = [
    T.StructField("log_time", T.TimestampType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
]
LOG_ORDER = [f.name for f in LOG_ORDER_FIELDS]

QUARANTINE = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)


def log_records(spark: SparkSession, root: str, starting_offsets: dict[int, int] | None = None) -> DataFrame:
    return read_topic(spark, table_path(root, "topic_records"), starting_offsets)


def log_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid log records as canonical rows, copies included.

    Copies of a record are equal, so they are removed after the decoding and
    filtering of a job: then the few typed columns are shuffled instead of
    every payload.
    """
    return RC.decode_records(read_topic_records(spark, root))


def run_read_topic(spark: SparkSession, root: str, starting_offsets: dict[int, int] | None = None) -> DataFrame:
    """Log records from the given starting offsets per partition, earliest by default."""
    return log_records(spark, root, starting_offsets)


def run_decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid log records as canonical rows with their log position."""
    return distinct_records(log_events(spark, root))


def run_topic_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Log records that cannot become rows, with the first failing reason."""
    return distinct_records(RC.topic_rejects(read_topic_records(spark, root)))


def run_encode_records(spark: SparkSession, root: str) -> DataFrame:
    """Canonical rows rendered as log records (key and flat JSON value)."""
    return RC.encode_records(read_page_creations(spark, root))


def publish(events: DataFrame, sink: str, partitions: int = LOG_PARTITIONS, batch_id: str | None = None) -> None:
    """Append canonical rows to the log, keyed by page id.

    All records of a page go to one partition, and the offset is the
    arrival sequence, so offsets grow with ``seq`` inside a partition
    without a global renumbering.
    """
    write_topic(RC.as_log_records(events, partitions, "seq"), sink, batch_id)


def run_publish_page_events(spark: SparkSession, root: str, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Append the page-creation rows to a new log and read the log back."""
    sink = new_run_dir(spark, "page_log")
    publish(read_page_creations(spark, root), sink, partitions)
    return read_log(spark, sink).select(
        F.col("log_offset").alias("seq"), "log_partition", "log_offset", "msg_key", "msg_value"
    )


def run_topic_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    return LA.partition_offsets(log_records(spark, root))


def run_topic_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return LA.retry_duplicates(log_records(spark, root))


def run_topic_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    return LA.arrival_delay(read_topic_records(spark, root))


def run_hourly_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and tail arrival delay of valid log records per domain and event hour."""
    return LA.delay_percentiles(read_topic_records(spark, root))


def run_topic_key_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return LA.key_mismatches(read_topic_records(spark, root))


def run_hourly_report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Hourly domain counts that changed after their first report, and records too late for any."""
    decoded = RC.decode_values(read_topic_records(spark, root)).where(F.col("reason").isNull())
    return LA.report_restatements(distinct_records(decoded.select(*LOG_ORDER, "domain", "rev_timestamp")))


def quarantine(decoded: DataFrame, folder: str, batch_id: str | None = None) -> None:
    """Write invalid records with their reason and raw text to a quarantine, each once."""
    rejects = distinct_records(decoded.where(F.col("reason").isNotNull()).select(*[f.name for f in QUARANTINE.fields]))
    keyed.append_batch(rejects, folder, batch_id or keyed.new_batch_id())


LANDED = T.StructType(
    [f for f in schema.PAGE_CREATIONS.fields] + [T.StructField("event_date", T.DateType())]
)


def land(decoded: DataFrame, dest: str) -> None:
    """Write valid records as a typed table partitioned by event date.

    ``seq`` is the 1-based arrival position among valid records, numbered
    by ordered buckets of log time (no single-task sort). The numbering
    depends only on the log's contents, so a rerun writes the same table.
    """
    valid = distinct_records(decoded.where(F.col("reason").isNull()))
    numbered = positions(valid, LOG_ORDER, name="seq")
    rows = numbered.select(
        *[f.name for f in schema.PAGE_CREATIONS.fields], F.to_date("rev_timestamp").alias("event_date")
    )
    keyed.append_batch(rows, dest, keyed.new_batch_id(), partition_by=["event_date"], sort_by=["seq"])


def typed_records(records: DataFrame) -> DataFrame:
    """Log records as typed columns in place of their payload, with the ``reason`` of invalid ones.

    Only invalid records keep their text. Stored copies of a record stay, since
    removing them here would shuffle every text.
    """
    raw = F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")
    return RC.decode_values(records).select(*LOG_ORDER, *RC.EVENT_COLUMNS, "reason", raw)


def stage_decoded(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Decode the log once into a written table of typed columns that later steps read.

    The write cuts the lineage: a lost executor later recomputes from
    these files, not from the JSON, and each JSON value is parsed once.
    """
    typed_records(records).write.parquet(folder)
    return spark.read.parquet(folder)


def run_land_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Land the log as a typed page-creation table; invalid records are quarantined."""
    run = new_run_dir(spark, "landed")
    decoded = stage_decoded(spark, read_topic_records(spark, root), f"{run}/decoded")
    quarantine(decoded, f"{run}/quarantine")
    land(decoded, f"{run}/page_creations")
    return keyed.read_batches(spark, f"{run}/page_creations", LANDED).drop(keyed.BATCH_COLUMN)


REPAIRED = T.StructType([*schema.TOPIC_RECORDS.fields, T.StructField("repaired", T.BooleanType())])


def repair_log(spark: SparkSession, records: DataFrame, sink: str) -> None:
    """Write a log anew with the records of its old producer repaired; invalid records are left out.

    Records are parsed once into a written table of typed columns, which is
    read for the accounts and for the records.
    """
    decoded = RC.decode_values(records, mend_old=True).where(F.col("reason").isNull())
    staged = new_run_dir(spark, "decoded")
    decoded.select("log_partition", "log_offset", "log_time", *RC.EVENT_COLUMNS, "old").write.parquet(staged)
    events = distinct_records(spark.read.parquet(staged))
    rows = as_newer_records(repaired_records(events))
    keyed.append_batch(rows, sink, keyed.new_batch_id(), partition_by=["log_partition"], sort_by=["log_partition", "log_offset"])


def run_repair_old_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Repair the log into a new one and read that back."""
    sink = new_run_dir(spark, "repaired_log")
    repair_log(spark, read_topic_records(spark, root), sink)
    rows = keyed.read_batches(spark, sink, REPAIRED).select("log_partition", "log_offset", "msg_value", "repaired")
    return RC.decode_values(rows).select("log_partition", "log_offset", *RC.EVENT_COLUMNS, "repaired")


def log_tables() -> list[PG.KeyedTable]:
    """The three page tables ordered by log arrival."""
    return [t.ordered_by(LOG_ORDER_FIELDS) for t in PG.TABLES]


TABLE_LABELS = {"pages_by_domain": "by_domain", "pages_by_user": "by_user", "pages_by_timestamp": "by_timestamp"}

TABLE_ROWS_COLUMNS = ["table_name", "page_id", "domain", "user_id", "rev_timestamp", "page_title", "user_is_bot"]


def tables_as_rows(spark: SparkSession, tables: list[PG.KeyedTable], roots: dict[str, str], extra: list[str] | None = None) -> DataFrame:
    """The latest rows of the three tables as one frame with a table_name column."""
    extra = extra or []
    frames = []
    for t in tables:
        df = PG.read_table(spark, t, roots[t.name], columns=[c for c in [*TABLE_ROWS_COLUMNS, *extra] if c in t.columns])
        cols = []
        for c in TABLE_ROWS_COLUMNS[1:]:
            if c in df.columns:
                cols.append(F.col(c))
            else:
                dtype = {"domain": "string", "page_title": "string", "user_is_bot": "boolean"}[c]
                cols.append(F.lit(None).cast(dtype).alias(c))
        frames.append(df.select(F.lit(TABLE_LABELS[t.name]).alias("table_name"), *cols, *extra))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fan_out(decoded: DataFrame, tables: list[PG.KeyedTable], roots: dict[str, str], batch_id: str | None = None) -> None:
    """Upsert every valid record into each of the tables."""
    valid = decoded.where(F.col("reason").isNull())
    for t in tables:
        PG.upsert(valid, t, roots[t.name], batch_id)


def run_build_page_tables(spark: SparkSession, root: str) -> DataFrame:
    """Decode the log, quarantine invalid records and upsert the three tables.

    The decoded log is written once and read by the three upserts, so the
    JSON is parsed a single time.
    """
    run = new_run_dir(spark, "page_tables")
    decoded = stage_decoded(spark, read_topic_records(spark, root), f"{run}/decoded")
    quarantine(decoded, f"{run}/quarantine")
    tables = log_tables()
    roots = {t.name: f"{run}/{t.name}" for t in tables}
    fan_out(decoded, tables, roots)
    return tables_as_rows(spark, tables, roots)


def _report_from_json(spark: SparkSession, report: DataFrame, struct: T.StructType, folder: str) -> DataFrame:
    """Render a report as JSON documents, store them and parse them back.

    What comes back is what a client of the JSON reply would see.
    """
    R.results_as_json(report).write.text(folder)
    return spark.read.schema(struct).option("timestampFormat", schema.EVENT_TIME_FORMAT).json(folder)


DOMAIN_REPORT = T.StructType(
    [
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("statistics", T.ArrayType(T.MapType(T.StringType(), T.LongType()))),
    ]
)
BOT_REPORT = T.StructType(
    [
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("statistics", T.ArrayType(R.BOT_ITEM)),
    ]
)
TOP_USERS_REPORT = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("page_title", T.StringType()),
    ]
)


def run_domain_hourly_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS) -> DataFrame:
    """The hourly domain report answered from the log, as JSON and parsed back."""
    events = distinct_records(R.in_trailing_hours(log_events(spark, root), as_of, hours))
    report = R.nest_domain_report(R.hourly_domain_counts(events, as_of, hours), as_of, hours)
    return _report_from_json(spark, report, DOMAIN_REPORT, new_run_dir(spark, "domain_report"))


def run_bot_hourly_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS) -> DataFrame:
    """The hourly bot report answered from the log, as JSON and parsed back."""
    events = distinct_records(R.in_trailing_hours(log_events(spark, root), as_of, hours))
    report = R.nest_bot_report(R.hourly_bot_counts(events, as_of, hours), as_of, hours)
    return _report_from_json(spark, report, BOT_REPORT, new_run_dir(spark, "bot_report"))


def run_top_users_report(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """The top-users report answered from the log, as JSON and parsed back."""
    events = distinct_records(log_events(spark, root))
    report = R.top_user_pages(events, as_of, hours, k, titles="all", ident=("log_partition", "log_offset"))
    return _report_from_json(spark, report, TOP_USERS_REPORT, new_run_dir(spark, "top_users_report"))


# DuckDB statement of the decoding rules, shared by the SQL checks below:
# one row per (log_partition, log_offset) with typed fields and a reason.
DECODED_LOG_SQL = """
WITH recs AS (
  SELECT DISTINCT ON (log_partition, log_offset) * FROM topic_records
), raw AS (
  SELECT *, decode(msg_value) AS raw FROM recs
), valid AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS j FROM raw
), parsed AS (
  SELECT *,
         coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         json_extract_string(j, '$.domain') AS j_domain,
         json_extract_string(j, '$.rev_timestamp') AS j_ts,
         json_extract_string(j, '$.page_title') AS j_title,
         json_extract_string(j, '$.page_id') AS j_page,
         json_extract_string(j, '$.user_id') AS j_user,
         json_extract_string(j, '$.user_is_bot') AS j_bot,
         json_extract_string(j, '$.user_name') AS j_name
  FROM valid
), typed AS (
  SELECT log_partition, log_offset, log_time, msg_key, msg_value, raw, is_object,
         CASE WHEN is_object THEN j_domain END AS domain,
         CASE WHEN is_object AND regexp_full_match(j_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(j_ts, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END AS rev_timestamp,
         CASE WHEN is_object THEN j_title END AS page_title,
         CASE WHEN is_object AND regexp_full_match(j_page, '-?[0-9]+') THEN TRY_CAST(j_page AS BIGINT) END AS page_id,
         CASE WHEN is_object AND regexp_full_match(j_user, '-?[0-9]+') THEN TRY_CAST(j_user AS BIGINT) END AS user_id,
         CASE WHEN is_object THEN j_name END AS user_name,
         coalesce(is_object AND lower(j_bot) = 'true', false) AS user_is_bot
  FROM parsed
)
SELECT *,
       CASE WHEN msg_value IS NULL THEN 'empty_value'
            WHEN NOT coalesce(is_object, false) THEN 'malformed_json'
            WHEN domain IS NULL THEN 'missing_domain'
            WHEN page_id IS NULL THEN 'missing_page_id'
            WHEN rev_timestamp IS NULL THEN 'bad_timestamp' END AS reason
FROM typed
"""

READ_TOPIC_SQL = """
SELECT DISTINCT ON (log_partition, log_offset) log_partition, log_offset, log_time, msg_key, msg_value
FROM topic_records
"""

DECODE_RECORDS_SQL = f"""
SELECT log_partition, log_offset, domain, rev_timestamp, page_title, page_id, user_id, user_name, user_is_bot
FROM ({DECODED_LOG_SQL}) WHERE reason IS NULL
"""

TOPIC_REJECTS_SQL = f"""
SELECT log_partition, log_offset, reason, raw FROM ({DECODED_LOG_SQL}) WHERE reason IS NOT NULL
"""

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT log_partition, count(*) AS records, min(log_offset) AS min_offset, max(log_offset) AS max_offset,
       min(log_time) AS first_time, max(log_time) AS last_time, count(msg_key) AS keyed
FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM topic_records)
GROUP BY log_partition
"""

TOPIC_RETRY_DUPLICATES_SQL = """
SELECT log_partition, msg_key, msg_value, count(*) AS copies,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM topic_records)
WHERE msg_value IS NOT NULL
GROUP BY log_partition, msg_key, msg_value HAVING count(*) >= 2
"""

TOPIC_ARRIVAL_DELAY_SQL = f"""
SELECT domain, date_trunc('hour', rev_timestamp) AS hour, count(*) AS records,
       max((epoch_us(log_time) - epoch_us(rev_timestamp)) / 1000000.0) AS max_delay_seconds,
       count(*) FILTER (WHERE (epoch_us(log_time) - epoch_us(rev_timestamp)) / 1000000.0 > 3600) AS late_records
FROM ({DECODED_LOG_SQL}) WHERE reason IS NULL
GROUP BY 1, 2
"""

TOPIC_KEY_MISMATCHES_SQL = f"""
SELECT log_partition, log_offset, decode(msg_key) AS key_text, page_id
FROM ({DECODED_LOG_SQL})
WHERE reason IS NULL AND msg_key IS NOT NULL AND decode(msg_key) <> CAST(page_id AS VARCHAR)
"""

LAND_TOPIC_RECORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY log_time, log_partition, log_offset) AS seq,
       domain, rev_timestamp, page_title, page_id, user_id, user_name, user_is_bot,
       CAST(rev_timestamp AS DATE) AS event_date
FROM ({DECODED_LOG_SQL}) WHERE reason IS NULL
"""

BUILD_PAGE_TABLES_SQL = f"""
WITH v AS (
  SELECT *, (log_time, log_partition, log_offset) AS arrival FROM ({DECODED_LOG_SQL}) WHERE reason IS NULL
)
SELECT 'by_domain' AS table_name, page_id, domain, arg_max_null(user_id, arrival) AS user_id,
       arg_max_null(rev_timestamp, arrival) AS rev_timestamp, arg_max_null(page_title, arrival) AS page_title,
       arg_max_null(user_is_bot, arrival) AS user_is_bot
FROM v GROUP BY page_id, domain
UNION ALL
SELECT 'by_user', page_id, arg_max_null(domain, arrival), user_id,
       arg_max_null(rev_timestamp, arrival), CAST(NULL AS VARCHAR), arg_max_null(user_is_bot, arrival)
FROM v WHERE user_id IS NOT NULL GROUP BY page_id, user_id
UNION ALL
SELECT 'by_timestamp', page_id, CAST(NULL AS VARCHAR), arg_max_null(user_id, arrival),
       rev_timestamp, arg_max_null(page_title, arrival), CAST(NULL AS BOOLEAN)
FROM v GROUP BY page_id, rev_timestamp
"""

TOP_USERS_REPORT_SQL = f"""
WITH v AS (SELECT * FROM ({DECODED_LOG_SQL}) WHERE reason IS NULL),
counts AS (
  SELECT user_id, count(*) AS c FROM v
  WHERE user_id IS NOT NULL
    AND rev_timestamp >= TIMESTAMPTZ '2026-02-28 21:00:00+00' AND rev_timestamp < TIMESTAMPTZ '2026-03-01 03:00:00+00'
  GROUP BY user_id
), kept AS (
  SELECT user_id FROM (SELECT user_id, dense_rank() OVER (ORDER BY c DESC) AS r FROM counts) WHERE r <= 20
)
SELECT v.log_partition, v.log_offset, v.user_name, v.user_id,
       TIMESTAMPTZ '2026-02-28 21:00:00+00' AS time_start, TIMESTAMPTZ '2026-03-01 03:00:00+00' AS time_end,
       v.page_title
FROM v JOIN kept USING (user_id)
"""

DOMAIN_HOURLY_REPORT_SQL = f"""
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-28 21:00:00+00', TIMESTAMPTZ '2026-03-01 02:00:00+00',
                                INTERVAL 1 HOUR)) AS time_start
), counts AS (
  SELECT date_trunc('hour', rev_timestamp) AS time_start, domain, count(*) AS c
  FROM ({DECODED_LOG_SQL})
  WHERE reason IS NULL
    AND rev_timestamp >= TIMESTAMPTZ '2026-02-28 21:00:00+00'
    AND rev_timestamp <  TIMESTAMPTZ '2026-03-01 03:00:00+00'
  GROUP BY 1, 2
)
SELECT s.time_start, s.time_start + INTERVAL 1 HOUR AS time_end,
       coalesce(list(map([c.domain], [c.c]) ORDER BY c.domain) FILTER (WHERE c.domain IS NOT NULL), []) AS statistics
FROM slots s LEFT JOIN counts c USING (time_start)
GROUP BY 1, 2
"""

BOT_HOURLY_REPORT_SQL = f"""
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-28 21:00:00+00', TIMESTAMPTZ '2026-03-01 02:00:00+00',
                                INTERVAL 1 HOUR)) AS time_start
), counts AS (
  SELECT date_trunc('hour', rev_timestamp) AS time_start, domain, count(*) AS c
  FROM ({DECODED_LOG_SQL})
  WHERE reason IS NULL AND user_is_bot
    AND rev_timestamp >= TIMESTAMPTZ '2026-02-28 21:00:00+00'
    AND rev_timestamp <  TIMESTAMPTZ '2026-03-01 03:00:00+00'
  GROUP BY 1, 2
)
SELECT s.time_start, s.time_start + INTERVAL 1 HOUR AS time_end,
       coalesce(list({{'domain': c.domain, 'created_by_bots': c.c}} ORDER BY c.domain)
                FILTER (WHERE c.domain IS NOT NULL), []) AS statistics
FROM slots s LEFT JOIN counts c USING (time_start)
GROUP BY 1, 2
"""

REPAIR_OLD_LOG_RECORDS_SQL = """
WITH recs AS (
  SELECT DISTINCT ON (log_partition, log_offset) *, decode(msg_value) AS raw FROM topic_records
), valid AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS j FROM recs
), parsed AS (
  SELECT *, json_type(j, '$.user_name') IS NULL AS old,
         CASE WHEN json_type(j, '$.user_name') IS NULL THEN '[}]*' ELSE '' END AS braces
  FROM valid WHERE json_type(j) = 'OBJECT'
), typed AS (
  SELECT log_partition, log_offset, log_time, old,
         json_extract_string(j, '$.domain') AS domain,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.rev_timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(json_extract_string(j, '$.rev_timestamp'), '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END AS rev_timestamp,
         json_extract_string(j, '$.page_title') AS page_title,
         TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.page_id'), '^(-?[0-9]+)' || braces || '$', 1), '') AS BIGINT) AS page_id,
         TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.user_id'), '^(-?[0-9]+)' || braces || '$', 1), '') AS BIGINT) AS user_id,
         json_extract_string(j, '$.user_name') AS user_name,
         coalesce(lower(json_extract_string(j, '$.user_is_bot')) = 'true', false) AS user_is_bot
  FROM parsed
), good AS (
  SELECT * FROM typed WHERE domain IS NOT NULL AND page_id IS NOT NULL AND rev_timestamp IS NOT NULL
), known AS (
  SELECT user_id AS account, arg_max_null(user_name, (log_time, log_partition, log_offset)) AS name,
         arg_max(user_is_bot, (log_time, log_partition, log_offset)) AS is_bot
  FROM good WHERE NOT old AND user_id IS NOT NULL GROUP BY user_id
)
SELECT log_partition, log_offset, domain, rev_timestamp, page_title, page_id, user_id,
       CASE WHEN old THEN name ELSE user_name END AS user_name,
       CASE WHEN old THEN coalesce(is_bot, false) ELSE user_is_bot END AS user_is_bot, old AS repaired
FROM good LEFT JOIN known ON user_id = account
"""

HOURLY_REPORT_RESTATEMENTS_SQL = f"""
WITH v AS (
  SELECT date_trunc('hour', rev_timestamp) AS hour, domain, log_time FROM ({DECODED_LOG_SQL}) WHERE reason IS NULL
)
SELECT hour, domain, count(*) FILTER (WHERE log_time < hour + INTERVAL 1 HOUR) AS first_count,
       count(*) FILTER (WHERE log_time < hour + INTERVAL 7 HOUR) AS last_count, count(*) AS final_count
FROM v GROUP BY hour, domain HAVING first_count <> final_count
"""
