"""The three keyed page tables and the lookups they answer.

Each table is a denormalised copy of the log, keyed for one kind of
lookup. The last arrival wins per key, whatever its event time:

* pages_by_domain, key (page_id, domain): domain listing, page counts per
  domain, lookup of a page by id.
* pages_by_user, key (page_id, user_id): the pages of a user; anonymous
  rows have no key and are skipped.
* pages_by_timestamp, key (page_id, rev_timestamp), laid out by event
  date: users active in a date range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse import schema
from pagepulse.operators.latest import latest_per_key
from pagepulse.sources import keyed


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table: its stored columns, key, arrival order and file layout."""

    name: str
    struct: T.StructType
    key: list[str]
    partition_by: list[str]
    sort_by: list[str]
    order: tuple[str, ...] = ("seq",)
    look_up: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]

    def ordered_by(self, fields: list[T.StructField]) -> "KeyedTable":
        """The same table with another arrival order than ``seq``.

        A log read from several partitions has no single sequence number;
        its order is (log_time, log_partition, log_offset), stored as is
        instead of being renumbered by a global sort.
        """
        kept = [f for f in self.struct.fields if f.name not in self.order]
        return KeyedTable(
            self.name,
            T.StructType(kept + list(fields)),
            self.key,
            self.partition_by,
            self.sort_by,
            tuple(f.name for f in fields),
            self.look_up,
        )


BY_DOMAIN = KeyedTable(
    "pages_by_domain", schema.PAGES_BY_DOMAIN, schema.PAGES_BY_DOMAIN_KEY, [], ["domain", "page_id"], look_up=("page_id",)
)
BY_USER = KeyedTable(
    "pages_by_user", schema.PAGES_BY_USER, schema.PAGES_BY_USER_KEY, [], ["user_id", "page_id"]
)
BY_TIMESTAMP = KeyedTable(
    "pages_by_timestamp",
    schema.PAGES_BY_TIMESTAMP,
    schema.PAGES_BY_TIMESTAMP_KEY,
    ["event_date"],
    ["rev_timestamp", "page_id"],
)
TABLES = [BY_DOMAIN, BY_USER, BY_TIMESTAMP]


def table_rows(events: DataFrame, table: KeyedTable) -> DataFrame:
    """Project canonical rows (with the table's arrival order) onto a table."""
    if table.name == BY_USER.name:
        events = events.where(F.col("user_id").isNotNull())
    if table.name == BY_TIMESTAMP.name:
        events = events.withColumn("event_date", F.to_date("rev_timestamp"))
    return events.select(*table.columns)


def upsert(events: DataFrame, table: KeyedTable, table_root: str, batch_id: str | None = None) -> str:
    """Merge a batch of canonical rows into a keyed table.

    The batch is first reduced to its latest row per key, then written as
    a new batch folder; readers take the latest row per key over all
    batches, so applying the same batch twice changes nothing.
    """
    return keyed.append_batch(
        table_rows(events, table), table_root, batch_id or keyed.new_batch_id(), table.partition_by, table.sort_by,
        list(table.look_up), key=table.key, order=list(table.order),
    )


def read_table(
    spark: SparkSession,
    table: KeyedTable,
    table_root: str,
    where: Column | None = None,
    compacted: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """The latest row per key; ``where`` may only test key-derived columns.

    ``compacted`` states that the table holds one row per key already.
    ``columns`` names the columns wanted, all by default.
    """
    return keyed.read_latest(spark, table_root, table.struct, table.key, list(table.order), where, compacted, columns)


def read_stored(spark: SparkSession, table: KeyedTable, table_root: str) -> DataFrame:
    """Every stored row of every batch, before the per-key reduction."""
    return keyed.read_batches(spark, table_root, table.struct).drop(keyed.BATCH_COLUMN)


def distinct_domains(spark: SparkSession, table_root: str) -> DataFrame:
    """Every domain with a page. Any stored row of a key has the key's domain,
    so no per-key reduction is needed."""
    return read_stored(spark, BY_DOMAIN, table_root).select("domain").distinct()


def user_page_ids(spark: SparkSession, table_root: str, user_id: int) -> DataFrame:
    """Ids of the pages a user created; the user filter reaches the scan."""
    rows = read_table(spark, BY_USER, table_root, F.col("user_id") == F.lit(user_id))
    return rows.select("page_id").distinct()


def domain_page_count(spark: SparkSession, table_root: str, domain: str) -> DataFrame:
    """Pages in one domain; always one row, 0 for an unknown domain."""
    rows = read_table(spark, BY_DOMAIN, table_root, F.col("domain") == F.lit(domain))
    return rows.agg(F.count(F.lit(1)).alias("page_count"))


def domain_page_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Pages per domain for all domains at once."""
    return (
        read_table(spark, BY_DOMAIN, table_root)
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("page_count"))
    )


def page_by_id(spark: SparkSession, table_root: str, page_id: int) -> DataFrame:
    """The row of the lowest domain holding the page id; no row if unknown."""
    rows = read_table(spark, BY_DOMAIN, table_root, F.col("page_id") == F.lit(page_id))
    return (
        rows.orderBy("domain")
        .limit(1)
        .select(
            "page_id",
            F.col("page_title").alias("title"),
            F.lit(None).cast("string").alias("content"),
            "user_id",
            "domain",
        )
    )


def user_page_counts(
    spark: SparkSession, table_root: str, start_date: str, end_date: str, compacted: bool = False
) -> DataFrame:
    """Known users with pages in a date range (both ends inclusive).

    The range is tested on the ``event_date`` folders, so only those dates
    are listed and read. ``compacted`` states that the table holds one row
    per key already, as after a single upsert.
    """
    in_range = F.col("event_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
    rows = read_table(spark, BY_TIMESTAMP, table_root, in_range, compacted, ["user_id", "user_name", "seq"])
    return (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max_by("user_name", "seq").alias("name"),
            F.count(F.lit(1)).alias("page_count"),
        )
    )


def key_changes(events: DataFrame, a: int, b: int) -> DataFrame:
    """What arrivals with ``a <= seq < b`` did to pages_by_domain.

    Any arrival in the batch outranks every earlier one, so exactly the keys
    it touches change. One aggregate over ``seq < b`` gives both winners.
    """
    return (
        events.where(F.col("seq") < F.lit(b))
        .groupBy("page_id", "domain")
        .agg(
            F.max(F.when(F.col("seq") < F.lit(a), F.col("seq"))).alias("old_seq"),
            F.max("seq").alias("new_seq"),
        )
        .where(F.col("new_seq") >= F.lit(a))
        .select(
            "page_id",
            "domain",
            F.when(F.col("old_seq").isNull(), F.lit("insert")).otherwise(F.lit("replace")).alias("change"),
            "old_seq",
            "new_seq",
        )
    )


def key_conflicts(events: DataFrame) -> DataFrame:
    """Keys of pages_by_domain written more than once, and which record won."""
    return (
        events.groupBy("page_id", "domain")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("page_title").alias("distinct_titles"),
            F.max("seq").alias("winning_seq"),
            F.max_by("page_title", "seq").alias("winning_title"),
            F.min("rev_timestamp").alias("earliest_time"),
            F.max("rev_timestamp").alias("latest_time"),
        )
        .where(F.col("records") >= 2)
    )


def user_page_list_chunks(spark: SparkSession, table_root: str, chunk_size: int = 1000, id_bucket: int = 1 << 20) -> DataFrame:
    """Each account's distinct page ids, sorted, in chunks of at most ``chunk_size``.

    The per-account list is cut into bounded chunks so that no row, task or
    group holds an unbounded list, however many pages one account created.
    Positions inside an account come from (account, id range) buckets: the
    bucket sizes are counted first (one small row per bucket), their running
    totals give each bucket's first position, and rows are numbered inside
    their bucket only. ``chunk`` numbers the chunks of an account from 0.
    """
    ids = read_table(spark, BY_USER, table_root).select("user_id", "page_id").distinct()
    bucketed = ids.withColumn("_b", F.floor(F.col("page_id") / F.lit(id_bucket)))
    sizes = bucketed.groupBy("user_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "user_id",
        "_b",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_start"),
    )
    within = F.row_number().over(Window.partitionBy("user_id", "_b").orderBy("page_id"))
    ranked = bucketed.withColumn("_w", within).join(starts, ["user_id", "_b"])
    chunked = ranked.withColumn("chunk", F.floor((F.col("_start") + F.col("_w") - 1) / F.lit(chunk_size)).cast("int"))
    return chunked.groupBy("user_id", "chunk").agg(
        F.array_sort(F.collect_list("page_id")).alias("page_ids"),
        F.count(F.lit(1)).alias("pages"),
    )
