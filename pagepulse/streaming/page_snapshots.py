"""Fan the message log out to the page tables in daily commits.

Each micro-batch is decoded and landed once, by the day that its records were
logged. When a later day begins, the day before is merged into all three page
tables in one commit, so a reader always finds the tables in one state: the
latest, or that of any earlier day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions import records as RC
from pagepulse.operators.pages import KeyedTable
from pagepulse.plans.topic import LOG_ORDER_FIELDS, QUARANTINE, TABLE_LABELS, log_tables
from pagepulse.sources import keyed, snapshots
from pagepulse.streaming.jobs import start_batches

LANDED = T.StructType(
    [
        *LOG_ORDER_FIELDS,
        T.StructField("domain", T.StringType()),
        T.StructField("rev_timestamp", T.TimestampType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_is_bot", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("filed", T.IntegerType()),
    ]
)


def _log_day() -> Column:
    """The day a record was logged, counted from 1970-01-01; it numbers the commits."""
    return F.unix_date(F.to_date("log_time"))


def _last_commit(spark: SparkSession, root: str) -> int:
    return max(snapshots.versions(spark, f"{root}/tables", since_base=True), default=-1)


def stream_page_snapshots(records: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the three page tables under ``root`` current, one commit for each finished day of the log.

    Invalid records are landed with their reason and text, see ``read_quarantine``.
    Records that come after their day was committed go into the next commit;
    those delivered again change nothing.
    """
    spark = records.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        day = F.greatest(_log_day(), F.lit(_last_commit(spark, root) + 1))
        decoded = RC.decode_values(batch).withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw")))
        landed = decoded.withColumn("filed", day).select(*LANDED.fieldNames())
        keyed.append_batch(landed, f"{root}/landed", keyed.new_batch_id(epoch), partition_by=["filed"])
        commit_days(spark, root)

    return start_batches(records, checkpoint, handle, "append", available_now)


def commit_days(spark: SparkSession, root: str, through: date | None = None) -> None:
    """Commit each landed day that is over, oldest first: those before the newest one, and all up to ``through``."""
    last = _last_commit(spark, root)
    landed = keyed.read_batches(spark, f"{root}/landed", LANDED).where((F.col("filed") > last) & F.col("reason").isNull())
    days = sorted(r[0] for r in landed.select(_log_day()).distinct().collect())
    over = (through - date(1970, 1, 1)).days if through else -1
    for day in [d for d in days if d > last and (d < days[-1] or d <= over)]:
        rows = landed.where((F.col("filed") > last) & (F.col("filed") <= day))
        snapshots.upsert_all(spark, f"{root}/tables", day, log_tables(), rows)
        last = day


def compact_snapshots(spark: SparkSession, root: str) -> None:
    """Write the tables of the last commit in few files; run it from time to time, beside the stream if need be."""
    snapshots.add_base(spark, f"{root}/tables", log_tables())


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid records with their reason and text, each once."""
    landed = keyed.read_batches(spark, f"{root}/landed", LANDED).where(F.col("reason").isNotNull())
    return landed.select(*QUARANTINE.fieldNames()).dropDuplicates(["log_partition", "log_offset"])


SIZES = "base int, table_name string, version long, row_count long, pages long, anonymous_rows long, last_arrival timestamp"


def _size(rows: DataFrame, version: int) -> DataFrame:
    """The size of a table, from its latest rows."""
    return rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("page_id").alias("pages"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_rows"),
        F.max("log_time").alias("last_arrival"),
    ).withColumn("version", F.lit(version))


def _size_changes(rows: DataFrame, table: KeyedTable) -> DataFrame:
    """By how much each version changed the size of a table, from all its rows with their ``version``."""
    of_key = Window.partitionBy(*table.key).orderBy("version")
    anonymous = F.max_by(F.col("user_id").isNull().cast("long"), F.struct(*table.order)).over(of_key)
    before = F.lag("anonymous").over(of_key)
    changes = rows.withColumn("anonymous", anonymous).select(
        "page_id", "version", "log_time",
        F.col("version").alias("first_version"),
        before.isNull().cast("long").alias("new_rows"),
        (F.col("anonymous") - F.coalesce(before, F.lit(0))).alias("new_anonymous"),
    )
    # one pass sums up the versions and finds the first version of each page
    sums = changes.groupingSets([["version"], ["page_id"]], "version", "page_id").agg(
        F.min("first_version").alias("first_version"),
        F.sum("new_rows").alias("new_rows"),
        F.sum("new_anonymous").alias("new_anonymous"),
        F.max("log_time").alias("log_time"),
    )
    of_version = F.col("version").isNotNull()
    return sums.groupBy(F.coalesce("version", "first_version").alias("version")).agg(
        F.sum(F.when(of_version, F.col("new_rows"))).alias("row_count"),
        F.count_if(~of_version).alias("pages"),
        F.sum(F.when(of_version, F.col("new_anonymous"))).alias("anonymous_rows"),
        F.max(F.when(of_version, F.col("log_time"))).alias("last_arrival"),
    )


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """How large the tables were after each commit: commit_day, table_name, row_count, pages, anonymous_rows, last_arrival.

    The changes that the commits made are added up, so that each stored row is
    read once for all states that hold it.
    """
    root = f"{root}/tables"
    groups = snapshots.states_by_base(spark, root)
    unchanged = [(i, TABLE_LABELS[t.name], v, 0, 0, 0, None) for i, (commits, _) in enumerate(groups) for v in commits for t in log_tables()]
    sizes = spark.createDataFrame(unchanged, SIZES)
    for i, (commits, folders) in enumerate(groups):
        only = snapshots.read_tables(spark, root, log_tables(), commits[0]) if len(commits) == 1 else {}
        for t in log_tables():
            if only:
                found = _size(only[t.name], commits[0])
            else:
                found = _size_changes(snapshots.read_changes(spark, folders.get(t.name, []), t.struct), t)
            sizes = sizes.unionByName(found.withColumns({"base": F.lit(i), "table_name": F.lit(TABLE_LABELS[t.name])}))
    by_version = sizes.groupBy("base", "table_name", "version").agg(
        *[F.sum(c).alias(c) for c in ("row_count", "pages", "anonymous_rows")], F.max("last_arrival").alias("last_arrival")
    )
    so_far = Window.partitionBy("base", "table_name").orderBy("version")
    return by_version.select(
        F.date_from_unix_date(F.col("version").cast("int")).alias("commit_day"),
        "table_name",
        *[F.sum(c).over(so_far).alias(c) for c in ("row_count", "pages", "anonymous_rows")],
        F.max("last_arrival").over(so_far).alias("last_arrival"),
    )
