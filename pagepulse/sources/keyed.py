"""Keyed tables on plain Parquet: append-only batches, latest row per key.

A keyed table is a folder of batch folders ``batch=<id>``. Each write adds a
new batch folder and never rewrites an existing file, so a reader is never
disturbed by a writer. Reading takes, per key, the row with the greatest
arrival order over all batches. A replayed batch holds rows equal to ones
already present, so it changes nothing that a reader sees; compaction
writes the latest rows to a new location.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.operators.latest import latest_per_key

BATCH_COLUMN = "batch"
#: Rows drawn to see which partition folders hold most of a batch.
DRAWN = 256


def new_batch_id(epoch: int | None = None) -> str:
    """A batch folder name that no other write uses, ordered by epoch."""
    prefix = f"{epoch:012d}" if epoch is not None else "000000000000"
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def _draw(rows: DataFrame, columns: list[str]) -> list[Row]:
    """A few rows drawn at random, as text."""
    drawn = rows.select(*columns).orderBy(F.rand()).limit(DRAWN)
    return drawn.select(*[F.col(c).cast("string").alias(c) for c in columns]).collect()


def _places(drawn: list[Row], struct: T.StructType, folder: str, order: str) -> Column:
    """The value of ``order`` by which rows are dealt to tasks, so that small folders are shared out evenly.

    A few broken clocks give a log thousands of days with a row or two. Side by
    side, as they lie in time, one task would write all their files. So only
    folders with a good part of the rows keep their own order; each other one
    goes as a whole to the place of a drawn row.
    """
    found = [r for r in drawn if r[order] is not None]
    if not found:
        return F.col(order)
    large = [F.lit(v).cast(struct[folder].dataType) for v in sorted({r[folder] for r in found if r[folder] is not None})]
    places = F.array(*[F.lit(r[order]) for r in found]).cast(T.ArrayType(struct[order].dataType))
    place = F.pmod(F.xxhash64(folder), F.lit(len(found))).cast("int")
    return F.when(F.col(folder).isin(*large), F.col(order)).otherwise(F.get(places, place))


def _latest_dealt(
    rows: DataFrame, key: list[str], order: list[str], partition_by: list[str], sort_by: list[str]
) -> DataFrame:
    """The latest row per key, with all rows of a key dealt to one task by the layout of ``write_rows``.

    One shuffle then serves both the reduction and the layout. A key drawn twice
    in a sample is frequent; rows are then combined before that shuffle as well,
    so that no task gets all its copies.
    """
    drawn = _draw(rows, list(dict.fromkeys([*key, *partition_by])))
    if len({tuple(r[c] for c in key) for r in drawn}) < len(drawn):
        rows = latest_per_key(rows, key, order)
    columns, dealt = rows.columns, [*partition_by, *sort_by]
    if partition_by:
        rows = rows.withColumn("_place", _places(drawn, rows.schema, partition_by[0], sort_by[0]))
        dealt = ["_place", *dealt]
    groups = list(dict.fromkeys([*partition_by, *sort_by, *key, *dealt]))
    return latest_per_key(rows.repartitionByRange(*dealt), groups, order).select(*columns)


def write_rows(
    rows: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    look_up: list[str] | None = None,
    like: DataFrame | None = None,
    key: list[str] | None = None,
    order: list[str] | None = None,
) -> None:
    """Write rows to a new folder.

    With ``sort_by`` the rows are range partitioned and sorted on those columns
    before writing: each file then covers a narrow range of the lookup column,
    so Parquet min/max statistics let an equality lookup skip whole files and
    row groups, and a table partitioned by date gets few, evenly sized files
    per date instead of one small file per task and date. Range bounds come
    from a sample, so a hot value is split over several files.

    ``look_up`` names further columns that are looked up by value. Their values
    lie all over the files, so each row group gets a Bloom filter of them.

    ``like`` is for tables whose partition columns follow from the sort columns,
    such as dates from times: the same rows, or those they were made from if that
    is cheaper to read. A sample of them tells how to share out small folders.

    With ``key`` only the latest row per key by ``order`` is written. The sort
    columns must be key columns then, and the partition columns follow from them.
    """
    if key:
        rows = _latest_dealt(rows, key, order, partition_by or [], sort_by).sortWithinPartitions(*partition_by or [], *sort_by)
    elif sort_by and partition_by and like is not None:
        drawn = _draw(like.where(F.col(sort_by[0]).isNotNull()), [partition_by[0], sort_by[0]])
        dealt = [_places(drawn, like.schema, partition_by[0], sort_by[0]), *partition_by, *sort_by]
        rows = rows.repartitionByRange(*dealt).sortWithinPartitions(*partition_by, *sort_by)
    elif sort_by:
        rows = rows.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for column in look_up or []:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.parquet(path)


def append_batch(
    rows: DataFrame,
    table_root: str,
    batch_id: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    look_up: list[str] | None = None,
    like: DataFrame | None = None,
    key: list[str] | None = None,
    order: list[str] | None = None,
) -> str:
    """Write one batch of rows as a new batch folder of the table, laid out as by ``write_rows``.

    A keyed table's batch must hold one row per key: its rows are so already, or
    ``key`` and ``order`` say how to reduce them (see ``operators.pages.upsert``).
    """
    path = f"{table_root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    write_rows(rows, path, partition_by, sort_by, look_up, like, key, order)
    return path


def read_batches(spark: SparkSession, table_root: str, struct: T.StructType) -> DataFrame:
    """All stored rows of a keyed table, every batch, with the batch id.

    Before the first write the table reads as empty, not as an error.
    Partition columns in ``struct`` (such as ``event_date``) are taken from
    the folder names, so filters on them prune folders.
    """
    full = T.StructType(list(struct.fields) + [T.StructField(BATCH_COLUMN, T.StringType())])
    try:
        return spark.read.schema(full).parquet(table_root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def read_latest(
    spark: SparkSession,
    table_root: str,
    struct: T.StructType,
    key: list[str],
    order: list[str],
    where=None,
    compacted: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """The latest row per key of a keyed table.

    ``where`` is applied before the per-key reduction. It must only test
    key columns (or columns that are functions of the key), so that it
    selects whole keys; then it is exact and reaches the scan. A caller that
    knows the table to hold one row per key, as after ``compact`` or a single
    upsert, says so with ``compacted`` and saves the reduction's shuffle.
    ``columns`` names the columns wanted, all by default; others, such as long
    titles, are then neither read nor shuffled.
    """
    rows = read_batches(spark, table_root, struct)
    if where is not None:
        rows = rows.where(where)
    columns = columns or [f.name for f in struct.fields]
    if compacted:
        return rows.select(*columns)
    # a batch holds a key once, so combining rows before the shuffle would sort them all for little
    rows = rows.select(*dict.fromkeys([*key, *order, *columns])).repartition(*key)
    return latest_per_key(rows, key, order).select(*columns)


def compact(
    spark: SparkSession,
    table_root: str,
    new_root: str,
    struct: T.StructType,
    key: list[str],
    order: list[str],
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> str:
    """Write the latest rows of a table as one batch at a new location."""
    latest = read_latest(spark, table_root, struct, key, order)
    append_batch(latest, new_root, new_batch_id(), partition_by, sort_by)
    return new_root
