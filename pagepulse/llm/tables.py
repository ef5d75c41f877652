"""Shared pieces of the corpus jobs: staged tables, row numbering and text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.session import new_run_dir

#: Bytes of text that one numpy step looks at; a longer text is a step of its own.
STEP_BYTES = 1 << 20


def _short_batches(spark: SparkSession) -> None:
    """Hand texts to Python by the thousand, or fewer long ones: the usual ten thousand fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called that in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus table of ``root``: doc_id, text, lang, source, n_chars.

    Sets the session to hand rows to Python in smaller batches from now on.
    """
    _short_batches(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    What follows then reads the written rows, so a lost executor never
    causes earlier steps to run again and values that depend on the task
    (row numbers, partition ids) stay as they were.
    """
    _short_batches(spark)
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_steps(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``STEP_BYTES`` of text; nulls become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, column, texts)
        start, size = 0, 0
        for row, length in enumerate(pc.binary_length(texts).to_pylist()):
            size += length
            if size >= STEP_BYTES:
                yield batch.slice(start, row + 1 - start)
                start, size = row + 1, 0
        if start < len(batch):
            yield batch.slice(start)


def row_ids(count_from: int, rows: int) -> range:
    """Numbers for the next rows of this task, unlike those of any other task."""
    first = (TaskContext.get().partitionId() << 40) + count_from
    return range(first, first + rows)


def with_row_numbers(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Add a number of its own to each row, whatever ids the rows have; written, so that the numbers stay as they are."""
    return stage(spark, df.withColumn(name, F.monotonically_increasing_id()), "rows")


def number_within(spark: SparkSession, df: DataFrame, key: str, name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in no set order, as column ``name``.

    The rows of a key are counted where they lie and each task gets the range
    after the tasks before it, so a key that holds most rows is never gathered.
    Costs one write and read of ``df``; its columns must not be called
    ``_task`` or ``_local``.
    """
    at = df.columns.index(key)
    schema = df.select("*", F.lit(0).alias("_task"), F.lit(0).cast("long").alias("_local")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            local = []
            for value in batch.column(at).to_pylist():
                local.append(seen.get(value, 0))
                seen[value] = local[-1] + 1
            columns = [*batch.columns, pa.array([task] * len(batch), pa.int32()), pa.array(local, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_task", "_local"])

    rows = stage(spark, df.mapInArrow(count, schema), "numbered")
    counts = rows.groupBy(key, "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(
        F.col(key).alias("_key"), F.col("_task").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")
    )
    return rows.join(first, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_task") == F.col("_of"))).select(
        *df.columns, (F.col("_first") + F.col("_local")).alias(name)
    )


def text_function(kernel: Callable[[str], object], kind: str) -> Callable[[Column], Column]:
    """A column function that gives a value of type ``kind`` for each text; null counts as empty."""

    @F.pandas_udf(kind)
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([kernel(t) for t in texts.fillna("")], dtype=object)

    return apply


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Documents joined to about ``rows`` of the labels, the same ones in each run.

    Labels are chosen by the hash of their doc_id. The chosen ones are few
    enough to be sent to every task, so the documents are not shuffled.
    """
    labels = labels.where("doc_id is not null").dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, labels.count()))
    # 63 bits of the hash, so that the share of any number of labels is above zero
    most = (1 << 63) - 1
    chosen = labels.where(F.xxhash64("doc_id").bitwiseAND(F.lit(most)) <= min(most, int(share * (1 << 63))))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
