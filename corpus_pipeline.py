"""From raw documents to packed training sequences, in five steps.

Each step reads what the one before it kept. All but the last return the
columns of the documents. Copies and benchmark passages are dropped row by
row, so it doesn't matter if rows lack an id or share one. Null and empty texts
pass every step as empty ones and are packed as a lone end mark; no documents
give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.decontaminate import contamination
from pagepulse.llm.near_duplicates import near_duplicate_groups
from pagepulse.llm.quality import graded, grades_of, quality_model
from pagepulse.llm.queries import packed_pieces
from pagepulse.llm.secret_scan import redacted
from pagepulse.llm.tables import read_documents, stage, unused_name, with_row_numbers


def keep_usable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that more likely than not have the lowest grade."""
    model = quality_model(spark, docs, grades_of(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(graded(model, F.col("text"))["usable"] >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints are linked by three bits or fewer, keep one: that with the smallest id, if any has one."""
    row = unused_name(docs, "row_number")
    rows = with_row_numbers(spark, docs, row)
    groups = near_duplicate_groups(spark, rows.select(F.col(row).alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    members = rows.select(row, "doc_id").join(groups.select(F.col("doc_id").alias(row), "component_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first")[row].alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    row = unused_name(docs, "row_number")
    rows = with_row_numbers(spark, docs, row)
    found = contamination(spark, rows.select(F.col(row).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in a text by the name of its kind."""
    masked = docs.withColumn("text", redacted(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1024."""
    return packed_pieces(spark, docs)


STAGES = [
    ("quality classifier", keep_usable),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents of ``sf_dir``; each step's result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
