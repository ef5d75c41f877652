"""Corpus reports over the tables of one folder, each a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.balance import balanced_shards
from pagepulse.llm.decontaminate import contamination
from pagepulse.llm.fill_middle import fill_in_middle, restored
from pagepulse.llm.fingerprints import edited_likeness
from pagepulse.llm.license_scan import license_notices
from pagepulse.llm.mixing import source_mix
from pagepulse.llm.near_duplicates import near_duplicate_groups
from pagepulse.llm.packing import pack, token_pieces
from pagepulse.llm.quality import quality_grades
from pagepulse.llm.repeats import without_repeats
from pagepulse.llm.secret_scan import secret_spans, span_digest
from pagepulse.llm.tables import read_documents
from pagepulse.llm.toxicity import toxicity_scores
from pagepulse.llm.whitening import whitened_embeddings

TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_pieces(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with the CRC-32 of its token ids.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, os.path.join(folder, TOKENIZER_FILE), capacity).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")
    )
    return pack(spark, pieces, capacity)


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens."""
    return packed_pieces(spark, read_documents(spark, root))


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, and digests of where they stand."""
    docs = read_documents(spark, root)
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    base = span_digest(of("assign", "access", "hex"))
    digest = F.sha2(base.cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest, span_digest(F.col("spans")).alias("spans"))


def run_repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 13 words and more that an earlier document has as well."""
    return without_repeats(spark, read_documents(spark, root), digest=True).withColumnRenamed("kept", "kept_sha256")


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Find benchmark passages of ten words and more in every document."""
    return contamination(spark, read_documents(spark, root), _table(spark, root, "benchmark"))


def run_balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes."""
    dealt = balanced_shards(spark, read_documents(spark, root))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, learned from the labelled ones."""
    return toxicity_scores(spark, read_documents(spark, root), _table(spark, root, "labels"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in three bits at most."""
    return near_duplicate_groups(spark, read_documents(spark, root), shingle_words=3, max_bits=3)


def run_quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document, learned from the labelled ones, and say which to keep."""
    return quality_grades(spark, read_documents(spark, root), _table(spark, root, "labels"))


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names."""
    return license_notices(read_documents(spark, root))


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, and how alike they are."""
    return edited_likeness(spark, read_documents(spark, root))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all sources to weights of 1, 2 and 3 in turn, with no document taken more than three times."""
    return source_mix(spark, read_documents(spark, root))


def run_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training and restore it: digests of both texts."""
    moved = fill_in_middle(read_documents(spark, root))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    back = digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256")
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), back)


def run_whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 32 directions in which they differ most, in standard deviations."""
    return whitened_embeddings(spark, _table(spark, root, "embeddings"))
