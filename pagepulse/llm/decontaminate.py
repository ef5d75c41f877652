"""Find benchmark passages in a corpus with a positional inverted index.

The corpus is indexed by the benchmark's rarest words only. A window of
benchmark words is looked up by a few of its rarest words, one more than a near
match may lack, so each match has at least one of them. A word's posting gives
the place where the window would have to begin, and the words around it decide
between an exact phrase, a near match and none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import row_ids, stage, text_steps
from pagepulse.llm.words import LETTERS, words_of

#: Words are first looked up in a bit table of fixed size, which any number of
#: benchmark words leaves as it is; joins then drop the words it lets through.
TABLE_BITS = 22


def _table(spark: SparkSession, terms: DataFrame) -> np.ndarray:
    """True at the slot of each term; at most 2**22 slots reach the driver."""
    slots = terms.select(F.col("term").bitwiseAND((1 << TABLE_BITS) - 1).cast("int").alias("slot")).distinct().toPandas()
    table = np.zeros(1 << TABLE_BITS, bool)
    table[slots["slot"].to_numpy(np.int64)] = True
    return table


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(table[(hashes & np.uint64(len(table) - 1)).astype(np.int64)])


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """item (text) and terms (word hashes) of each window; a shorter item is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            words = words_of(batch.column(1), LETTERS, fold_case=True)
            items, terms = [], []
            for item, a, b in zip(batch.column(0).to_pylist(), words.first[:-1], words.first[1:]):
                for start in range(a, max(b - length, a) + 1 if b > a else a):
                    items.append(item)
                    terms.append(words.hashes[start : min(start + length, b)].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(terms, pa.list_(pa.int64()))], names=["item", "terms"])

    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, "item string, terms array<long>").distinct()


def _term_counts(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """How often the corpus has each word of the table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            hashes = words_of(batch.column(0), LETTERS, fold_case=True).hashes
            terms, n = np.unique(hashes[_in_table(table, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], names=["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _postings(docs: DataFrame, table: np.ndarray, length: int) -> DataFrame:
    """A row for each place of a listed word, with the words around it, and one with a null term for each document."""
    around = np.arange(1 - length, length)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in text_steps(batches):
            words = words_of(batch.column(1), LETTERS, fold_case=True)
            rows = np.array(row_ids(seen, len(batch)), np.int64)
            seen += len(batch)
            at = _in_table(table, words.hashes)
            of = words.text[at]
            near = at[:, None] + around
            inside = (near >= words.first[of][:, None]) & (near < words.first[of + 1][:, None])
            near = np.where(inside, words.hashes[np.where(inside, near, 0)] if len(at) else np.uint64(0), np.uint64(0))
            offsets = np.concatenate((np.zeros(len(batch), np.int32), np.arange(len(at) + 1, dtype=np.int32) * len(around)))
            ids = pa.concat_arrays([batch.column(0), batch.column(0).take(pa.array(of))])
            terms = pa.concat_arrays([pa.nulls(len(batch), pa.int64()), pa.array(words.hashes[at].view(np.int64))])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((rows, rows[of]))),
                    ids,
                    pa.array(np.concatenate((np.diff(words.first), np.zeros(len(at), np.int64)))),
                    terms,
                    pa.array(np.concatenate((np.zeros(len(batch), np.int64), at - words.first[of]))),
                    pa.ListArray.from_arrays(offsets, near.ravel().view(np.int64)),
                ],
                names=["row", "doc_id", "n_words", "term", "place", "around"],
            )

    schema = "row long, doc_id long, n_words long, term long, place long, around array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, schema)


def benchmark_matches(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, length: int = 10, near_words: int = 8) -> tuple[DataFrame, DataFrame]:
    """Where windows of ``length`` benchmark words stand in the corpus.

    Returns the documents (row, doc_id, n_words) and the matches (row, item,
    start, length, exact), each once. A match that isn't exact has at least
    ``near_words`` of the window's words in place, or as many different ones
    within ``length`` words of one of its rarest. ``row`` tells rows with equal
    or missing ids apart.
    """
    windows = stage(spark, benchmark_windows(benchmark, length), "windows")
    words = windows.select("*", F.posexplode("terms").alias("offset", "term"))
    counts = stage(spark, _term_counts(docs, _table(spark, words.select("term"))), "counts")
    size = F.size("terms")
    # a word that the corpus lacks is the rarest of all: it uses up one of the places that may differ and has no postings
    places = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")))
    rarest = words.join(counts, "term", "left").groupBy("item", "terms").agg(places.alias("places"))
    rarest = rarest.select("item", "terms", F.inline(F.slice("places", 1, F.greatest(size - near_words + 1, F.lit(1))))).where("n > 0")
    rarest = stage(spark, rarest.select("item", "terms", "offset", "term", F.size(F.array_distinct("terms")).alias("different")), "rarest")
    index = stage(spark, _postings(docs, _table(spark, rarest.select("term")), length), "postings")
    here = F.slice("around", F.lit(length) - F.col("offset"), size)
    in_place = F.size(F.filter(F.zip_with(here, "terms", lambda a, b: a == b), lambda same: same))
    # only windows that repeat a word can have enough words in place and too few different ones
    repeating = (F.col("different") < size) & (F.col("shared") >= F.col("different") - size + near_words)
    found = (
        index.where("term is not null")
        .join(rarest, "term")
        .withColumn("shared", F.size(F.array_intersect("terms", "around")))
        .withColumn("exact", here == F.col("terms"))
        .where(F.col("exact") | (F.col("shared") >= near_words) | (repeating & (in_place >= near_words)))
        .select("row", "item", (F.col("place") - F.col("offset")).alias("start"), size.alias("length"), "exact")
        .distinct()
    )
    return index.where("term is null").select("row", "doc_id", "n_words"), found


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """One row per document: what of it stands in the benchmark.

    ``n_hit`` words of ``n_words`` lie in exact windows of ``n_items`` items, whose
    sorted ids give ``items_sha256``; ``contaminated`` is true if there are any.
    ``n_near_items`` counts further items that match nearly. Words are runs of
    ASCII letters, digits and characters beyond ASCII, with A-Z as a-z; null
    texts have none. Repeated rows and rows without an id are judged one by one;
    items without an id count in ``n_hit`` alone.
    """
    documents, found = benchmark_matches(spark, docs, benchmark, length)
    exact = F.col("exact")
    hits = found.groupBy("row").agg(
        F.collect_set(F.when(exact, F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.collect_set(F.when(exact, F.col("item")))).alias("items"),
        F.collect_set("item").alias("all_items"),
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    none = F.array().cast("array<string>")
    items = F.coalesce("items", none)
    n_hit = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")
    return documents.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("spans").isNull(), F.lit(0).cast("long")).otherwise(n_hit).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("spans").isNotNull() & (F.size("spans") > 0)).alias("contaminated"),
        F.size(F.array_except(F.coalesce("all_items", none), items)).cast("long").alias("n_near_items"),
    )
