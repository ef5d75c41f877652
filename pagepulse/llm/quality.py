"""Grade texts by an ordinal model over hashed text features.

One weight vector serves all grades; ordered thresholds cut its score into
grades (a cumulative-link model). That gives the expected grade and the
probability of reaching a grade, by which texts are selected. Features are
the words, the shapes of their ends and repeated words, as shares of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import labelled_sample, stage, text_steps
from pagepulse.llm.words import NOT_SPACE, Words, mixed, words_of

SIZE = 1 << 16
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[0x61:0x7B] = _SHAPES[0x80:] = ord("a")
_SHAPES[0x41:0x5B] = ord("A")
_SHAPES[0x30:0x3A] = ord("0")


def _features(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Three feature numbers for each word: itself, the shape of its last three bytes, whether it repeats the word before."""
    words = words_of(texts, NOT_SPACE, fold_case=True)
    if not len(words.hashes):
        return words, np.zeros((0, 3), np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    shapes = _SHAPES[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    tail = np.zeros(len(words.ends), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        tail = tail << np.uint64(8) | np.where(at >= words.starts, shapes[np.maximum(at, 0)], np.uint64(0))
    again = np.zeros(len(tail), np.uint64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    columns = (words.hashes, mixed(tail + np.uint64(1 << 32)), mixed(again + np.uint64(1 << 33)))
    return words, np.stack([(c % np.uint64(SIZE)).astype(np.int64) for c in columns], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(weights . features - cuts[k])."""

    weights: np.ndarray
    cuts: np.ndarray

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text reaches grade 1, 2, ...; a text without words has features of zero."""
        words, found = _features(texts)
        count = len(texts)
        sums = np.bincount(words.text, weights=self.weights[found].sum(axis=1), minlength=count)
        return _sigmoid((sums / np.maximum(np.diff(words.first), 1))[:, None] - self.cuts[None, :])


def fit_ordinal(row: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, steps: int = 150, decay: float = 1e-6) -> OrdinalModel:
    """Fit weights and ordered thresholds to sparse rows by full-batch gradient steps (Adam)."""
    top = int(grade.max(initial=1))
    weights = np.zeros(SIZE)
    # the first threshold and the logarithms of the gaps to the next ones, so that they stay ordered
    share = np.clip([(grade > k).mean() for k in range(top)], 0.01, 0.99)
    cuts = -np.log(share / (1 - share))
    free = np.concatenate((cuts[:1], np.log(np.maximum(np.diff(cuts), 0.05))))
    moments = [np.zeros(SIZE + top), np.zeros(SIZE + top)]
    order = lambda free: np.cumsum(np.concatenate((free[:1], np.exp(free[1:]))))
    for step in range(1, steps + 1):
        cuts = order(free)
        score = np.bincount(row, weights=weights[feature] * value, minlength=len(grade))
        above = np.concatenate((np.ones((len(grade), 1)), _sigmoid(score[:, None] - cuts), np.zeros((len(grade), 1))), axis=1)
        slope = above * (1 - above)
        one = np.arange(len(grade))
        chance = np.maximum(above[one, grade] - above[one, grade + 1], 1e-9)
        pull = np.zeros_like(slope)
        pull[one, grade] = slope[one, grade] / chance
        pull[one, grade + 1] -= slope[one, grade + 1] / chance
        by_row = -pull.sum(axis=1) / len(grade)
        by_cut = pull[:, 1:-1].sum(axis=0) / len(grade)
        later = np.cumsum(by_cut[::-1])[::-1]
        by_free = later * np.concatenate(([1.0], np.exp(free[1:])))
        slope_all = np.concatenate((np.bincount(feature, weights=by_row[row] * value, minlength=SIZE) + decay * weights, by_free))
        moments[0] = 0.9 * moments[0] + 0.1 * slope_all
        moments[1] = 0.99 * moments[1] + 0.01 * slope_all**2
        move = 0.3 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6)
        weights -= move[:SIZE]
        free -= 0.2 * move[SIZE:]
    return OrdinalModel(weights, order(free))


def quality_model(spark: SparkSession, docs: DataFrame, grades: DataFrame, sample_rows: int = 5_000) -> OrdinalModel:
    """Fit on about ``sample_rows`` of ``grades`` (doc_id, grade from 0).

    All tasks compute features, and one task fits the model to those of the
    sample, whose size doesn't follow the input. Rows without a grade are left
    out. Without any, every text has an even chance.
    """

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            words, found = _features(batch.column(0))
            size = np.maximum(np.diff(words.first), 1)
            keys, counts = np.unique(words.text[:, None] * SIZE + found, return_counts=True)
            of = keys // SIZE
            ends = np.searchsorted(of, np.arange(len(batch) + 1)).astype(np.int32)
            values = (counts / size[of]).astype(np.float32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in ((keys % SIZE).astype(np.int32), values)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *lists], names=["grade", "feature", "value"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("grade", pa.int32()), ("feature", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]))
        if not len(rows):
            return
        feature, value = (rows[c].combine_chunks() for c in ("feature", "value"))
        row = np.repeat(np.arange(len(rows), dtype=np.int32), feature.value_lengths().to_numpy(zero_copy_only=False))
        model = fit_ordinal(row, feature.flatten().to_numpy(), value.flatten().to_numpy(), rows["grade"].to_numpy())
        parts = [pa.array([x.astype("<f8").tobytes()]) for x in (model.weights, model.cuts)]
        yield pa.RecordBatch.from_arrays(parts, names=["weights", "cuts"])

    rows = labelled_sample(docs, grades.where("grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade")), sample_rows)
    found = stage(spark, rows.select("text", "grade").mapInArrow(sparse, "grade int, feature array<int>, value array<float>"), "quality-features")
    fitted = found.coalesce(1).mapInArrow(fit, "weights binary, cuts binary").collect()
    if not fitted:
        return OrdinalModel(np.zeros(SIZE), np.zeros(1))
    return OrdinalModel(*(np.frombuffer(x, "<f8") for x in fitted[0]))


def grades_of(labels: DataFrame) -> DataFrame:
    """Grade 0: poor text; 1: fair text, but toxic; 2: fair and civil."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))


def graded(model: OrdinalModel, text: Column) -> Column:
    """expected_grade and usable (the probability of grade 1 or more) of each text; null counts as empty."""

    @F.pandas_udf("expected_grade double, usable double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        parts = [model.at_least(b.column(0)) for b in text_steps([pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])])]
        chance = np.concatenate(parts) if parts else np.zeros((0, 1))
        return pd.DataFrame({"expected_grade": chance.sum(axis=1), "usable": chance[:, 0]})

    return grade(text)


def quality_grades(spark: SparkSession, docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """One row per document: doc_id, expected_grade, usable, kept (``usable`` is at least ``least``).

    Texts that are null or have no words are graded by the thresholds alone.
    """
    model = quality_model(spark, docs, grades_of(labels))
    scored = docs.select("doc_id", graded(model, F.col("text")).alias("g"))
    return scored.select("doc_id", "g.expected_grade", "g.usable", (F.col("g.usable") >= least).alias("kept"))
