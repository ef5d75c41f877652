"""Score texts for toxicity with boosted trees over a few dense features.

The features are rates: insults, insults near an address to the reader,
capitals, punctuation and disguised spellings. The trees' margin is turned
into a probability by isotonic regression on rows that the trees didn't see.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import labelled_sample, stage

#: Common insults, by language; the labelled rows add their own words.
INSULTS = frozenset(
    """idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown fool jerk
    idioten dumm trottel abschaum widerlich
    imbécile crétin débile ordure minable
    imbécil estúpido estúpida basura asqueroso""".split()
)
#: Words that address the reader.
ADDRESS = frozenset("you your you're yours u ur du dich dir dein tu te toi ton vous votre ti tú usted".split())
NEAR = 5
DISGUISES = str.maketrans("013457@$!", "oieastasi")
DISGUISED = re.compile(r"(?<![^\s])[^\W\d_]+[0-9@$!*]+[^\W\d_][^\s]*")
EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_"
CAPITALS = bytes(range(65, 91))
MARKS = b"!?*#$%&@"
#: A word is telling if this share of its rows is toxic, against odds of 10,000 to 1 (as a logarithm).
PURE = 0.8
EVIDENCE = 9.2
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
FEATURES = ["size", "insults", "any_insult", "learned", "any_learned", "addressed", "capitals", "marks", "punctuation", "disguised"]


def features(text: str, learned: frozenset[str]) -> tuple[float, ...]:
    """The ``FEATURES`` of one text; all zero for an empty one."""
    data = text.encode("utf-8", "surrogatepass")
    words = [w.strip(EDGES) for w in text.lower().split()]
    if not words:
        return (0.0,) * len(FEATURES)
    listed = INSULTS | learned
    disguised = DISGUISED.findall(text) if re.search(r"[0-9@$!*]\w", text) else []
    plain = [w.lower().strip(EDGES).translate(DISGUISES) for w in disguised]
    hits = [n for n, w in enumerate(words) if w in listed]
    insults = sum(words[n] in INSULTS for n in hits) + sum(w in listed for w in plain)
    of_labels = sum(words[n] in learned for n in hits)
    addressed = sum(not ADDRESS.isdisjoint(words[max(0, n - NEAR) : n + NEAR + 1]) for n in hits)
    without = lambda drop: (len(data) - len(data.translate(None, drop))) / len(data)
    n = len(words)
    return (
        float(np.log1p(n)), insults / n, float(np.log1p(insults)), of_labels / n, float(np.log1p(of_labels)), addressed / n,
        without(CAPITALS), without(MARKS), without(PUNCTUATION), len(disguised) / n,
    )


def telling_words(train: DataFrame, limit: int = 20_000) -> frozenset[str]:
    """Words of which four in five rows are toxic, too many to be chance; the ``limit`` surest at most.

    The evidence compares a word's rows with the rate of toxic rows among all, so
    a few rows are enough, however small the language that the word is from.
    Copies of a text count once.
    """
    train = train.dropDuplicates(["text"])
    rate = train.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return frozenset()
    word = F.explode(F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"))).alias("word")
    counts = train.select(word, "toxic").groupBy("word").agg(F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("n"))
    clean = F.col("n") - F.col("hits")
    surprise = lambda rows, expected: F.when(rows > 0, rows * F.log(rows / (F.col("n") * expected))).otherwise(0.0)
    rated = counts.withColumn("evidence", surprise(F.col("hits"), rate) + surprise(clean, 1 - rate))
    found = rated.where((F.col("hits") >= PURE * F.col("n")) & (F.col("evidence") >= EVIDENCE) & (F.length("word") > 2))
    return frozenset(r["word"] for r in found.orderBy(F.desc("evidence"), "word").limit(limit).collect())


def toxicity_model(spark: SparkSession, train: DataFrame) -> Callable[[Column], tuple[Callable[[DataFrame], DataFrame]]]:
    """Fit on rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1); returns a function that adds ``score`` to rows with a ``text``.

    Without both labels among the rows there is nothing to learn, and every
    score is the rate of the toxic label (0 without rows).
    """
    train = stage(spark, train.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("double").alias("toxic")), "labelled")
    learned = telling_words(train)

    @F.pandas_udf(", ".join(f"{f} double" for f in FEATURES))
    def dense(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(t, learned) for t in texts.fillna("")], columns=FEATURES)

    assemble = VectorAssembler(inputCols=[f"f.{f}" for f in FEATURES], outputCol="features")
    rows = stage(spark, train.select("doc_id", "toxic", dense("text").alias("f")), "features")
    rate, kinds = rows.agg(F.coalesce(F.avg("toxic"), F.lit(0.0)), F.countDistinct("toxic")).first()
    if kinds < 2:
        return lambda df: df.withColumn("score", F.lit(float(rate)))
    rows = assemble.transform(rows.coalesce(2)).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)))
    rows = rows.cache()
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(rows.where("part > 0"))
    margin = vector_to_array("rawPrediction")[1]
    held = trees.transform(rows.where("part = 0")).select("toxic", margin.alias("margin"))
    if not held.head(1):
        held = trees.transform(rows).select("toxic", margin.alias("margin"))
    steps = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(held)
    at, height = [[float(v) for v in x] for x in (steps.boundaries, steps.predictions)]
    rows.unpersist()

    @F.pandas_udf("double")
    def calibrated(margins: pd.Series) -> pd.Series:
        # the last hundredth keeps the trees' order where the steps are flat
        return 0.99 * np.interp(margins, at, height) + 0.01 / (1 + np.exp(-2 * margins))

    def score(df: DataFrame) -> DataFrame:
        kept = df.columns
        scored = trees.transform(assemble.transform(df.select(F.struct(*kept).alias("row"), dense("text").alias("f"))))
        return scored.select("row.*", calibrated(margin).alias("score"))

    return score


def toxicity_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    Learns from about ``sample_rows`` labelled rows, none of which is held out:
    those are the ids whose CRC-32 (as text) five divides. Only the text enters a
    score. Null and empty texts get a score as well; repeated rows get the same.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    train = labelled_sample(docs, labels.where(~held_out).select("doc_id", "toxic"), sample_rows)
    score = toxicity_model(spark, train)
    scored = score(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
