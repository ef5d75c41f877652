"""Documents for the corpus tests: the small table, and odd rows that the tests make up."""

import pytest
from pyspark.sql import functions as F

from helpers import data_root

#: Made up for the tests: missing and empty texts, odd white space, a long text, copies, a repeated row, no id.
LONG = " ".join(f"word{n % 977} Other{n % 31}," for n in range(30_000))
ODD = [
    (10, None), (11, ""), (12, " \n\t "), (13, "one"), (14, LONG), (15, "a b c\x0bd  e\r\nf"), (16, "same text here"),
    (17, "same text here"), (18, "same text here"), (18, "same text here"), (None, "text without an id"), (20, "İstanbul ẞ K 😀 straße"),
    (2**40, LONG + " end"), (-5, "negative id\x00with a zero byte"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows with further columns whose names the jobs use themselves."""
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    names = ["slot", "part", "task", "word", "size", "length", "shard", "score", "fingerprint", "place", "row", "label", "words"]
    return docs.select("*", *[F.lit("x").alias(n) for n in names])


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def corpus(spark):
    """doc_id and text of the small table, as rows."""
    rows = spark.read.parquet(f"{data_root()}/documents.parquet").select("doc_id", "text").collect()
    return {r[0]: r[1] or "" for r in rows}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}
