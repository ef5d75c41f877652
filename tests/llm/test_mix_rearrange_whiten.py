"""Source mixing, fill-in-the-middle and whitening against plain versions, and on odd rows."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import by_id
from helpers import data_root
from pagepulse.llm import queries as Q
from pagepulse.llm.fill_middle import fill_in_middle, restored
from pagepulse.llm.mixing import PART, source_mix
from pagepulse.llm.whitening import one_sided_jacobi, pivoted_cholesky, whitened_embeddings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def shared_out(sizes, weights, most=3):
    """Targets by resharing what lies above the ceiling, again and again."""
    targets, left, open_to = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_to:
        unit, left = left / sum(weights[s] for s in open_to), 0.0
        for s in sorted(open_to, key=str):
            targets[s] += unit * weights[s]
            if targets[s] >= most * sizes[s]:
                left += targets[s] - most * sizes[s]
                targets[s] = most * sizes[s]
                open_to.discard(s)
    return targets


def check_mix(rows, sources, texts, tolerance):
    sizes = defaultdict(int)
    for doc, text in texts.items():
        sizes[sources[doc]] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    targets = shared_out(sizes, {s: n % 3 + 1 for n, s in enumerate(order)})
    taken = defaultdict(int)
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        source = sources[r["doc_id"]]
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) and r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(targets[source]) and 0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"]
        taken[source] += r["taken"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= tolerance * target + 1, (source, taken[source], target)


def test_mix_meets_its_targets(spark):
    docs = spark.read.parquet(f"{data_root()}/documents.parquet")
    texts, sources = ({r["doc_id"]: r[c] for r in docs.collect()} for c in ("text", "source"))
    rows = Q.run_source_mix(spark, data_root()).collect()
    check_mix(rows, sources, texts, 0.01)
    assert sorted(rows) == sorted(source_mix(spark, docs.repartition(7)).collect())


def test_mix_of_a_source_with_many_equally_long_documents(spark):
    """One source has most rows, all of one length; another is too small for its share."""
    rows = [(n, "a b c d", "hot") for n in range(5 * PART + 3)] + [(10**6 + n, "x " * n, "cold") for n in range(40)]
    rows += [(2 * 10**6, "one two", None), (2 * 10**6 + 1, None, None), (2 * 10**6 + 2, " ", "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    check_mix(source_mix(spark, docs).collect(), {r[0]: r[2] for r in rows}, {r[0]: r[1] for r in rows}, 0.001)


def test_mix_prefers_many_documents_and_takes_given_weights(spark):
    rows = [(n, "w " * (10 if n % 2 else 1000), "ab"[n % 4 // 2]) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1), ("b", 9)], "source string, weight int")
    got = source_mix(spark, docs, weights).groupBy("source", "size").agg(F.avg("copies").alias("c")).collect()
    rate = {(r["source"], r["size"]): r["c"] for r in got}
    assert rate["a", 1000] < rate["a", 10] <= 1 <= rate["b", 10] < rate["b", 1000]


def test_mix_of_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("source", F.when(F.col("doc_id") > 13, F.lit("s")))
    got = source_mix(spark, docs)
    assert got.count() == docs.count()
    assert source_mix(spark, no_docs.withColumn("source", F.lit("s"))).count() == 0
    blank = docs.where("doc_id between 10 and 12")
    assert [tuple(r)[1:5] for r in source_mix(spark, blank).collect()] == [(0, 0, 0.0, 0)] * 3


def rearranged(doc, text):
    tokens = TOKEN.findall(text)
    digits = sha256(f"42:{doc}".encode()).hexdigest()
    h = [int(digits[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_back(spark, corpus):
    got = by_id(Q.run_fill_in_middle(spark, data_root()))
    assert got.keys() == corpus.keys()
    for doc, text in corpus.items():
        *expected, output = rearranged(doc, text)
        digests = [sha256(t.encode()).hexdigest() for t in (output, text)]
        assert list(got[doc])[1:] == expected + digests
    assert {r["form"] for r in got.values()} == {"plain", "spm", "psm"}


def test_rearranging_odd_texts(spark, odd_docs, no_docs):
    """Marks, parts of marks and texts of white space, made up for the test, each with many cuts."""
    texts = [None, "", " ", "a", " a ", "a<P>b", "<M", "<", "é 😀 x  z\n", "P> <S", "<P", ">", "x\x85y\xa0z \x0b"]
    rows = [(n, t) for n, t in enumerate(texts * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r["doc_id"] % len(texts)] or ""
        assert tuple(r)[1:] == (*rearranged(r["doc_id"], text), text)
    odd = fill_in_middle(odd_docs, fim_percent=100).withColumn("back", restored(F.col("output"), F.col("form")))
    assert sorted(r["back"] for r in odd.collect()) == sorted(r["text"] or "" for r in odd_docs.collect())
    assert fill_in_middle(no_docs).count() == 0


def test_whitening_equals_a_dense_solver(spark):
    table = spark.read.parquet(f"{data_root()}/embeddings.parquet").collect()
    whole = {r["vec_id"]: [int(np.floor(64 * float(c))) + 1_000_000 for c in r["embedding"]] for r in table}
    rows = Q.run_whitened_embeddings(spark, data_root()).collect()
    x = np.array(list(whole.values()))
    n, sums = len(x), [int(s) for s in x.sum(0)]
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = dict(zip(whole, centred @ vectors[:, :32] / np.sqrt(values[:32])))
    assert len(rows) == 32 * n
    signs = {}
    for r in rows:
        k = r["component"] - 1
        assert r["n"] == n and r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9
        want = expected[r["vec_id"]][k]
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-8)
        if abs(want) > 1e-3:
            assert signs.setdefault(k, np.sign(want * r["whitened"])) == np.sign(want * r["whitened"])
    deviation = {v: sum((n * c - s) ** 2 for c, s in zip(row, sums)) for v, row in whole.items()}
    assert {r["vec_id"]: r["deviation"] for r in rows} == deviation


def test_factor_keeps_small_eigenvalues():
    """A matrix whose eigenvalues span 16 orders, and one whose last direction is a sum of others."""
    draw = np.random.default_rng(3)
    scales = 10.0 ** -np.arange(0, 9)
    factor = draw.normal(size=(9, 9)) * 0.1 * np.tri(9, k=-1) + np.eye(9)
    matrix = (factor * scales[:, None]) @ (factor * scales[:, None]).T
    found = np.sort((one_sided_jacobi(pivoted_cholesky(matrix)) ** 2).sum(0))[::-1]
    exact = np.sort(np.linalg.svd(factor * scales[:, None], compute_uv=False) ** 2)[::-1]
    assert np.allclose(found, exact, rtol=1e-6, atol=0)
    x = draw.integers(-50, 50, (200, 5)).astype(float)
    x = np.column_stack([x, x[:, 0] + x[:, 1]])
    assert pivoted_cholesky(x.T @ x).shape == (6, 5)


def test_whitening_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [1.0, 2.0]), (6, [1.0, 2.0]), (None, [3.0, 3.0]), (7, [1.0, 2.0, 3.0]), (8, [0.0, 5.0])]
    odd = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("n", F.lit("x")).withColumn("component", F.lit("y"))
    got = whitened_embeddings(spark, odd).collect()
    assert sorted(str(r["vec_id"]) for r in got if r["component"] == 1) == ["6", "6", "8", "None"]
    assert all(r["n"] == 4 and r["identity_error"] < 1e-9 for r in got) and len(got) == 8
    assert whitened_embeddings(spark, odd.where("vec_id = 6")).count() == 0
    assert whitened_embeddings(spark, odd.where("vec_id < 6")).count() == 0
    far = spark.createDataFrame([(1, [1e30, 1.0]), (2, [0.0, 2.0]), (3, [1.0, 5.0])], "vec_id long, embedding array<double>")
    assert whitened_embeddings(spark, far).where("deviation is null").count() == 6
