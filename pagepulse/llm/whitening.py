"""Whiten embeddings: project them on principal components of variance one.

Entries become whole numbers first, so sums and deviations are exact. The
scatter matrix about the mean is summed up task by task; only this matrix, as
wide as a vector is long, reaches the driver. Its pivoted Cholesky factor is
made orthogonal by one-sided Jacobi rotations, without ever forming the matrix
again, which keeps small eigenvalues as accurate as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
OFFSET = 1_000_000
#: Larger entries count as this, so that whole numbers stay exact.
LARGEST = float(1 << 50)
EPSILON = float(np.finfo(float).eps)
SWEEPS = 40
#: Tasks whose sums one group adds up at first.
TASKS = 64

COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector has at least one entry and only finite ones."""
    finite = F.forall(F.col(vector), lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return vectors.where(finite & (F.size(vector) > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("vector"))


def _whole(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, pa.Array]:
    """The vectors of ``length`` entries as rows of whole numbers, and their ids."""
    fits = pc.equal(pc.list_value_length(batch.column(1)), length)
    ids, lists = (batch.column(k).filter(fits) for k in (0, 1))
    entries = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
    return np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64) + OFFSET, ids


def _entry_sums(usable: DataFrame) -> tuple[int, int, np.ndarray]:
    """The most frequent length of a vector (the longer of two), the number of such vectors, and their sums."""
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return 0, 0, np.zeros(0, np.int64)
    length = most["length"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(length, np.int64)
        for batch in batches:
            sums += _whole(batch, length)[0].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array(sums)], names=["entry", "sum"])

    rows = usable.mapInArrow(add, "entry int, sum long").groupBy("entry").agg(F.sum("sum").alias("sum")).collect()
    return length, most["n"], np.array([r["sum"] for r in sorted(rows)], np.int64)


def _covariance(usable: DataFrame, length: int, n: int, sums: np.ndarray, project: np.ndarray) -> np.ndarray:
    """Covariance of the vectors, less their mean, times ``project``."""
    width = project.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last row has the sums, which differ from zero by rounding only
        total = np.zeros((width + 1, width))
        for batch in batches:
            rows = _centred(_whole(batch, length)[0], n, sums) @ project
            total[:width] += rows.T @ rows
            total[width] += rows.sum(0)
        names = ["row", "task", "sums"]
        task = pa.array([TaskContext.get().partitionId() // TASKS] * (width + 1), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(range(width + 1), pa.int32()), task, pa.array(list(total), pa.list_(pa.float64()))], names=names)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        return group.head(1).assign(sums=[np.sum(np.stack(group["sums"]), axis=0)])

    schema = "row int, task int, sums array<double>"
    partial = usable.mapInArrow(add, schema).groupBy("row", "task").applyInPandas(join, schema)
    rows = sorted(partial.groupBy("row").applyInPandas(join, schema).collect())
    total = np.array([r["sums"] for r in rows]) / n
    return total[:width] - np.outer(total[width], total[width])


def _centred(whole: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole numbers less their mean; the whole part of the mean goes first, which is exact."""
    return (whole - sums // n) - (sums % n) / n


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to a positive semidefinite ``matrix``, one column for each rank.

    The largest remaining diagonal entry leads each step. An entry that is
    rounding error next to its first value counts as zero.
    """
    size = len(matrix)
    factor = np.zeros((size, size))
    left = np.diag(matrix).copy()
    least = 8 * size * EPSILON * left
    for k in range(size):
        lead = int(np.argmax(np.where(left > least, left, 0)))
        if left[lead] <= least[lead]:
            return factor[:, :k]
        column = matrix[:, lead] - factor[:, :k] @ factor[lead, :k]
        factor[:, k] = np.where(left > 0, column, 0) / np.sqrt(left[lead])
        factor[lead, k] = np.sqrt(left[lead])
        left = left - factor[:, k] ** 2
        left[lead] = 0
    return factor


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; disjoint pairs turn at once."""
    columns = factor.T.copy()
    count = len(columns)
    if count < 2:
        return columns.T
    ring = list(range(count + count % 2))
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(len(ring) - 1):
            half = len(ring) // 2
            pairs = np.array([(a, b) for a, b in zip(ring[:half], reversed(ring[half:])) if max(a, b) < count])
            p, q = columns[pairs[:, 0]], columns[pairs[:, 1]]
            pp, qq, pq = (np.einsum("ij,ij->i", a, b) for a, b in ((p, p), (q, q), (p, q)))
            angle = np.abs(pq) / np.sqrt(pp * qq)
            worst = max(worst, angle.max())
            turn = angle > EPSILON
            zeta = (qq - pp) / np.where(turn, 2 * pq, 1)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)[:, None]
            cosine = 1 / np.hypot(1, tangent)
            columns[pairs[:, 0]] = cosine * (p - tangent * q)
            columns[pairs[:, 1]] = cosine * (q + tangent * p)
            ring = [ring[0], ring[-1], *ring[1:-1]]
        if worst <= 8 * EPSILON:
            break
    return columns.T


@dataclass
class Whitening:
    """What is needed to whiten a vector."""

    n: int  #: vectors that it was fitted on
    sums: np.ndarray  #: sum of each entry over them
    components: np.ndarray  #: one unit vector in each column
    variances: np.ndarray  #: variance along each, falling
    trace: float  #: variance along all directions together
    identity_error: float  #: how far the covariance of the whitened vectors is from the identity, at most


def fit_whitening(usable: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all vectors of the usual length; None without a direction in which they differ."""
    length, n, sums = _entry_sums(usable)
    if not n:
        return None
    covariance = _covariance(usable, length, n, sums, np.eye(length))
    turned = one_sided_jacobi(pivoted_cholesky(covariance))
    norms = np.linalg.norm(turned, axis=0)
    order = np.argsort(-norms, kind="stable")[:components]
    if not len(order):
        return None
    units, variances = turned[:, order] / norms[order], norms[order] ** 2
    found = _covariance(usable, length, n, sums, units / np.sqrt(variances))
    return Whitening(n, sums, units, variances, float(np.trace(covariance)), float(np.abs(found - np.eye(len(order))).max()))


def _deviations(whole: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact squared distance of each row times n from the sums; null where a long can't hold it."""
    far = _centred(whole, n, sums) * n
    fits = (far**2).sum(1) < 2.0**62
    exact = np.where(fits[:, None], whole - sums // n, 0) * n - sums % n
    return pa.array((exact**2).sum(1), pa.int64(), mask=~fits)


def whitened_embeddings(spark: SparkSession, vectors: DataFrame, components: int = 32, vector: str = "embedding") -> DataFrame:
    """One row for each usable vector and component: how far it lies along it, in standard deviations.

    Columns: vec_id, component (from 1, by falling variance), n (vectors fitted
    on), deviation (squared distance from the mean, times n squared; null if it
    exceeds a long), whitened, explained (share of the whole variance),
    identity_error. Left out are vectors that are null or empty, hold null or
    non-finite entries, or differ in length from most. Repeated rows count and
    return as often as they occur; a missing vec_id stays missing. Directions
    without variance are no components, so no rows or equal ones give none.
    """
    usable = usable_vectors(vectors, vector)
    fit = fit_whitening(usable, components)
    if fit is None:
        return spark.createDataFrame([], COLUMNS)
    length, count = fit.components.shape
    project = fit.components / np.sqrt(fit.variances)
    explained = fit.variances / fit.trace

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, ids = _whole(batch, length)
            rows = np.repeat(np.arange(len(whole)), count)
            columns = [
                ids.take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(whole))),
                pa.array(np.full(len(rows), fit.n)),
                _deviations(whole, fit.n, fit.sums).take(pa.array(rows)),
                pa.array((_centred(whole, fit.n, fit.sums) @ project).ravel()),
                pa.array(np.tile(explained, len(whole))),
                pa.array(np.full(len(rows), fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in COLUMNS.split(", ")])

    return usable.mapInArrow(apply, COLUMNS)
