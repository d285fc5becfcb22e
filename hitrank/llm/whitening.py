"""Whitening of embeddings by the eigenvectors of their covariance.

Sums and products over all vectors are exact: vectors are whole numbers, and
each entry is moved by its rounded mean before anything is multiplied, so
Spark adds up small whole numbers.  The eigenvectors of the covariance are
taken in single precision.  Matrix products in extended precision then correct
them, each step about doubling the number of right digits (the iteration of
Ogita and Aishima).  Eigenvalues too close to tell apart at some step form a
cluster; its vectors are turned by the solution of a small problem of their
own, in which the common part of the eigenvalues is taken off first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.vectors import matrix

# Whole numbers up to this are exact in a double.
EXACT = 1 << 53
# Corrections in all; four or five are usual.
STEPS = 20
WIDE = np.longdouble
# Directions with less of the largest variance are rounding errors, not data.
NO_VARIANCE = 1e-15


def _clusters(joined: np.ndarray) -> Iterator[np.ndarray]:
    """Runs of neighbours, where ``joined[i]`` says that i and i + 1 belong together."""
    for run in np.split(np.arange(len(joined) + 1), np.flatnonzero(~joined) + 1):
        if len(run) > 1:
            yield run


def refined_eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    Vectors of equal eigenvalues are some orthonormal basis of their space.
    """
    a = a.astype(WIDE)
    size = np.abs(a).max(initial=0)
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(WIDE)
    one, norm, limit = np.eye(len(a), dtype=WIDE), np.linalg.norm(a), 4 * np.finfo(WIDE).eps * len(a)
    for _ in range(STEPS):
        r, s = one - x.T @ x, x.T @ (a @ x)
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values, kind="stable")
        x, r, s, values = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        unsure = 2 * (np.linalg.norm(s - np.diag(values)) + norm * np.linalg.norm(r)) + limit
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ change
        if np.abs(change).max() <= limit:
            break
        for run in _clusters(~np.diag(apart, 1)):
            part = x[:, run]
            small = part.T @ (a @ part - values[run].mean() * part)
            if (spread := np.abs(small).max()) > limit:
                turn = np.linalg.eigh((small / spread).astype(np.float64))[1].astype(WIDE)
                x[:, run] = part @ turn[:, ::-1]
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return (values * size)[order].astype(np.float64), x[:, order].astype(np.float64)


def _sums(rows: DataFrame, schema: str) -> np.ndarray:
    """``rows`` (row, values) added up by row and position, as a matrix of exact Python numbers."""
    entries = rows.select("row", F.posexplode("values").alias("at", "value"))
    found = entries.groupBy("row", "at").agg(F.sum("value").cast(schema).alias("total")).toPandas()
    out = np.zeros((found["row"].max() + 1, found["at"].max() + 1), object)
    out[found["row"], found["at"]] = found["total"]
    return out


def _products(part: np.ndarray) -> np.ndarray:
    """The exact sum of the products of every two columns of a matrix of whole numbers."""
    most = int(np.abs(part).max(initial=1)) or 1
    rows = EXACT // most**2
    if not rows:
        return part.T @ part
    part = part.astype(np.float64)
    return sum((part[i : i + rows].T @ part[i : i + rows]).astype(np.int64) for i in range(0, len(part), rows))


@dataclass(frozen=True)
class Whitening:
    """The fitted components: number of vectors, sum of each entry, eigenvalues, eigenvectors and total variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    @property
    def explained(self) -> list[float]:
        """The share of the total variance of each component."""
        return (self.values / self.total).tolist()

    def _project(self, x: np.ndarray) -> np.ndarray:
        centred = (self.n * x - self.sums) / self.n
        return centred @ (self.vectors / np.sqrt(self.values))

    def apply(self, table: DataFrame) -> DataFrame:
        """``vec_id``, ``deviation`` and ``whitened`` (one number a component) of every row.

        ``deviation`` is the squared distance from the mean times ``n`` squared, exactly.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column(1))
                moved = self.n * x - self.sums
                if int(np.abs(moved).max(initial=0)) ** 2 * max(x.shape[1], 1) < 1 << 63:
                    squares = (moved * moved).sum(axis=1).tolist()
                else:
                    squares = [sum(entry * entry for entry in row) for row in moved.tolist()]
                found = self._project(x)
                ends = pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32())
                whitened = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
                deviation = pa.array([Decimal(square) for square in squares], pa.decimal128(38, 0))
                yield pa.record_batch([batch.column(0), deviation, whitened], ["vec_id", "deviation", "whitened"])

        return table.select("vec_id", "vector").mapInArrow(run, "vec_id bigint, deviation decimal(38,0), whitened array<double>")

    def identity_error(self, table: DataFrame) -> float:
        """How far the covariance of the whitened rows of ``table`` is from the identity, at most."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size = len(self.values)
            held = np.zeros((size + 1, size))
            for batch in batches:
                found = self._project(matrix(batch.column(0)))
                held[:-1] += found.T @ found
                held[-1] += found.sum(axis=0)
            yield pa.record_batch([pa.array(range(size + 1), pa.int32()), pa.array(held.tolist())], ["row", "values"])

        if not len(self.values):
            return 0.0
        held = _sums(table.select("vector").mapInArrow(run, "row int, values array<double>"), "double").astype(float) / self.n
        # The projections are centred already; what is left of their mean is rounding.
        return float(np.abs(held[:-1] - np.outer(held[-1], held[-1]) - np.eye(len(self.values))).max())


def fit(table: DataFrame, components: int = 32) -> Whitening:
    """Fit up to ``components`` whitening components to all rows of ``table``.

    ``table`` has ``vector`` (array of bigint, all of one length, see
    ``whole_vectors``).  Repeated rows count as often as they occur.
    Directions in which the vectors don't vary can't be whitened and are left
    out, so there may be fewer components, and none without rows.  Vectors of
    different lengths raise ``ValueError``.

    Only sums reach the driver: one number per entry, then one per pair of
    entries, from each task once.
    """
    rows = table.select("vector")
    shape = rows.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    n, size, longest = shape
    if size != longest:
        raise ValueError(f"vectors must have one length, got lengths from {size} to {longest}")
    if not size:
        return Whitening(n, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 1.0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum((matrix(batch.column(0)).sum(axis=0) for batch in batches), np.zeros(size, np.int64))
        yield pa.record_batch([pa.array([0], pa.int32()), pa.array([sums.tolist()], pa.list_(pa.int64()))], ["row", "values"])

    whole = "decimal(38,0)"
    sums = [int(total) for total in _sums(rows.mapInArrow(add, "row int, values array<bigint>"), whole)[0]]
    middle = np.array([round(total / n) for total in sums], np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sum((_products(matrix(batch.column(0)) - middle) for batch in batches), np.zeros((size, size), np.int64))
        yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(held.tolist(), pa.list_(pa.int64()))], ["row", "values"])

    products = _sums(rows.mapInArrow(multiply, "row int, values array<bigint>"), whole)
    left = [total - n * int(moved) for total, moved in zip(sums, middle, strict=True)]
    covariance = np.zeros((size, size), WIDE)
    for i in range(size):
        for j in range(size):
            exact = n * int(products[i, j]) - left[i] * left[j]
            high = float(exact)
            covariance[i, j] = (WIDE(high) + WIDE(float(exact - int(high)))) / WIDE(n) / WIDE(n)
    values, vectors = refined_eigenvectors(covariance)
    kept = np.flatnonzero(values > NO_VARIANCE * values[0])[:components]
    return Whitening(n, np.array(sums, np.int64), values[kept], vectors[:, kept], float(np.trace(covariance)) or 1.0)
