"""Whitening of embeddings: uncorrelated coordinates of variance one, strongest directions first.

The covariance is factored by Cholesky with pivots, and one-sided Jacobi rotations turn the columns of
the triangular factor until they are orthogonal: their squared lengths are then the eigenvalues, and their
directions the components. Both work on a matrix of the vectors' width; the vectors themselves stay spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.tables import stored

EPSILON = np.finfo(np.float64).eps
#: Sweeps of rotations at most; a dozen is plenty for double precision.
SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``g`` with g @ g.T = matrix (symmetric, no negative eigenvalue).

    Rows taken in the order of their pivots, g is lower triangular. It has a column for each direction
    in which the matrix is more than rounding error.
    """
    size = len(matrix)
    factor, left, done = np.zeros((size, size)), matrix.diagonal().copy(), np.zeros(size, bool)
    least = size * EPSILON * left.max(initial=0)
    for k in range(size):
        pivot = int(np.where(done, -1, left).argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[done], column[pivot] = 0, np.sqrt(left[pivot])
        factor[:, k] = column
        left -= column**2
        done[pivot] = True
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated pairwise until all are orthogonal; each round turns disjoint pairs."""
    size = factor.shape[1] + factor.shape[1] % 2
    columns = np.zeros((len(factor), size))
    columns[:, : factor.shape[1]] = factor
    seats = np.arange(size)
    for _ in range(SWEEPS):
        turned = False
        for _ in range(size - 1):
            one, two = seats[: size // 2], seats[size // 2 :][::-1]
            a, b = columns[:, one], columns[:, two]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            skew = np.abs(ab) > EPSILON * np.sqrt(aa * bb)
            turned |= bool(skew.any())
            ratio = (bb - aa) / np.where(skew, 2 * ab, 1)
            tangent = np.where(skew, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, one], columns[:, two] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if not turned:
            break
    return columns[:, : factor.shape[1]]


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the vectors learned from, their components (unit columns) and eigenvalues.

    ``explained`` is each component's share of all variance, ``identity_error`` the largest difference
    between the covariance of the whitened vectors and the identity.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of whole numbers less the mean, of which only the fraction is rounded."""
        whole, rest = np.divmod(self.sums, max(self.count, 1))
        return (vectors - whole) - rest / max(self.count, 1)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sum over the dimensions of (count * x - sum)**2, exact; null beyond 64 bits."""
        apart = vectors * self.count - self.sums
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**62
        return pa.array((apart**2).sum(axis=1), mask=~fits)


def fixed_point(vectors: DataFrame, column: str = "embedding", steps: int = 64, shift: int = 1_000_000) -> DataFrame:
    """All rows whose vector is whole and finite, with ``x``: each entry in whole steps, plus a shift.

    Rows are left out when the vector or an entry is null, or an entry is infinite or not a number.
    """
    entries = F.col(column).cast("array<double>")
    good: Callable[[Column], Column] = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return (vectors.filter(entries.isNotNull() & F.forall(entries, lambda c: F.coalesce(good(c), F.lit(False))))
            .withColumn("x", F.transform(entries, lambda c: F.floor(c * steps) + shift)))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, products: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum, over all vectors, of a table of numbers that is computed for many of them at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            own = products(_matrix(batch.column("x"), width))
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = vectors.select("x").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place")
    return sums.toArrow()["value"].to_numpy()


def fit_whitening(vectors: DataFrame, keep: int = 16) -> Whitening:
    """Learn from each different vector ``x`` (array<long>) once; keep so many components at most.

    Vectors of another width than most (the widest, if several are as frequent) are not learned from.
    There are fewer components where the vectors vary in fewer directions, and none without two
    different vectors.
    """
    different = stored(vectors.select("x").distinct(), "vectors")
    widths = different.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n"))
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if most is None or not most.width:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    count, width = most.n, most.width
    different = different.filter(F.size("x") == width)
    sums = _summed(different, width, lambda x: x.sum(axis=0), "long")
    model = Whitening(count, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))

    def scatter(vectors: np.ndarray, model: Whitening = model) -> np.ndarray:
        centred = model.centred(vectors)
        return centred.T @ centred

    covariance = _summed(different, width, scatter, "double").reshape(width, width) / count
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns**2).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")[:keep]
    model = Whitening(count, sums, columns[:, order] / np.sqrt(eigenvalues[order]), eigenvalues[order], eigenvalues[order] / max(covariance.trace(), EPSILON))
    if not len(order):
        return model
    products = _summed(different, width, lambda x, model=model: model.whitened(x).T @ model.whitened(x), "double")
    error = np.abs(products.reshape(len(order), -1) / count - np.eye(len(order))).max()
    return Whitening(count, sums, model.components, model.eigenvalues, model.explained, float(error))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """The key of each row, ``deviation`` (see Whitening) and ``whitened``, one number per component.

    Vectors ``x`` of another width than the model's have nulls. Other columns are not looked at.
    """
    width = len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.whitened(_matrix(batch.column("x"), width))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), model.deviations(_matrix(batch.column("x"), width)), lists], ["key", "deviation", "whitened"])

    rows = vectors.select(F.col(key).alias("key"), "x")
    kind = rows.schema["key"].dataType.simpleString()
    fits = (F.size("x") == width) & F.lit(width > 0)
    found = rows.filter(fits).mapInArrow(run, f"key {kind}, deviation long, whitened array<double>")
    other = rows.filter(~fits).select("key", F.lit(None).cast("long").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened"))
    return found.unionByName(other).withColumnRenamed("key", key)
