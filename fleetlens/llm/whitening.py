"""Whiten embeddings with shifted CholeskyQR.

The covariance matrix of long, nearly parallel vectors loses half of all digits, so
it is never built. Instead the centred rows are made orthogonal: each pass adds up
the Gram matrix of the rows, factors it (with a small shift, so that flat and
dependent dimensions do no harm), and the next pass solves the rows against that
triangle. The product of all triangles is the R of the rows, and its singular
values and vectors are the standard deviations and axes of the data.

A pass reads the vectors once and adds up one small triangle per task. The driver
holds matrices of dimensions squared, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: An axis with less than this share of the greatest variance has none but rounding errors.
NO_VARIANCE = 1e-24
#: Entries further from zero than this (after scaling) count as this far.
FARTHEST = float(1 << 40)


@dataclass
class Grid:
    """Vectors of one length, put on a grid of whole numbers so that their sums are exact."""

    length: int
    scale: float = 1.0
    offset: int = 0

    def read(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold a whole finite vector of this length, and their grid points."""
        rows = np.flatnonzero(pc.fill_null(pc.equal(vectors.value_lengths(), self.length), False).to_numpy(zero_copy_only=False))
        entries = pc.fill_null(vectors.take(pa.array(rows)).flatten().cast(pa.float64()), float("nan"))
        values = entries.to_numpy(zero_copy_only=False).reshape(len(rows), self.length)
        good = np.isfinite(values).all(1)
        points = np.floor(np.clip(self.scale * values[good], -FARTHEST, FARTHEST)).astype(np.int64) + self.offset
        return rows[good], points


@dataclass
class Whitening:
    """What ``fit_whitening`` learned: centre, axes by falling variance, and their variances."""

    grid: Grid
    n: int
    sums: np.ndarray
    axes: np.ndarray  # one column per component, each of length 1
    variances: np.ndarray
    total_variance: float

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Grid points minus their mean; the difference is exact before it is rounded."""
        return (self.n * points - self.sums) / float(self.n)

    def project(self, points: np.ndarray) -> np.ndarray:
        """Coordinates with mean 0 and variance 1 along each axis."""
        return self.centred(points) @ self.axes / np.sqrt(self.variances)


def add_up(vectors: DataFrame, grid: Grid, part, dtype: str) -> np.ndarray:
    """The sum over all tasks of the array that ``part`` adds up over the grid points of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + part(grid.read(batch.column(0))[1])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

    parts = vectors.mapInArrow(run, f"at int, value {dtype}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(parts.collect())])


def gram_matrix(vectors: DataFrame, grid: Grid, rows_of, size: int) -> np.ndarray:
    """The Gram matrix of all rows that ``rows_of`` makes from grid points."""
    upper = np.triu_indices(size)

    def part(points: np.ndarray) -> np.ndarray:
        rows = rows_of(points)
        return (rows.T @ rows)[upper]

    gram = np.zeros((size, size))
    gram[upper] = add_up(vectors, grid, part, "double")
    return gram + np.triu(gram, 1).T


def shifted_cholesky(gram: np.ndarray, n: int) -> np.ndarray:
    """Upper triangle R with R'R = gram + shift; the shift just covers the rounding errors of ``gram``."""
    d = len(gram)
    shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * max(np.trace(gram), 1e-300)
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8, scale: float = 1.0, offset: int = 0) -> Whitening | None:
    """Learn centre, axes and variances from all vectors; None if there are no vectors.

    An entry c counts as the whole number floor(scale * c) + offset. Left out are
    null vectors, those with null, infinite or NaN entries, and those that are not
    as long as most vectors are. Axes without variance are left out, so there can be
    fewer than ``components``. The sign of an axis is arbitrary.
    """
    vectors = vectors.select(vector)
    lengths = vectors.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("length")).count()
    longest = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if longest is None or not longest.length:
        return None
    grid = Grid(longest.length, scale, offset)
    counted = add_up(vectors, grid, lambda x: np.append(x.sum(0), len(x)), "long")
    if not len(counted) or not counted[-1]:
        return None
    n, d = int(counted[-1]), grid.length
    model = Whitening(grid, n, counted[:-1], np.eye(d), np.ones(d), 0.0)

    triangles: list[np.ndarray] = []

    def orthogonal_rows(points: np.ndarray) -> np.ndarray:
        rows = model.centred(points).T
        for r in triangles:
            rows = np.linalg.solve(r.T, rows)
        return rows.T

    whole = np.eye(d)
    for _ in range(2):
        r = shifted_cholesky(gram_matrix(vectors, grid, orthogonal_rows, d), n)
        triangles.append(r)
        whole = r @ whole
    # What the shifts left over: a square root instead of a triangle, as dimensions may have no variance.
    left, turned = np.linalg.eigh(gram_matrix(vectors, grid, orthogonal_rows, d))
    whole = np.sqrt(np.maximum(left, 0))[:, None] * turned.T @ whole

    _, deviations, axes = np.linalg.svd(whole)
    variances = deviations**2 / n
    kept = np.flatnonzero(variances > NO_VARIANCE * variances[0])[:components]
    return Whitening(grid, n, model.sums, axes[kept].T, variances[kept], float(variances.sum()))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """Greatest departure of the whitened vectors' covariance from the identity matrix."""
    k = len(model.variances)
    if not k:
        return 0.0
    return float(np.abs(gram_matrix(vectors.select(vector), model.grid, model.project, k) / model.n - np.eye(k)).max())


def square_sums(rows: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row of whole numbers; null where it takes more than 64 bits."""
    sums = pa.array((rows * rows).sum(1))
    large = (rows.astype(float) ** 2).sum(1) > 2.0**62
    if not large.any():
        return sums
    exact = [sum(int(v) ** 2 for v in row) for row in rows[large]]
    return pc.replace_with_mask(sums, pa.array(large), pa.array([s if s < 1 << 63 else None for s in exact], pa.int64()))


def whiten(vectors: DataFrame, model: Whitening | None, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``whitened`` (one value per component) and ``deviation`` of each vector that can be read.

    ``deviation`` is the exact squared distance from the centre times n squared, null
    if it takes more than 64 bits. Vectors that ``fit_whitening`` leaves out have no
    row; without a model there are no rows.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    schema = rows.select("vec_id").schema.add("whitened", T.ArrayType(T.DoubleType())).add("deviation", T.LongType())
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, points = model.grid.read(batch.column(1))
            values = model.project(points)
            ends = np.arange(len(at) + 1, dtype=np.int32) * values.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), whitened, square_sums(model.n * points - model.sums)], schema.names)

    return rows.mapInArrow(run, schema)
