"""Whitening of vectors along their leading principal components, found by spectrum slicing.

The covariance becomes a tridiagonal matrix T with the same eigenvalues.  The signs of the pivots of
T - s = L D L' tell how many of them lie above s.  Halving intervals by these counts isolates each leading one,
Rayleigh quotient iteration then converges to it within a few steps, and counts just above and below what came out
certify that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
SHIFT = 1_000_000
LARGEST = 2.0 ** 40  # of a component, so that sums over all rows stay exact
ROUNDING = 2.0 ** -50


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        if (length := np.linalg.norm(x)) > 0:
            x /= length  # mirror the remaining rows and columns at the plane across x
            a[k + 1:] -= 2 * np.outer(x, x @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ x, x)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy()


def _above(t: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues lie above ``shift``: the positive pivots of the shifted matrix."""
    diagonal, beside = t
    least = np.finfo(float).tiny ** 0.5 + ROUNDING * np.finfo(float).eps * np.abs(diagonal).max()
    pivot, count = np.inf, 0
    for d, b in zip((diagonal - shift).tolist(), [0.0, *(beside ** 2).tolist()], strict=True):
        pivot = d - b / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out.  Equal ones get vectors at right angles.
    """
    size = len(matrix)
    t = _tridiagonal(matrix)
    spread = float(np.abs(matrix).sum(axis=1).max(initial=0))
    close = ROUNDING * size * spread
    values, vectors = np.zeros(0), np.zeros((size, 0))
    for k in range(1, min(count, size) + 1):
        low, high = 0.0, float(values[-1]) + close if k > 1 else spread + close
        if _above(t, close) < k:
            break
        value = None
        while value is None:
            middle = (low + high) / 2
            low, high = (middle, high) if _above(t, middle) >= k else (low, middle)
            narrow = high - low <= close
            if narrow or _above(t, high) == k - 1 and _above(t, low) == k:
                found, vector = _iterate(matrix, (low + high) / 2, vectors, narrow)
                if narrow or _above(t, found + close) < k <= _above(t, found - close):
                    value = found
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def _iterate(matrix: np.ndarray, shift: float, known: np.ndarray, fixed: bool) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the ``known`` vectors.

    ``fixed`` keeps the shift, where it lies as close to the eigenvalue as rounding allows.
    """
    size = len(matrix)
    x = np.cos(np.arange(size) ** 2 + 1.0)  # any start that has a share of all eigenvectors
    scale = np.abs(matrix).max()
    for step in range(12):
        x -= known @ (known.T @ x)
        x /= np.linalg.norm(x)
        quotient = x @ matrix @ x
        if step and np.linalg.norm(matrix @ x - quotient * x) <= ROUNDING * scale:
            break
        # The first steps keep the shift, so that the iteration starts near the eigenvalue isolated there.
        at = shift if fixed or step < 3 else quotient
        try:
            x = np.linalg.solve(matrix - at * np.eye(size), x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(matrix - (at + ROUNDING * scale) * np.eye(size), x)
    x -= known @ (known.T @ x)
    x /= np.linalg.norm(x)
    return float(x @ matrix @ x), x


def _numbers(vectors: pa.ChunkedArray | pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole, and these as whole numbers: floor(64 * c) + 1,000,000 of each component."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    right = np.flatnonzero(lengths == size)
    flat = pc.cast(vectors.take(pa.array(right)).flatten(), pa.float64())
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, size)  # NULL becomes NaN
    whole = (np.abs(values) < LARGEST).all(axis=1)
    return right[whole], np.floor(SCALE * values[whole]).astype(np.int64) + SHIFT


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened ones: rows and sums of the fit, eigenvalues and vectors, total variance."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        """``rows`` times the distance from the mean, exactly."""
        return self.rows * numbers - self.sums

    def whiten(self, numbers: np.ndarray) -> np.ndarray:
        return self.centred(numbers) / self.rows @ self.vectors / np.sqrt(self.values)


def _sum_cells(frame: DataFrame, vector_column: str, size: int, cells, kind: str) -> np.ndarray:
    """Sums over all rows of what ``cells`` makes of their numbers; each task sends one value per cell."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(cells(_numbers(batch[0], size)[1]) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    rows = frame.select(vector_column).mapInArrow(partial, f"cell long, value {kind}") \
        .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    return np.array([r["value"] for r in rows], np.int64 if kind == "long" else np.float64)


def _covariance(frame: DataFrame, vector_column: str, size: int, rows: int, centred) -> np.ndarray:
    """Covariance of what ``centred`` gives, which has to have a mean of zero."""
    def products(numbers: np.ndarray) -> np.ndarray:
        x = centred(numbers)
        return (x.T @ x).ravel()

    found = _sum_cells(frame, vector_column, size, products, "double") / rows
    width = int(len(found) ** 0.5)
    return found.reshape(width, width)


def fit_whitening(frame: DataFrame, components: int = 32, *, vector_column: str = "embedding") -> tuple[Whitening, float]:
    """The whitening of all vectors of a table, and the largest error of the whitened covariance.

    Vectors that are NULL or hold a NULL, non-finite or huge component take no part, nor do those
    that have not the most frequent length.  Repeated rows count as often as they occur.  Without variance
    there are no components.
    """
    length = F.size(vector_column)
    common = frame.where(length > 0).groupBy(length.alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    size = common["n"] if common else 0
    sums = _sum_cells(frame, vector_column, size, lambda x: np.append(x.sum(axis=0), len(x)), "long") if size else [0]
    rows, sums = int(sums[-1]), np.array(sums[:-1], np.int64)
    if not rows:
        return Whitening(0, np.zeros(size, np.int64), np.zeros(0), np.zeros((size, 0)), 0.0), 0.0
    matrix = _covariance(frame, vector_column, size, rows, lambda x: (rows * x - sums) / rows)
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, components)
    model = Whitening(rows, sums, values, vectors, float(np.trace(matrix)))
    if not len(values):
        return model, 0.0
    mean = _sum_cells(frame, vector_column, size, lambda x: model.whiten(x).sum(axis=0), "double") / rows
    whitened = _covariance(frame, vector_column, size, rows, lambda x: model.whiten(x) - mean)
    return model, float(np.abs(whitened - np.eye(len(values))).max())


def whiten(frame: DataFrame, model: Whitening, *, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id``, ``component`` (from 1), ``deviation``, ``whitened`` and ``explained`` of each vector that took part.

    ``deviation`` is the exact sum of the squares of rows * x - sums; NULL where it would reach 2**62.
    """
    size, count = len(model.sums), len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right, numbers = _numbers(batch[1], size)
            apart = model.centred(numbers)
            about = (model.rows * (numbers - model.sums / max(model.rows, 1))) ** 2
            deviation = pa.array((apart ** 2).sum(axis=1), mask=about.sum(axis=1) >= 2.0 ** 62)
            row = np.repeat(np.arange(len(right)), count)
            yield pa.record_batch({
                "vec_id": batch[0].take(pa.array(right[row])), "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(right)),
                "deviation": deviation.take(pa.array(row)), "whitened": model.whiten(numbers).ravel(),
                "explained": np.tile(model.values / model.total, len(right))})

    kind = frame.schema[id_column].dataType.simpleString()
    rows = frame.select(id_column, vector_column) if count else frame.select(id_column, vector_column).limit(0)
    return rows.mapInArrow(project, f"vec_id {kind}, component int, deviation long, whitened double, explained double")
