"""Whitening of vectors from a shifted Cholesky QR factorisation of all centred rows.

The covariance of ill-conditioned data is accurate only to half the digits, so the components
come from the triangular factor R of the centred rows instead.  Each pass sums the Gram
matrix of the rows over all tasks, takes its Cholesky factor and divides the rows by it
(a triangular solve).  The first Gram matrix is shifted, so that its factor exists
whatever the data; the next passes make the rows orthogonal to rounding.  The product of the factors is R,
and its singular values and vectors give variances and components.
Only matrices of dimensions x dimensions reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from threadlens.llm.vectors import add_up, numbered_rows

PASSES = 3
ROUNDING = 2.0**-53
# Variances below this share of the largest one are rounding errors.
NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """What is known of the fitted rows; components are the columns of ``directions``, by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whiten(self, points: np.ndarray, components: int) -> np.ndarray:
        """Centred points on the first components, each divided by its deviation; NaN where a component has none."""
        scale = np.where(self.variances > 0, self.variances, np.nan)[:components] ** 0.5
        return (points - self.sums / self.n) @ self.directions[:, :components] / scale

    def deviation(self, points: np.ndarray) -> np.ma.MaskedArray:
        """Sum of the squares of n * point - sums in whole numbers, masked where 64 bits can't hold it."""
        far = points * np.int64(self.n) - self.sums
        too_large = (far.astype(float) ** 2).sum(axis=1) >= 2.0**62.99
        return np.ma.array(np.einsum("ij,ij->i", far, far), mask=too_large)


def divide(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve q @ factor = rows for an upper triangular factor, column by column."""
    q = np.empty_like(rows)
    for j in range(len(factor)):
        q[:, j] = (rows[:, j] - q[:, :j] @ factor[:j, j]) / factor[j, j]
    return q


def _gram(rows: DataFrame, dimensions: int, made: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Gram matrix, ``size`` x ``size``, of what ``made`` makes of all rows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            q = made(batch["x"].flatten().to_numpy().reshape(-1, dimensions).astype(float))
            total += q.T @ q
        yield numbered_rows(total)

    return add_up(rows.select("x").mapInArrow(work, "i int, row array<double>"), (size, size))


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor; the shift grows until there is one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * ROUNDING * np.trace(gram))


def fit(rows: DataFrame) -> Whitening | None:
    """Fit to all rows of ``x``, an array<int> that has the same length in each; None if there are no rows.

    ``rows`` is read several times, so it should be a table or a checkpoint.
    """
    some = rows.first()
    if some is None:
        return None
    d = len(some["x"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, d + 1), np.int64)
        for batch in batches:
            total[0, 0] += len(batch)
            total[0, 1:] += batch["x"].flatten().to_numpy().reshape(-1, d).sum(axis=0, dtype=np.int64)
        yield numbered_rows(total)

    n, *total = map(int, add_up(rows.select("x").mapInArrow(sums, "i int, row array<long>"), (1, d + 1))[0])
    total = np.array(total)
    factors: list[np.ndarray] = []

    def orthogonal(points: np.ndarray) -> np.ndarray:
        q = points - total / n
        for factor in factors:
            q = divide(q, factor)
        return q

    gram = _gram(rows, d, orthogonal, d)
    spread = float(np.trace(gram))
    if spread == 0:
        return Whitening(n, total, np.eye(d), np.zeros(d), 0.0)
    product = np.eye(d)
    for i in range(PASSES):
        if i:
            gram = _gram(rows, d, orthogonal, d)
        shift = 0.0 if i else 11 * (n * d + d * (d + 1)) * ROUNDING * np.linalg.norm(gram, 2)
        factor = _factor(gram, shift)
        factors.append(factor)
        product = factor @ product
    _, singular, components = np.linalg.svd(product)
    variances = singular**2 / n
    variances[variances < NO_VARIANCE * variances[0]] = 0
    return Whitening(n, total, components.T, variances, spread / n)


def identity_error(rows: DataFrame, fitted: Whitening, components: int) -> float:
    """How far the covariance of the whitened rows is from the identity: the largest entry of the difference."""
    used = min(components, int((fitted.variances > 0).sum()))
    if not used:
        return 0.0
    covariance = _gram(rows, len(fitted.sums), lambda points: fitted.whiten(points, used), used) / fitted.n
    return float(np.abs(covariance - np.eye(used)).max())


def apply(vectors: DataFrame, fitted: Whitening, components: int) -> DataFrame:
    """(vec_id, deviation, whitened) of every row of (vec_id, x).

    ``whitened`` has an entry for each component, NULL for one along which the fitted
    rows don't vary.  ``deviation`` is the squared distance from the mean times the
    square of the number of fitted rows, or NULL if a long can't hold it.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["x"].flatten().to_numpy().reshape(-1, len(fitted.sums)).astype(np.int64)
            far, white = fitted.deviation(points), fitted.whiten(points, components)
            entries = pa.array(white.ravel(), pa.float64(), from_pandas=True)  # NaN becomes NULL
            starts = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            deviation = pa.array(far.data, pa.int64(), mask=np.ma.getmaskarray(far))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, pa.ListArray.from_arrays(starts, entries)], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(work, "vec_id long, deviation long, whitened array<double>")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
