"""Whitened embeddings: principal components with unit variance, eigenvectors refined in mixed precision."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.vectors import floored, matrix, stored, total, usable

#: Most refinement steps; each about doubles the number of right digits.
REFINEMENTS = 12


def _clusters(values: np.ndarray, bound: float) -> Iterator[np.ndarray]:
    """Places of eigenvalues that follow each other closer than ``bound``, in groups of two or more."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > bound) + 1
    yield from (group for group in np.split(order, cuts) if len(group) > 1)


def _state(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Eigenvalue estimates of nearly right vectors ``x``, their images, what they lack in orthogonality, and a bound on both errors."""
    defect = np.eye(len(a)) - x.T @ x
    image = x.T @ a @ x
    image = (image + image.T) / 2
    values = np.diag(image) / (1 - np.diag(defect))
    bound = 2 * (np.linalg.norm(image - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(defect))
    return values, image, defect, bound


def refined_eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, in double precision.

    The start is a decomposition in single precision.  Each step corrects all
    vectors at once by matrix products in double precision (Ogita and
    Aishima's iteration).  It divides by differences of eigenvalues, so where
    these are too small to tell apart, the few vectors of such a cluster are
    first separated by a decomposition of their own, from which their common
    eigenvalue is taken away.
    """
    size = np.abs(symmetric).max(initial=0.0)
    if size == 0:
        return np.zeros(len(symmetric)), np.eye(len(symmetric))
    a = symmetric / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(REFINEMENTS):
        values, _, _, bound = _state(a, x)
        for group in _clusters(values, bound):
            own = np.linalg.qr(x[:, group])[0]
            inner = own.T @ (a @ own - values[group].mean() * own)
            x[:, group] = own @ np.linalg.eigh((inner + inner.T) / 2)[1]
        values, image, defect, bound = _state(a, x)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > bound
        change = np.where(apart, (image + values[None, :] * defect) / np.where(apart, gaps, 1.0), defect / 2)
        x = x + x @ change
        if np.linalg.norm(change) < 1e-15 * len(a):
            break
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2  # what rounding left of the last correction
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x) * size
    order = np.argsort(-values)
    return values[order], x[:, order]


@dataclass
class Whitening:
    """What whitening needs of a corpus: its number of distinct vectors, their sums, and the components."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    variance: float

    @property
    def factors(self) -> np.ndarray:
        """Directions over the standard deviation along them; nan where there is no variance."""
        some = self.values > 1e-13 * self.variance
        return self.directions / np.sqrt(np.where(some, self.values, np.nan))

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(1, self.rows)) @ self.factors


def fit_whitening(distinct: DataFrame, components: int) -> Whitening:
    """The largest principal components of a table with one column of distinct integer vectors.

    Two passes over the table: sums, then the covariance of what is left of
    each vector without the mean.  The driver holds matrices of the vectors'
    width, never rows.
    """
    rows, width = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    if not width:
        return Whitening(rows, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = total(distinct, width, lambda x: x.sum(axis=0), "long")
    mean = sums / rows

    def products(x: np.ndarray) -> np.ndarray:
        left = x - mean
        return left.T @ left

    covariance = total(distinct, width, products).reshape(width, width) / rows
    values, directions = refined_eigenvectors((covariance + covariance.T) / 2)
    return Whitening(rows, sums, values[:components], directions[:, :components], float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening) -> float | None:
    """Largest entry, without sign, of the whitened vectors' covariance minus the identity; None without variance."""
    width, count = model.directions.shape
    if not count or np.isnan(model.factors).any():
        return None

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([model.apply(x), np.ones(len(x))])
        return white.T @ white

    sums = total(distinct, width, moments).reshape(count + 1, count + 1) / model.rows
    mean = sums[-1, :-1]  # 0 but for rounding
    return float(np.abs(sums[:-1, :-1] - np.outer(mean, mean) - np.eye(count)).max())


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256.0, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the largest principal components, scaled to unit variance.

    Vector components become the integers x = floor(``scale`` * c).  Mean and
    covariance are taken over the distinct integer vectors, so copies do not
    pull the components towards themselves.  Returns one row per input row and
    component: the id, ``component`` (from 1, by falling variance), ``n``
    (number of distinct vectors), ``deviation`` (sum of (n * x - S) ** 2 over
    the dimensions, S being the dimension's sum; null where it exceeds 64
    bits), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the whitened covariance is from the
    identity).

    Rows whose vector is null or holds null or non-finite components are left
    out.  A shorter vector counts as ending in zeros.  Repeated rows and null
    ids stay; other columns are ignored.  ``whitened`` and ``identity_error``
    are null where a component has no variance, as with a single distinct
    vector.  An empty table, or one of empty vectors, gives no rows.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), floored(F.col(vector_col), scale).alias("x"))
    distinct = stored(rows.select("x").distinct())
    model = fit_whitening(distinct, components)
    error = identity_error(distinct, model)
    width, count = model.directions.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = matrix(batch.column("x"), width)
            away = model.rows * x - model.sums
            size = (away.astype(np.float64) ** 2).sum(axis=1)
            deviation = pa.array((away * away).sum(axis=1), mask=size > 2.0**63)
            repeated = np.repeat(np.arange(len(x)), count)
            white = model.apply(x).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(repeated)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                deviation.take(pa.array(repeated)), pa.array(white, mask=np.isnan(white))],
                ["id", "component", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    shares = [float(v / model.variance) if model.variance else None for v in model.values] or [None]
    explained = F.get(F.array(*[F.lit(s).cast("double") for s in shares]), F.col("component") - 1)
    return (rows.mapInArrow(run, f"id {kind}, component int, deviation long, whitened double")
            .select(F.col("id").alias(id_col), "component", F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                    explained.alias("explained"), F.lit(error).cast("double").alias("identity_error")))
