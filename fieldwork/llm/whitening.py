"""Whitening of vectors with accurately refined principal components.

Sums and the covariance are gathered in parallel.  Its eigenvectors are first
found in single precision and then corrected by the matrix products of Ogita
and Aishima's iteration in extended precision; eigenvalues too close to tell
apart are separated by small problems of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Components with less than this share of the largest variance are rounding noise.
LEAST_SHARE = 1e-12


def _separated(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Turn the ``vectors`` of each cluster of near eigenvalues to the eigenvectors within their span."""
    order = np.argsort(values)
    cuts = np.flatnonzero(~near[order[1:], order[:-1]]) + 1
    for cluster in np.split(order, cuts):
        if len(cluster) > 1:
            span = vectors[:, cluster]
            inner = span.T @ (matrix @ span)
            inner -= np.eye(len(cluster)) * values[cluster].mean()  # leaves the small differences
            scale = np.abs(inner).max()
            if scale > 1e-18:
                _, turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(np.float64))
                vectors[:, cluster] = span @ turn.astype(vectors.dtype)
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns, to double precision."""
    scale = np.abs(matrix).max() or 1.0
    a = (matrix / scale).astype(np.longdouble)
    _, start = np.linalg.eigh(a.astype(np.float32))
    x, one, last = start.astype(np.longdouble), np.eye(len(a), dtype=np.longdouble), np.inf
    while True:
        r, s = one - x.T @ x, x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        error = float(np.linalg.norm(off.astype(np.float64)) + np.linalg.norm(r.astype(np.float64)))
        if not error < last / 2:  # as good as the arithmetic allows
            break
        gap, last = values[None, :] - values[:, None], error
        near = np.abs(gap) <= error ** 0.5  # closer ones: a step would do more harm than good
        step = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, gap))
        x = x + x @ step
        if near.sum() > len(a):  # more than each with itself
            x = _separated(a, x, values, near)
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt(np.einsum("ij,ij->j", x, x))[order]
    return (values[order] * scale).astype(np.float64), x.astype(np.float64)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of the array that ``of_rows`` makes from a block of them; a task sends one array."""
    def run(batches):
        total = 0
        for _, rows in _matrices(batches):
            total = total + of_rows(rows).ravel()
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    found = (vectors.select("vector").mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
             .groupBy("at").agg(F.sum("value").alias("value")).toArrow())
    out = np.zeros(found.num_rows, found["value"].to_numpy().dtype)
    out[found["at"].to_numpy()] = found["value"].to_numpy()
    return out


@dataclass(frozen=True)
class Whitening:
    """``sums`` of ``n`` integer vectors, and their principal components as columns."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean in each dimension, exact."""
        return self.n * rows - self.sums

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        """Uncorrelated coordinates of variance 1."""
        return (self.deviations(rows) / self.n) @ (self.components / np.sqrt(self.variances))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the column ``vector``, arrays of integers of one length; None without rows.

    The driver gets one number for each pair of dimensions.
    """
    sums = _summed(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)), "long")
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]

    def products(rows: np.ndarray) -> np.ndarray:
        centred = (n * rows - sums) / n
        return centred.T @ centred

    covariance = _summed(vectors, products, "double").reshape(len(sums), -1) / n
    variances, directions = eigenvectors((covariance + covariance.T) / 2)
    kept = int((variances[:components] > LEAST_SHARE * variances[0]).sum())
    return Whitening(n, sums, variances[:kept], directions[:, :kept], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    n, size = model.n, len(model.variances)
    if not size:
        return 0.0
    mean = _summed(vectors, lambda rows: model.whitened(rows).sum(axis=0), "double") / n

    def products(rows: np.ndarray) -> np.ndarray:
        centred = model.whitened(rows) - mean
        return centred.T @ centred

    return float(np.abs(_summed(vectors, products, "double").reshape(size, size) / n - np.eye(size)).max())


def fixed_point(df: DataFrame, scale: float, offset: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``vector``: each number times ``scale``, rounded down, plus ``offset``.

    Sums of such vectors are exact in any order.  Rows whose vector is null or
    empty or has null or non-finite entries are left out, and so are those of
    another length than most have.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = df.filter(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
    most = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return usable.filter(F.size(vector) == (most["length"] if most else 0)).select(
        F.col(key), F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")).alias("vector"))


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id") -> DataFrame:
    """Whitened vectors of all rows of :func:`fixed_point`, with what describes their fit.

    Returns ``key``, ``n`` (rows fitted), ``deviation`` (sum over dimensions of
    the squared distance from the mean times ``n``, exact), ``whitened`` (array
    with one coordinate for each component, largest variance first), ``explained``
    (each component's share of the variance) and ``identity_error``.
    Directions without variance have no component.  Repeated rows count each.
    """
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    model = fit_whitening(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, explained = identity_error(vectors, model), model.variances / (model.total_variance or 1.0)

    def run(batches):
        for batch, rows in _matrices(batches):
            apart = model.deviations(rows)
            if (apart.astype(np.float64) ** 2).sum(axis=1).max() >= 2.0 ** 63:
                raise OverflowError("squared deviations exceed 64 bits")
            same = lambda x: pa.array([x] * len(rows))
            yield pa.RecordBatch.from_arrays(
                [batch[key], same(model.n), pa.array((apart * apart).sum(axis=1)),
                 pa.array(list(model.whitened(rows)), pa.list_(pa.float64())), same(explained), same(error)],
                [key, "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)
