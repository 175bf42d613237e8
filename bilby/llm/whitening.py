"""Whitening of embeddings: projection on the principal components, each scaled to unit variance.

The covariance matrix is never built. The eigenpair solver asks for its products with a block of
vectors, and each product is one pass over the rows, centred before anything is multiplied.
Components are whole numbers, so means and deviations are exact however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bilby.llm.eigen import leading_eigenpairs
from bilby.llm.vectors import matrix, sums_over_tasks, usable_vectors
from bilby.session import materialize

COMPONENTS = 32
# Vector components are multiplied by this, rounded down and shifted by the offset. Products beyond
# the limit count as the limit, so that sums over four billion rows fit a long.
SCALE, OFFSET = 64, 1_000_000
LIMIT = 2**30


def _whole_numbers(vector: str) -> Column:
    scaled = F.transform(vector, lambda c: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(c.cast("double") * SCALE))))
    return F.transform(scaled, lambda c: (c + OFFSET).cast("long"))


@dataclass
class Whitening:
    """Fitted on ``n`` vectors with the sums ``total``; ``axes`` has a unit eigenvector of their
    covariance in each column, ``variances`` the eigenvalues, falling, and ``trace`` the sum of all."""
    n: int
    total: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of whole-number vectors (rows); 0 along components without variance."""
        flat = self.variances <= 1e-12 * max(self.trace, 1e-300)
        return _centred(x, self.n, self.total) @ (self.axes / np.sqrt(np.where(flat, np.inf, self.variances)))


def _centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """``x`` minus the mean, with one rounding only."""
    return (n * x - total) / n


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading principal components of whole-number vectors, the only column; None without rows."""
    total = sums_over_tasks(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(total):
        return None
    total, n = total[:-1], int(total[-1])

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = _centred(x, n, total)
            return c.T @ (c @ block)
        return sums_over_tasks(vectors, part, "double").reshape(block.shape) / n

    trace = sums_over_tasks(vectors, lambda x: (_centred(x, n, total) ** 2).sum(axis=0), "double").sum() / n
    variances, axes = leading_eigenpairs(product, len(total), components)
    return Whitening(n, total, axes, np.maximum(variances, 0), trace)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The greatest difference between the whitened vectors' covariance and the identity matrix,
    among components with variance."""
    k = len(model.variances)
    mean = sums_over_tasks(vectors, lambda x: model.whiten(x).sum(axis=0), "double") / model.n

    def part(x: np.ndarray) -> np.ndarray:
        w = model.whiten(x) - mean
        return w.T @ w
    covariance = sums_over_tasks(vectors, part, "double").reshape(k, k) / model.n
    varied = model.variances > 1e-12 * max(model.trace, 1e-300)
    return float(abs(covariance - np.eye(k))[np.ix_(varied, varied)].max(initial=0))


def whitened_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component: ``vec_id``, ``component`` from 1 by falling variance,
    ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``n`` counts the vectors, ``deviation`` is the sum of (n * x - sum of all x)^2 over a vector's
    dimensions (null if it doesn't fit a long), ``whitened`` the coordinate, which is 0 if the
    component has no variance, and ``explained`` the component's share of all variance. Vectors that
    are null or have null, NaN or infinite components take no part; without others there are no rows.
    """
    kept = materialize(usable_vectors(rows, vector).select(F.col(vec_id).alias("vec_id"), _whole_numbers(vector).alias("x")), "vectors")
    model = fit_whitening(kept.select("x"), components)
    if model is None:
        model, error = Whitening(1, np.zeros(1, dtype=np.int64), np.zeros((1, 1)), np.zeros(1), 0.0), 0.0
    else:
        error = identity_error(kept.select("x"), model)

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = matrix(batch) if len(batch) else np.zeros((0, len(model.total)), dtype=np.int64)
            apart = model.n * x - model.total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 9.2e18
            deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
            w = model.whiten(x)
            whitened = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * w.shape[1], w.ravel())
            yield pa.StructArray.from_arrays([deviation, whitened], ["deviation", "whitened"])

    explained = F.array(*[F.lit(float(v / model.trace) if model.trace else 0.0) for v in model.variances])
    return (kept.select("vec_id", project("x").alias("p"))
            .select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
