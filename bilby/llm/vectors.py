"""Vectors as matrices within tasks, and sums over all tasks, shared by the embedding operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has components, none of them null, NaN or infinite.

    All vectors must have one length; a task that meets two lengths fails with an error.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return rows.filter(x.isNotNull() & (F.size(x) > 0) & finite)


def matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow column of arrays without nulls as a matrix with a row for each."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def sums_over_tasks(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure(x)`` over matrices ``x`` that together hold the vectors in the only column of ``rows``.

    Each task adds up its own batches, and Spark adds the tasks' sums place by place, so the
    driver gets one array, however many tasks there are. ``kind`` is "long" or "double". Without
    rows the result is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "value"])

    found = rows.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("place")["value"].to_numpy()
