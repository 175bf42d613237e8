"""One-hidden-layer neural regressor, trained on all rows at once.

MLlib has no neural regressor. Every step sums the loss and its gradient over the whole table: tasks
add up their rows batch by batch, Spark adds up the tasks, and the driver gets a few thousand
numbers, from which L-BFGS chooses the next weights. So the model does not depend on how rows
are spread over partitions, and a partition of any size fits. Features and the label are standardised with
statistics from one aggregate. Only weights - never rows - travel to the driver.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task functions of this module are shipped by value, so executors need numpy and
# pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Passes over the data, and the latest steps that shape the next one.
PASSES = 60
MEMORY = 12


def _init(n_in: int, hidden: int, seed: int):
    rng = np.random.default_rng(seed)
    lim1 = np.sqrt(6.0 / (n_in + hidden))
    lim2 = np.sqrt(6.0 / (hidden + 1))
    return [rng.uniform(-lim1, lim1, (n_in, hidden)), np.zeros(hidden),
            rng.uniform(-lim2, lim2, (hidden, 1)), np.zeros(1)]


def _forward(w, x):
    h = np.maximum(x @ w[0] + w[1], 0.0)
    return h, (h @ w[2] + w[3])[:, 0]


def _flat(parts) -> np.ndarray:
    return np.concatenate([np.ravel(p) for p in parts])


def _shaped(flat: np.ndarray, n_in: int) -> list:
    hidden = (len(flat) - 1) // (n_in + 2)
    w0, b0, w1, b1 = np.split(flat, np.cumsum([n_in * hidden, hidden, hidden]))
    return [w0.reshape(n_in, hidden), b0, w1.reshape(hidden, 1), b1]


def _loss_and_gradient(w: list, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Rows, half their squared errors and the gradient, all summed over the rows."""
    h, out = _forward(w, x)
    err = (out - y)[:, None]
    back = (err @ w[2].T) * (h > 0)
    return _flat([[len(y), (err**2).sum() / 2], x.T @ back, back.sum(axis=0), h.T @ err, err.sum(axis=0)])


class _Search:
    """L-BFGS for one function: ``trial`` is the point to evaluate next, ``x`` the best so far."""

    def __init__(self, x: np.ndarray):
        self.x = self.trial = x
        self.loss, self.step, self.pairs = None, 1.0, []

    def tell(self, loss: float, gradient: np.ndarray) -> None:
        """The loss and gradient at ``trial``."""
        if self.loss is not None and not loss <= self.loss + 1e-4 * self.step * (self.gradient @ self.direction):
            self.step *= 0.3
        else:
            if self.loss is not None:
                s, y = self.trial - self.x, gradient - self.gradient
                if s @ y > 1e-10 * (y @ y):
                    self.pairs = [*self.pairs[1 - MEMORY:], (s, y)]
            self.x, self.loss, self.gradient = self.trial, loss, gradient
            self.direction = self._downhill()
            self.step = 1.0 if self.pairs else 1.0 / max(1.0, np.linalg.norm(gradient))
        self.trial = self.x + self.step * self.direction

    def _downhill(self) -> np.ndarray:
        q, shares = -self.gradient, []
        for s, y in reversed(self.pairs):
            shares.append((s @ q) / (s @ y))
            q = q - shares[-1] * y
        if self.pairs:
            s, y = self.pairs[-1]
            q = q * (s @ y) / (y @ y)
        for (s, y), share in zip(self.pairs, reversed(shares)):
            q = q + (share - (y @ q) / (s @ y)) * s
        return q


def _train(data: DataFrame, cols: list, scales: dict, hidden: int, passes: int, alpha: float, seed: int) -> dict:
    """A network for each key of ``scales``, trained on the rows with another ``_fold``."""
    start = _flat(_init(len(cols), hidden, seed))
    weights = _flat([np.full_like(p, i % 2 == 0) for i, p in enumerate(_init(len(cols), hidden, seed))])  # without the biases
    searches = {f: _Search(start) for f in scales}
    data = data.cache()
    for _ in range(passes):
        trials = {f: _shaped(s.trial, len(cols)) for f, s in searches.items()}

        def add_up(batches, trials=trials):
            total = {}
            for pdf in batches:
                x, y, fold = pdf[cols].to_numpy(dtype=float), pdf["_y"].to_numpy(dtype=float), pdf["_fold"].to_numpy()
                for f, w in trials.items():
                    mu, sd, my, sy = scales[f]
                    rows = fold != f
                    total[f] = total.get(f, 0) + _loss_and_gradient(w, (x[rows] - mu) / sd, (y[rows] - my) / sy)
            for f, values in total.items():
                yield pd.DataFrame({"fold": f, "i": np.arange(len(values)), "v": values})

        sums = data.mapInPandas(add_up, "fold int, i int, v double").groupBy("fold", "i").agg(F.sum("v").alias("v")).toPandas()
        for f, part in sums.sort_values("i").groupby("fold"):
            n, loss, *gradient = part["v"]
            held = weights * searches[f].trial
            searches[f].tell(loss / n + alpha / 2 * (held @ held), np.array(gradient) / n + alpha * held)
    data.unpersist()
    return {f: (_shaped(s.x, len(cols)), *scales[f]) for f, s in searches.items()}


def fit_mlp(df: DataFrame, feature_cols, label: str, hidden: int = 100, passes: int = PASSES, alpha: float = 1e-4, seed: int = 1):
    """Train and return ``(weights, feature means, feature sds, label mean, label sd)``."""
    return fit_mlp_folds(df.withColumn("_all", F.lit(0)), "_all", feature_cols, label, hidden, passes, alpha, seed, [-1])[-1]


def predict_mlp(df: DataFrame, model, feature_cols, name: str = "prediction") -> DataFrame:
    """Score rows with a fitted network inside ``mapInPandas`` (Arrow batches)."""
    w, mu, sd, my, sy = model
    cols = list(feature_cols)
    schema = df.schema.simpleString()[len("struct<"):-1] + f",{name}:double"

    def score(batches):
        for pdf in batches:
            x = (pdf[cols].to_numpy(dtype=float) - mu) / sd
            _, out = _forward(w, x)
            yield pdf.assign(**{name: out * sy + my})

    return df.mapInPandas(score, schema)


def fit_mlp_folds(df: DataFrame, fold_col: str, feature_cols, label: str, hidden: int = 100, passes: int = PASSES,
                  alpha: float = 1e-4, seed: int = 1, folds: list | None = None) -> dict:
    """Train one network per cross-validation fold, on the rows outside it, all in the same passes.

    Standardisation statistics of each fold's training rows are the totals minus the fold's own
    sums. Returns ``{fold: model}`` as from ``fit_mlp``; ``folds`` names others than those in the data.
    """
    cols = list(feature_cols)
    sums = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols + [label]):
        sums += [F.sum(F.col(c).cast("double")).alias(f"s{i}"), F.sum(F.col(c).cast("double") ** 2).alias(f"q{i}")]
    per = {r[fold_col]: np.array(r[1:], dtype=float) for r in df.groupBy(fold_col).agg(*sums).collect()}
    scales = {}
    for f in folds or sorted(per):
        n, *moments = sum(per.values()) - per.get(f, 0)
        mean, square = np.array(moments[::2]) / n, np.array(moments[1::2]) / n
        sd = np.sqrt(np.maximum(square - mean**2, 0.0))
        sd[sd == 0] = 1.0
        scales[f] = (mean[:-1], sd[:-1], float(mean[-1]), float(sd[-1]))
    data = df.select(F.col(fold_col).cast("int").alias("_fold"), *[F.col(c).cast("double") for c in cols], F.col(label).cast("double").alias("_y"))
    return _train(data, cols, scales, hidden, passes, alpha, seed)
