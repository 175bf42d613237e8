"""k-means clustering.

One-dimensional clusters are intervals, so all that k-means needs of the data is how many values
lie below a boundary and what they add up to. ``ValueSums`` answers that exactly: distinct values
are counted and numbered in order once, the driver keeps the totals of at most ``BLOCKS`` blocks of
them, and of the few blocks that hold a boundary it reads the values. The centres settle first on an
outline, the totals of at most ``OUTLINE`` groups of neighbouring values, which needs no reading.
After that the boundaries hardly move, and all tried k share each read.

Min-max scaling of the measure changes neither the assignment nor the score, so it is not applied.
Clusters are numbered by ascending centre. ``cluster`` handles several measures with MLlib's k-means.
"""

from __future__ import annotations

from collections.abc import Generator, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bilby.operators.features import min_max
from bilby.operators.ranking import row_index
from bilby.session import materialize

BLOCKS = 8192
OUTLINE = 1 << 18
# Evenly spaced values that stand for a group of the outline.
STEPS = 64


class Totals:
    """Counts and sums of ordered values up to any boundary. The last value of each block is known, and the
    count, sum and sum of squares before each block and after the last one; here a block is one value."""

    size = 1

    def __init__(self, last: np.ndarray, totals: np.ndarray):
        self.distinct, self.last = len(last), last
        self.before = np.concatenate([np.zeros((1, 3)), np.cumsum(totals, axis=0)])

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The values of a block and the count, sum and sum of squares before each and after the last."""
        return self.last[i:i + 1], self.before[i:i + 2]

    def blocks_at(self, boundaries: Iterable[float]) -> list[int]:
        """The blocks that ``up_to`` needs for these boundaries."""
        return [int(i) for i in np.searchsorted(self.last, list(boundaries)) if i < len(self.last)]

    def value(self, place: int) -> float:
        """The distinct value with a place in ascending order, from 0."""
        return float(self.block(place // self.size)[0][place % self.size])

    def up_to(self, boundary: float) -> tuple[int, np.ndarray]:
        """How many distinct values are at most ``boundary``, and the count, sum and sum of squares of all such."""
        i = int(np.searchsorted(self.last, boundary))
        if i == len(self.last):
            return self.distinct, self.before[-1]
        x, sums = self.block(i)
        inside = int(np.searchsorted(x, boundary, side="right"))
        return i * self.size + inside, sums[inside]


class Outline(Totals):
    """``Totals`` where each group of neighbouring values counts as ``STEPS`` evenly spaced ones."""

    def __init__(self, last: np.ndarray, totals: np.ndarray):
        super().__init__(last, totals)
        self.size, self.distinct = STEPS, STEPS * len(last)

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        share = np.arange(STEPS + 1)[:, None] / STEPS
        low, high = self.last[max(i - 1, 0)], self.last[i]
        x = low + (high - low) * share[1:, 0]
        x[-1] = high
        return x, self.before[i] + (self.before[i + 1] - self.before[i]) * share


class ValueSums(Totals):
    """``Totals`` of a column, exact for every value, with an ``outline``. Nulls and NaN take no part."""

    def __init__(self, df: DataFrame, col: str):
        x = F.col(col).cast("double")
        values = df.select(x.alias("x")).filter("x is not null and not isnan(x)").groupBy("x").agg(F.count("*").alias("n"))
        self.values = materialize(row_index(values, ["x"], name="place"), "values")
        distinct = self.values.count()
        self.size = -(-distinct // BLOCKS) or 1
        super().__init__(*self._totals(self.size))
        self.distinct = distinct
        group = -(-distinct // OUTLINE) or 1
        self.outline = (Outline if group > 1 else Totals)(*self._totals(group))
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _totals(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        n, x = F.col("n"), F.col("x")
        rows = (self.values.groupBy(F.floor(F.col("place") / size).alias("block"))
                .agg(F.max("x"), F.sum("n"), F.sum(n * x), F.sum(n * x * x)).toPandas().sort_values("block"))
        totals = rows.iloc[:, 1:].to_numpy(dtype=float)
        return totals[:, 0], totals[:, 1:]

    def load(self, blocks: Iterable[int]) -> None:
        """Have the values of ``blocks`` at hand. If any are missing, they are read in one go with those next to
        ``blocks``, where boundaries may move, and all others are forgotten."""
        blocks = set(blocks)
        if self.size == 1 or blocks <= self.read.keys():
            return
        near = {j for i in blocks for j in (i - 1, i, i + 1) if 0 <= j < len(self.last)}
        missing = sorted(near - self.read.keys())
        self.read = {i: found for i, found in self.read.items() if i in near}
        block = F.floor(F.col("place") / self.size)
        rows = self.values.select(block.alias("block"), "x", "n").filter(f"block in ({', '.join(map(str, missing))})").toPandas()
        for i, part in rows.sort_values("x").groupby("block"):
            x, n = part["x"].to_numpy(), part["n"].to_numpy(dtype=float)
            inside = np.cumsum(np.stack([n, n * x, n * x * x], axis=1), axis=0)
            self.read[int(i)] = x, self.before[int(i)] + np.concatenate([np.zeros((1, 3)), inside])

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if self.size == 1:
            return super().block(i)
        if i not in self.read:
            self.load([i])
        return self.read[i]


def boundaries(centres) -> list[float]:
    return [float(a + (b - a) / 2) for a, b in zip(centres, centres[1:])]


def _kmeans_rounds(sums: Totals, k: int, centres: list[float] | None = None) -> Generator[list[int], None, tuple[list[float], float]]:
    """The rounds of ``kmeans_1d``; before each look at the values it yields the blocks that it needs."""
    if centres is None:
        places = [(2 * i + 1) * sums.distinct // (2 * k) for i in range(k)]
        yield [place // sums.size for place in places]
        centres = [sums.value(place) for place in places]
    places = None
    while True:
        yield sums.blocks_at(boundaries(centres))
        found = [(0, np.zeros(3)), *map(sums.up_to, boundaries(centres)), (sums.distinct, sums.before[-1])]
        edges = [place for place, _ in found]
        parts = np.diff([total for _, total in found], axis=0)
        if edges == places:
            return centres, float((parts[:, 2] - parts[:, 1] ** 2 / parts[:, 0]).clip(0).sum())
        empty = np.diff(edges) == 0
        if empty.any():
            # Its centre moves to the value that is farthest from its own, which lowers the distances.
            outer = [(p, c) for c, a, b in zip(centres, edges, edges[1:]) if b > a for p in (a, b - 1)]
            yield [place // sums.size for place, _ in outer]
            ends = {sums.value(place): c for place, c in outer}
            far = max(ends, key=lambda x: abs(x - ends[x]))
            centres = sorted([c for i, c in enumerate(centres) if i != int(np.argmax(empty))] + [far])
            places = None
            continue
        means = (parts[:, 1] / parts[:, 0]).tolist()
        places, centres = edges, means


def kmeans_1d_each(sums: ValueSums, ks: Iterable[int]) -> dict[int, tuple[list[float], float]]:
    """``kmeans_1d`` for several k, whose rounds go side by side and share what they read."""
    def advance(running: dict) -> tuple[set[int], dict]:
        needed, done = set(), {}
        for k, rounds in running.items():
            try:
                needed.update(next(rounds))
            except StopIteration as end:
                done[k] = end.value
        return needed, done

    found = {}
    for totals in (sums.outline, sums):
        running, found = {k: _kmeans_rounds(totals, k, found[k][0] if found else None) for k in ks}, {}
        while running:
            needed, done = advance(running)
            found |= done
            running = {k: rounds for k, rounds in running.items() if k not in done}
            if totals is sums:
                sums.load(needed)
    return found


def kmeans_1d(sums: ValueSums, k: int) -> tuple[list[float], float]:
    """Centres of k clusters, ascending, and the squared distances to them added up.

    No cluster is empty, and every value is at least as near to the mean of its cluster as to any
    other. Needs at least ``k`` distinct values.
    """
    if sums.distinct < k:
        raise ValueError(f"{sums.distinct} distinct values can't form {k} clusters")
    return kmeans_1d_each(sums, [k])[k]


def choose_k_1d(sums: ValueSums, max_k: int = 25) -> list[float]:
    """Centres for the k in 2..max_k with the best Calinski-Harabasz score."""
    n, total, squares = sums.before[-1]
    spread, best = squares - total * total / n if n else 0.0, None
    for k, (centres, within) in sorted(kmeans_1d_each(sums, range(2, min(max_k, sums.distinct) + 1)).items()):
        if n > k and within > 1e-12 * spread:
            score = (spread - within) / (k - 1) / (within / (n - k))
            if best is None or score > best[0]:
                best = score, centres
    if best is None:
        raise ValueError("not enough distinct values to form two clusters")
    return best[1]


def assign_1d(df: DataFrame, col: str, centres, name: str = "cluster") -> DataFrame:
    """Nearest-centre cluster 0..k-1 for sorted centres."""
    x = F.col(col).cast("double")
    return df.withColumn(name, sum(((x > F.lit(b)).cast("int") for b in boundaries(centres)), F.lit(0)))


def cluster(df: DataFrame, cols, k: int = 4, seed: int = 1, name: str = "cluster") -> DataFrame:
    """k-means on min-max scaled measures with MLlib; clusters renumbered by the first
    measure's centre, ascending."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    scaled_names = [f"_mm_{c}" for c in cols]
    scaled = min_max(df, list(cols), scaled_names)
    vec = VectorAssembler(inputCols=scaled_names, outputCol="_vec").transform(scaled)
    model = KMeans(k=k, seed=seed, featuresCol="_vec", predictionCol="_raw").fit(vec)
    order = sorted(range(k), key=lambda i: model.clusterCenters()[i][0])
    remap = {old: new for new, old in enumerate(order)}
    mapping = F.create_map(*[F.lit(x) for kv in remap.items() for x in kv])
    return model.transform(vec).withColumn(name, mapping[F.col("_raw")].cast("int")).drop("_vec", "_raw",
                                                                                         *scaled_names)


def cluster_auto(df: DataFrame, cols, max_k: int = 25, seed: int = 1, name: str = "cluster"):
    """k-means on min-max scaled measures with the k in 2..max_k of best
    Calinski-Harabasz score; returns (frame, k).

    Each candidate is one distributed MLlib fit; the score needs only the fit's
    within-cluster cost and the total sum of squares from one aggregate.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    scaled_names = [f"_mm_{c}" for c in cols]
    scaled = min_max(df, list(cols), scaled_names)
    vec = VectorAssembler(inputCols=scaled_names, outputCol="_vec").transform(scaled).cache()
    stats = vec.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(c).alias(c) for c in scaled_names]).first()
    n = stats["n"]
    total = sum((stats[c] or 0.0) * n for c in scaled_names)
    best = None
    for k in range(2, max_k + 1):
        if k >= n:
            break
        model = KMeans(k=k, seed=seed, featuresCol="_vec", predictionCol="_raw").fit(vec)
        within = model.summary.trainingCost
        sizes = model.summary.clusterSizes
        if within <= 0 or min(sizes) == 0:
            continue
        score = ((total - within) / (k - 1)) / (within / (n - k))
        if best is None or score > best[0]:
            best = (score, k, model)
    if best is None:
        raise ValueError("not enough distinct points to form two clusters")
    _, k, model = best
    order = sorted(range(k), key=lambda i: tuple(model.clusterCenters()[i]))
    mapping = F.create_map(*[F.lit(x) for kv in {old: new for new, old in enumerate(order)}.items() for x in kv])
    out = model.transform(vec).withColumn(name, mapping[F.col("_raw")].cast("int")).drop("_vec", "_raw", *scaled_names)
    return out, k
