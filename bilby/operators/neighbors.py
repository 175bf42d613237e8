"""Exact k-nearest-neighbour join, neighbour regression and the choice of k.

Donors are dealt into the cells of a k-d tree. The tree is built on a sample of them, so that every
cell holds about as many donors wherever they are dense or sparse, and the work per query stays
level as the table grows. Each query first meets the donors of its own cell; the distance to the
k-th of them limits the search, and in a second pass the query visits just the cells whose bounding
box is within that distance. So the result is exact after two passes, without a cross join.

Skew: queries with equal features are searched once, of donors with equal features only the k least
keys are kept, and a cell that very many queries visit is searched in several blocks of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bilby.session import materialize

# Features of sale similarity, in the order their squared differences are summed.
SALE_FEATURES = ("f_lat", "f_lon", "bedrooms", "type_code", "year", "month_w", "day_w")
# Donors of a cell, as long as the sample holds enough rows to tell so many cells apart; beyond
# about twenty million donors the cells grow.
CELL_ROWS = 512
SAMPLE_ROWS = 320_000
MIN_SAMPLE_ROWS_OF_CELL = 8
# Queries searched in a cell by one task, and those compared with its donors at a time.
BLOCK_QUERIES = 8192
QUERIES_AT_ONCE = 128
# Pairs of a query and a node whose distance is taken at a time.
PAIRS_AT_ONCE = 65_536
# Share of the squared lengths by which a squared distance from a matrix product may be off, with a wide margin.
ROUNDING = 1e-13
TASKS_OF_CORE = 4


class CellTree:
    """Splits of the feature space; the leaves are its cells, named by their node."""

    def __init__(self, sample: np.ndarray, leaf_rows: float):
        self.feature, self.cut, self.children = [], [], []
        todo = [(sample, None)]
        while todo:
            rows, parent = todo.pop()
            node = len(self.feature)
            if parent is not None:
                self.children[parent].append(node)
            spread = rows.max(axis=0) - rows.min(axis=0) if len(rows) else np.zeros(1)
            feature, cut = -1, 0.0
            if len(rows) >= 2 * leaf_rows and spread.max() > 0:
                feature = int(spread.argmax())
                values = np.sort(rows[:, feature])
                cut = values[len(values) // 2]
                cut = cut if cut > values[0] else values[np.searchsorted(values, cut, side="right")]
                upper = rows[:, feature] >= cut
                todo += [(rows[upper], node), (rows[~upper], node)]  # the lower part becomes the first child
            self.feature.append(feature)
            self.cut.append(cut)
            self.children.append([])
        self.feature, self.cut = np.array(self.feature), np.array(self.cut)
        self.children = np.array([c or [-1, -1] for c in self.children])
        self.low = np.full((len(self.feature), sample.shape[1]), np.inf)
        self.high = -self.low

    def set_boxes(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Bounding boxes of the donors in each cell, and from them those of the nodes above."""
        self.low[cells], self.high[cells] = low, high
        for node in reversed(np.flatnonzero(self.feature >= 0)):
            self.low[node] = self.low[self.children[node]].min(axis=0)
            self.high[node] = self.high[self.children[node]].max(axis=0)

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each row."""
        found, rows = np.zeros(len(x), dtype=np.int32), np.arange(len(x))
        while len(rows := rows[self.feature[found[rows]] >= 0]):  # all rows go down one level at a time
            node = found[rows]
            found[rows] = self.children[node, (x[rows, self.feature[node]] >= self.cut[node]).astype(int)]
        return found

    def cells_within(self, x: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the cells whose boxes are at most ``limit`` away from the row, by row."""
        found, todo = [], [(np.arange(len(x)), np.zeros(len(x), dtype=np.int32))]
        while todo:
            rows, nodes = todo.pop()
            gap = np.maximum(0, np.maximum(self.low[nodes] - x[rows], x[rows] - self.high[nodes]))
            near = np.sqrt(np.einsum("ij,ij->i", gap, gap)) <= limit[rows] * (1 + 1e-12)
            rows, nodes = rows[near], nodes[near]
            leaf = self.feature[nodes] < 0
            found.append((rows[leaf], nodes[leaf]))
            rows, nodes = np.repeat(rows[~leaf], 2), self.children[nodes[~leaf]].ravel()
            todo += [(rows[i:i + PAIRS_AT_ONCE], nodes[i:i + PAIRS_AT_ONCE]) for i in range(0, len(rows), PAIRS_AT_ONCE)]
        rows, cells = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order].astype(np.int32)


def nearest_in_cell(x: np.ndarray, limit: np.ndarray, y: np.ndarray, keys: np.ndarray, equal: list, k: int):
    """Of the donors ``y``, the k nearest to each query in ``x`` that are at most ``limit`` away.

    ``equal`` has pairs of arrays, of the queries and the donors; a donor that has a query's value
    in any of them doesn't count. Returns query rows, donor rows and distances.
    """
    found = []
    by_key = np.argsort(keys, kind="stable")  # then donors at equal distances are in order already
    y, equal = y[by_key], [(mine, theirs[by_key]) for mine, theirs in equal]
    # One matrix product gives every squared distance but for rounding, less so the nearer the origin is to the donors:
    # the squared lengths of both vectors less twice their product. What is surely too far goes by that; only the others
    # are measured exactly.
    centre = np.nan_to_num(y.mean(axis=0), posinf=0, neginf=0)
    about = y - centre
    length = (about**2).sum(axis=1)
    theirs_of = np.column_stack([about, np.ones(len(y)), length * (1 - ROUNDING)]).T
    for start in range(0, len(x), QUERIES_AT_ONCE):
        rows = slice(start, start + QUERIES_AT_ONCE)
        asked = x[rows] - centre
        lengths = (asked**2).sum(axis=1)
        least = np.column_stack([-2 * asked, lengths * (1 - ROUNDING), np.ones(len(asked))]) @ theirs_of
        # Written so that a value that is no number passes, to be judged by its exact distance.
        near = ~(least > (limit[rows] ** 2 * (1 + 1e-12))[:, None])
        for mine, theirs in equal:
            same = mine[rows, None] == theirs
            least[same], near[same] = np.inf, False
        # Most visits find few donors within the limit; only where there are many, the k-th nearest narrows them.
        if np.count_nonzero(near) > 2 * k * len(near):
            kth = np.partition(least, k - 1, axis=1)[:, k - 1]
            near &= ~(least > (kth + 2 * ROUNDING * (lengths + length.max()))[:, None])
        q, d = np.divmod(np.flatnonzero(near), len(y))
        # Summed feature by feature, so that equal inputs give the same distance everywhere.
        square = np.zeros(len(q))
        for f in range(x.shape[1]):
            square += (x[rows, f][q] - y[d, f]) ** 2
        distance = np.where(np.isfinite(square), np.sqrt(square), np.nan)
        within = distance <= limit[rows][q]
        q, d, distance = q[within], d[within], distance[within]
        order = np.lexsort((distance, q))
        q, d, distance = q[order], d[order], distance[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[kept] + start, by_key[d[kept]], distance[kept]))
    return [np.concatenate(part) for part in zip(*found)]


def _prefixed(df: DataFrame, key: str, features, prefix: str, extra=()) -> DataFrame:
    return df.select(F.col(key).alias(f"{prefix}key"),
                     *[F.col(f).cast("double").alias(f"{prefix}{f}") for f in features],
                     *[F.col(c).alias(f"{prefix}{c}") for c in extra])


def _features(columns) -> np.ndarray:
    return np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)


def knn_join(queries: DataFrame, donors: DataFrame, k: int, features=SALE_FEATURES, query_key: str = "sale_id",
             donor_key: str = "sale_id", donor_cols=(), exclude_equal=(), query_cols=()) -> DataFrame:
    """The k nearest donors of each query by Euclidean distance over ``features``, none of them null.

    Returns ``(query_key, rank, donor_id, distance, d_<donor_cols>...)``; rank is 1..k,
    ordered by distance then donor key. ``exclude_equal`` names columns present on both
    sides; a donor is skipped when it equals the query on any of them (for example the
    cross-validation fold), null being a value. With ``query_cols`` the result has these columns of the
    query as ``q_<name>`` and a ``q_key``, by which its rows are dealt already: grouping by that and the
    query key moves no neighbour again. ``donor_cols`` need types that can be sorted. Fails when there are
    fewer than ``k`` donors.
    """
    features, exclude_equal = list(features), list(exclude_equal)
    extra = list(dict.fromkeys([*exclude_equal, *donor_cols]))
    q_all = _prefixed(queries, query_key, features, "q_", dict.fromkeys([*exclude_equal, *(c for c in query_cols if c not in features)]))
    # Queries with equal features have the same neighbours: one of them is searched for all.
    vector = [f"q_{c}" for c in features + exclude_equal]
    reps = materialize(q_all.groupBy(*vector).agg(F.min("q_key").alias("q_key")), "queries")
    same = Window.partitionBy(*[f"d_{c}" for c in features + exclude_equal]).orderBy("d_key")
    d = materialize(_prefixed(donors, donor_key, features, "d_", extra)
                    .withColumn("_copy", F.row_number().over(same)).filter(F.col("_copy") <= k).drop("_copy"), "donors")
    n = d.count()
    if n < k:
        raise ValueError(f"need at least {k} donors, found {n}")

    one_in = -(-n // SAMPLE_ROWS)
    d_features, q_features = [f"d_{f}" for f in features], [f"q_{f}" for f in features]
    sample = d.filter(F.pmod(F.xxhash64("d_key"), F.lit(one_in)) == 0).select(*d_features).toPandas().to_numpy()
    tree = CellTree(sample, max(CELL_ROWS * len(sample) / n, MIN_SAMPLE_ROWS_OF_CELL))

    @F.arrow_udf("int")
    def cell(*columns: pa.Array) -> pa.Array:
        return pa.array(tree.cells(_features(columns)))

    d = materialize(d.withColumn("cell", cell(*d_features)), "donor-cells")
    boxes = d.groupBy("cell").agg(*[g(c).alias(f"{g.__name__}_{c}") for g in (F.min, F.max) for c in d_features]).toPandas()
    tree.set_boxes(boxes["cell"].to_numpy(), *np.split(boxes.iloc[:, 1:].to_numpy(), 2, axis=1))

    @F.arrow_udf("array<int>")
    def cells_around(own: pa.Array, limit: pa.Array, *columns: pa.Array) -> pa.Array:
        rows, cells = tree.cells_within(_features(columns), limit.to_numpy(zero_copy_only=False))
        new = cells != own.to_numpy(zero_copy_only=False)[rows]
        return pa.ListArray.from_arrays(np.searchsorted(rows[new], np.arange(len(own) + 1)).astype(np.int32), cells[new])

    asked = reps.withColumn("cell", cell(*q_features)).withColumn("limit", F.lit(float("inf")))
    first = materialize(_search_cells(asked, d, k, features, exclude_equal, donor_cols, in_lists=True), "first-neighbours")
    limits = first.groupBy("q_key").agg(F.max(F.get("near.distance", F.lit(k - 1))).alias("reach"))
    further = (asked.drop("limit").join(limits, "q_key", "left").withColumn("limit", F.coalesce("reach", F.lit(float("inf"))))
               .withColumn("cell", F.explode(cells_around("cell", "limit", *q_features))).drop("reach"))
    found = first.union(_search_cells(materialize(further, "visits"), d, k, features, exclude_equal, donor_cols, in_lists=True))
    # Dealt by query before they are collected, as no task has much to collect earlier.
    found = found.repartition("q_key").groupBy("q_key").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k).alias("near"))

    asking = ["q_key", *[f"q_{c}" for c in query_cols]] if query_cols else []
    left = q_all.select(F.col("q_key").alias("_own"), *asking[1:], *[F.col(c).alias(f"_l{i}") for i, c in enumerate(vector)])
    right = reps.select(F.col("q_key"), *[F.col(c).alias(f"_r{i}") for i, c in enumerate(vector)])
    alike = left.join(right, [F.col(f"_l{i}").eqNullSafe(F.col(f"_r{i}")) for i in range(len(vector))]).select("_own", "q_key", *asking[1:])
    ranked = found.join(alike, "q_key").select("_own", *asking, F.posexplode("near").alias("rank", "near"))
    return ranked.select(F.col("_own").alias(query_key), (F.col("rank") + 1).alias("rank"), F.col("near.d_key").alias("donor_id"),
                         "near.distance", *[f"near.d_{c}" for c in donor_cols], *asking)


def _search_cells(asked: DataFrame, donors: DataFrame, k: int, features: list, exclude_equal: list, donor_cols,
                  in_lists: bool = False) -> DataFrame:
    """Up to k neighbours in the named ``cell`` for each row of ``asked``: ``q_key``, ``distance``, ``d_key`` and donor columns.

    With ``in_lists``, one row for each query that has neighbours there: ``q_key`` and the others in ``near``, nearest first.
    """
    crowds = asked.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
    crowds = materialize(crowds, "cells")
    mine = asked.join(crowds, "cell").withColumn("block", F.pmod(F.xxhash64("q_key"), F.col("blocks")).cast("int")).drop("blocks")
    theirs = donors.join(crowds, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    of_donor = ["d_key", *[f"d_{c}" for c in donor_cols]]
    near_type = T.StructType([T.StructField("distance", T.DoubleType()), *[T.StructField(c, donors.schema[c].dataType) for c in of_donor]])

    def search(q: pa.Table, d: pa.Table) -> pa.Table:
        equal = []
        for c in exclude_equal if len(q) and len(d) else []:
            codes, _ = pd.factorize(pd.concat([q[f"q_{c}"].to_pandas(), d[f"d_{c}"].to_pandas()]))
            equal.append((codes[:len(q)], codes[len(q):]))
        x, y = (_features([t[f"{p}_{f}"] for f in features]) for t, p in ((q, "q"), (d, "d"))) if len(q) and len(d) else (np.zeros((0, 1)),) * 2
        rows, near, distance = nearest_in_cell(x, q["limit"].to_numpy(), y, d["d_key"].to_numpy(), equal, k) if len(x) else ([], [], [])
        near = pa.array(near, pa.int64())
        found = pa.StructArray.from_arrays([pa.array(distance, pa.float64()), *[d[c].take(near).combine_chunks() for c in of_donor]],
                                           names=near_type.names)
        asking, starts = np.unique(np.asarray(rows, dtype=np.int64), return_index=True)
        lists = pa.ListArray.from_arrays(pa.array([*starts, len(rows)], pa.int32()), found)
        return pa.table([q["q_key"].take(pa.array(asking)), lists], names=["q_key", "near"])

    # The search is the costly part: several tasks for each core, however few bytes they read, so that none waits for the last.
    tasks = TASKS_OF_CORE * asked.sparkSession.sparkContext.defaultParallelism
    mine, theirs = (side.repartition(tasks, "cell", "block").groupBy("cell", "block") for side in (mine, theirs))
    found = mine.cogroup(theirs).applyInArrow(search, T.StructType([asked.schema["q_key"], T.StructField("near", T.ArrayType(near_type))]))
    return found if in_lists else found.select("q_key", F.inline("near"))


def knn_regress(neighbours: DataFrame, query_key: str, value: str, weights: str = "distance",
                name: str = "prediction") -> DataFrame:
    """Neighbour mean per query: inverse-distance weighted, or uniform.

    With inverse-distance weights, when any neighbour is at distance 0 only those
    neighbours count, equally.
    """
    v, dist = F.col(value), F.col("distance")
    if weights == "uniform":
        return neighbours.groupBy(query_key).agg(F.avg(v).alias(name))
    agg = neighbours.groupBy(query_key).agg(
        F.sum(F.when(dist == 0, v)).alias("_zs"), F.count_if(dist == 0).alias("_zn"),
        F.sum(F.when(dist > 0, v / dist)).alias("_ws"), F.sum(F.when(dist > 0, 1.0 / dist)).alias("_w"))
    pred = F.when(F.col("_zn") > 0, F.col("_zs") / F.col("_zn")).otherwise(F.col("_ws") / F.col("_w"))
    return agg.select(query_key, pred.alias(name))


def predictions_for_every_k(neighbours: DataFrame, query_key: str | list[str], value: str) -> DataFrame:
    """Weighted neighbour predictions using the first k neighbours, for every k at once,
    from running sums in rank order."""
    keys = [query_key] if isinstance(query_key, str) else query_key
    w = Window.partitionBy(*keys).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v, dist = F.col(value), F.col("distance")
    run = neighbours.select(
        *keys, F.col("rank").alias("k"),
        F.sum(F.when(dist == 0, v).otherwise(0.0)).over(w).alias("_zs"),
        F.sum(F.when(dist == 0, 1).otherwise(0)).over(w).alias("_zn"),
        F.sum(F.when(dist > 0, v / dist).otherwise(0.0)).over(w).alias("_ws"),
        F.sum(F.when(dist > 0, 1.0 / dist).otherwise(0.0)).over(w).alias("_w"))
    pred = F.when(F.col("_zn") > 0, F.col("_zs") / F.col("_zn")).otherwise(F.col("_ws") / F.col("_w"))
    return run.select(*keys, "k", pred.alias("prediction"))
