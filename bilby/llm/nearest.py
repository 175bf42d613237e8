"""Nearest neighbours among vectors, by vantage-point trees over shards of the rows.

A tree splits its shard again and again by the distance to one of the points. Those distances
bound how near a query can be to anything in a leaf, and a leaf is skipped if the bound, times a
factor, is above the query's worst neighbour so far. Factor one skips only what can't matter, so
the result is exact; greater factors skip more and may miss neighbours.

Shards and blocks of queries have bounded sizes, and every block meets every shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bilby.llm.vectors import matrix, usable_vectors
from bilby.session import materialize

NEIGHBOURS = 10
# Among 50,000 unit vectors of 64 dimensions in weak clusters, this finds 99.9% of the neighbours
# and 6 finds 96%. Strong clusters let even factor one skip most leaves.
SKIP_FACTOR = 4.0
# Expected rows of a shard, and the least number of shards, so that small tables use several cores too.
SHARD_ROWS = 32_768
MIN_SHARDS = 16
LEAF_ROWS = 64
QUERIES_AT_ONCE = 256
NO_ID = np.iinfo(np.int64).max


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between equal rows of two matrices; equal vectors give equal results."""
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


class VantagePointTree:
    """Points (rows of ``x``) with ids, for searches by many queries at once."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        # Of equal vectors, only those with the k + 1 least ids can be among k neighbours.
        order = np.lexsort((ids, *x.T))
        ids, x = ids[order], x[order]
        new = np.append(True, (x[1:] != x[:-1]).any(axis=1))
        kept = np.arange(len(x)) - np.flatnonzero(new)[np.cumsum(new) - 1] <= k
        ids, x = ids[kept], x[kept]
        self.k, self.vantage, leaves = k, [], []
        todo = [(np.arange(len(x)), [])]
        while todo:
            rows, bounds = todo.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append((rows, bounds))
                continue
            d = distances(x[rows], x[rows[0]])
            rows, d = rows[order := np.argsort(d, kind="stable")], d[order]
            half = len(rows) // 2
            for part in (slice(0, half), slice(half, None)):
                todo.append((rows[part], [*bounds, (len(self.vantage), d[part][0], d[part][-1])]))
            self.vantage.append(x[rows[0]])
        self.leaves = [(ids[rows], x[rows], (x[rows] ** 2).sum(axis=1), np.array(bounds).reshape(-1, 3)) for rows, bounds in leaves]

    def least_distances(self, queries: np.ndarray) -> np.ndarray:
        """A lower bound of the distance from each query (rows) to all points of each leaf (columns)."""
        to = np.stack([distances(queries, v) for v in self.vantage], axis=1) if self.vantage else None
        least = np.zeros((len(queries), len(self.leaves)))
        for leaf, (*_, bounds) in enumerate(self.leaves):
            if len(bounds):
                d = to[:, bounds[:, 0].astype(int)]
                least[:, leaf] = np.maximum(bounds[:, 1] - d, d - bounds[:, 2]).max(axis=1)
        return np.maximum(least, 0)

    def search(self, own: np.ndarray, queries: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of each query's ``k`` nearest points without the id in ``own``, nearest
        first, equally near ones by id. Missing ones have ``NO_ID`` and an infinite distance."""
        score = np.full((len(queries), self.k), np.inf)
        found = np.full((len(queries), self.k), NO_ID)
        least = self.least_distances(queries) * factor
        squares = (queries**2).sum(axis=1)
        home = least.argmin(axis=1)
        for first in (True, False):  # a query's own surroundings come first, to skip much of the rest
            for leaf, (ids, x, norms, _) in enumerate(self.leaves):
                rows = np.flatnonzero(home == leaf if first else (home != leaf) & (least[:, leaf] <= score[:, -1]))
                if not len(rows):
                    continue
                # A quick estimate leaves few pairs, whose distances are then computed exactly.
                size = squares[rows, None] + norms
                near = size - 2 * queries[rows] @ x.T <= score[rows, -1:] ** 2 + 1e-9 * size
                q, p = np.nonzero(near & (ids != own[rows, None]))
                distance = np.full(near.shape, np.inf)
                distance[q, p] = distances(queries[rows[q]], x[p])
                some = np.unique(q)
                rows, distance = rows[some], distance[some]
                all_scores = np.concatenate([score[rows], distance], axis=1)
                all_ids = np.concatenate([found[rows], np.where(np.isfinite(distance), ids, NO_ID)], axis=1)
                best = np.lexsort((all_ids, all_scores), axis=-1)[:, :self.k]
                score[rows] = np.take_along_axis(all_scores, best, axis=1)
                found[rows] = np.take_along_axis(all_ids, best, axis=1)
        return found, score


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = NEIGHBOURS, factor: float = SKIP_FACTOR,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row that ``is_query`` is true for: ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the Euclidean distance. Equally near rows are ranked by id.

    Vectors that are null, zero or have null, NaN or infinite components, and rows without an id,
    take no part. A query with fewer than ``k`` candidates gets them all. Rows that share a
    query's id are not its neighbours.
    """
    kept = usable_vectors(rows, vector).filter(F.col(vec_id).isNotNull() & F.exists(vector, lambda c: c != 0))
    points = materialize(kept.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"),
                                     F.coalesce(is_query, F.lit(False)).alias("asks")), "points")
    n, asking = points.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(-(-n // SHARD_ROWS), MIN_SHARDS), max(-(-asking // SHARD_ROWS), 1)

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    shard = points.select("id", "x", dealt(shards).alias("shard"), every(blocks).alias("block"))
    queries = points.filter("asks").select("id", "x", every(shards).alias("shard"), dealt(blocks).alias("block"))

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        own, ids, scores = [], [], []
        if len(points) and len(queries):
            tree = VantagePointTree(points["id"].to_numpy(), matrix(points["x"].combine_chunks()), k)
            for start in range(0, len(queries), QUERIES_AT_ONCE):
                some = queries.slice(start, QUERIES_AT_ONCE).combine_chunks()
                asked = some["id"].to_numpy()
                found, score = tree.search(asked, matrix(some["x"].combine_chunks()), factor)
                real = found != NO_ID
                own.append(np.broadcast_to(asked[:, None], found.shape)[real])
                ids.append(found[real])
                scores.append(score[real])
        columns = [np.concatenate(c) if c else np.zeros(0, t) for c, t in ((own, "int64"), (ids, "int64"), (scores, "float64"))]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    found = (shard.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
