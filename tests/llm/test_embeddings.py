"""The embedding operators against plain computations that compare everything with everything."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bilby.llm import eigen, nearest, vector_codes, whitening

ROWS = "vec_id long, embedding array<float>, label int, encoded string"
UNUSABLE = [None, [], [1.0, None] * 16, [math.nan] * 32, [math.inf] + [0.0] * 31]


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors of 32 components in clusters, with copies, a zero one, a far one and ties."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(5, 32))[rng.integers(5, size=900)] + 0.4 * rng.normal(size=(900, 32))
    x[500:620] = x[0]
    x[700], x[701] = 0, 3e5
    return x.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, x.tolist(), None if i % 7 == 0 else i % 3, "x") for i, x in enumerate(vectors)]
    return spark.createDataFrame(rows + [(-1 - i, x, 1, "x") for i, x in enumerate(UNUSABLE)], ROWS).repartition(5)


def test_codes_equal_comparison_with_all_entries(table, vectors):
    x = np.floor(vectors.astype(float) * 256).astype(np.int64).reshape(len(vectors), 16, 2)
    books = x[:64].transpose(1, 0, 2).copy()
    for step in range(3):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        code, error = apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)
        for part, entry in np.ndindex(16, 64) if step < 2 else ():
            own = x[code[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    label = [None if i % 7 == 0 else i % 3 for i in range(len(x))]
    digest = hashlib.sha256(",".join(str(c) for c in books.ravel()).encode()).hexdigest()
    want = [(i, "".join(f"{c:02x}" for c in code[i]), error[i], sum(e for e, other in zip(error, label) if other == label[i]), digest)
            for i in range(len(x))]
    assert sorted(map(tuple, vector_codes.coded_vectors(table).collect())) == want
    assert vector_codes.coded_vectors(table.filter("vec_id < 0")).isEmpty()
    assert vector_codes.coded_vectors(table.filter("vec_id between 0 and 9")).filter("error > 0").isEmpty()


def test_grid_keeps_few_entries():
    rng = np.random.default_rng(1)
    search = vector_codes.GridSearch(rng.integers(-200, 200, size=(64, 2)))
    points = rng.integers(-200, 200, size=(4000, 2))
    index, _ = search.nearest(points)
    assert (index == ((points[:, None] - search.entries) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert np.mean([len(x) for x in search.cells.values()]) < 8


@pytest.mark.parametrize("factor", [1.0, nearest.SKIP_FACTOR])
def test_neighbours_equal_search_of_all(table, vectors, factor):
    x = vectors.astype(float)
    want = set()
    for q in range(0, len(x), 50):
        if x[q].any():
            near = sorted((math.dist(x[q], x[i]), i) for i in range(len(x)) if i != q and x[i].any())[:10]
            want |= {(q, rank + 1, i) for rank, (_, i) in enumerate(near)}
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0, factor=factor).collect()
    assert all(math.isclose(r.score, math.dist(x[r.query_id], x[r.vec_id]), rel_tol=1e-12) for r in got)
    found = {(r.query_id, r["rank"], r.vec_id) for r in got}
    assert len(found) == len(got) == len(want)
    assert found == want if factor == 1 else len(found & want) > 0.9 * len(want)


def test_neighbours_of_few_rows(table):
    few = table.filter("vec_id in (-2, 1, 2, 700)")
    assert sorted(map(tuple, nearest.nearest_neighbours(few, F.lit(True)).select("query_id", "rank", "vec_id").collect())) == [(1, 1, 2), (2, 1, 1)]
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_whitening_equals_full_decomposition(table, vectors):
    near = table.filter("vec_id != 701")  # the far vector would be a component of its own
    x = np.delete(np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000, 701, axis=0)
    n, total = len(x), x.sum(axis=0)
    variances, axes = np.linalg.eigh((x - total / n).T @ (x - total / n) / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    got = whitening.whitened_vectors(near, components=8).orderBy("vec_id", "component").toPandas()
    assert got["component"].tolist() == list(range(1, 9)) * n and set(got["n"]) == {n}
    assert got["deviation"][::8].tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    w = got["whitened"].to_numpy().reshape(n, 8)
    want = (x - total / n) @ axes[:, :8] / np.sqrt(variances[:8])
    assert np.allclose(w * np.sign((w * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got["explained"][:8], variances[:8] / variances.sum(), rtol=1e-12)
    assert got["identity_error"].max() < 1e-9


def test_whitening_of_odd_rows(table):
    assert whitening.whitened_vectors(table.filter("vec_id < 0")).isEmpty()
    same = whitening.whitened_vectors(table.filter("vec_id in (0, 500, 501)")).collect()
    assert len(same) == 3 * 32 and {(r.deviation, r.whitened, r.explained) for r in same} == {(0, 0.0, 0.0)}


@pytest.mark.parametrize("spectrum", [np.linspace(1, 9, 200), 1 / np.arange(1, 201), np.repeat([5.0, 1.0, 0.0], [30, 70, 100])])
def test_eigenpairs_reach_double_precision(spectrum):
    q = np.linalg.qr(np.random.default_rng(3).normal(size=(200, 200)))[0]
    a = (q * spectrum) @ q.T
    values, vectors = eigen.leading_eigenpairs(lambda x: a @ x, 200, 12)
    assert np.allclose(values, np.sort(spectrum)[::-1][:12], rtol=1e-13)
    assert np.linalg.norm(a @ vectors - vectors * values, axis=0).max() < 1e-11
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-13)
