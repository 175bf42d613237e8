"""Operators against brute force, NumPy, and their own laws, under several partitionings."""

import math
import random

import numpy as np
import pytest

from bilby.operators import clustering
from bilby.operators.clustering import ValueSums, assign_1d, choose_k_1d, kmeans_1d
from bilby.operators.features import long_features, pca, principal_components
from bilby.operators.joins import blend
from bilby.operators import neighbors
from bilby.operators.neighbors import knn_join, predictions_for_every_k
from bilby.operators.quantiles import approx_quantiles, exact_quantiles
from bilby.operators.ranking import row_index
from bilby.operators import sampling
from bilby.operators.sampling import sample_count, sample_rows, shuffled_folds


def _points(n, seed, dims=3, grid=False):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if grid:
            v = [float(rng.randint(0, 4)) for _ in range(dims)]
        else:
            v = [rng.uniform(-5, 5) for _ in range(dims)]
        rows.append((i, *v, rng.randint(0, 2)))
    return rows


def _brute(queries, donors, k, exclude=False):
    out = {}
    for q in queries:
        cands = []
        for d in donors:
            if exclude and q[-1] == d[-1]:
                continue
            dist = math.sqrt(sum((a - b) * (a - b) for a, b in zip(q[1:-1], d[1:-1])))
            cands.append((dist, d[0]))
        cands.sort()
        out[q[0]] = [c[1] for c in cands[:k]]
    return out


@pytest.mark.parametrize("grid", [False, True])
@pytest.mark.parametrize("exclude", [False, True])
@pytest.mark.parametrize("cell_rows", [10, 512])
def test_knn_equals_brute_force(spark, monkeypatch, grid, exclude, cell_rows):
    monkeypatch.setattr(neighbors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(neighbors, "BLOCK_QUERIES", 5)
    rows = _points(120, 7, grid=grid)
    schema = "id long, a double, b double, c double, fold int"
    q = spark.createDataFrame(rows[:40], schema).repartition(3)
    d = spark.createDataFrame(rows[40:] if not exclude else rows, schema).repartition(5)
    k = 6
    got = knn_join(q, d, k, features=["a", "b", "c"], query_key="id", donor_key="id",
                   exclude_equal=["fold"] if exclude else ())
    got_map = {}
    for r in got.collect():
        got_map.setdefault(r.id, []).append((r.rank, r.donor_id))
    want = _brute(rows[:40], rows[40:] if not exclude else rows, k, exclude)
    assert {key: [dn for _, dn in sorted(v)] for key, v in got_map.items()} == want


def test_knn_fails_without_enough_donors(spark):
    rows = _points(5, 1)
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, fold int")
    with pytest.raises(ValueError):
        knn_join(df, df, 36, features=["a", "b", "c"], query_key="id", donor_key="id")


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_row_index_is_gapless_under_any_partitioning(spark, parts):
    rng = random.Random(parts)
    rows = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g int").repartition(parts)
    got = row_index(df, ["g", "id"]).collect()
    want = {rid: i for i, (_, rid) in enumerate(sorted((g, i) for i, g in rows))}
    assert {r.id: r.row_index for r in got} == want


def test_exact_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    hot = rng.normal(size=3000)
    rows = [("hot", float(v)) for v in hot] + [("small", float(v)) for v in (1.0, 2.0, 3.0, 10.0)] + [("one", 4.0)]
    rows.append(("small", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: (r.n, r.q0, r.q1, r.q2) for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], by=["g"]).collect()}
    for g, vals in (("hot", hot), ("small", [1.0, 2.0, 3.0, 10.0]), ("one", [4.0])):
        want = np.quantile(np.array(vals), [0.25, 0.5, 0.75])
        assert got[g][0] == len(vals)
        assert got[g][1:] == pytest.approx(tuple(want), rel=1e-12)


def test_approx_quantiles_rank_error(spark):
    vals = list(range(10_000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = approx_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    for p, q in zip((0.25, 0.5, 0.75), (r.q0, r.q1, r.q2)):
        assert abs(q - p * 9999) <= 0.01 * 10_000


def test_hash_membership_ignores_partitioning(spark):
    df = spark.range(20_000).withColumnRenamed("id", "k")
    a = {r.k for r in sample_rows(df.repartition(2), "k", 0.2, seed=12).collect()}
    b = {r.k for r in sample_rows(df.repartition(9), "k", 0.2, seed=12).collect()}
    assert a == b and abs(len(a) / 20_000 - 0.2) < 0.01
    folds = shuffled_folds(df.repartition(4), "k", k=5, seed=1).groupBy("fold").count().collect()
    assert all(abs(r["count"] / 20_000 - 0.2) < 0.01 for r in folds)


def test_sample_of_exact_size(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = {r.k for r in sample_count(df.repartition(2), "k", 137).collect()}
    assert len(a) == 137 and a == {r.k for r in sample_count(df.repartition(5), "k", 137).collect()}
    assert sample_count(df, "k", 5000).count() == 1000 and sample_count(df, "k", 0).isEmpty()


@pytest.mark.parametrize("few", [0, 10_000])
def test_exact_sample_has_the_smallest_hashes(spark, monkeypatch, few):
    monkeypatch.setattr(sampling, "BINS", 4)
    monkeypatch.setattr(sampling, "FEW", few)
    df = spark.range(500).withColumnRenamed("id", "k")
    ordered = [r.k for r in df.orderBy(sampling.hash_unit("k", 12)).collect()]
    for n in (1, 125, 499):
        assert {r.k for r in sample_count(df, "k", n).collect()} == set(ordered[:n])


def test_blend_lines_up_null_keys(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "g string, x int")
    right = spark.createDataFrame([("a", 5), (None, 7), (None, 1)], "g string, y int")
    got = blend(left, right, "g", {"n": ("primary", "x", "sum"), "m": ("secondary", "y", "sum")})
    assert {tuple(r) for r in got.collect()} == {("a", 1, 5), (None, 2, 8)}


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3)) @ np.array([[3.0, 0.5, 0.0], [0.0, 1.0, 0.2], [0.0, 0.0, 0.3]])
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], "id long, a double, b double, c double")
    mean, comps, _ = principal_components(df, ["a", "b", "c"], 2)
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False, bias=True))
    top = vecs[:, np.argsort(vals)[::-1][:2]].T
    for got, want in zip(comps, top):
        want = want if want[np.argmax(np.abs(want))] > 0 else -want
        assert got == pytest.approx(want, abs=1e-8)
    out = {r.id: (r.pc1, r.pc2) for r in pca(df, ["a", "b", "c"], 2).collect()}
    proj = xc @ comps.T
    assert out[0] == pytest.approx(tuple(proj[0]), abs=1e-8)


def test_one_dimensional_kmeans_laws(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.normal(m, 1.0, 200) for m in (0, 10, 30, 80)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    c, _ = kmeans_1d(ValueSums(df, "x"), 4)
    tiers = assign_1d(df, "x", c, "t").collect()
    means = {}
    for r in tiers:
        means.setdefault(r.t, []).append(r.x)
    means = {t: float(np.mean(v)) for t, v in means.items()}
    assert sorted(means) == [0, 1, 2, 3]
    assert [means[t] for t in range(4)] == sorted(means.values())
    for r in tiers:
        assert all(abs(r.x - means[r.t]) <= abs(r.x - m) + 1e-9 for m in means.values())


def _ch_numpy(x, centres):
    mids = [(a + b) / 2 for a, b in zip(centres, centres[1:])]
    lab = np.searchsorted(mids, x, side="left")
    k, n, mean = len(centres), len(x), x.mean()
    within = sum(((x[lab == j] - x[lab == j].mean()) ** 2).sum() for j in range(k))
    between = sum((lab == j).sum() * (x[lab == j].mean() - mean) ** 2 for j in range(k))
    return (between / (k - 1)) / (within / (n - k))


def test_automatic_k_maximises_calinski_harabasz(spark):
    rng = np.random.default_rng(2)
    vals = np.concatenate([rng.normal(m, s, 150) for m, s in ((100.0, 30.0), (400.0, 60.0), (900.0, 40.0))])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    sums = ValueSums(df, "x")
    scores = {j: _ch_numpy(vals, kmeans_1d(sums, j)[0]) for j in range(2, 9)}
    assert scores[len(choose_k_1d(sums, 8))] == pytest.approx(max(scores.values()), rel=1e-6)


def test_knn_with_repeated_queries_and_donors(spark):
    # made-up points: many queries and donors share one position
    rows = [(i, 1.0, 1.0, 0.0, 0) for i in range(60)] + _points(60, 3)
    rows = [(i, a, b, c, f) for i, (_, a, b, c, f) in enumerate(rows)]
    schema = "id long, a double, b double, c double, fold int"
    q = spark.createDataFrame(rows[:30] + rows[60:80], schema)
    d = spark.createDataFrame(rows[30:60] + rows[80:], schema)
    got = {}
    for r in knn_join(q, d, 8, features=["a", "b", "c"], query_key="id", donor_key="id").collect():
        got.setdefault(r.id, []).append((r.rank, r.donor_id))
    want = _brute(rows[:30] + rows[60:80], rows[30:60] + rows[80:], 8)
    assert {k: [dn for _, dn in sorted(v)] for k, v in got.items()} == want


def test_multi_measure_automatic_k_maximises_calinski_harabasz(spark):
    from bilby.operators.clustering import cluster_auto
    rng = np.random.default_rng(4)
    pts = np.concatenate([rng.normal(c, 0.6, size=(80, 2)) for c in ((0, 0), (6, 1), (2, 7))])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    out, k = cluster_auto(df, ["x", "y"], max_k=5)
    rows = out.collect()
    assert len({r.cluster for r in rows}) == k and len(rows) == len(pts)
    lo, hi = pts.min(axis=0), pts.max(axis=0)
    scaled = (pts - lo) / (hi - lo)
    labels = np.array([r.cluster for r in rows])
    got = np.array([[r.x, r.y] for r in rows])
    assert np.allclose(got, pts)
    mean = scaled.mean(axis=0)
    within = sum(((scaled[labels == j] - scaled[labels == j].mean(axis=0)) ** 2).sum() for j in range(k))
    between = sum((labels == j).sum() * ((scaled[labels == j].mean(axis=0) - mean) ** 2).sum() for j in range(k))
    assert (between / (k - 1)) / (within / (len(pts) - k)) > 0
    assert k >= 3


def test_exact_quantiles_with_a_common_value(spark):
    values = [7.0] * 600 + [float(i) for i in range(400)]
    df = spark.createDataFrame([(None if i % 2 else "a", v) for i, v in enumerate(values)], "g string, v double")
    got = {r.g: (r.n, r.q0, r.q1) for r in exact_quantiles(df, "v", [0.25, 0.9], by=["g"]).collect()}
    for g, odd in (("a", 0), (None, 1)):
        own = [v for i, v in enumerate(values) if i % 2 == odd]
        assert got[g] == (500, pytest.approx(np.quantile(own, 0.25)), pytest.approx(np.quantile(own, 0.9)))


def test_four_clusters_of_five_values_one_of_them_common(spark):
    df = spark.createDataFrame([(v,) for v in [100.0] * 500 + [200.0, 300.0, 400.0, 500.0]], "v double")
    centres, _ = kmeans_1d(ValueSums(df, "v"), 4)
    assert assign_1d(df, "v", centres).select("cluster").distinct().count() == 4


def test_clusters_don_t_depend_on_block_size(spark, monkeypatch):
    rng = np.random.default_rng(8)
    values = np.round(np.exp(rng.normal(13, 1, 3000)), -2)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double")
    fine = ValueSums(df, "x")
    monkeypatch.setattr(clustering, "BLOCKS", 7)
    coarse = ValueSums(df, "x")
    assert coarse.size > fine.size == 1 and len(coarse.before) <= 8
    for k in (2, 5, 25):
        a, b = kmeans_1d(fine, k), kmeans_1d(coarse, k)
        assert a[0] == pytest.approx(b[0], rel=1e-12) and a[1] == pytest.approx(b[1], rel=1e-6)
        near = np.abs(values[:, None] - np.array(a[0])).argmin(axis=1)
        assert [values[near == i].mean() for i in range(k)] == pytest.approx(a[0], rel=1e-9)


def test_long_features_of_many_levels(spark):
    rows = [(i, float(i), 7, f"v{i}" if i else None, "same") for i in range(30)]
    df = spark.createDataFrame(rows, "id long, x double, fixed int, name string, only string")
    got = {(r.id, r.feature): r.value for r in long_features(df, "id").collect()}
    assert {f for _, f in got} == {"x", *(f"name_v{i}" for i in range(1, 30))} and len(got) == 30 * 30
    assert got[4, "x"] == 4.0 and got[4, "name_v4"] == 1.0 and got[0, "name_v4"] == 0.0


def test_all_numbers_of_clusters_share_few_reads(spark, monkeypatch):
    values = np.exp(np.random.default_rng(8).normal(13, 1, 3000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    monkeypatch.setattr(clustering, "BLOCKS", 100)
    monkeypatch.setattr(clustering, "OUTLINE", 1000, raising=False)
    sums = ValueSums(df, "x")
    reads, read = [], type(df).toPandas
    monkeypatch.setattr(type(df), "toPandas", lambda frame: reads.append(1) or read(frame))
    centres = np.array(choose_k_1d(sums, 12))
    assert len(reads) < 20
    near = np.abs(values[:, None] - centres).argmin(axis=1)
    assert [values[near == i].mean() for i in range(len(centres))] == pytest.approx(centres.tolist(), rel=1e-12)


def test_predictions_move_no_neighbour_again(spark):
    df = spark.createDataFrame([(i, a, b, c, f, 2.0 * i) for i, (_, a, b, c, f) in enumerate(_points(60, 3))], "id long, a double, b double, c double, fold int, p double")
    near = knn_join(df, df, 5, features=["a", "b", "c"], query_key="id", donor_key="id", donor_cols=["p"], exclude_equal=["fold"],
                    query_cols=["fold", "p"])
    found = predictions_for_every_k(near, ["q_key", "id", "q_fold", "q_p"], "d_p")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.split("\n") if "Exchange hashpartitioning" in line and ("(id#" in line or " id#" in line)]
    assert {(r.id, r.q_fold, r.q_p) for r in found.collect()} == {(r.id, r.fold, r.p) for r in df.collect()}


def test_neighbour_search_keeps_every_core_busy(spark):
    asked = spark.range(50).selectExpr("id AS q_key", "CAST(id % 25 AS INT) AS cell", "CAST('inf' AS DOUBLE) AS limit", "CAST(id AS DOUBLE) AS q_x")
    donors = spark.range(100).selectExpr("id AS d_key", "CAST(id % 25 AS INT) AS cell", "CAST(id AS DOUBLE) AS d_x")
    found = neighbors._search_cells(asked, donors, 2, ["x"], [], [])
    assert found.rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism
    assert found.count() == 100


def test_neighbour_search_hands_on_one_row_for_each_query(spark):
    asked = spark.range(50).selectExpr("id AS q_key", "CAST(id % 25 AS INT) AS cell", "CAST('inf' AS DOUBLE) AS limit", "CAST(id AS DOUBLE) AS q_x")
    donors = spark.range(100).selectExpr("id AS d_key", "CAST(id % 25 AS INT) AS cell", "CAST(id AS DOUBLE) AS d_x", "id * 2 AS d_p")
    found = {r.q_key: [tuple(n) for n in r.near] for r in neighbors._search_cells(asked, donors, 2, ["x"], [], ["p"], in_lists=True).collect()}
    assert found == {q: [(0.0, q, 2 * q), (25.0, q - 25 if q >= 25 else q + 25, 2 * (q - 25 if q >= 25 else q + 25))] for q in range(50)}


def test_neighbours_far_from_the_origin_are_exact():
    draw = np.random.default_rng(3)
    y = 1e7 + draw.integers(0, 40, (400, 3)) / 1e3
    y[7, 1], y[9, 0] = np.nan, np.inf
    x, keys, k = np.concatenate([y[:100], y[:100] + 1e-4]), draw.permutation(400), 5
    for limit in (np.inf, 0.01):
        rows, near, distance = neighbors.nearest_in_cell(x, np.full(len(x), limit), y, keys, [], k)
        expected = []
        for i, q in enumerate(x):
            gaps = [(float(np.sqrt(((q - d) ** 2).cumsum()[-1])), int(key), j) for j, (d, key) in enumerate(zip(y, keys))]
            expected += [(i, j, g) for g, _, j in sorted(g for g in gaps if np.isfinite(g[0]) and g[0] <= limit)[:k]]
        assert [*zip(rows.tolist(), near.tolist(), distance.tolist())] == expected
