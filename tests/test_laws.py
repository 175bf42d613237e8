"""Queries whose output is not fixed exactly: each is checked against its laws, an
exact computation, or a brute-force re-implementation."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bilby.plans import (clusters, counterfactual, imputation, modelling, network, prep, sales, selection, topics,
                         tweets)
from bilby.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import duckdb_views

ROOT = "sf0.01"


def test_approx_distinct_authors_within_five_percent(spark):
    root = data_dir(ROOT)
    got = {r.lang: (r.authors, r.tweets) for r in tweets.approx_distinct_authors(spark, root).collect()}
    exact = duckdb_views(root).execute(
        'SELECT lang, count(DISTINCT "user".id), count(*) FROM tweets WHERE "user".id IS NOT NULL GROUP BY 1').fetchall()
    assert len(got) == len(exact)
    for lang, authors, rows in exact:
        est, n = got[lang]
        assert n == rows and abs(est - authors) <= 0.05 * authors


def test_approx_price_quantiles_rank_within_one_percent(spark):
    root = data_dir(ROOT)
    got = sales.approx_price_quantiles(spark, root).collect()
    usable = sales.usable_sales(read_table(spark, root, "property_sales")).select("city_name", "price").collect()
    by = {}
    for r in usable:
        by.setdefault(r.city_name, []).append(r.price)
    assert {r.city_name for r in got} == set(by)
    for r in got:
        vals = np.sort(np.array(by[r.city_name]))
        n = len(vals)
        assert r.sales == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
            target = p * n
            assert q in vals and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


def test_pca_features_match_numpy(spark):
    root = data_dir(ROOT)
    got = {r.sale_id: (r.pc1, r.pc2) for r in prep.pca_features(spark, root).collect()}
    rows = (sales.usable_sales(read_table(spark, root, "property_sales"))
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("bedrooms").isNotNull())
            .select("sale_id", "lat", "lon", "bedrooms").collect())
    x = np.array([[10 * r.lat, 10 * r.lon, float(r.bedrooms)] for r in rows])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False, bias=True))
    comps = vecs[:, np.argsort(vals)[::-1][:2]].T
    comps = np.array([c if c[np.argmax(np.abs(c))] > 0 else -c for c in comps])
    proj = xc @ comps.T
    assert len(got) == len(rows)
    for r, p in zip(rows, proj):
        assert got[r.sale_id] == pytest.approx(tuple(p), abs=1e-6)


def test_linear_coefficients_match_numpy_and_case_effect(spark):
    root = data_dir(ROOT)
    coef = {r.feature: r.coefficient for r in modelling.linear_coefficients(spark, root).collect()}
    rows = modelling._model_rows(spark, root)
    enc, names = modelling.encode_model_rows(rows, modelling.fit_levels(rows))
    pdf = enc.select(*names, "price").toPandas()
    x = np.c_[np.ones(len(pdf)), pdf[names].to_numpy(float)]
    beta, *_ = np.linalg.lstsq(x, pdf["price"].to_numpy(float), rcond=None)
    assert coef["intercept"] == pytest.approx(beta[0], rel=1e-6)
    for n, b in zip(names, beta[1:]):
        assert coef[n] == pytest.approx(b, rel=1e-6, abs=1e-6)
    effect = modelling.case_effect(spark, root).collect()
    assert [(r.feature, r.coefficient) for r in effect] == [("total_cases", coef["total_cases"])]
    assert "property_type_house" not in coef and "city_name_Adelaide" not in coef
    assert "city_name_Sydney" in coef and "property_type_unit" in coef


def _unit(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:15], 16) / float(1 << 60)


def test_tune_knn_k_equals_brute_force(spark):
    root = data_dir("sf0.001")
    got = {r.k: (r.cv_mse, r.is_best) for r in imputation.tune_knn_k(spark, root).collect()}
    rows = (imputation.featured_sales(read_table(spark, root, "property_sales"))
            .filter((F.col("status") == "donor") & F.col("complete"))
            .select("sale_id", "price", "f_lat", "f_lon", "bedrooms", "type_code", "year", "month_w", "day_w")
            .collect())
    fold = {r.sale_id: min(int(_unit(1, r.sale_id) * 5), 4) for r in rows}
    feats = np.array([[r.f_lat, r.f_lon, r.bedrooms, r.type_code, r.year, r.month_w, r.day_w] for r in rows], float)
    ids = np.array([r.sale_id for r in rows])
    price = np.array([r.price for r in rows])
    errs = {}
    for i, r in enumerate(rows):
        mask = np.array([fold[j] != fold[r.sale_id] for j in ids])
        d = np.sqrt(((feats[mask] - feats[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids[mask], d))[:49]
        dd, pp = d[order], price[mask][order]
        for k in range(1, min(49, len(dd)) + 1):
            dk, pk = dd[:k], pp[:k]
            pred = pk[dk == 0].mean() if (dk == 0).any() else (pk / dk).sum() / (1 / dk).sum()
            errs.setdefault((k, fold[r.sale_id]), []).append((pred - r.price) ** 2)
    want = {}
    for (k, f), e in errs.items():
        want.setdefault(k, []).append(np.mean(e))
    for k, per in want.items():
        assert got[k][0] == pytest.approx(np.mean(per), rel=1e-9)
    best = min(want, key=lambda k: (np.mean(want[k]), k))
    assert [k for k, (_, b) in got.items() if b] == [best]


def test_counterfactual_laws(spark):
    root = data_dir(ROOT)
    cf = counterfactual.counterfactual_prices(spark, root).collect()
    rel = sorted(abs(r.predicted_price - r.actual_price) / r.actual_price for r in cf)
    assert rel[len(rel) // 2] <= 0.35
    train = (sales.usable_sales(read_table(spark, root, "property_sales"))
             .filter(F.col("sale_date") < "2020-01-01").agg(F.min("price"), F.max("price")).first())
    assert all(train[0] <= r.predicted_price <= train[1] and r.predicted_price == round(r.predicted_price) for r in cf)
    weekly = counterfactual.actual_vs_predicted(spark, root).collect()
    assert sum(r.sales for r in weekly) == len(cf)
    assert all(w.week_start.weekday() == 0 for w in weekly)


@pytest.mark.parametrize("query,key,col", [(clusters.price_tiers, "tier", "price"),
                                           (clusters.location_value_clusters, "cluster", "total_price")])
def test_cluster_laws(spark, query, key, col):
    rows = query(spark, data_dir(ROOT)).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r[key], []).append(r[col])
    means = {g: float(np.mean(v)) for g, v in groups.items()}
    assert sorted(means) == list(range(len(means)))
    assert [means[g] for g in sorted(means)] == sorted(means.values())
    for r in rows:
        own = abs(r[col] - means[r[key]])
        assert all(own <= abs(r[col] - m) + 1e-6 for m in means.values())
    if key == "tier":
        assert len(means) == 4


def test_model_summaries(spark):
    root = data_dir(ROOT)
    cmp_rows = selection.compare_models(spark, root).collect()
    assert sorted(r.model for r in cmp_rows) == ["forest", "knn", "linear", "mlp"]
    assert all(r.folds == 10 and r.ci_low <= r.mean <= r.ci_high for r in cmp_rows)
    cv = {r.metric: r for r in modelling.cross_validate_linear(spark, root).collect()}
    assert set(cv) == {"r2", "rmse", "mae", "mse"} and cv["mse"].folds == 10
    mlp = {r.metric: r.value for r in selection.fit_mlp_price(spark, root).collect()}
    assert mlp["rmse"] == pytest.approx(math.sqrt(mlp["mse"])) and mlp["mae"] <= mlp["rmse"]


def test_validation_and_final_halves_partition_the_holdout(spark):
    rows = modelling._model_rows(spark, data_dir(ROOT))
    _, _, test = modelling.price_model_of(rows, learner="linear")
    _, _, val = modelling.price_model_of(rows, learner="linear", holdout="validation")
    _, _, fin = modelling.price_model_of(rows, learner="linear", holdout="final")
    t = {r.sale_id for r in test.select("sale_id").collect()}
    v = {r.sale_id for r in val.select("sale_id").collect()}
    f = {r.sale_id for r in fin.select("sale_id").collect()}
    assert v | f == t and not (v & f)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reply_threads_equal_union_of_links(spark, dataset):
    root = data_dir(dataset)
    rows = read_table(spark, root, "tweets").select("tweet_id", F.col("in_reply_to_status_id").alias("to"), F.col("user.id").alias("author")).collect()
    rows = [tuple(r) for r in rows] + [(i + 1, i, i % 7) for i in range(9_000_000, 9_000_300)]  # a long made-up chain
    near = {}
    for a, b, _ in rows:
        if b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    thread = {}
    for start in sorted(near):
        todo = [start] if start not in thread else []
        while todo:
            if (x := todo.pop()) not in thread:
                thread[x] = start
                todo += near[x]
    want = {}
    for a, _, author in rows:
        if a in thread:
            ids, people = want.setdefault(thread[a], (set(), set()))
            ids.add(a)
            people |= {author} - {None}
    table = spark.createDataFrame(rows, "tweet_id long, in_reply_to_status_id long, author long").withColumn(
        "user", F.struct(F.col("author").alias("id")))
    got = {r.thread_id: (r.tweets, r.authors) for r in network.reply_threads_of(table).collect()}
    assert got == {t: (len(ids), len(people)) for t, (ids, people) in want.items()}


def test_tournament_report_stacks_the_single_reports(spark):
    root = data_dir("sf0.01")
    got = {}
    for r in topics.tournament_report(spark, root).collect():
        got.setdefault(r.report, []).append((r["rank"], r.label, r.tweets, r.value))
    assert all([x[0] for x in sorted(rows)] == list(range(1, len(rows) + 1)) for rows in got.values())
    for name, query in (("teams", topics.team_popularity), ("matches", topics.pair_popularity), ("languages", topics.language_share),
                        ("countries", topics.country_share), ("months", topics.monthly_volume)):
        rows = [r.asDict() for r in query(spark, root).collect()]
        want = {(r.get("label") or r.get("team") or r.get("lang") or r.get("country") or r.get("month"), r.get("mentions", r.get("tweets")),
                 r.get("rate", r.get("proportion"))) for r in rows}
        assert {x[1:] for x in got[name]} == want
    top = topics.top_accounts(spark, root).collect()
    assert {x[:3] for x in got["verified"]} == {(r["rank"], r.name, r.tweets) for r in top if r.verified}


def test_completed_and_predicted_weeks(spark):
    root = data_dir("sf0.01")
    weeks = counterfactual.completed_vs_predicted(spark, root).toPandas().sort_values("week_start")
    completed = imputation.impute_prices(spark, root).filter("price > 0").count()
    assert weeks["sales"].sum() == completed
    early = weeks["week_start"].astype(str) < "2019-12-25"
    assert np.allclose(weeks["completed_mean"][early], weeks["predicted_mean"][early])
    late = weeks[weeks["week_start"].astype(str) >= "2020-01-01"]
    means = [np.average(late[c], weights=late["sales"]) for c in ("completed_mean", "predicted_mean")]
    assert means[1] == pytest.approx(means[0], rel=0.25)
