"""Influence, dated folds and the case study against plain numpy versions and small worked cases."""

import datetime as dt

import numpy as np
import pytest

from bilby.operators.graph import influence
from bilby.plans import case_study, modelling
from bilby.plans.sales import usable_sales
from bilby.sources.tables import read_table
from tests.conftest import data_dir


def _solved(edges):
    nodes = sorted({n for e in edges for n in e})
    at, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    step = np.zeros((n, n))
    for a, b in edges:
        step[at[b], at[a]] = 1
    sums = step.sum(axis=0)
    step = np.where(sums > 0, step / np.maximum(sums, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("edges", [
    {(1, 2), (2, 3), (3, 1), (4, 1), (5, 4)},
    {(i, 0) for i in range(1, 60)} | {(0, 1), (1, 2)},
    {(int(a), int(b)) for a, b in np.random.default_rng(3).integers(0, 40, (120, 2)) if a != b},
], ids=["cycle", "hub", "random"])
def test_influence_solves_its_equation(spark, edges):
    rows = [*edges, *edges, (1, 1)]  # repeats and loops change nothing
    got = {r.node: r for r in influence(spark.createDataFrame(rows, "a long, b long")).collect()}
    want = _solved(edges)
    assert {k: r.score for k, r in got.items()} == pytest.approx(want, rel=1e-3)
    assert sum(r.score for r in got.values()) == pytest.approx(1)
    assert all(r.audience == sum(b == k for _, b in edges) for k, r in got.items())


def test_dated_folds_equal_numpy(spark):
    root = data_dir("sf0.01")
    got = {r.fold: (r.sales, r.mse) for r in modelling.cross_validate_in_date_order(spark, root).collect()}
    rows = (usable_sales(read_table(spark, root, "property_sales")).dropna(subset=["bedrooms", "property_type"])
            .orderBy("sale_date", "sale_id").collect())
    suburbs, types, cities = (sorted({r[c] for r in rows}) for c in ("suburb", "property_type", "city_name"))
    x = np.array([[1, suburbs.index(r.suburb), r.bedrooms, r.sale_date.year - 2000, 0.1 * r.sale_date.month, 0.01 * r.sale_date.day,
                   *[r.property_type == t for t in types[1:]], *[r.city_name == c for c in cities[1:]]] for r in rows], dtype=float)
    y, errors = np.array([r.price for r in rows]), []
    for fold, test in enumerate(np.array_split(np.arange(len(rows)), 10)):
        train = np.setdiff1d(np.arange(len(rows)), test)
        beta = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
        errors.append(((x[test] @ beta - y[test]) ** 2).mean())
        assert got[fold] == (len(test), pytest.approx(errors[-1], rel=1e-6))
    assert got[None] == (len(rows), pytest.approx(np.mean(errors), rel=1e-6))
    assert modelling.cross_validate_in_date_order_of(read_table(spark, root, "property_sales").limit(0)).isEmpty()


def test_case_study_equals_numpy_and_writes_its_tables(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "study")
    sales, cases = read_table(spark, root, "property_sales"), read_table(spark, root, "daily_cases")
    got = {r.feature: (r.completed, r.recorded) for r in case_study.price_case_study_of(sales, cases, out).collect()}
    rows = spark.read.parquet(f"{out}/model_table").collect()
    types, cities = (sorted({r[c] for r in rows}) for c in ("property_type", "city_name"))
    names = [*case_study.STUDY_FEATURES, *[f"property_type_{t}" for t in types[1:]], *[f"city_name_{c}" for c in cities[1:]], "intercept"]
    assert set(got) == set(names)
    for i, part in enumerate((rows, [r for r in rows if not r.imputed])):
        x = np.array([[*[r[c] for c in case_study.STUDY_FEATURES], *[r.property_type == t for t in types[1:]],
                       *[r.city_name == c for c in cities[1:]], 1] for r in part], dtype=float)
        beta = np.linalg.lstsq(x, np.array([r.price for r in part]), rcond=None)[0]
        assert [got[n][i] for n in names] == pytest.approx(beta.tolist(), rel=1e-5)
    assert spark.read.parquet(f"{out}/completed_sales").filter("price is null or price = 0").isEmpty()
    assert {r.metric for r in spark.read.parquet(f"{out}/holdout_metrics").collect()} == {"r2", "rmse", "mae"}
