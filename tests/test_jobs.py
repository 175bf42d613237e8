"""End-to-end jobs: files written and read back, reruns, models and plan shapes."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bilby.operators.mlp import fit_mlp
from bilby.plans import exports, imputation, modelling, sales, topics, tweets
from bilby.sources.files import read_text_csv, write_csv
from tests.conftest import data_dir


def _tmp():
    return tempfile.mkdtemp(prefix="bilby-test-")


def test_csv_round_trip_keeps_text_and_encodes_arrays(spark):
    # made-up free text with a quote, line breaks, padding and non-Latin letters
    rows = [(1, 'He said "hi",\nthen left ', ["a", "b"]), (2, "Чемпионат мира\r\nワールドカップ", []),
            (3, "", None), (4, None, ["x"])]
    df = spark.createDataFrame(rows, "id long, text string, tags array<string>")
    out = os.path.join(_tmp(), "csv")
    write_csv(df, out)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("tags", T.StringType())])
    back = {r.id: (r.text, r.tags) for r in read_text_csv(spark, out, schema).collect()}
    assert back[1] == ('He said "hi",\nthen left ', '["a","b"]')
    assert back[2] == ("Чемпионат мира\r\nワールドカップ", "[]")
    assert back[3] == ("", None)
    assert back[4] == (None, '["x"]')


def test_topic_report_is_one_ordered_file(spark):
    path = os.path.join(_tmp(), "report")
    exports.write_topic_report(spark, data_dir("sf0.001"), path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    back = exports.read_topic_report(spark, path).collect()
    keys = [(r.created_at or "", r.tweet_id) for r in back]
    assert keys == sorted(keys)
    want = exports.topic_report_rows(topics.topic_extract_tags(spark, data_dir("sf0.001")))
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_exports_write_expected_layouts(spark):
    base = _tmp()
    root = data_dir("sf0.001")
    exports.export_topic_extract(spark, root, os.path.join(base, "extract"))
    assert any(n.startswith("log_month=") for n in os.listdir(os.path.join(base, "extract")))
    exports.export_top_accounts(spark, root, os.path.join(base, "top"))
    assert sorted(os.listdir(os.path.join(base, "top"))) == ["unverified", "verified"]
    exports.export_team_popularity(spark, root, os.path.join(base, "teams"))
    assert len([f for f in os.listdir(os.path.join(base, "teams")) if f.endswith(".csv")]) == 1
    exports.export_hashtag_sets(spark, root, os.path.join(base, "tags"))
    exports.export_shared_screen_names(spark, root, os.path.join(base, "names"))


def test_neighbour_imputation_keeps_other_rows(spark):
    got = imputation.impute_prices(spark, data_dir("sf0.001")).collect()
    status = {r.sale_id: r.status for r in
              spark.read.parquet(os.path.join(data_dir("sf0.001"), "property_sales.parquet"))
              .select("sale_id", sales.status().alias("status"))
              .collect()}
    assert all(status[r.sale_id] != "drop" for r in got)
    assert all((r.price is not None) for r in got if r.imputed)


def test_forest_model_laws(spark):
    m = {r.metric: r.value for r in modelling.price_model_forest(spark, data_dir("sf0.01")).collect()}
    assert m["rmse"] == pytest.approx(m["mse"] ** 0.5)
    assert m["mae"] <= m["rmse"] and m["r2"] >= 0.3
    imp = modelling.feature_importance(spark, data_dir("sf0.01")).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert all(r.importance >= 0 for r in imp)
    assert [r.importance for r in imp] == sorted((r.importance for r in imp), reverse=True)


def test_saved_model_scores_fitted_values(spark):
    root = data_dir("sf0.01")
    path = os.path.join(_tmp(), "model")
    scored = {r.sale_id: r.prediction for r in modelling.save_and_score_model(spark, root, path).collect()}
    model, names, enc = modelling.linear_fit(modelling._model_rows(spark, root))
    fitted = {r.sale_id: r.prediction for r in model.transform(enc).collect()}
    assert scored.keys() == fitted.keys()
    assert all(scored[k] == pytest.approx(fitted[k], rel=1e-9) for k in fitted)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


_LAZY_PLANS = [
    tweets.language_ranking, tweets.author_activity, tweets.account_statistics, tweets.shared_screen_names,
    tweets.hashtag_sets, tweets.hashtag_tweets, tweets.hashtag_volume, tweets.url_sets, tweets.domain_ranking,
    tweets.site_rule_counts, tweets.hashtag_ranking, topics.topic_extract, topics.topic_authors,
    topics.topic_author_tags, topics.peak_seconds, topics.hourly_volume, topics.monthly_volume,
    topics.team_popularity, topics.team_popularity_by_month, topics.exclusion_effect, topics.pair_popularity,
    topics.language_share, topics.country_share, topics.geotag_propensity, topics.top_accounts,
    sales.before_after, sales.weekly_price, sales.monthly_price_by_area, sales.drill_down_price,
    sales.sale_density, sales.price_threshold_counts,
]


@pytest.mark.parametrize("fn", _LAZY_PLANS, ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm_and_push_filters(spark, fn):
    plan = _plan(fn(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "FileScan parquet" in plan and "ReadSchema" in plan


def test_scan_reads_only_needed_columns(spark):
    df = tweets.language_ranking(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<lang:string,user:struct<id:bigint>>" in plan


def test_large_lexicon_join_path_equals_inlined_tests(spark, monkeypatch):
    import bilby.operators.lexicon as lexicon
    root = data_dir("sf0.01")
    tw, ph, al = (spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("tweets", "phrases", "team_aliases"))
    inline = sorted(map(tuple, topics.team_popularity_of(tw, ph, al).collect()))
    by_month_inline = sorted(map(tuple, topics.team_popularity_by_month_of(tw, ph, al).collect()), key=str)
    effect_inline = topics.exclusion_effect_of(tw, ph, al).collect()
    pairs = spark.read.parquet(os.path.join(root, "team_pairs.parquet"))
    pairs_inline = sorted(map(tuple, topics.pair_popularity_of(tw, ph, pairs).collect()))
    monkeypatch.setattr(lexicon, "small_lookup", lambda *a, **k: None)
    monkeypatch.setattr(topics, "small_lookup", lambda *a, **k: None)
    assert topics.exclusion_effect_of(tw, ph, al).collect() == effect_inline
    assert sorted(map(tuple, topics.pair_popularity_of(tw, ph, pairs).collect())) == pairs_inline
    joined = sorted(map(tuple, topics.team_popularity_of(tw, ph, al).collect()))
    by_month_joined = sorted(map(tuple, topics.team_popularity_by_month_of(tw, ph, al).collect()), key=str)
    assert joined == inline and by_month_joined == by_month_inline
    plan = topics.topic_rows(tw, ph)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan


@pytest.mark.parametrize("automaton_terms", [3, 1_000_000])
def test_lexicon_search_equals_contains(spark, monkeypatch, automaton_terms):
    import bilby.operators.lexicon as lexicon
    monkeypatch.setattr(lexicon, "AUTOMATON_TERMS", automaton_terms)
    texts = ["she sells sea shells", "he", "", None, "日本 s", "SHE", "x he\n\u3000he"]
    terms = [("a", "he"), ("a", "she"), ("b", "hells"), ("b", "he"), ("c", "日本"), ("d", ""), ("e", None), (None, "sea"), ("f", "\u3000"), ("g", "zz")]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    lex = spark.createDataFrame(terms, "entity string, alias string")
    got = sorted((r.id, r.entity) for r in lexicon.match_lexicon(df, "text", lex).collect())
    assert got == sorted({(i, e) for i, t in enumerate(texts) for e, a in terms if None not in (t, e, a) and a in t})


def test_team_rates_with_a_universe_and_a_null_month(spark, monkeypatch):
    import bilby.operators.lexicon as lexicon
    # made-up texts, teams and phrases
    topic = spark.createDataFrame([("Reds win", "2014-06"), ("Reds lose", None), ("Blues win", None), ("Greens", None)],
                                  "text string, month string")
    everyone = spark.createDataFrame([("R", "Reds"), ("B", "Blues"), ("G", "Greens")], "team string, alias string")
    teams = everyone.filter("team = 'R'")
    phrases = spark.createDataFrame([("exclude", "Red Sea")], "role string, phrase string")

    def rates():
        return {(r.month, r.team): (r.mentions, r.rate)
                for r in topics.team_mentions(topic, teams, phrases, ["month"], everyone).collect()}
    want = {("2014-06", "R"): (1, 1.0), (None, "R"): (1, 1 / 3)}
    assert rates() == want
    monkeypatch.setattr(lexicon, "small_lookup", lambda *a, **k: None)
    assert rates() == want


def test_written_tables_keep_their_columns(spark):
    root = data_dir("sf0.001")
    base = _tmp()
    raw = spark.read.parquet(os.path.join(root, "property_sales.parquet"))
    imputation.write_completed_sales(spark, root, os.path.join(base, "completed"))
    done = spark.read.parquet(os.path.join(base, "completed"))
    assert done.columns == raw.columns + ["imputed"]
    modelling.write_model_table(spark, root, os.path.join(base, "model_table"))
    table = spark.read.parquet(os.path.join(base, "model_table"))
    assert {"sale_id", "price", "day_cases", "total_cases", "day_num"} <= set(table.columns)
    from bilby.plans import counterfactual
    counterfactual.write_predicted_sales(spark, data_dir("sf0.01"), os.path.join(base, "predicted"))
    pred = spark.read.parquet(os.path.join(base, "predicted"))
    assert {"predicted_price", "property_type_house", "city_name_sydney", "year", "month_w", "day_w"} <= set(pred.columns)


def test_fold_networks_match_separate_training(spark):
    from bilby.operators.mlp import fit_mlp_folds
    rows = [(i % 3, float(i % 10), float((i * 7) % 13), 3.0 * (i % 10) - 2.0 * ((i * 7) % 13)) for i in range(900)]
    df = spark.createDataFrame(rows, "fold int, a double, b double, y double").repartition(3).cache()
    joint = fit_mlp_folds(df, "fold", ["a", "b"], "y", hidden=8, passes=6)
    for f in (0, 1, 2):
        alone = fit_mlp(df.filter(F.col("fold") != f), ["a", "b"], "y", hidden=8, passes=6)
        for wj, wa in zip(joint[f][0], alone[0]):
            assert np.allclose(wj, wa, rtol=1e-6, atol=1e-9)


def test_network_ignores_partitioning(spark):
    rng = np.random.default_rng(6)
    rows = [(float(a), float(b), float(a * b + 3 * a)) for a, b in rng.normal(size=(600, 2))]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    fits = [fit_mlp(df.repartition(n), ["a", "b"], "y", hidden=10, passes=15) for n in (2, 16)]
    for one, other in zip(fits[0][0], fits[1][0]):
        assert np.allclose(one, other, rtol=1e-6, atol=1e-8)


def test_command_line_runner_writes_csv():
    import subprocess
    import sys
    out = os.path.join(_tmp(), "teams")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "bilby", "topics.team_popularity", data_dir("sf0.001"), "--out", out,
                    "--format", "csv", "--master", "local[2]"], check=True, cwd=repo, timeout=600,
                   capture_output=True)
    assert any(f.endswith(".csv") for f in os.listdir(out))
