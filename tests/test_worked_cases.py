"""Worked cases for the rules the analyses depend on."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bilby.functions.numbers import round_even
from bilby.functions.text import contains_any
from bilby.functions.times import period_start, tweet_hour
from bilby.operators.aggregates import box_stats, count_by_array, numeric_summary
from bilby.operators.features import label_encode, min_max, standardize
from bilby.operators.joins import lookup_join
from bilby.operators.neighbors import knn_regress
from bilby.operators.ranking import contiguous_folds
from bilby.plans import sales_csv
from bilby.plans import topics as T


def test_phrase_match_is_literal_and_case_sensitive(spark):
    df = spark.createDataFrame([("World Cup",), ("WORLD CUP",), ("world cupcake",), (None,)], "t string")
    got = [r.m for r in df.select(contains_any("t", ["World Cup", "world cup"]).alias("m")).collect()]
    assert got == [True, False, True, False]


def test_whole_array_groups(spark):
    df = spark.createDataFrame([(["a", "b"],), (["b", "a"],), ([],), ([],), (None,)], "tags array<string>")
    got = {tuple(r.tags) if r.tags is not None else None: r["count"] for r in count_by_array(df, "tags").collect()}
    assert len(got) == 4 and got[()] == 2


def test_tweet_hour_and_week_start(spark):
    df = spark.createDataFrame([("Tue Jul 08 21:15:03 +0000 2014",), ("junk",)], "s string")
    assert [r.h for r in df.select(tweet_hour("s").alias("h")).collect()] == [21, None]
    d = spark.createDataFrame([(dt.date(2020, 1, 26),)], "d date")
    assert d.select(period_start("d", "week").alias("w")).first().w == dt.date(2020, 1, 20)


def test_tweet_hour_is_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        df = spark.createDataFrame([("Tue Jul 08 21:15:03 +0000 2014",)], "s string")
        assert df.select(tweet_hour("s").alias("h")).first().h == 21
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,)], "x double")
    assert [r.y for r in df.select(round_even("x").alias("y")).collect()] == [2.0, 4.0]




def test_weighted_and_uniform_neighbour_means(spark):
    nn = spark.createDataFrame([(1, 1.0, 100.0), (1, 3.0, 200.0)], "q long, distance double, v double")
    assert knn_regress(nn, "q", "v").first().prediction == pytest.approx(125.0)
    assert knn_regress(nn, "q", "v", weights="uniform").first().prediction == pytest.approx(150.0)
    zero = spark.createDataFrame([(1, 0.0, 100.0), (1, 0.0, 300.0), (1, 1.0, 900.0)], "q long, distance double, v double")
    assert knn_regress(zero, "q", "v").first().prediction == pytest.approx(200.0)


def test_lookup_join_default_and_matched_null(spark):
    fact = spark.createDataFrame([(1, dt.date(2020, 3, 1)), (2, dt.date(2020, 3, 2)), (3, dt.date(2020, 3, 3))],
                                 "id long, d date")
    dim = spark.createDataFrame([(dt.date(2020, 3, 1), 5.0), (dt.date(2020, 3, 2), None)], "d date, v double")
    got = [r.v for r in lookup_join(fact, dim, "d", ["v"]).orderBy("id").collect()]
    assert got == [5.0, None, -1.0]


def test_lookup_join_rejects_repeated_keys(spark):
    fact = spark.createDataFrame([(1, 1)], "id long, k int")
    dim = spark.createDataFrame([(1, 1.0), (1, 2.0)], "k int, v double")
    with pytest.raises(ValueError):
        lookup_join(fact, dim, "k", ["v"])


def test_contiguous_fold_sizes(spark):
    df = spark.range(13).withColumnRenamed("id", "k")
    sizes = sorted((r.fold, r["count"]) for r in contiguous_folds(df, ["k"], 5).groupBy("fold").count().collect())
    assert [c for _, c in sizes] == [3, 3, 3, 2, 2]


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = numeric_summary(df, ["x"]).first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)


def test_box_stats(spark):
    long = spark.createDataFrame([("m", float(v)) for v in (1, 2, 3, 4, 100)], "measure string, value double")
    r = box_stats(long).first()
    assert (r.q1, r.median, r.q3, r.low_whisker, r.high_whisker, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_label_codes_in_sorted_order(spark):
    df = spark.createDataFrame([(1, "unit"), (2, "unit"), (3, "house"), (4, "townhouse"), (5, None)],
                               "id long, t string")
    got = [r.code for r in label_encode(df, "t", "code").orderBy("id").collect()]
    assert got == [2, 2, 0, 1, None]


def test_population_z_scores_and_constant_min_max(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    z = [r.z_a for r in standardize(df, ["a"]).orderBy("a").collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r.b for r in min_max(df, ["b"]).collect()] == [0.0, 0.0, 0.0]


def test_scaling_is_fitted_on_training_rows(spark):
    train = spark.createDataFrame([(0.0,), (10.0,)], "x double")
    test = spark.createDataFrame([(20.0,)], "x double")
    assert min_max(test, ["x"], fit=train).first().x == 2.0


def test_match_lexicon_one_row_per_row_and_entity(spark):
    from bilby.operators.lexicon import match_lexicon
    # made-up texts; the second repeats an alias and names two entities
    df = spark.createDataFrame([(1, "Brasil"), (2, "Brazil Brasil Germany"), (3, "none"), (3, "none")],
                               "id long, text string")
    lex = spark.createDataFrame([("Brazil", "Brazil"), ("Brazil", "Brasil"), ("Germany", "Germany")],
                                "entity string, alias string")
    got = sorted((r.id, r.entity) for r in match_lexicon(df, "text", lex).collect())
    assert got == [(1, "Brazil"), (2, "Brazil"), (2, "Germany")]


def test_sales_csv_with_quotes_line_breaks_and_bad_rows(spark, tmp_path):
    # made up, with deliberately broken records
    path, out, rejected = (str(tmp_path / n) for n in ("raw.csv", "typed", "rejected"))
    Path(path).write_text(
        "sale_id,date_sold,price,suburb,state,city_name,lat,lon,bedrooms,property_type,loc_pid,lga_pid\n"
        '7,2019-06-01 00:00:00,500000.0,"St ""Kilda"", East\n ",VIC,Melbourne,-37.8,144.9,2,unit,,\n'
        '3,2019-06-01 00:00:00,500000.0,"St ""Kilda"", East\n ",VIC,Melbourne,-37.8,144.9,2,unit,"",\n'
        "4,2019-02-30 00:00:00,1.0,a,VIC,Melbourne,,,,,,\n"
        "5,,1.0,a,VIC,Melbourne,,,,,,\n"
        "6,2019-06-01 00:00:00,cheap,a,VIC,Melbourne,,,,,,\n"
        "8,2019-06-01 00:00:00,0.0,a,VIC,Melbourne,,,,,,\n"
        "9,2019-06-01 00:00:00,NaN,a,VIC,Melbourne,,,,,,\n", newline="")
    got = sales_csv.load_sales_csv(spark, path, out, rejected)
    day = dt.date(2019, 6, 1)
    assert sorted(tuple(r) for r in got.collect()) == [
        (3, day, 500000.0, 'St "Kilda", East\n ', "VIC", "Melbourne", -37.8, 144.9, 2, "unit", None, None, 2),
        (8, day, None, "a", "VIC", "Melbourne", None, None, None, None, None, None, 2)]
    assert sorted(tuple(r) for r in spark.read.parquet(rejected).select("sale_id", "reason").collect()) == [
        (4, "no sale date"), (5, "no sale date"), (6, "malformed record")]


def test_tweet_times_of_another_form_are_no_times(spark):
    texts = ["Tue Jul 08 21:15:03 +0000 2014", "Xxx Jul 08 21:15:03 +0000 2014", "Wed Jul 08 21:15:03 +0000 2014",
             "Tue Jul 08 21:15:03 +0200 2014", "Tue Jul 8 21:15:03 +0000 2014", "Tue Jul 08 21:15:03 +0000 2014 ", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.h for r in df.select(tweet_hour("t").alias("h"), "i").orderBy("i").collect()] == [21] + [None] * 7


def test_small_column_and_row_helpers(spark):
    from bilby.functions.numbers import to_number
    from bilby.functions.text import strip_text, token
    from bilby.functions.times import date_key
    from bilby.operators.joins import attach_columns, keep_matching
    from bilby.operators.ranking import preview, top_k
    df = spark.createDataFrame([(1, "a.b.a", "3.5", "2020-02-29"), (2, None, "x", None)], "id int, t string, n string, d string")
    got = df.select(strip_text("t", "a."), token("t", ".", 1), token("t", ".", 5), to_number("n"), date_key(F.to_date("d"))).collect()
    assert [tuple(r) for r in got] == [("b.a", "b", None, 3.5, 20200229), (None, None, None, None, None)]
    other = spark.createDataFrame([(2, "y"), (2, "y"), (3, "z")], "id int, v string")
    assert [(r.id, r.t) for r in keep_matching(df, other, "id").collect()] == [(2, None)]
    assert sorted((r.id, r.v) for r in attach_columns(df, other.distinct(), "id").select("id", "v").collect()) == [(1, None), (2, "y")]
    sizes = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, n int")
    assert [r.k for r in top_k(sizes, "n", 3, keys=["k"]).collect()] == ["c", "a", "b"] and preview(sizes, 2).count() == 2
