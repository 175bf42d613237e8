"""Price models on the model table (sales since the first Australian case report with
that day's case counts).

The model table joins each sale from 2020-01-26 to Australia's case row for its sale
date (a broadcast of a checked-size lookup), keeps -1 for dates without a report and
counts days from Australia's first report. Model rows are its donor-quality sales with
complete features. Categorical features become 0/1 indicators with the first level in
code-point order left out, so least squares has a unique solution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bilby.operators import models as M
from bilby.operators.features import (constant_columns, distance_features, label_encode, levels_of, long_features, min_max, one_hot,
                                      pca, raw_level_name, standardize)
from bilby.operators.joins import lookup_join
from bilby.operators.ranking import contiguous_folds
from bilby.operators.sampling import shuffled_folds, train_test_split as hash_split
from bilby.operators.sampling import validation_split as hash_halves
from bilby.plans.sales import status, with_sale_date
from bilby.session import materialize, scratch_path
from bilby.sources.tables import read_table

CASE_LOCATION = "Australia"
CASES_START = "2020-01-26"
NUMERIC_FEATURES = ("bedrooms", "lat", "lon", "day_cases", "total_cases", "day_num")
CATEGORICAL_FEATURES = ("property_type", "city_name")
LABEL = "price"


def case_rows(cases: DataFrame, location: str = CASE_LOCATION) -> DataFrame:
    """One location's case rows; exact copies collapse, conflicting repeats are rejected."""
    rows = cases.filter(F.col("location") == location).select("report_date", "new_cases", "total_cases").distinct()
    return rows


def attach_cases_of(sales: DataFrame, cases: DataFrame, location: str = CASE_LOCATION,
                    start: str = CASES_START) -> DataFrame:
    """Sales from ``start`` with the location's daily and cumulative cases and day count."""
    rows = case_rows(cases, location)
    origin = rows.agg(F.min("report_date").alias("_origin"))
    lookup = rows.select(F.col("report_date").alias("sale_date"), F.col("new_cases").alias("day_cases"),
                         "total_cases")
    recent = with_sale_date(sales).filter(F.col("sale_date") >= F.lit(start).cast("date"))
    joined = lookup_join(recent, lookup, "sale_date", ["day_cases", "total_cases"], default=-1.0)
    return (joined.crossJoin(F.broadcast(origin))
                  .withColumn("day_num", F.datediff("sale_date", "_origin").cast("double")).drop("_origin"))


def _model_table(spark: SparkSession, root: str) -> DataFrame:
    return attach_cases_of(read_table(spark, root, "property_sales"), read_table(spark, root, "daily_cases"))


def attach_cases(spark: SparkSession, root: str) -> DataFrame:
    """The model table: sales from 2020-01-26 with Australia's cases on the sale date."""
    return _model_table(spark, root).select("sale_id", "sale_date", "day_cases", "total_cases", "day_num")


ATTACH_CASES_SQL = """
WITH c AS (SELECT DISTINCT report_date, new_cases, total_cases FROM daily_cases WHERE location = 'Australia'),
o AS (SELECT min(report_date) AS origin FROM c),
s AS (SELECT sale_id, TRY_CAST(substr(date_sold, 1, 10) AS DATE) AS sale_date FROM property_sales)
SELECT s.sale_id, s.sale_date,
  CASE WHEN c.report_date IS NULL THEN -1.0 ELSE c.new_cases END AS day_cases,
  CASE WHEN c.report_date IS NULL THEN -1.0 ELSE c.total_cases END AS total_cases,
  CAST(date_diff('day', o.origin, s.sale_date) AS DOUBLE) AS day_num
FROM s LEFT JOIN c ON c.report_date = s.sale_date CROSS JOIN o
WHERE s.sale_date >= DATE '2020-01-26'
"""


ENCODED_COLUMNS = ("day_cases", "total_cases", "day_num", "bedrooms", "state", "city_name", "property_type")


def encode_model_table(spark: SparkSession, root: str) -> DataFrame:
    """The model table as numeric features: a row for each sale and feature, text columns as indicators
    and constant features left out."""
    return long_features(_model_table(spark, root).select("sale_id", *ENCODED_COLUMNS), "sale_id")


ENCODE_MODEL_TABLE_SQL = f"""
WITH m AS ({ATTACH_CASES_SQL}),
t AS (SELECT sale_id, day_cases, total_cases, day_num, CAST(bedrooms AS DOUBLE) AS bedrooms, state, city_name, property_type
      FROM m JOIN property_sales USING (sale_id)),
n AS (SELECT sale_id, unnest([{{'feature': 'day_cases', 'value': day_cases}}, {{'feature': 'total_cases', 'value': total_cases}},
        {{'feature': 'day_num', 'value': day_num}}, {{'feature': 'bedrooms', 'value': bedrooms}}], recursive := true) FROM t),
c AS (SELECT sale_id, unnest([{{'col': 'state', 'v': state}}, {{'col': 'city_name', 'v': city_name}},
        {{'col': 'property_type', 'v': property_type}}], recursive := true) FROM t),
i AS (SELECT c.sale_id, l.col || '_' || l.v AS feature, CASE WHEN c.v = l.v THEN 1.0 ELSE 0.0 END AS value
      FROM c JOIN (SELECT DISTINCT col, v FROM c WHERE v IS NOT NULL) l USING (col)),
f AS (SELECT sale_id, feature, CAST(value AS DOUBLE) AS value FROM n UNION ALL SELECT sale_id, feature, CAST(value AS DOUBLE) FROM i)
SELECT * FROM f WHERE feature IN (SELECT feature FROM f GROUP BY 1 HAVING count(DISTINCT value) + max(CAST(value IS NULL AS INTEGER)) > 1)
"""


def write_model_table(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> None:
    """Write the model table (all sale columns plus case columns) as Parquet."""
    _model_table(spark, root).write.mode(mode).parquet(out)


def model_rows_of(table: DataFrame) -> DataFrame:
    """Donor-quality rows with every model feature present."""
    rows = table.filter(status() == "donor")
    for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES:
        rows = rows.filter(F.col(c).isNotNull())
    return rows.withColumn("bedrooms", F.col("bedrooms").cast("double"))


def encode_model_rows(rows: DataFrame, levels: dict) -> tuple[DataFrame, list]:
    """Add indicators for the given levels (first level left out); return feature names."""
    enc = one_hot(rows, CATEGORICAL_FEATURES, levels=levels, drop_first=True, dtype="double", naming=raw_level_name)
    names = list(NUMERIC_FEATURES) + [raw_level_name(c, v) for c in CATEGORICAL_FEATURES for v in levels[c][1:]]
    return enc, names


def fit_levels(rows: DataFrame) -> dict:
    return {c: levels_of(rows, c) for c in CATEGORICAL_FEATURES}


def _model_rows(spark: SparkSession, root: str) -> DataFrame:
    return model_rows_of(_model_table(spark, root)).cache()


def linear_fit(rows: DataFrame):
    levels = fit_levels(rows)
    enc, names = encode_model_rows(rows, levels)
    return M.fit_linear(enc, names, LABEL), names, enc


def linear_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficient of every model feature, plus the intercept."""
    model, names, _ = linear_fit(_model_rows(spark, root))
    return M.coefficients(model, names, spark)


def case_effect(spark: SparkSession, root: str) -> DataFrame:
    """Price change associated with one more cumulative case, other features fixed.

    An association from observational data, not a causal effect."""
    return linear_coefficients(spark, root).filter(F.col("feature") == "total_cases")


def split_model_rows(rows: DataFrame) -> DataFrame:
    return hash_split(rows, "sale_id", train=0.8, seed=1)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 split of the model table from a hash of sale id and seed 1."""
    return split_model_rows(_model_table(spark, root)).select("sale_id", "part")


_SPLIT_SQL = "(('0x' || substr(md5('{seed}:' || CAST(sale_id AS VARCHAR)), 1, 15))::BIGINT::DOUBLE / 1152921504606846976.0)"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT sale_id, CASE WHEN {_SPLIT_SQL.format(seed=1)} < 0.19999999999999996 THEN 'test' ELSE 'train' END AS part
FROM property_sales WHERE TRY_CAST(substr(date_sold, 1, 10) AS DATE) >= DATE '2020-01-26'
"""


def validation_split(spark: SparkSession, root: str) -> DataFrame:
    """The test part divided again, by an independent hash (seed 2), into validation and final halves."""
    test = split_model_rows(_model_table(spark, root)).filter(F.col("part") == "test")
    return hash_halves(test, "sale_id", share=0.5, seed=2).select("sale_id", "half")


VALIDATION_SPLIT_SQL = f"""
SELECT sale_id, CASE WHEN {_SPLIT_SQL.format(seed=2)} < 0.5 THEN 'validation' ELSE 'final' END AS half
FROM property_sales WHERE TRY_CAST(substr(date_sold, 1, 10) AS DATE) >= DATE '2020-01-26'
  AND {_SPLIT_SQL.format(seed=1)} < 0.19999999999999996
"""


def price_model_of(rows: DataFrame, learner: str = "forest", trees: int = 500, depth: int = 10,
                   pca_components: int | None = None, z_score: bool = False, scale: bool | None = None,
                   holdout: str = "test"):
    """Encode, drop constant features, optional PCA, z-score and min-max (in that
    order), split 80/20, fit, and score the test part.

    Every transform is fitted on the training rows only and feature names are kept.
    Min-max scaling is on by default for the forest and off for least squares.
    ``holdout`` scores the whole test part, or only its ``"validation"`` or ``"final"``
    half from the second, independent split. Returns ``(model, feature names, scored
    holdout rows)``.
    """
    split = split_model_rows(rows).cache()
    train = split.filter(F.col("part") == "train")
    test = split.filter(F.col("part") == "test")
    if holdout != "test":
        test = hash_halves(test, "sale_id", share=0.5, seed=2).filter(F.col("half") == holdout).drop("half")
    levels = fit_levels(train)
    train, names = encode_model_rows(train, levels)
    test, _ = encode_model_rows(test, levels)
    const = constant_columns(train, names)
    names = [n for n in names if n not in const]
    if pca_components:
        pcs = [f"pc{i + 1}" for i in range(pca_components)]
        train, test = pca(train, names, pca_components, pcs, fit=train), pca(test, names, pca_components, pcs, fit=train)
        names = pcs
    if z_score:
        zs = [f"z_{n}" for n in names]
        train, test = standardize(train, names, zs, fit=train), standardize(test, names, zs, fit=train)
        names = zs
    if scale if scale is not None else learner == "forest":
        mm = [f"mm_{n}" for n in names]
        train, test = min_max(train, names, mm, fit=train), min_max(test, names, mm, fit=train)
        names = mm
    make = (lambda: M.forest_learner(LABEL, trees=trees, depth=depth, seed=1)) if learner == "forest" \
        else (lambda: M.linear_learner(LABEL))
    model = M.fit_pipeline(train, names, make())
    return model, names, model.transform(test)


def price_model_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least squares fitted on the training split (levels from training rows), holdout metrics."""
    _, _, scored = price_model_of(_model_rows(spark, root), learner="linear")
    return M.regression_metrics(scored, LABEL)


def price_model_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (500 trees, depth 10, all features per split) on min-max scaled
    features, holdout metrics."""
    _, _, scored = price_model_of(_model_rows(spark, root), learner="forest")
    return M.regression_metrics(scored, LABEL)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance of each named feature in the forest price model."""
    model, names, _ = price_model_of(_model_rows(spark, root), learner="forest")
    return M.feature_importance(model, [n[len("mm_"):] if n.startswith("mm_") else n for n in names], spark)


def indicator_sql(levels: dict) -> str:
    """SQL of a pipeline stage adding the model indicators, so a saved model scores raw rows."""
    cols = [f"CAST(coalesce({c} = '{v.replace("'", "''")}', false) AS DOUBLE) AS `{raw_level_name(c, v)}`"
            for c in CATEGORICAL_FEATURES for v in levels[c][1:]]
    return "SELECT *" + "".join(", " + x for x in cols) + " FROM __THIS__"


def save_and_score_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fit least squares as a pipeline (indicators, assembler, solver), save it to a
    folder, reload it in a fresh session and score every model row there."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer, VectorAssembler

    rows = _model_rows(spark, root)
    levels = fit_levels(rows)
    _, names = encode_model_rows(rows.limit(0), levels)
    pipeline = Pipeline(stages=[SQLTransformer(statement=indicator_sql(levels)),
                                VectorAssembler(inputCols=names, outputCol="features"),
                                M.linear_learner(LABEL)])
    model = pipeline.fit(rows)
    path = path or scratch_path(spark, "linear-model")
    M.save_model(model, path)
    fresh = spark.newSession()
    reloaded = M.load_model(path)
    return reloaded.transform(model_rows_of(_model_table(fresh, root))).select("sale_id", "prediction")


def cross_validate_linear(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Mean and 95% interval of per-fold holdout metrics of least squares over ten
    shuffled folds (fold from a hash of sale id)."""
    rows = shuffled_folds(_model_rows(spark, root), "sale_id", k=k, seed=1)
    enc, names = encode_model_rows(rows, fit_levels(rows))
    enc = enc.cache()
    per_fold = M.cross_validate_least_squares(enc, "fold", names, LABEL)
    return M.metric_intervals(per_fold)


def cross_validate_in_date_order_of(sales: DataFrame, k: int = 10) -> DataFrame:
    """Error of least squares on each of ``k`` periods, fitted on the others, and their mean (``fold`` null).

    Rows are priced sales with bedrooms and a property type. Text columns become indicators, the suburb a
    code in sorted order.
    """
    rows = with_sale_date(sales).filter(status().isin("donor", "keep")).dropna(subset=["bedrooms", "property_type"])
    rows = label_encode(distance_features(rows), "suburb", "suburb_code")
    rows = materialize(contiguous_folds(rows, ["sale_date", "sale_id"], k), "dated-folds")
    levels = fit_levels(rows)
    rows = one_hot(rows, CATEGORICAL_FEATURES, levels=levels, drop_first=True, dtype="double", naming=raw_level_name)
    names = ["suburb_code", "bedrooms", "year", "month_w", "day_w"] + [raw_level_name(c, v) for c in CATEGORICAL_FEATURES for v in levels[c][1:]]
    scaled = [f"z{i}" for i in range(len(names))]
    rows = standardize(rows, names, scaled)
    errors = M.cross_validate_least_squares(rows, "fold", scaled, LABEL).filter("metric = 'mse'")
    folds = materialize(rows.groupBy("fold").agg(F.count("*").alias("sales")).join(errors, "fold")
                        .select("fold", "sales", F.col("value").alias("mse")), "fold-errors")
    return folds.union(folds.agg(F.lit(None).cast("int"), F.sum("sales"), F.avg("mse")).filter("`sum(sales)` is not null"))


def cross_validate_in_date_order(spark: SparkSession, root: str) -> DataFrame:
    """Least squares on ten unshuffled folds, so that each period is predicted from the others."""
    return cross_validate_in_date_order_of(read_table(spark, root, "property_sales"))
