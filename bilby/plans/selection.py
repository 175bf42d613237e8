"""Model selection on sale features: a neural regressor, and ten-fold comparison of
least squares, forest, nearest neighbours and the neural model on a 20% sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bilby.operators import models as M
from bilby.operators.mlp import fit_mlp, fit_mlp_folds, predict_mlp
from bilby.operators.neighbors import SALE_FEATURES, knn_join, knn_regress
from bilby.operators.sampling import sample_rows, shuffled_folds, train_test_split
from bilby.plans.imputation import featured_sales
from bilby.sources.tables import read_table

FEATURES = list(SALE_FEATURES)


def modelling_rows(sales: DataFrame) -> DataFrame:
    """Donor-quality sales with all similarity features."""
    rows = featured_sales(sales).filter((F.col("status") == "donor") & F.col("complete"))
    return rows.select("sale_id", "price", *[F.col(f).cast("double").alias(f) for f in FEATURES])


def fit_mlp_price(spark: SparkSession, root: str) -> DataFrame:
    """Train a one-hidden-layer (100 ReLU units) regressor on an 80% split of the sale
    features and report holdout metrics."""
    rows = train_test_split(modelling_rows(read_table(spark, root, "property_sales")), "sale_id").cache()
    train = rows.filter(F.col("part") == "train")
    test = rows.filter(F.col("part") == "test")
    model = fit_mlp(train, FEATURES, "price")
    return M.regression_metrics(predict_mlp(test.drop("part"), model, FEATURES), "price")


def compare_models(spark: SparkSession, root: str, folds: int = 10, fraction: float = 0.2,
                   forest_trees: int = 50, knn_k: int = 30) -> DataFrame:
    """Per-model mean and 95% interval of ten-fold cross-validated MSE on a 20% sample."""
    rows = modelling_rows(read_table(spark, root, "property_sales"))
    rows = shuffled_folds(sample_rows(rows, "sale_id", fraction, seed=12), "sale_id", k=folds, seed=1).cache()
    per_model = []
    lin = M.cross_validate_least_squares(rows, "fold", FEATURES, "price")
    per_model.append(lin.withColumn("model", F.lit("linear")))
    rf = M.cross_validate(rows, "fold", FEATURES, "price",
                          lambda: M.forest_learner("price", trees=forest_trees, depth=10, seed=1))
    per_model.append(rf.withColumn("model", F.lit("forest")))
    nn = knn_join(rows, rows, knn_k, donor_cols=["price"], exclude_equal=["fold"])
    pred = knn_regress(nn, "sale_id", "d_price", weights="uniform")
    knn = M.regression_metrics(pred.join(rows.select("sale_id", "fold", "price"), "sale_id"), "price", by=["fold"])
    per_model.append(knn.select("metric", "value", F.col("fold").cast("int")).withColumn("model", F.lit("knn")))
    nets = fit_mlp_folds(rows, "fold", FEATURES, "price")
    mlp = None
    for f, net in nets.items():
        m = M.regression_metrics(predict_mlp(rows.filter(F.col("fold") == f), net, FEATURES), "price")
        m = m.withColumn("fold", F.lit(int(f)))
        mlp = m if mlp is None else mlp.unionByName(m)
    per_model.append(mlp.withColumn("model", F.lit("mlp")))
    allm = per_model[0]
    for p in per_model[1:]:
        allm = allm.unionByName(p.select(*allm.columns))
    mse = allm.filter(F.col("metric") == "mse")
    return M.metric_intervals(mse, by=("model", "metric"))
