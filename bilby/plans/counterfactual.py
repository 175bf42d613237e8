"""What would 2020 prices have been? A forest trained on earlier usable sales predicts
the 2020 sales; the weekly blend lines up actual and predicted means.

Trees cannot extrapolate: 2020 is treated like the last training year, so the gap
between actual and predicted also contains ordinary price growth, not only the
pandemic's effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bilby.functions.numbers import round_even
from bilby.functions.times import period_start
from bilby.operators import models as M
from bilby.operators.features import label_encode, level_name, levels_of, one_hot
from bilby.operators.joins import attach_columns
from bilby.plans.imputation import impute_prices_of
from bilby.plans.sales import usable_sales
from bilby.session import materialize
from bilby.sources.tables import read_table

CUTOFF = "2020-01-01"
TREES = 100
# Deeper trees were slower and no more accurate on held-out 2020 sales.
DEPTH = 12


def counterfactual_features(sales: DataFrame):
    """Usable sales with suburb code, indicators and weighted date parts; feature names."""
    u = usable_sales(sales)
    u = label_encode(u, "suburb", "suburb_code")
    levels = {c: levels_of(u, c) for c in ("property_type", "city_name")}
    u = one_hot(u, ["property_type", "city_name"], levels=levels, dtype="double")
    u = u.withColumns({"year": F.year("sale_date").cast("double"),
                       "month_w": F.lit(0.1) * F.month("sale_date"),
                       "day_w": F.lit(0.01) * F.dayofmonth("sale_date"),
                       "bedrooms_f": F.col("bedrooms").cast("double"),
                       "suburb_code_f": F.col("suburb_code").cast("double")})
    names = (["suburb_code_f", "bedrooms_f"] + [level_name(c, v) for c in ("property_type", "city_name") for v in levels[c]]
             + ["year", "month_w", "day_w"])
    complete = None
    for n in names:
        c = F.col(n).isNotNull()
        complete = c if complete is None else complete & c
    return u.filter(complete), names


def predicted_sales_of(sales: DataFrame, cutoff: str = CUTOFF, trees: int = TREES, depth: int = DEPTH):
    rows, names = counterfactual_features(sales)
    # Similar sales take the same way through a tree: one after the other, they find its nodes in the processor's cache.
    rows = rows.sortWithinPartitions(*names).cache()
    before = rows.filter(F.col("sale_date") < F.lit(cutoff).cast("date"))
    after = rows.filter(F.col("sale_date") >= F.lit(cutoff).cast("date"))
    rng = before.agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"))
    model = M.fit_pipeline(before, names, M.forest_learner("price", trees=trees, depth=depth, seed=1))
    scored = model.transform(after).crossJoin(F.broadcast(rng))
    pred = F.greatest(F.col("_lo"), F.least(F.col("_hi"), round_even("prediction", 0)))
    return scored.withColumn("predicted_price", pred).drop("_lo", "_hi", "features", "prediction"), names


def counterfactual_prices(spark: SparkSession, root: str) -> DataFrame:
    """2020 sales with their actual price and the forest's counterfactual price."""
    out, _ = predicted_sales_of(read_table(spark, root, "property_sales"))
    return out.select("sale_id", F.col("price").alias("actual_price"), "predicted_price")


def write_predicted_sales(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> None:
    """Write the predicted 2020 sales with their indicator and date-part columns."""
    df, _ = predicted_sales_of(read_table(spark, root, "property_sales"))
    df.write.mode(mode).parquet(out)


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean actual price beside weekly mean counterfactual price for 2020."""
    df, _ = predicted_sales_of(read_table(spark, root, "property_sales"))
    return (df.groupBy(period_start("sale_date", "week").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("actual_mean"),
                   F.avg("predicted_price").alias("predicted_mean")))


def completed_vs_predicted_of(sales: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Weekly means of the completed prices and of what earlier sales predict from ``cutoff`` on.

    Completed sales are written before the forest is trained on them, and so are the predicted ones.
    Sales before the cutoff, or without a feature, keep their price.
    """
    completed = materialize(usable_sales(impute_prices_of(sales).select(*sales.columns, "imputed")), "completed-sales")
    predicted, _ = predicted_sales_of(completed.drop("sale_date"), cutoff)
    priced = attach_columns(completed, predicted.select("sale_id", "predicted_price"), "sale_id")
    priced = materialize(priced.withColumn("predicted_price", F.coalesce("predicted_price", "price")), "predicted-sales")
    return priced.groupBy(period_start("sale_date", "week").alias("week_start")).agg(
        F.count("*").alias("sales"), F.avg("price").alias("completed_mean"), F.avg("predicted_price").alias("predicted_mean"))


def completed_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """The price study end to end: complete prices, predict 2020 from earlier sales, compare both weekly."""
    return completed_vs_predicted_of(read_table(spark, root, "property_sales"))
