"""Price imputation by nearest neighbours.

Donors are sales with a donor-quality price; queries are sales to impute. Both need
all seven similarity features. Each query takes its 36 nearest donors (ties by donor
sale id) from the blocked exact neighbour join and gets the inverse-distance weighted
mean price, or the plain mean of the donors at distance 0 when there are any, rounded
half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bilby.functions.numbers import round_even
from bilby.operators.features import distance_features
from bilby.operators.neighbors import SALE_FEATURES, knn_join, knn_regress, predictions_for_every_k
from bilby.operators.sampling import shuffled_folds
from bilby.plans.sales import USABLE_SQL_CTE, status, with_sale_date
from bilby.session import scratch_path
from bilby.sources.tables import read_table

K = 36


def featured_sales(sales: DataFrame) -> DataFrame:
    """Sales with status and similarity features; ``complete`` marks all features present."""
    rows = distance_features(with_sale_date(sales)).withColumn("status", status())
    complete = None
    for f in SALE_FEATURES:
        c = F.col(f).isNotNull()
        complete = c if complete is None else complete & c
    return rows.withColumn("complete", complete)


def neighbours_of(sales: DataFrame, k: int = K) -> DataFrame:
    return neighbours_of_featured(featured_sales(sales), k)


def neighbours_of_featured(rows: DataFrame, k: int = K) -> DataFrame:
    """Nearest donors of each sale to impute, from sales with status and features."""
    donors = rows.filter((F.col("status") == "donor") & F.col("complete"))
    queries = rows.filter((F.col("status") == "impute") & F.col("complete"))
    return knn_join(queries, donors, k, donor_cols=["price"])


def knn_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 36 nearest donor sales of each sale needing a price, with distances."""
    return neighbours_of(read_table(spark, root, "property_sales")).select("sale_id", "rank", "donor_id", "distance")


_FEATURES_SQL = f"""WITH {USABLE_SQL_CTE},
f AS (SELECT sale_id, price, 10.0::DOUBLE * lat AS f_lat, 10.0::DOUBLE * lon AS f_lon, CAST(bedrooms AS DOUBLE) AS bedrooms,
        CAST(CASE property_type WHEN 'house' THEN 0 WHEN 'townhouse' THEN 1 WHEN 'unit' THEN 2 END AS DOUBLE) AS type_code,
        CAST(year(sale_date) AS DOUBLE) AS year, 0.1::DOUBLE * month(sale_date) AS month_w, 0.01::DOUBLE * day(sale_date) AS day_w,
        CASE WHEN dropped THEN 'drop' WHEN missing THEN 'impute'
             WHEN price >= 50000 AND price < 2500000 THEN 'donor' ELSE 'keep' END AS status
      FROM s),
c AS (SELECT * FROM f WHERE f_lat IS NOT NULL AND f_lon IS NOT NULL AND bedrooms IS NOT NULL
        AND type_code IS NOT NULL AND year IS NOT NULL),
nn AS (
  SELECT q.sale_id, d.sale_id AS donor_id, d.price AS donor_price,
    sqrt((q.f_lat - d.f_lat) * (q.f_lat - d.f_lat) + (q.f_lon - d.f_lon) * (q.f_lon - d.f_lon)
      + (q.bedrooms - d.bedrooms) * (q.bedrooms - d.bedrooms) + (q.type_code - d.type_code) * (q.type_code - d.type_code)
      + (q.year - d.year) * (q.year - d.year) + (q.month_w - d.month_w) * (q.month_w - d.month_w)
      + (q.day_w - d.day_w) * (q.day_w - d.day_w)) AS distance
  FROM c q JOIN c d ON q.status = 'impute' AND d.status = 'donor'),
r AS (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY distance, donor_id) AS rank FROM nn)"""

KNN_NEIGHBOURS_SQL = _FEATURES_SQL + """
SELECT sale_id, CAST(rank AS INTEGER) AS rank, donor_id, distance FROM r WHERE rank <= 36
"""


def impute_prices_of(sales: DataFrame, k: int = K) -> DataFrame:
    """Every non-dropped sale with its price, missing ones filled where possible."""
    rows = featured_sales(sales)
    nn = neighbours_of_featured(rows, k)
    pred = knn_regress(nn, "sale_id", "d_price").withColumn("_pred", round_even("prediction", 0)).drop("prediction")
    kept = rows.filter(F.col("status") != "drop").join(pred, "sale_id", "left")
    impute = F.col("status") == "impute"
    price = F.when(impute, F.col("_pred")).otherwise(F.col("price"))
    imputed = impute & F.col("_pred").isNotNull()
    return kept.withColumn("imputed", imputed).withColumn("price", price).drop("_pred")


def impute_prices(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales, written with all their columns: missing prices filled by distance-weighted 36-nearest donors."""
    out = scratch_path(spark, "completed-sales")
    write_completed_sales(spark, root, out)
    return spark.read.parquet(out).select("sale_id", "price", "imputed")


IMPUTE_PRICES_SQL = _FEATURES_SQL + """,
p AS (SELECT sale_id,
        CASE WHEN count(*) FILTER (WHERE distance = 0) > 0
             THEN avg(donor_price) FILTER (WHERE distance = 0)
             ELSE sum(donor_price / distance) / sum(1.0 / distance) END AS pred
      FROM r WHERE rank <= 36 GROUP BY sale_id)
SELECT f.sale_id, CASE WHEN f.status = 'impute' THEN round_even(p.pred, 0) ELSE f.price END AS price,
  (f.status = 'impute' AND p.pred IS NOT NULL) AS imputed
FROM f LEFT JOIN p USING (sale_id) WHERE f.status <> 'drop'
"""


def write_completed_sales(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> None:
    """Write the completed sales with all original columns and the imputed flag."""
    sales = read_table(spark, root, "property_sales")
    done = impute_prices_of(sales).select(*sales.columns, "imputed")
    done.write.mode(mode).parquet(out)


def tune_knn_k_of(sales: DataFrame, ks=range(1, 50), folds: int = 5) -> DataFrame:
    """Cross-validated MSE of weighted neighbour prediction for each k, and the best k.

    One neighbour join at the largest k, skipping same-fold donors, gives every smaller
    k through running sums in rank order.
    """
    rows = featured_sales(sales).filter((F.col("status") == "donor") & F.col("complete"))
    rows = shuffled_folds(rows, "sale_id", k=folds, seed=1)
    kmax = max(ks)
    nn = knn_join(rows, rows, kmax, donor_cols=["price"], exclude_equal=["fold"], query_cols=["fold", "price"])
    preds = predictions_for_every_k(nn, ["q_key", "sale_id", "q_fold", "q_price"], "d_price").filter(F.col("k").isin(list(ks)))
    err = preds.withColumn("_se", (F.col("prediction") - F.col("q_price")) ** 2)
    per_fold = err.groupBy("k", "q_fold").agg(F.avg("_se").alias("_mse"))
    per_k = per_fold.groupBy("k").agg(F.avg("_mse").alias("cv_mse"), F.count(F.lit(1)).alias("folds"))
    best = per_k.agg(F.min_by("k", F.struct("cv_mse", "k")).alias("_best"))
    return (per_k.crossJoin(F.broadcast(best))
                 .select(F.col("k").cast("int"), "cv_mse", F.col("folds").cast("int"),
                         (F.col("k") == F.col("_best")).alias("is_best"))
                 .orderBy("k"))


def tune_knn_k(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold cross-validated error of weighted neighbour imputation for k = 1..49 over
    all donors, with the best k flagged."""
    return tune_knn_k_of(read_table(spark, root, "property_sales"))
