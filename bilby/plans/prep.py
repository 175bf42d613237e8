"""Feature preparation jobs over the sales: encoders, scalers, components, row numbers,
folds and reproducible samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bilby.functions.numbers import RATIO_DIGITS, report_value
from bilby.operators import features as feat
from bilby.operators.ranking import contiguous_folds as fold_by_order
from bilby.operators.ranking import row_index as index_rows
from bilby.operators.sampling import sample_count, sample_rows, shuffled_folds as hash_folds
from bilby.plans.sales import USABLE_SQL_CTE, dropped, usable_sales, with_sale_date
from bilby.sources.tables import read_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "property_sales")


def label_encode_types(spark: SparkSession, root: str) -> DataFrame:
    """Property type codes in sorted value order (house 0, townhouse 1, unit 2)."""
    out = feat.label_encode(_sales(spark, root), "property_type", "type_code")
    return out.select("sale_id", "type_code")


LABEL_ENCODE_TYPES_SQL = """
SELECT s.sale_id, CAST(l.code AS INTEGER) AS type_code FROM property_sales s
LEFT JOIN (SELECT property_type, row_number() OVER (ORDER BY property_type) - 1 AS code
           FROM (SELECT DISTINCT property_type FROM property_sales WHERE property_type IS NOT NULL)) l
  USING (property_type)
"""


def one_hot_sales(spark: SparkSession, root: str) -> DataFrame:
    """One indicator per property type and city value, none dropped."""
    out = feat.one_hot(_sales(spark, root), ["property_type", "city_name"], keep_source=False)
    ind = [c for c in out.columns if c.startswith("property_type_") or c.startswith("city_name_")]
    return out.select("sale_id", *ind)


ONE_HOT_SALES_SQL = """
SELECT sale_id""" + "".join(
    f",\n  coalesce(CAST({col} = '{v}' AS INTEGER), 0) AS {col}_{v.lower()}"
    for col, vals in (("property_type", ("house", "townhouse", "unit")),
                      ("city_name", ("Adelaide", "Brisbane", "Canberra", "Melbourne", "Perth", "Sydney")))
    for v in vals) + "\nFROM property_sales\n"


def distance_features_of(sales: DataFrame) -> DataFrame:
    rows = with_sale_date(sales).filter(~dropped())
    out = feat.distance_features(rows)
    return out.select("sale_id", "f_lat", "f_lon", "bedrooms", "type_code", "year", "month_w", "day_w")


def distance_features(spark: SparkSession, root: str) -> DataFrame:
    """The seven weighted similarity features of every non-dropped sale."""
    return distance_features_of(_sales(spark, root))


DISTANCE_FEATURES_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT sale_id, 10.0::DOUBLE * lat AS f_lat, 10.0::DOUBLE * lon AS f_lon, bedrooms,
  CAST(CASE property_type WHEN 'house' THEN 0 WHEN 'townhouse' THEN 1 WHEN 'unit' THEN 2 END AS INTEGER) AS type_code,
  CAST(year(sale_date) AS INTEGER) AS year, 0.1::DOUBLE * month(sale_date) AS month_w, 0.01::DOUBLE * day(sale_date) AS day_w
FROM s WHERE NOT dropped
"""


def _scaled_rows(spark: SparkSession, root: str) -> DataFrame:
    return usable_sales(_sales(spark, root)).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("bedrooms").isNotNull())


_SCALED_SQL = f"""WITH {USABLE_SQL_CTE},
r AS (SELECT sale_id, lat, lon, CAST(bedrooms AS DOUBLE) AS bedrooms FROM u
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND bedrooms IS NOT NULL)"""


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of latitude, longitude and bedrooms (population deviation)."""
    out = feat.standardize(_scaled_rows(spark, root), ["lat", "lon", "bedrooms"], ["z_lat", "z_lon", "z_bedrooms"])
    return out.select("sale_id", *[report_value(c, RATIO_DIGITS).alias(c) for c in ("z_lat", "z_lon", "z_bedrooms")])


STANDARDIZE_FEATURES_SQL = _SCALED_SQL + """,
st AS (SELECT avg(lat) ml, stddev_pop(lat) sl, avg(lon) mo, stddev_pop(lon) so, avg(bedrooms) mb, stddev_pop(bedrooms) sb FROM r)
SELECT sale_id, round_even(CASE WHEN sl = 0 THEN 0.0 ELSE (lat - ml) / sl END, 9) AS z_lat,
  round_even(CASE WHEN so = 0 THEN 0.0 ELSE (lon - mo) / so END, 9) AS z_lon,
  round_even(CASE WHEN sb = 0 THEN 0.0 ELSE (bedrooms - mb) / sb END, 9) AS z_bedrooms
FROM r CROSS JOIN st
"""


def min_max_features(spark: SparkSession, root: str) -> DataFrame:
    """Latitude, longitude and bedrooms scaled to [0, 1]."""
    out = feat.min_max(_scaled_rows(spark, root), ["lat", "lon", "bedrooms"], ["s_lat", "s_lon", "s_bedrooms"])
    return out.select("sale_id", "s_lat", "s_lon", "s_bedrooms")


MIN_MAX_FEATURES_SQL = _SCALED_SQL + """,
st AS (SELECT min(lat) a1, max(lat) b1, min(lon) a2, max(lon) b2, min(bedrooms) a3, max(bedrooms) b3 FROM r)
SELECT sale_id, CASE WHEN b1 = a1 THEN 0.0 ELSE (lat - a1) / (b1 - a1) END AS s_lat,
  CASE WHEN b2 = a2 THEN 0.0 ELSE (lon - a2) / (b2 - a2) END AS s_lon,
  CASE WHEN b3 = a3 THEN 0.0 ELSE (bedrooms - a3) / (b3 - a3) END AS s_bedrooms
FROM r CROSS JOIN st
"""


def pca_features(spark: SparkSession, root: str) -> DataFrame:
    """Projections of centred (10*lat, 10*lon, bedrooms) on the first two components."""
    rows = _scaled_rows(spark, root).select(
        "sale_id", (F.lit(10.0) * F.col("lat")).alias("x1"), (F.lit(10.0) * F.col("lon")).alias("x2"),
        F.col("bedrooms").cast("double").alias("x3"))
    return feat.pca(rows, ["x1", "x2", "x3"], 2).select("sale_id", "pc1", "pc2")


def row_index(spark: SparkSession, root: str) -> DataFrame:
    """Gapless 0-based row number of all sales in (sale date, sale id) order."""
    sales = with_sale_date(_sales(spark, root)).select("sale_id", "sale_date")
    return index_rows(sales, ["sale_date", "sale_id"]).select("sale_id", "row_index")


ROW_INDEX_SQL = """
SELECT sale_id, (row_number() OVER (ORDER BY TRY_CAST(substr(date_sold, 1, 10) AS DATE) ASC NULLS FIRST, sale_id) - 1)::BIGINT AS row_index
FROM property_sales
"""


def contiguous_folds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten unshuffled folds of the sales in (sale date, sale id) order."""
    sales = with_sale_date(_sales(spark, root)).select("sale_id", "sale_date")
    return fold_by_order(sales, ["sale_date", "sale_id"], k).select("sale_id", "fold")


CONTIGUOUS_FOLDS_SQL = """
WITH o AS (SELECT sale_id, row_number() OVER (ORDER BY TRY_CAST(substr(date_sold, 1, 10) AS DATE) ASC NULLS FIRST, sale_id) - 1 AS i,
                  count(*) OVER () AS n FROM property_sales),
p AS (SELECT *, n // 10 AS q, n % 10 AS r FROM o)
SELECT sale_id, CAST(CASE WHEN i < r * (q + 1) THEN i // (q + 1) ELSE r + (i - r * (q + 1)) // q END AS INTEGER) AS fold
FROM p
"""

_HASH_SQL = "(('0x' || substr(md5('{seed}:' || CAST(sale_id AS VARCHAR)), 1, 15))::BIGINT::DOUBLE / 1152921504606846976.0)"


def shuffled_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five folds from a hash of sale id and seed 1; the same under any partitioning."""
    return hash_folds(_sales(spark, root).select("sale_id"), "sale_id", k=5, seed=1)


SHUFFLED_FOLDS_SQL = f"""
SELECT sale_id, CAST(least(floor({_HASH_SQL.format(seed=1)} * 5), 4) AS INTEGER) AS fold FROM property_sales
"""


def sample_sales(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 20% sample of sales without replacement (seed 12)."""
    return sample_rows(_sales(spark, root), "sale_id", 0.2, seed=12).select("sale_id", "date_sold", "price", "city_name")


SAMPLE_SALES_SQL = f"""
SELECT sale_id, date_sold, price, city_name FROM property_sales WHERE {_HASH_SQL.format(seed=12)} < 0.2
"""


def sample_sales_exact(spark: SparkSession, root: str, share: float = 0.2) -> DataFrame:
    """A reproducible sample of exactly 20% of the sales, without replacement (seed 12)."""
    sales = _sales(spark, root)
    return sample_count(sales, "sale_id", round(sales.count() * share), seed=12)


SAMPLE_SALES_EXACT_SQL = f"""
SELECT * FROM property_sales QUALIFY row_number() OVER (ORDER BY {_HASH_SQL.format(seed=12)}, sale_id) <= round_even(0.2 * count(*) OVER (), 0)
"""
