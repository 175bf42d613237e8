"""Property sales: cleaning rules, profiles and price aggregates.

Cleaning follows two rule sets. A sale is *dropped* when its position is unusable
(latitude missing or not negative) or its price is a sentinel (100,000,000) or junk
(above 0 and at most 10,000). A price is *missing* when null, NaN or 0. Usable sales
are the rows neither dropped nor missing; content-identical rows under different
sale ids each count. Donors for imputation are stricter: 50,000 <= price < 2,500,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bilby.functions.numbers import is_missing_price, report_value
from bilby.functions.times import period_start, sale_date
from bilby.operators.aggregates import (box_stats, cardinality, count_where, drill_down, equal_width_bin,
                                        numeric_summary, profile, unpivot_values)
from bilby.operators.joins import attach_scalar, blend, broadcast_if_small, exclude_tuples, left_join_null_safe
from bilby.operators.quantiles import approx_quantiles, exact_quantiles
from bilby.sources.tables import read_table

# Cleaning thresholds, in AUD.
SENTINEL_PRICE = 100_000_000.0
JUNK_PRICE_MAX = 10_000.0
DONOR_PRICE_MIN = 50_000.0
DONOR_PRICE_MAX = 2_500_000.0


def _f(c) -> F.Column:
    return F.coalesce(c, F.lit(False))


def dropped() -> F.Column:
    lat, price = F.col("lat"), F.col("price")
    return (lat.isNull() | _f(lat >= 0) | _f(price == SENTINEL_PRICE)
            | _f((price > 0) & (price <= JUNK_PRICE_MAX)))


def donor_price() -> F.Column:
    price = F.col("price")
    return _f((price >= DONOR_PRICE_MIN) & (price < DONOR_PRICE_MAX))


def status() -> F.Column:
    """'drop', 'impute', 'donor' or 'keep' for each raw sale."""
    return (F.when(dropped(), F.lit("drop"))
             .when(is_missing_price("price"), F.lit("impute"))
             .when(donor_price(), F.lit("donor"))
             .otherwise(F.lit("keep")))


def with_sale_date(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_date", sale_date("date_sold"))


def usable_sales(sales: DataFrame) -> DataFrame:
    """Sales neither dropped nor missing a price, with their sale date."""
    return with_sale_date(sales).filter(~dropped() & ~is_missing_price("price"))


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "property_sales")


def _usable(spark: SparkSession, root: str) -> DataFrame:
    return usable_sales(_sales(spark, root))


USABLE_SQL_CTE = """s AS (
  SELECT *, TRY_CAST(substr(date_sold, 1, 10) AS DATE) AS sale_date,
    (lat IS NULL OR coalesce(lat >= 0, false) OR coalesce(price = 100000000, false)
     OR coalesce(price > 0 AND price <= 10000, false)) AS dropped,
    (price IS NULL OR isnan(price) OR price = 0) AS missing
  FROM property_sales),
u AS (SELECT * FROM s WHERE NOT dropped AND NOT missing)"""

# --- cleaning and profiles --------------------------------------------------------------


def clean_sales_of(sales: DataFrame) -> DataFrame:
    return sales.select("sale_id", status().alias("status"))


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Status of each raw sale before imputation: donor, impute, keep or drop."""
    return clean_sales_of(_sales(spark, root))


CLEAN_SALES_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT sale_id, CASE WHEN dropped THEN 'drop' WHEN missing THEN 'impute'
  WHEN price >= 50000 AND price < 2500000 THEN 'donor' ELSE 'keep' END AS status
FROM s
"""


def clean_sales_report(sales: DataFrame):
    """Cleaning as a job: the null profile of the raw input, then the statuses."""
    return profile(sales), clean_sales_of(sales)


def cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values per raw sales column, null counted as one more value."""
    return cardinality(_sales(spark, root))


_SALES_COLUMNS = ("sale_id", "date_sold", "price", "suburb", "state", "city_name", "lat", "lon", "bedrooms",
                  "property_type", "loc_pid", "lga_pid")

CARDINALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT"
    f" AS \"distinct\" FROM property_sales" for c in _SALES_COLUMNS)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Type, row count and missing count of every raw sales column, in table order."""
    return profile(_sales(spark, root))


_SALES_TYPES = {"sale_id": "bigint", "price": "double", "lat": "double", "lon": "double", "bedrooms": "int"}

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_SALES_TYPES.get(c, 'string')}' AS data_type,"
    f" count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL"
    f"{' OR isnan(' + c + ')' if _SALES_TYPES.get(c) == 'double' else ''})::BIGINT AS missing FROM property_sales"
    for i, c in enumerate(_SALES_COLUMNS))

_SUMMARY_COLUMNS = ("price", "lat", "lon", "bedrooms")


def numeric_summary_of(sales: DataFrame) -> DataFrame:
    out = numeric_summary(sales, list(_SUMMARY_COLUMNS))
    return out.select("measure", "n", *[report_value(c).alias(c) for c in ("mean", "stddev", "min", "q1", "median",
                                                                         "q3", "max")])


def numeric_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, interpolated quartiles and extremes of the numeric columns."""
    return numeric_summary_of(_sales(spark, root))


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS measure, count(v)::BIGINT AS n, round_even(avg(v), 6) AS mean,
  round_even(stddev_samp(v), 6) AS stddev, round_even(min(v), 6) AS min, round_even(quantile_cont(v, 0.25), 6) AS q1,
  round_even(quantile_cont(v, 0.5), 6) AS median, round_even(quantile_cont(v, 0.75), 6) AS q3, round_even(max(v), 6) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM property_sales WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"""
    for c in _SUMMARY_COLUMNS)


def box_stats_of(sales: DataFrame) -> DataFrame:
    p = F.col("price")
    long = unpivot_values(sales, {
        "price": F.when(p > 0, p), "log_price": F.when(p > 0, F.log10(p)),
        "lat": F.col("lat"), "lon": F.col("lon"), "bedrooms": F.col("bedrooms")})
    out = box_stats(long)
    return out.select("measure", *[report_value(c).alias(c) for c in ("q1", "median", "q3", "low_whisker",
                                                                     "high_whisker")], "outliers")


def box_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures (quartiles, 1.5 IQR whiskers, outliers) per measure."""
    return box_stats_of(_sales(spark, root))


BOX_STATS_SQL = """
WITH l AS (
  SELECT 'price' AS measure, price AS value FROM property_sales WHERE price > 0
  UNION ALL SELECT 'log_price', log10(price) FROM property_sales WHERE price > 0
  UNION ALL SELECT 'lat', lat FROM property_sales WHERE lat IS NOT NULL
  UNION ALL SELECT 'lon', lon FROM property_sales WHERE lon IS NOT NULL
  UNION ALL SELECT 'bedrooms', CAST(bedrooms AS DOUBLE) FROM property_sales WHERE bedrooms IS NOT NULL),
l2 AS (SELECT * FROM l WHERE NOT isnan(value)),
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM l2 GROUP BY 1)
SELECT q.measure, round_even(q1, 6) AS q1, round_even(median, 6) AS median, round_even(q3, 6) AS q3,
  round_even(min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)), 6) AS low_whisker,
  round_even(max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)), 6) AS high_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM l2 JOIN q USING (measure) GROUP BY q.measure, q1, median, q3
"""


def price_threshold_counts_of(sales: DataFrame) -> DataFrame:
    p, lat = F.col("price"), F.col("lat")
    rules = {
        "sentinel": p == SENTINEL_PRICE,
        "tiny": (p > 0) & (p <= JUNK_PRICE_MAX),
        "low": (p > 0) & (p < DONOR_PRICE_MIN),
        "high": p >= DONOR_PRICE_MAX,
        "missing": is_missing_price("price"),
        "bad_lat": lat.isNull() | (lat >= 0),
    }
    return count_where(sales, rules, name_col="rule", value_col="rows")


def price_threshold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each candidate price or position rule would remove, in one pass."""
    return price_threshold_counts_of(_sales(spark, root))


PRICE_THRESHOLD_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('sentinel', (SELECT count(*) FROM property_sales WHERE price = 100000000)),
  ('tiny', (SELECT count(*) FROM property_sales WHERE price > 0 AND price <= 10000)),
  ('low', (SELECT count(*) FROM property_sales WHERE price > 0 AND price < 50000)),
  ('high', (SELECT count(*) FROM property_sales WHERE price >= 2500000)),
  ('missing', (SELECT count(*) FROM property_sales WHERE price IS NULL OR isnan(price) OR price = 0)),
  ('bad_lat', (SELECT count(*) FROM property_sales WHERE lat IS NULL OR lat >= 0))) AS t(rule, rows)
"""


def pairwise_profile_of(sales: DataFrame, bins: int = 10) -> DataFrame:
    rows = usable_sales(sales).filter(F.col("bedrooms").isNotNull()) \
        .select(F.col("price").cast("double").alias("price"), F.col("bedrooms").cast("double").alias("bedrooms"))
    rng = rows.agg(F.min("price").alias("_plo"), F.max("price").alias("_phi"),
                   F.min("bedrooms").alias("_blo"), F.max("bedrooms").alias("_bhi"))
    j = attach_scalar(rows, rng)
    return (j.groupBy(equal_width_bin("price", F.col("_plo"), F.col("_phi"), bins).alias("price_bin"),
                      equal_width_bin("bedrooms", F.col("_blo"), F.col("_bhi"), bins).alias("bedrooms_bin"))
             .agg(F.count(F.lit(1)).alias("sales")))


def pairwise_profile(spark: SparkSession, root: str) -> DataFrame:
    """Joint histogram of price and bedrooms over usable sales, ten equal-width bins each."""
    return pairwise_profile_of(_sales(spark, root))


PAIRWISE_PROFILE_SQL = f"""
WITH {USABLE_SQL_CTE},
b AS (SELECT CAST(price AS DOUBLE) AS p, CAST(bedrooms AS DOUBLE) AS b FROM u WHERE bedrooms IS NOT NULL),
r AS (SELECT min(p) AS plo, max(p) AS phi, min(b) AS blo, max(b) AS bhi FROM b)
SELECT CAST(CASE WHEN phi = plo THEN 1 ELSE least(floor((p - plo) / (phi - plo) * 10) + 1, 10) END AS INTEGER) AS price_bin,
  CAST(CASE WHEN bhi = blo THEN 1 ELSE least(floor((b - blo) / (bhi - blo) * 10) + 1, 10) END AS INTEGER) AS bedrooms_bin,
  count(*)::BIGINT AS sales
FROM b CROSS JOIN r GROUP BY 1, 2
"""

# --- prices over time --------------------------------------------------------------------


def before_after_of(sales: DataFrame, cutoff: str = "2020-04-01") -> DataFrame:
    u = usable_sales(sales)
    period = F.when(F.col("sale_date") < F.lit(cutoff).cast("date"), F.lit("before")).otherwise(F.lit("after"))
    return u.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("sales"),
                                                 report_value(F.avg("price")).alias("mean_price"))


def before_after(spark: SparkSession, root: str) -> DataFrame:
    """Mean usable price before 1 April 2020 and from then on."""
    return before_after_of(_sales(spark, root))


BEFORE_AFTER_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT CASE WHEN sale_date < DATE '2020-04-01' THEN 'before' ELSE 'after' END AS period,
  count(*)::BIGINT AS sales, round_even(avg(price), 6) AS mean_price
FROM u GROUP BY 1
"""


def price_series_of(sales: DataFrame, city: str | None = None) -> DataFrame:
    u = usable_sales(sales)
    if city is not None:
        u = u.filter(F.col("city_name") == city)
    return (u.groupBy("sale_date")
             .agg(F.count(F.lit(1)).alias("sales"), F.min("price").alias("min_price"),
                  report_value(F.avg("price")).alias("mean_price"), F.max("price").alias("max_price")))


def price_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, minimum, mean and maximum of usable prices."""
    return price_series_of(_sales(spark, root))


PRICE_SERIES_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT sale_date, count(*)::BIGINT AS sales, min(price) AS min_price, round_even(avg(price), 6) AS mean_price,
  max(price) AS max_price
FROM u GROUP BY 1
"""


def weekly_price_of(sales: DataFrame, lat_range=None) -> DataFrame:
    """Weekly mean usable price, optionally inside a latitude band (both ends included)."""
    u = usable_sales(sales)
    if lat_range is not None:
        u = u.filter(F.col("lat").between(*lat_range))
    return (u.groupBy(period_start("sale_date", "week").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("sales"), report_value(F.avg("price")).alias("mean_price")))


def weekly_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean usable price per Monday-starting week; weeks without sales have no row."""
    return weekly_price_of(_sales(spark, root))


WEEKLY_PRICE_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, count(*)::BIGINT AS sales,
  round_even(avg(price), 6) AS mean_price
FROM u GROUP BY 1
"""


def monthly_price_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Mean usable price per month and city."""
    return (_usable(spark, root).groupBy(period_start("sale_date", "month").alias("month"), "city_name")
            .agg(F.count(F.lit(1)).alias("sales"), report_value(F.avg("price")).alias("mean_price")))


MONTHLY_PRICE_BY_CITY_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, city_name, count(*)::BIGINT AS sales,
  round_even(avg(price), 6) AS mean_price
FROM u GROUP BY 1, 2
"""


def monthly_price_by_area_of(sales: DataFrame, areas: DataFrame, city: str = "Adelaide",
                             bedrooms=(0, 5), first_month: str = "2019-02-01") -> DataFrame:
    u = usable_sales(sales).filter((F.col("city_name") == city) & F.col("bedrooms").between(*bedrooms))
    lookup = broadcast_if_small(areas.select("loc_pid", "is_suburb").dropDuplicates(["loc_pid"]))
    month = period_start("sale_date", "month")
    rows = u.join(lookup, "loc_pid", "left").withColumn("month", month) \
            .filter(F.col("month") >= F.lit(first_month).cast("date"))
    return rows.groupBy("month", "is_suburb").agg(F.count(F.lit(1)).alias("sales"),
                                                  report_value(F.avg("price")).alias("mean_price"))


def monthly_price_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean price in Adelaide for 0-5 bedroom homes, CBD against suburbs."""
    return monthly_price_by_area_of(_sales(spark, root), read_table(spark, root, "suburb_areas"))


MONTHLY_PRICE_BY_AREA_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT CAST(date_trunc('month', u.sale_date) AS DATE) AS month, a.is_suburb, count(*)::BIGINT AS sales,
  round_even(avg(u.price), 6) AS mean_price
FROM u LEFT JOIN suburb_areas a ON a.loc_pid = u.loc_pid
WHERE u.city_name = 'Adelaide' AND u.bedrooms BETWEEN 0 AND 5
  AND date_trunc('month', u.sale_date) >= DATE '2019-02-01'
GROUP BY 1, 2
"""


def drill_down_price(spark: SparkSession, root: str) -> DataFrame:
    """Usable sales and mean price by state and city, by state, and overall."""
    out = drill_down(_usable(spark, root), ["state", "city_name"],
                     {"sales": F.count(F.lit(1)), "mean_price": report_value(F.avg("price"))})
    return out.select("level", "state", "city_name", "sales", "mean_price")


DRILL_DOWN_PRICE_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT CAST(bit_count(GROUPING(state, city_name)) AS INTEGER) AS level, state, city_name,
  count(*)::BIGINT AS sales, round_even(avg(price), 6) AS mean_price
FROM u GROUP BY ROLLUP (state, city_name)
"""


def median_price_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and count of non-null prices per city, no cleaning."""
    sales = _sales(spark, root)
    med = exact_quantiles(sales, "price", [0.5], by=["city_name"]).select(
        "city_name", report_value("q0").alias("median_price"))
    counts = sales.groupBy("city_name").agg(F.count("price").alias("priced"))
    return counts.join(med, counts["city_name"].eqNullSafe(med["city_name"]), "left") \
                 .select(counts["city_name"], "median_price", "priced")


MEDIAN_PRICE_BY_CITY_SQL = """
SELECT city_name, round_even(median(price), 6) AS median_price, count(price)::BIGINT AS priced
FROM property_sales GROUP BY city_name
"""


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of usable prices per city from a mergeable sketch, for very large inputs."""
    out = approx_quantiles(_usable(spark, root), "price", [0.25, 0.5, 0.75], by=["city_name"])
    return out.select("city_name", F.col("n").alias("sales"), F.col("q0").alias("q1"),
                      F.col("q1").alias("median"), F.col("q2").alias("q3"))


def location_value_totals_of(sales: DataFrame) -> DataFrame:
    u = usable_sales(sales).filter(F.col("lon").isNotNull())
    return u.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total_price"))


def location_value_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total usable sale value at each exact position (mis-signed points already left out)."""
    return location_value_totals_of(_sales(spark, root))


LOCATION_VALUE_TOTALS_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT lat, lon, count(*)::BIGINT AS sales, sum(price) AS total_price FROM u WHERE lon IS NOT NULL GROUP BY 1, 2
"""


def sale_density_of(sales: DataFrame, city: str = "Sydney", lon_range=(110.0, 155.0), lat_range=(-39.0, -30.0),
                    cell: float = 0.05) -> DataFrame:
    rows = sales.filter((F.col("city_name") == city) & F.col("lon").between(*lon_range)
                        & F.col("lat").between(*lat_range))
    return (rows.groupBy(F.floor(F.col("lon") / cell).cast("long").alias("cell_x"),
                         F.floor(F.col("lat") / cell).cast("long").alias("cell_y"))
                .agg(F.count(F.lit(1)).alias("sales")))


def sale_density(spark: SparkSession, root: str) -> DataFrame:
    """Sydney sales per 0.05-degree grid cell inside the map window."""
    return sale_density_of(_sales(spark, root))


SALE_DENSITY_SQL = """
SELECT CAST(floor(lon / 0.05) AS BIGINT) AS cell_x, CAST(floor(lat / 0.05) AS BIGINT) AS cell_y, count(*)::BIGINT AS sales
FROM property_sales
WHERE city_name = 'Sydney' AND lon BETWEEN 110 AND 155 AND lat BETWEEN -39 AND -30
GROUP BY 1, 2
"""


def price_by_bedrooms_of(sales: DataFrame, facets=()) -> DataFrame:
    """Distinct (facets..., bedrooms, price) points of usable sales with counts."""
    return usable_sales(sales).groupBy(*facets, "bedrooms", "price").agg(F.count(F.lit(1)).alias("sales"))


def price_by_bedrooms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (bedrooms, price) points of usable sales with counts."""
    return price_by_bedrooms_of(_sales(spark, root))


PRICE_BY_BEDROOMS_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT bedrooms, price, count(*)::BIGINT AS sales FROM u GROUP BY 1, 2
"""


def price_by_bedrooms_faceted(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (bedrooms, price) points with counts, by property type and city."""
    return price_by_bedrooms_of(_sales(spark, root), facets=("property_type", "city_name"))


PRICE_BY_BEDROOMS_FACETED_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT property_type, city_name, bedrooms, price, count(*)::BIGINT AS sales FROM u GROUP BY 1, 2, 3, 4
"""


def weekly_price_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean usable price per city (weeks start on Monday; empty weeks have no row)."""
    return (_usable(spark, root).groupBy(period_start("sale_date", "week").alias("week_start"), "city_name")
            .agg(F.count(F.lit(1)).alias("sales"), report_value(F.avg("price")).alias("mean_price")))


WEEKLY_PRICE_BY_CITY_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, city_name, count(*)::BIGINT AS sales,
  round_even(avg(price), 6) AS mean_price
FROM u GROUP BY 1, 2
"""


# --- markets and cases ------------------------------------------------------------------

MARKET = ("city_name", "suburb", "property_type", "bedrooms")


def stalled_markets_of(sales: DataFrame, since: str = "2020-04-01") -> DataFrame:
    """Markets (``MARKET``, null being a value) with usable sales before ``since`` and none from that day on."""
    u = usable_sales(sales)
    day = F.lit(since).cast("date")
    before = u.filter(F.col("sale_date") < day).groupBy(*MARKET).agg(
        F.count("*").alias("sales"), F.max("sale_date").alias("last_sale"), report_value(F.avg("price")).alias("mean_price"))
    return exclude_tuples(before, u.filter(F.col("sale_date") >= day), MARKET)


def stalled_markets(spark: SparkSession, root: str) -> DataFrame:
    """Local markets that sold before April 2020 and have had no sale since."""
    return stalled_markets_of(_sales(spark, root))


STALLED_MARKETS_SQL = f"""
WITH {USABLE_SQL_CTE}
SELECT city_name, suburb, property_type, bedrooms, count(*)::BIGINT AS sales, max(sale_date) AS last_sale,
  round_even(avg(price), 6) AS mean_price
FROM u GROUP BY 1, 2, 3, 4 HAVING max(sale_date) < DATE '2020-04-01'
"""


def weekly_price_and_cases_of(sales: DataFrame, cases: DataFrame, location: str = "Australia") -> DataFrame:
    """Per week with usable sales: their count and mean price, and the location's new cases (null if none are known)."""
    reports = cases.filter(F.col("location") == location).select(period_start("report_date", "week").alias("week_start"), "new_cases")
    priced = usable_sales(sales).select(period_start("sale_date", "week").alias("week_start"), "price")
    weeks = blend(priced, reports, "week_start", {
        "sales": ("primary", "*", "count"), "mean_price": ("primary", "price", "avg"), "new_cases": ("secondary", "new_cases", "sum")})
    return weeks.withColumn("mean_price", report_value("mean_price"))


def weekly_price_and_cases(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean sale price beside Australia's new cases of the same week."""
    return weekly_price_and_cases_of(_sales(spark, root), read_table(spark, root, "daily_cases"))


WEEKLY_PRICE_AND_CASES_SQL = f"""
WITH {USABLE_SQL_CTE},
p AS (SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, count(*)::BIGINT AS sales, round_even(avg(price), 6) AS mean_price
      FROM u GROUP BY 1),
c AS (SELECT CAST(date_trunc('week', report_date) AS DATE) AS week_start, sum(new_cases) AS new_cases
      FROM daily_cases WHERE location = 'Australia' GROUP BY 1)
SELECT p.*, c.new_cases FROM p LEFT JOIN c ON c.week_start IS NOT DISTINCT FROM p.week_start
"""


LOCAL_MARKET = ("city_name", "suburb", "property_type")


def local_price_outliers_of(sales: DataFrame) -> DataFrame:
    """Usable sales beyond 1.5 quartile ranges of their ``LOCAL_MARKET`` (null being a value)."""
    u = sales.filter(status().isin("donor", "keep"))
    q = exact_quantiles(u.select(*LOCAL_MARKET, F.col("price").alias("value")), "value", [0.25, 0.75], by=LOCAL_MARKET)
    width = 1.5 * (F.col("q1") - F.col("q0"))
    limits = q.select(*LOCAL_MARKET, (F.col("q0") - width).alias("lower"), (F.col("q1") + width).alias("upper"), F.col("n").alias("market_sales"))
    return (left_join_null_safe(u, limits, LOCAL_MARKET).filter((F.col("price") < F.col("lower")) | (F.col("price") > F.col("upper")))
            .select("sale_id", "price", "lower", "upper", "market_sales"))


def local_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Sales priced far outside their local market, to check for mistyped prices."""
    return local_price_outliers_of(_sales(spark, root))


LOCAL_PRICE_OUTLIERS_SQL = f"""
WITH {USABLE_SQL_CTE},
q AS (SELECT city_name, suburb, property_type, quantile_cont(price, 0.25) AS a, quantile_cont(price, 0.75) AS b, count(*)::BIGINT AS n
      FROM u GROUP BY 1, 2, 3)
SELECT u.sale_id, u.price, a - 1.5::DOUBLE * (b - a) AS lower, b + 1.5::DOUBLE * (b - a) AS upper, n AS market_sales
FROM u JOIN q ON q.city_name IS NOT DISTINCT FROM u.city_name AND q.suburb IS NOT DISTINCT FROM u.suburb
  AND q.property_type IS NOT DISTINCT FROM u.property_type
WHERE u.price < a - 1.5::DOUBLE * (b - a) OR u.price > b + 1.5::DOUBLE * (b - a)
"""
