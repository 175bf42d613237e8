"""How prices moved when the cases came: the same homes before and after, the delay between cases and
prices, and what moves prices among completed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bilby.functions.numbers import is_missing_price, report_value
from bilby.functions.times import period_start
from bilby.operators.features import one_hot, raw_level_name
from bilby.operators.models import least_squares, regression_metrics
from bilby.plans.imputation import impute_prices_of
from bilby.plans.modelling import CATEGORICAL_FEATURES, LABEL, attach_cases_of, fit_levels, split_model_rows
from bilby.plans.sales import MARKET, USABLE_SQL_CTE, usable_sales
from bilby.session import scratch_path
from bilby.sources.tables import read_table

STUDY_FEATURES = ("bedrooms", "day_cases", "total_cases", "day_num")


def like_for_like_prices_of(sales: DataFrame, since: str = "2020-04-01") -> DataFrame:
    """Per city the mean price from ``since`` on, and what the same mix of homes cost before.

    A kind of home (``MARKET``, null being a value) counts if it sold both before and after.
    """
    late = F.col("sale_date") >= F.lit(since).cast("date")
    kinds = usable_sales(sales).groupBy(*MARKET).agg(
        F.avg(F.when(~late, F.col("price"))).alias("before"), F.count_if(late).alias("sales"),
        F.sum(F.when(late, F.col("price"))).alias("after")).filter("before is not null and sales > 0")
    cities = kinds.groupBy("city_name").agg(
        F.count("*").alias("kinds"), F.sum("sales").alias("sales"), (F.sum(F.col("before") * F.col("sales")) / F.sum("sales")).alias("price_before"),
        (F.sum("after") / F.sum("sales")).alias("price_after"))
    return cities.select("city_name", "kinds", "sales", report_value("price_before").alias("price_before"),
                         report_value("price_after").alias("price_after"), (F.col("price_after") / F.col("price_before") - 1).alias("change"))


def like_for_like_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price change from April 2020 in each city, with the mix of homes sold held constant."""
    return like_for_like_prices_of(read_table(spark, root, "property_sales"))


LIKE_FOR_LIKE_PRICES_SQL = f"""
WITH {USABLE_SQL_CTE},
k AS (SELECT city_name, suburb, property_type, bedrooms, avg(price) FILTER (WHERE sale_date < DATE '2020-04-01') AS earlier
      FROM u GROUP BY 1, 2, 3, 4),
a AS (SELECT u.city_name, u.suburb, u.property_type, u.bedrooms, u.price, k.earlier
      FROM u JOIN k ON k.city_name IS NOT DISTINCT FROM u.city_name AND k.suburb IS NOT DISTINCT FROM u.suburb
        AND k.property_type IS NOT DISTINCT FROM u.property_type AND k.bedrooms IS NOT DISTINCT FROM u.bedrooms
      WHERE u.sale_date >= DATE '2020-04-01' AND k.earlier IS NOT NULL)
SELECT city_name, count(DISTINCT {{'s': suburb, 't': property_type, 'b': bedrooms}})::BIGINT AS kinds, count(*)::BIGINT AS sales,
  avg(earlier) AS price_before, avg(price) AS price_after, avg(price) / avg(earlier) - 1 AS change
FROM a GROUP BY 1
"""


def case_price_delay_of(sales: DataFrame, cases: DataFrame, location: str = "Australia") -> DataFrame:
    """Correlation of a week's new cases with the mean price some weeks later, for each delay with three pairs of weeks.

    Weeks are calendar weeks, so the rows that are paired are few however many sales there are.
    """
    prices = (usable_sales(sales).groupBy(period_start("sale_date", "week").alias("priced")).agg(report_value(F.avg("price")).alias("price"))
              .filter("priced is not null"))
    reports = (cases.filter(F.col("location") == location).groupBy(period_start("report_date", "week").alias("week"))
               .agg(F.sum("new_cases").alias("cases")).filter("cases is not null"))
    last = prices.agg(F.max("priced").alias("last"))
    pairs = (reports.join(F.broadcast(last), F.col("week") <= F.col("last"))
             .select("week", "cases", F.explode(F.expr("sequence(week, last, interval 7 days)")).alias("priced")).join(prices, "priced"))
    correlation = F.try_divide(F.covar_pop("cases", "price"), F.stddev_pop("cases") * F.stddev_pop("price"))
    varies = (F.min("cases") < F.max("cases")) & (F.min("price") < F.max("price"))
    return (pairs.groupBy((F.datediff("priced", "week") / 7).cast("int").alias("delay_weeks"))
            .agg(F.count("*").alias("weeks"),
                 F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
            .filter("weeks >= 3").orderBy("delay_weeks"))


def case_price_delay(spark: SparkSession, root: str) -> DataFrame:
    """After how many weeks, if at all, sale prices move with Australia's new cases."""
    return case_price_delay_of(read_table(spark, root, "property_sales"), read_table(spark, root, "daily_cases"))


CASE_PRICE_DELAY_SQL = f"""
WITH {USABLE_SQL_CTE},
p AS (SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week, avg(price) AS price FROM u GROUP BY 1),
c AS (SELECT CAST(date_trunc('week', report_date) AS DATE) AS week, sum(new_cases) AS cases
      FROM daily_cases WHERE location = 'Australia' GROUP BY 1 HAVING sum(new_cases) IS NOT NULL)
SELECT CAST((p.week - c.week) // 7 AS INTEGER) AS delay_weeks, count(*)::BIGINT AS weeks,
  CASE WHEN min(cases) < max(cases) AND min(price) < max(price) THEN corr(cases, price) END AS correlation
FROM c JOIN p ON p.week >= c.week GROUP BY 1 HAVING count(*) >= 3
"""


def price_case_study_of(sales: DataFrame, cases: DataFrame, out: str) -> DataFrame:
    """Least-squares effect of each feature on price, with imputed sales (``completed``) and without (``recorded``).

    Writes three tables under the folder ``out``: ``completed_sales``, ``model_table`` and ``holdout_metrics``
    (r2, rmse and mae of a fit on 80% of the model rows, on the other 20%). Without sales since the first case the
    result is empty; imputation needs 36 priced sales.
    """
    read = sales.sparkSession.read
    impute_prices_of(sales).select(*sales.columns, "imputed").filter(~is_missing_price(LABEL)).write.parquet(f"{out}/completed_sales")
    table = attach_cases_of(read.parquet(f"{out}/completed_sales"), cases).dropna(subset=["bedrooms", "property_type", "day_cases", "total_cases"])
    table.write.parquet(f"{out}/model_table")
    rows = read.parquet(f"{out}/model_table")
    levels = fit_levels(rows)
    names = [*STUDY_FEATURES, *[raw_level_name(c, v) for c in CATEGORICAL_FEATURES for v in levels[c][1:]]]
    rows = one_hot(rows, CATEGORICAL_FEATURES, levels=levels, drop_first=True, dtype="double", naming=raw_level_name)
    schema = "feature string, completed double, recorded double"
    if rows.isEmpty():
        return sales.sparkSession.createDataFrame([], schema)
    split = split_model_rows(rows)
    fit = least_squares(split.filter("part = 'train'"), names, LABEL)
    predicted = sum((F.col(c) * F.lit(fit[c]) for c in names), F.lit(fit["intercept"]))
    scored = split.filter("part = 'test'").withColumn("prediction", predicted)
    regression_metrics(scored, LABEL).filter("metric != 'mse'").write.parquet(f"{out}/holdout_metrics")
    completed, recorded = (least_squares(part, names, LABEL) for part in (rows, rows.filter("not imputed")))
    return sales.sparkSession.createDataFrame([(c, completed[c], recorded[c]) for c in completed], schema)


def price_case_study(spark: SparkSession, root: str) -> DataFrame:
    """The case study end to end: complete missing prices, attach Australia's cases, estimate what moves prices."""
    return price_case_study_of(read_table(spark, root, "property_sales"), read_table(spark, root, "daily_cases"),
                               scratch_path(spark, "price-case-study"))
