"""Clustering of sale values: price tiers of priced positions, and position value
groups with an automatically chosen number of clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bilby.operators.clustering import ValueSums, assign_1d, choose_k_1d, kmeans_1d
from bilby.plans.sales import location_value_totals_of
from bilby.session import materialize
from bilby.sources.tables import read_table


def price_points(sales: DataFrame, lo: float = 1_000.0, hi: float = 10_000_000.0) -> DataFrame:
    """Distinct (lat, lon, price) with a position and a price in [lo, hi]."""
    return (sales.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("price").between(lo, hi))
                 .select("lat", "lon", "price").distinct())


def price_tiers_of(sales: DataFrame, k: int = 4) -> DataFrame:
    """Tiers 0..k-1 of the points by price, or as many as there are distinct prices if that is fewer."""
    points = materialize(price_points(sales), "price-points")
    prices = ValueSums(points, "price")
    k = min(k, prices.distinct)
    return assign_1d(points, "price", kmeans_1d(prices, k)[0] if k else [], name="tier")


def price_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Four price tiers of distinct priced positions by one-dimensional k-means, numbered
    by ascending mean price."""
    return price_tiers_of(read_table(spark, root, "property_sales"))


def location_value_clusters(spark: SparkSession, root: str, max_k: int = 25) -> DataFrame:
    """Total sale value per position, clustered with the k (2..25) of best
    Calinski-Harabasz score; clusters numbered by ascending centre."""
    totals = materialize(location_value_totals_of(read_table(spark, root, "property_sales")), "position-totals")
    centres = choose_k_1d(ValueSums(totals, "total_price"), max_k)
    return assign_1d(totals, "total_price", centres).withColumn("clusters", F.lit(len(centres))).select(
        "lat", "lon", "sales", "total_price", "cluster", "clusters")
