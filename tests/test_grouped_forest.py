"""Price forests grown on grouped rows, as they are for large tables."""
from bilby.plans import counterfactual


def made_up_sales(spark):
    """Made-up sales whose price depends on the bedrooms and the type."""
    return spark.range(3000).selectExpr(
        "id AS sale_id", "CONCAT(CAST(DATE'2019-01-01' + CAST(id % 500 AS INT) AS STRING), ' 00:00:00') AS date_sold",
        "300000.0D + 100000 * (id % 5) + IF(id % 2 = 0, 50000, 0) AS price", "CONCAT('Suburb ', id % 40) AS suburb", "'QLD' AS state",
        "IF(id % 3 = 0, 'Brisbane', 'Cairns') AS city_name", "-27.0D AS lat", "153.0D AS lon", "CAST(id % 5 AS INT) AS bedrooms",
        "IF(id % 2 = 0, 'house', 'unit') AS property_type")


def test_similar_sales_are_predicted_one_after_the_other(spark):
    predicted, names = counterfactual.predicted_sales_of(made_up_sales(spark), trees=2, depth=3)
    parts = predicted.select(names).rdd.map(tuple).glom().collect()
    assert any(parts) and all(part == sorted(part) for part in parts)
