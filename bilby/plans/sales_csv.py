"""Loading the raw sales CSV into a typed sales table.

Records that don't fit the declared columns and rows without a usable date go to quarantine with a
reason. Sales entered twice, which differ in nothing but their id, become one row; they are counted
by an aggregate that combines map-side, so a sale entered very often is no task's burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bilby.functions.numbers import is_missing_price
from bilby.functions.times import sale_date
from bilby.sources.files import read_csv
from bilby.sources.schemas import SALES_SCHEMA

COLUMNS = ["sale_id", "sale_date", *[f.name for f in SALES_SCHEMA.fields if f.name not in ("sale_id", "date_sold")]]


def with_reason(raw: DataFrame, corrupt: str = "corrupt_record") -> DataFrame:
    """``sale_date`` and the ``reason`` to quarantine a row, null for a usable one."""
    return raw.withColumn("sale_date", sale_date("date_sold")).withColumn(
        "reason", F.when(F.col(corrupt).isNotNull(), "malformed record").when(F.col("sale_date").isNull(), "no sale date"))


def merged_sales(rows: DataFrame) -> DataFrame:
    """One row per sale with its lowest ``sale_id`` and ``copies``, the rows that agree in all else.

    An empty text is no value, nor is a price of 0 or NaN; null equals null.
    """
    text = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in SALES_SCHEMA.fields
            if isinstance(f.dataType, T.StringType) and f.name in COLUMNS}
    clean = rows.withColumns(text | {"price": F.when(~is_missing_price("price"), F.col("price"))})
    return clean.groupBy(*COLUMNS[1:]).agg(F.min("sale_id").alias("sale_id"), F.count("*").alias("copies")).select(*COLUMNS, "copies")


def load_sales_csv(spark: SparkSession, path: str, out: str, quarantine: str) -> DataFrame:
    """Read the CSV files under ``path``, write the typed sales to ``out`` and the rejected rows with
    their ``reason`` to ``quarantine``, both as Parquet that replaces what is there, and return the sales."""
    tagged = with_reason(read_csv(spark, path, SALES_SCHEMA))
    merged_sales(tagged.filter("reason is null")).write.mode("overwrite").parquet(out)
    tagged.filter("reason is not null").drop("sale_date").write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(out)
