"""Loading the Parquet tables the jobs read.

Every query takes a ``root`` folder holding one ``<name>.parquet`` per table. Reads are
lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` by name."""
    return spark.read.parquet(table_path(root, name))
