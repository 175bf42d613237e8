"""CSV sources and sinks.

Reports are written as CSV with RFC 4180 quoting (quotes doubled, fields with line
breaks quoted) and no whitespace trimming, so free text survives a read-back unchanged.
Array and struct columns are encoded as JSON text first, since CSV has no nested types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "mode": "FAILFAST",
    # The writer marks null as an empty unquoted field and "" as a quoted empty field;
    # a null marker that never occurs in text lets the reader keep the two apart.
    "nullValue": "\u0000",
}


def read_csv(spark: SparkSession, path, schema: T.StructType, corrupt: str = "corrupt_record") -> DataFrame:
    """CSV with a header whose records may be broken: ``corrupt`` holds the text of a record that doesn't
    fit ``schema`` (too few or many fields, no number where one belongs) and is null for all others.

    Quoted fields may hold line breaks, so a file is read by one task; large inputs should be many files.
    """
    return (spark.read.options(**_CSV_READ | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt, "nullValue": ""})
            .schema(T.StructType([*schema.fields, T.StructField(corrupt, T.StringType())])).csv(path))


def read_text_csv(spark: SparkSession, path, schema: T.StructType) -> DataFrame:
    """CSV of free text: only LF ends a record and quoted fields may hold line breaks."""
    return spark.read.options(**_CSV_READ).schema(schema).csv(path)


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Encode every array, map or struct column as JSON text (null stays null)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists",
              partition_by=None) -> None:
    """Distributed CSV folder with a header, one file per task (or per partition value)."""
    writer = flatten_for_csv(df).write.mode(mode).options(**_CSV_WRITE).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.csv(path)


def export_report(df: DataFrame, path: str, order_by, index: bool = False,
                  mode: str = "errorifexists") -> None:
    """One ordered CSV file with a header, optionally with a 0-based row number.

    For report-sized results: the rows are range-sorted in parallel and then streamed
    through a single writer task, which is what a single file requires.
    """
    from bilby.operators.ranking import row_index

    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    out = flatten_for_csv(df)
    if index:
        out = row_index(out, keys, name="index")
        keys = ["index"]
    (out.orderBy(*keys).coalesce(1)
        .write.mode(mode).options(**_CSV_WRITE).csv(path))
