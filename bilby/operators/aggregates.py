"""Aggregates and profiles.

Each summary is one ``agg`` over the input so the data is scanned once, with
partial aggregation before the shuffle; wide results are turned into rows with an
``explode`` over a literal array of structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bilby.operators.joins import attach_scalar
from bilby.operators.quantiles import exact_quantiles

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def melt(one_row: DataFrame, name_col: str, specs: list) -> DataFrame:
    """Turn a one-row frame into rows: ``specs`` is ``[(label, {out_col: column}), ...]``."""
    structs = [F.struct(F.lit(label).alias(name_col), *[c.alias(k) for k, c in cols.items()])
               for label, cols in specs]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, col, name: str = "count", drop_null: bool = False) -> DataFrame:
    if drop_null:
        df = df.filter(F.col(col).isNotNull())
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys, name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_array(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Group on a whole array: order and repeats matter, ``[]`` and null are groups."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def mean_group_size(df: DataFrame, keys) -> DataFrame:
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg(F.count(F.lit(1)).alias("groups"), F.avg("_n").alias("mean_tweets"))


def distinct_rows(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols).distinct()


def count_distinct_by(df: DataFrame, keys, col: str, name: str = "distinct") -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def cardinality(df: DataFrame, cols=None) -> DataFrame:
    """Distinct values per column, counting null as one more value when present."""
    cols = cols or df.columns
    aggs = []
    for c in cols:
        aggs.append((F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(c))
    one = df.agg(*aggs)
    return melt(one, "column_name", [(c, {"distinct": F.col(c).cast("long")}) for c in cols])


def describe(df: DataFrame, cols, name_col: str = "measure") -> DataFrame:
    """n, mean, sample deviation (null below two values), min and max per column."""
    aggs = []
    for i, c in enumerate(cols):
        col = F.col(c)
        aggs += [F.count(col).alias(f"n{i}"), F.avg(col).alias(f"mean{i}"),
                 F.stddev_samp(col).alias(f"sd{i}"), F.min(col).alias(f"min{i}"), F.max(col).alias(f"max{i}")]
    one = df.agg(*aggs)
    specs = [(c.split(".")[-1], {"n": F.col(f"n{i}"), "mean": F.col(f"mean{i}"), "stddev": F.col(f"sd{i}"),
                                 "min": F.col(f"min{i}"), "max": F.col(f"max{i}")})
             for i, c in enumerate(cols)]
    return melt(one, name_col, specs)


def unpivot_values(df: DataFrame, measures: dict, name_col: str = "measure") -> DataFrame:
    """Long form ``(measure, value)`` of several numeric expressions, nulls dropped."""
    structs = [F.struct(F.lit(k).alias(name_col), v.cast("double").alias("value")) for k, v in measures.items()]
    return (df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
              .filter(F.col("value").isNotNull() & ~F.isnan("value")))


def numeric_summary(df: DataFrame, cols, name_col: str = "measure") -> DataFrame:
    """n, mean, sample deviation, min, interpolated quartiles and max per column."""
    long = unpivot_values(df, {c: F.col(c) for c in cols}, name_col)
    basic = long.groupBy(name_col).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                       F.stddev_samp("value").alias("stddev"),
                                       F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=[name_col]).drop("n")
    return (basic.join(qs, name_col, "left")
                 .select(name_col, "n", "mean", "stddev", "min", F.col("q0").alias("q1"),
                         F.col("q1").alias("median"), F.col("q2").alias("q3"), "max"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing in floating columns)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c.isNull()
        aggs.append(F.count_if(miss).alias(f.name))
    one = df.agg(*aggs)
    return melt(one, "column_name", [(f.name, {"missing": F.col(f.name)}) for f in df.schema.fields])


def count_where(df: DataFrame, conditions: dict, name_col: str = "rule", value_col: str = "rows") -> DataFrame:
    """Rows meeting each named condition, in one pass."""
    one = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"c{i}") for i, c in enumerate(conditions.values())])
    return melt(one, name_col, [(k, {value_col: F.col(f"c{i}")}) for i, k in enumerate(conditions)])


def shares(df: DataFrame, col: str, drop_null: bool = False, count_name: str = "tweets",
           share_name: str = "proportion") -> DataFrame:
    """Each value's count and fraction of the total."""
    if drop_null:
        df = df.filter(F.col(col).isNotNull())
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("_total"))
    return (attach_scalar(counts, total)
            .withColumn(share_name, F.try_divide(F.col(count_name).cast("double"), F.col("_total").cast("double")))
            .drop("_total"))


def mean_where(df: DataFrame, col: str, conditions: dict) -> DataFrame:
    return df.agg(*[F.avg(F.when(c, F.col(col))).alias(k) for k, c in conditions.items()])


def sum_by(df: DataFrame, keys, col: str, name: str = "total") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def mean_by_period(df: DataFrame, date_col, col: str, grain: str, by=(), period_name: str = "period",
                   count_name: str = "sales", mean_name: str = "mean_price") -> DataFrame:
    """Count and mean per week (Monday start) or month; empty periods give no row."""
    period = F.to_date(F.date_trunc(grain, F.col(date_col) if isinstance(date_col, str) else date_col))
    return (df.groupBy(period.alias(period_name), *by)
              .agg(F.count(F.lit(1)).alias(count_name), F.avg(col).alias(mean_name)))


def median_count_by(df: DataFrame, keys, col: str) -> DataFrame:
    """Exact median (mean of the middle two for even counts) and non-null count per group."""
    med = exact_quantiles(df, col, [0.5], by=keys).select(*keys, F.col("q0").alias("median"))
    counts = df.groupBy(*keys).agg(F.count(col).alias("count"))
    cond = [counts[k].eqNullSafe(med[k]) for k in keys]
    return counts.join(med, cond, "left").select(*[counts[k] for k in keys], "median", "count")


def drill_down(df: DataFrame, levels, measures: dict) -> DataFrame:
    """Subtotals down a hierarchy: level 0 is the finest grain, the last level the total."""
    gid = F.grouping_id(*levels)
    # grouping_id sets one bit per rolled-up column; with a rollup those bits are contiguous
    out = df.rollup(*levels).agg(*[v.alias(k) for k, v in measures.items()], gid.alias("_gid"))
    return out.withColumn("level", F.bit_count("_gid").cast("int")).drop("_gid")


def box_stats(long: DataFrame, name_col: str = "measure", whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts from a long ``(measure, value)`` frame."""
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=[name_col])
    qs = qs.select(name_col, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = qs.withColumn("_lo", F.col("q1") - whisker * iqr).withColumn("_hi", F.col("q3") + whisker * iqr)
    joined = long.join(F.broadcast(fences), name_col)
    v = F.col("value")
    stats = joined.groupBy(name_col).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("low_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("high_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"))
    return fences.drop("_lo", "_hi").join(stats, name_col)


def best_by(df: DataFrame, label: str, score: str) -> DataFrame:
    """The label with the lowest score; the first label wins a tie."""
    return df.agg(F.min_by(F.col(label), F.struct(F.col(score), F.col(label))).alias(label),
                  F.min(score).alias(score))


def profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, type name, row count, missing count."""
    nulls = null_counts(df)
    total = row_count(df)
    types = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string")
    return (types.join(F.broadcast(nulls), "column_name")
                 .crossJoin(F.broadcast(total))
                 .select("position", "column_name", "data_type", "rows", F.col("missing").cast("long")))


def equal_width_bin(col, lo, hi, bins: int = 10):
    """Bin 1..bins of equal width from lo to hi; the maximum joins the last bin and a
    constant column puts everything in bin 1."""
    c = F.col(col) if isinstance(col, str) else col
    raw = F.floor((c - lo) / (hi - lo) * bins) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def pairwise_profile(df: DataFrame, x: str, y: str, bins: int = 10, names=("x_bin", "y_bin"),
                     count_name: str = "count") -> DataFrame:
    """Joint histogram of two columns, equal-width bins from each column's range."""
    rng = df.agg(F.min(x).alias("_xlo"), F.max(x).alias("_xhi"), F.min(y).alias("_ylo"), F.max(y).alias("_yhi"))
    j = attach_scalar(df, rng)
    return (j.groupBy(equal_width_bin(x, F.col("_xlo"), F.col("_xhi"), bins).alias(names[0]),
                      equal_width_bin(y, F.col("_ylo"), F.col("_yhi"), bins).alias(names[1]))
             .agg(F.count(F.lit(1)).alias(count_name)))
