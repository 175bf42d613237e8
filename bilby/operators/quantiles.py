"""Exact and approximate quantiles.

Exact interpolated quantiles first count the rows of each value, so a value on most rows is
one row afterwards. Running sums over the sorted distinct values then give every value's
positions, with no group gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bilby.session import materialize


def exact_quantiles(df: DataFrame, value_col: str, probs, by=(), prefix: str = "q") -> DataFrame:
    """Linearly interpolated quantiles (position ``p*(n-1)`` from 0) per group.

    Nulls and NaN are ignored. Returns the group columns, ``n`` and one column per
    probability named ``f"{prefix}{i}"``.
    """
    by = list(by)
    counts = (df.select(*by, F.col(value_col).cast("double").alias("_v"))
                .filter(F.col("_v").isNotNull() & ~F.isnan("_v")).groupBy(*by, "_v").agg(F.count("*").alias("_c")))
    counts = materialize(counts.repartitionByRange(*by, "_v").withColumn("_part", F.spark_partition_id()), "value-counts")
    # One row per partition; each gets the rows of the partitions before it.
    offsets = counts.groupBy("_part").agg(F.sum("_c").alias("_rows")).select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*by, "_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.join(F.broadcast(offsets), "_part").withColumn("_end", F.col("_offset") + F.sum("_c").over(inside))
    groups = placed.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by]).agg(
        F.min(F.col("_end") - F.col("_c")).alias("_start"), F.sum("_c").alias("n"))
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]
    placed = placed.join(groups, same) if by else placed.crossJoin(F.broadcast(groups))
    first = F.col("_end") - F.col("_c") - F.col("_start")

    def at(position):
        """The group's value at a position counted from 0."""
        return F.max(F.when((position >= first) & (position < first + F.col("_c")), F.col("_v")))
    where = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    found = placed.groupBy(*by, "n").agg(*[f(at(g(w))) for i, w in enumerate(where) for f, g in (
        (lambda c, i=i: c.alias(f"_lo{i}"), F.floor), (lambda c, i=i: c.alias(f"_hi{i}"), F.ceil))])
    return found.select(*by, "n", *[
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * (w - F.floor(w))).alias(f"{prefix}{i}")
        for i, w in enumerate(where)])


def approx_quantiles(df: DataFrame, value_col: str, probs, by=(), accuracy: int = 10_000,
                     prefix: str = "q") -> DataFrame:
    """Quantiles from Spark's mergeable sketch: rank error about ``1/accuracy`` of the group."""
    by = list(by)
    v = F.col(value_col).cast("double")
    arr = F.percentile_approx(v, [float(p) for p in probs], accuracy)
    out = df.filter(v.isNotNull() & ~F.isnan(v)).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), arr.alias("_qs"))
    return out.select(*by, "n", *[F.col("_qs")[i].alias(f"{prefix}{i}") for i in range(len(probs))])
