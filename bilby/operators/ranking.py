"""Row numbers, ranked limits, folds and stacking.

A global ``row_number()`` window with no partition pulls every row into one task. The
gapless index here instead range-partitions on the order keys (rows with equal keys
stay together, so the keys should end in a unique one), sorts within partitions,
materialises that once with ``checkpoint()`` and numbers rows as partition offset +
position in partition.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bilby.session import checkpoint_dir


def _order_cols(order_by, ascending=True):
    keys = [order_by] if isinstance(order_by, (str,)) else list(order_by)
    cols = []
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        cols.append(c.asc_nulls_first() if ascending else c.desc_nulls_last())
    return cols


def row_index(df: DataFrame, order_by, name: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Add a 0-based gapless row number in the given total order."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order_by)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    local = (ranged.withColumn("_mid", mid)
                   .withColumn("_part", F.shiftright("_mid", 33))
                   .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33)))
    counts = sorted(local.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, cnt in counts:
        offsets.append((int(part), running))
        running += int(cnt)
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("long"))
    off_df = spark.createDataFrame(offsets, "_part long, _offset long")
    out = local.join(F.broadcast(off_df), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_mid", "_part", "_local", "_offset")


def top_n_per_group(df: DataFrame, group, order_by, n: int, rank_name: str = "rank") -> DataFrame:
    """First n rows per group in a total order; Spark plans this as a window group limit."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def contiguous_folds(df: DataFrame, order_by, k: int, name: str = "fold") -> DataFrame:
    """Unshuffled folds in order; the first ``n mod k`` folds hold one extra row."""
    indexed = row_index(df, order_by, name="_idx")
    total = indexed.agg(F.count(F.lit(1)).alias("_n"))
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    fold = F.when(F.col("_idx") < big, F.floor(F.col("_idx") / (q + 1))) \
            .otherwise(r + F.floor((F.col("_idx") - big) / q))
    return (indexed.crossJoin(F.broadcast(total))
                   .withColumn(name, fold.cast("int")).drop("_idx", "_n"))


def sort_by(df: DataFrame, cols, ascending=True) -> DataFrame:
    return df.orderBy(*_order_cols(cols, ascending))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    return df.limit(n)


def top_k(df: DataFrame, measure: str, k: int = 20, keys=()) -> DataFrame:
    """Largest groups first, ties broken by the keys so the limit is deterministic."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_first() for c in keys]).limit(k)


def stack_labelled(frames: dict, label_col: str) -> DataFrame:
    """Stack per-period results under a label column, aligning columns by name."""
    labelled = [f.withColumn(label_col, F.lit(label)) for label, f in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
