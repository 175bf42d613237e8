"""Join building blocks.

Lookup sides are broadcast only after their size is checked; a side that is too large
falls back to a shuffle join, which AQE may still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint for a side proven to have at most ``max_rows`` rows and, written as
    JSON, ``max_bytes`` bytes."""
    n, size = df.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df


def left_join_null_safe(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left join on equal keys, where a null key equals a null key."""
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in on})
    return (left.join(right, [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in on], "left")
                .drop(*[f"_right_{c}" for c in on]))


def require_unique(df: DataFrame, keys, what: str = "lookup table") -> None:
    """Raise when a key repeats."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} repeats key {dict(zip(keys, dup[0][:len(keys)]))}")


def lookup_join(fact: DataFrame, dim: DataFrame, on, cols, default=-1.0) -> DataFrame:
    """Many-to-one left join; misses get ``default`` while a matched null stays null."""
    on = [on] if isinstance(on, str) else list(on)
    require_unique(dim, on)
    side = dim.select(*on, *cols).withColumn("_matched", F.lit(True))
    out = fact.join(broadcast_if_small(side), on, "left")
    for c in cols:
        out = out.withColumn(c, F.when(F.col("_matched").isNull(), F.lit(default)).otherwise(F.col(c)))
    return out.drop("_matched")


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Give every row the columns of a one-row aggregate (a broadcast of one row: it
    adds columns and never multiplies rows)."""
    return df.crossJoin(F.broadcast(one_row))


def exclude_tuples(df: DataFrame, banned: DataFrame, on) -> DataFrame:
    """Anti join on null-safe equality of the given columns."""
    on = [on] if isinstance(on, str) else list(on)
    cond = [df[c].eqNullSafe(banned[c]) for c in on]
    return df.join(broadcast_if_small(banned.select(*on).distinct()), cond, "left_anti")


def blend(primary: DataFrame, secondary: DataFrame, grain, measures: dict) -> DataFrame:
    """Aggregate two sources separately, then line them up on the shared grain.

    ``measures`` maps an output name to ``(source, column, agg)`` with source
    ``"primary"`` or ``"secondary"``.
    """
    grain = [grain] if isinstance(grain, str) else list(grain)
    aggs = {"primary": [], "secondary": []}
    for name, (src, col, fn) in measures.items():
        aggs[src].append(getattr(F, fn)(col).alias(name))
    left = primary.groupBy(*grain).agg(*aggs["primary"])
    if not aggs["secondary"]:
        return left
    right = secondary.groupBy(*grain).agg(*aggs["secondary"])
    return left_join_null_safe(left, right, grain)


def attach_columns(df: DataFrame, other: DataFrame, key) -> DataFrame:
    return df.join(other, key, "left")


def keep_matching(df: DataFrame, other: DataFrame, key) -> DataFrame:
    return df.join(other.select(key).distinct(), key, "left_semi")
