"""Reproducible samples, splits and folds from a hash of a stable key.

Membership depends only on the key and a seed - never on partitioning, row order or
a random stream - so reruns and retried tasks agree. The hash is MD5 of
``"<seed>:<key>"``; its first 60 bits give a uniform value in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 60)
# Bins of a histogram, a power of two so that their edges are exact, and the rows of a bin that are
# few enough to be ordered.
BINS = 4096
FEW = 10_000


def hash_unit(key, seed) -> Column:
    """Uniform value in [0, 1) from the key and seed."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("double") / F.lit(_SCALE)


def sample_rows(df: DataFrame, key: str, fraction: float, seed=12) -> DataFrame:
    """Sample without replacement: rows whose hash value is below ``fraction``."""
    return df.filter(hash_unit(key, seed) < F.lit(float(fraction)))


def sample_count(df: DataFrame, key: str, n: int, seed=12) -> DataFrame:
    """Sample of exactly ``n`` rows without replacement, or all rows if there are fewer:
    those with the smallest hash values. ``key`` must be unique.

    Nothing is sorted. Histograms, each over one bin of the last, close in on the ``n``-th smallest
    hash; each returns one row per bin, and about log(rows) / log(bins) of them are needed.
    """
    u = hash_unit(key, seed)
    low, width, missing = 0.0, 1.0, n
    while missing > 0:
        place = F.floor((u - F.lit(low)) / F.lit(width / BINS))
        bins = dict(df.filter((u >= F.lit(low)) & (u < F.lit(low + width))).groupBy(place.alias("_bin")).count().collect())
        if sum(bins.values()) <= missing:
            return df.filter(u < F.lit(low + width))
        for place in sorted(bins):
            if bins[place] > missing:
                break
            missing -= bins[place]
        low, width = low + place * (width / BINS), width / BINS
        if missing and (bins[place] <= FEW or width < 2.0**-50):
            last = df.filter((u >= F.lit(low)) & (u < F.lit(low + width))).select(u.alias("_u"), F.col(key).alias("_key"))
            cut, last_key = last.orderBy("_u", "_key").limit(missing).agg(F.max(F.struct("_u", "_key"))).first()[0]
            return df.filter((u < F.lit(cut)) | (u == F.lit(cut)) & (F.col(key) <= F.lit(last_key)))
    return df.filter(u < F.lit(low))


def train_test_split(df: DataFrame, key: str, train: float = 0.8, seed=1, name: str = "part") -> DataFrame:
    u = hash_unit(key, seed)
    return df.withColumn(name, F.when(u < F.lit(1.0 - train), F.lit("test")).otherwise(F.lit("train")))


def validation_split(df: DataFrame, key: str, share: float = 0.5, seed=2, name: str = "half") -> DataFrame:
    """Divide rows again with an independent seed into validation and final parts."""
    u = hash_unit(key, seed)
    return df.withColumn(name, F.when(u < F.lit(share), F.lit("validation")).otherwise(F.lit("final")))


def shuffled_folds(df: DataFrame, key: str, k: int = 5, seed=1, name: str = "fold") -> DataFrame:
    u = hash_unit(key, seed)
    return df.withColumn(name, F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))
