"""Feature encoders and scalers.

Fitted values (levels, means, deviations, ranges, components) are computed with one
aggregate and applied as column expressions; only these few numbers reach the driver.
Transforms follow the conventions of the analyses: population deviation, a constant
column scales to 0, and principal components are centred.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bilby.operators.joins import attach_scalar, broadcast_if_small
from bilby.operators.ranking import row_index
from bilby.session import materialize

# Property type codes used by the sale-similarity features.
TYPE_CODES = {"house": 0, "townhouse": 1, "unit": 2}


def label_encode(df: DataFrame, col: str, name: str) -> DataFrame:
    """Codes 0..n-1 for the distinct non-null values in ascending code-point order."""
    levels = df.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    coded = row_index(levels, ["_v"], name=name).withColumn(name, F.col(name).cast("int"))
    coded = broadcast_if_small(coded)
    return df.join(coded, df[col] == coded["_v"], "left").drop("_v")


def levels_of(df: DataFrame, col: str) -> list:
    """Distinct non-null values in code-point order, for a table with a column for each."""
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())


def level_name(col: str, value) -> str:
    """Indicator column name: ``col_value`` with the value lower-cased and each space as '_'."""
    return f"{col}_{str(value).lower().replace(' ', '_')}"


def raw_level_name(col: str, value) -> str:
    """Indicator name keeping the value as stored: ``col_value``."""
    return f"{col}_{value}"


def one_hot(df: DataFrame, cols, levels: dict | None = None, drop_first: bool = False,
            keep_source: bool = True, dtype: str = "int", naming=None) -> DataFrame:
    """One indicator column per level (``col_value``); null gives all zeros. For columns with very many
    levels there is ``long_features``, which has a row for each instead.

    ``levels`` fixes the levels (for applying training levels to new rows);
    ``drop_first`` leaves out the first level of each column.
    """
    levels = dict(levels or {})
    out = df
    for c in cols:
        lv = levels.get(c) or levels_of(df, c)
        if drop_first:
            lv = lv[1:]
        name = naming or level_name
        out = out.withColumns({name(c, v): F.coalesce((F.col(c) == F.lit(v)).cast(dtype), F.lit(0).cast(dtype))
                               for v in lv})
        if not keep_source:
            out = out.drop(c)
    return out


def distance_features(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """The seven weighted features of sale similarity: 10*lat, 10*lon, bedrooms, type
    code, year, 0.1*month and 0.01*day."""
    tc = F.lit(None).cast("int")
    for k, v in TYPE_CODES.items():
        tc = F.when(F.col("property_type") == k, F.lit(v)).otherwise(tc)
    d = F.col(date_col)
    return df.withColumns({
        "f_lat": F.lit(10.0) * F.col("lat"),
        "f_lon": F.lit(10.0) * F.col("lon"),
        "type_code": tc,
        "year": F.year(d),
        "month_w": F.lit(0.1) * F.month(d),
        "day_w": F.lit(0.01) * F.dayofmonth(d),
    })


def standardize(df: DataFrame, cols, names=None, fit: DataFrame | None = None) -> DataFrame:
    """Z-scores with the population deviation; a constant column gives 0."""
    names = names or [f"z_{c}" for c in cols]
    src = fit if fit is not None else df
    stats = src.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    j = attach_scalar(df, stats)
    for i, (c, n) in enumerate(zip(cols, names)):
        s = F.col(f"_s{i}")
        j = j.withColumn(n, F.when(s == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m{i}")) / s))
    return j.drop(*[f"_m{i}" for i in range(len(cols))], *[f"_s{i}" for i in range(len(cols))])


def min_max(df: DataFrame, cols, names=None, fit: DataFrame | None = None) -> DataFrame:
    """Scale to [0, 1] by the fitted range; a constant column gives 0."""
    names = names or list(cols)
    src = fit if fit is not None else df
    stats = src.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(cols)])
    j = attach_scalar(df, stats)
    for i, (c, n) in enumerate(zip(cols, names)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        j = j.withColumn(n, F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)))
    return j.drop(*[f"_lo{i}" for i in range(len(cols))], *[f"_hi{i}" for i in range(len(cols))])


def covariance_stats(df: DataFrame, cols):
    """Mean vector and population covariance matrix from one aggregate."""
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    row = df.agg(*aggs).first()
    mean = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    return int(row["n"]), mean, cov


def principal_components(df: DataFrame, cols, k: int = 2):
    """Top-k eigenvectors of the population covariance, each signed so that its loading
    of largest absolute value is positive; plus the mean used for centring."""
    _, mean, cov = covariance_stats(df, cols)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    return mean, np.array(comps), vals[order]


def pca(df: DataFrame, cols, k: int = 2, names=None, fit: DataFrame | None = None) -> DataFrame:
    """Projections of the centred vectors on the first k principal components (fitted
    on ``fit`` when given, so new rows reuse training components)."""
    names = names or [f"pc{i + 1}" for i in range(k)]
    mean, comps, _ = principal_components(fit if fit is not None else df, cols, k)
    out = df
    for name, comp in zip(names, comps):
        expr = None
        for c, m, w in zip(cols, mean, comp):
            term = (F.col(c) - F.lit(float(m))) * F.lit(float(w))
            expr = term if expr is None else expr + term
        out = out.withColumn(name, expr)
    return out


def drop_constant(df: DataFrame, cols=None) -> DataFrame:
    """Remove columns holding exactly one distinct value (null counted as a value)."""
    return df.drop(*constant_columns(df, cols or df.columns))


def constant_columns(df: DataFrame, cols) -> list:
    """Columns of ``cols`` holding exactly one distinct value, from one aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count_if(F.col(c).isNull()).alias(f"nn{i}"),
                 F.count(F.lit(1)).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    const = []
    for i, c in enumerate(cols):
        nulls, n = row[f"nn{i}"], row[f"n{i}"]
        if nulls == n or (nulls == 0 and row[f"lo{i}"] == row[f"hi{i}"]):
            const.append(c)
    return const


def assemble(df: DataFrame, features, output: str = "features") -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(features), outputCol=output).transform(df)


def is_text_like(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.StringType, T.BooleanType))


def feature_levels(df: DataFrame, key: str) -> DataFrame:
    """The features of a table, told apart by column type: ``feature``, ``source`` (its column) and ``level``.

    A numeric column is one feature with a null level; a text or boolean column has one for each
    distinct non-null value. Features with the same value in all rows, null being a value, are left out.
    """
    fields = [f for f in df.schema.fields if f.name != key]
    text = [f.name for f in fields if is_text_like(f)]
    varied = [f.name for f in fields if f.name not in text and f.name not in constant_columns(df, [f.name])]
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    cells = F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).cast("string").alias("level")) for c in text])
    levels = (df.select(F.explode(cells).alias("_cell")).select("_cell.*").filter(F.col("level").isNotNull())
              .groupBy("source", "level").count()) if text else None
    numeric = df.sparkSession.createDataFrame([(c, c, None) for c in varied], "feature string, source string, level string")
    if levels is None:
        return numeric
    # An indicator is constant only if every row has its value.
    return numeric.union(attach_scalar(levels, total).filter(F.col("count") < F.col("_rows")).select(
        F.concat_ws("_", "source", "level"), "source", "level"))


def long_features(df: DataFrame, key: str) -> DataFrame:
    """A row for each row of ``df`` and feature of ``feature_levels``: ``key``, ``feature`` and ``value``.

    The levels are a table like any other, so their number has no bound. Every row is paired with
    every feature because zeros and nulls are part of the result.
    """
    features = materialize(feature_levels(df, key), "features")
    fields = [f for f in df.schema.fields if f.name != key]
    value = F.lit(None).cast("double")
    for f in fields:
        own = F.col(f.name)
        number = F.coalesce((own.cast("string") == F.col("level")).cast("double"), F.lit(0.0)) if is_text_like(f) else own.cast("double")
        value = F.when(F.col("source") == f.name, number).otherwise(value)
    return df.crossJoin(features).select(key, "feature", value.alias("value"))
