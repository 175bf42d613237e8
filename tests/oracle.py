"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, digits))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x, digits) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "asDict"):
        return (4, tuple(_norm(x, digits) for x in v))
    if isinstance(v, dict):
        return (4, tuple(_norm(x, digits) for x in v.values()))
    if hasattr(v, "isoformat"):
        return (5, v.isoformat()[:19])
    return (6, v)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()], [d[0] for d in con.description]


def compare(df, con, sql, digits: int = 6, rel: float = 1e-9):
    """Assert equal column names and equal rows as multisets, floats within tolerance."""
    got = spark_rows(df)
    want, names = sql_rows(con, sql)
    assert list(df.columns) == names, f"columns {df.columns} != {names}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=lambda r: tuple(_norm(v, 9) for v in r))
    w = sorted(want, key=lambda r: tuple(_norm(v, 9) for v in r))
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=1e-7, abs_tol=10 ** -digits), (a, b)
            else:
                assert _norm(x, digits) == _norm(y, digits), (a, b)
