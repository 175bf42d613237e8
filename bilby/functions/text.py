"""Text predicates and string helpers.

Matching is literal and case-sensitive: ``contains`` compares bytes, so no pattern
characters are special and no Unicode normalisation or trimming happens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(col, terms) -> Column:
    """True when the text holds any term; null text gives false.

    Built as a plain OR of ``contains`` so it compiles into generated code (a
    higher-order function over an array would be interpreted per row).
    """
    text = _col(col)
    terms = list(dict.fromkeys(terms))
    if not terms:
        return F.lit(False)
    expr = reduce(lambda a, b: a | b, [text.contains(t) for t in terms])
    return F.coalesce(expr, F.lit(False))


def contains_all(col, terms) -> Column:
    text = _col(col)
    expr = reduce(lambda a, b: a & b, [text.contains(t) for t in terms])
    return F.coalesce(expr, F.lit(False))


def strip_text(col, literal: str) -> Column:
    """Remove every occurrence of a fixed substring."""
    return F.replace(_col(col), F.lit(literal), F.lit(""))


def token(col, sep: str, i: int) -> Column:
    """The i-th (0-based) piece after splitting on a literal separator; null when absent."""
    import re
    return F.get(F.split(_col(col), re.escape(sep)), i)


def join_text(cols, sep: str) -> Column:
    return F.concat_ws(sep, *[_col(c) for c in cols])


def url_host(col) -> Column:
    """Lower-cased host of an absolute URL (``scheme://[user@]host[:port]/...``).

    Null when there is no host; any ``www.`` prefix is kept.
    """
    host = F.lower(F.regexp_extract(_col(col), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return F.when(host != "", host)
