"""Numeric expressions that give null instead of failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(col, type_name: str = "double") -> Column:
    return _col(col).try_cast(type_name)


def log_value(col) -> Column:
    """Base-10 logarithm of positive values; others give null."""
    c = _col(col)
    return F.when(c > 0, F.log10(c))


def weighted(col, w: float) -> Column:
    return _col(col) * F.lit(float(w))


def round_even(col, digits: int = 0) -> Column:
    """Round half to even."""
    return F.bround(_col(col), digits)


def ratio(a, b) -> Column:
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def squared_error(a, b) -> Column:
    d = _col(a) - _col(b)
    return d * d


def root(col) -> Column:
    return F.sqrt(_col(col))


def is_missing_price(col="price") -> Column:
    """A price is missing when null, NaN or zero."""
    c = _col(col)
    return c.isNull() | F.isnan(c) | (c == 0)


# Decimal places of published report figures (means, deviations, quantiles). Sums of
# floating values depend on their order, which differs between runs and engines in
# the last bits; rounding half to even at a fixed place keeps the figures stable.
REPORT_DIGITS = 6
RATIO_DIGITS = 9


def report_value(col, digits: int = REPORT_DIGITS) -> Column:
    return F.bround(_col(col), digits)
