"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pluck(array_col, field: str) -> Column:
    """One field from each struct of an array, order and nulls kept; null array stays null."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.transform(c, lambda s: s.getField(field))
