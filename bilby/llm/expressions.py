"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` mentions it.

    Catalyst may copy a column's expression to each place that names it, and a lambda would
    then evaluate it for every element. A lambda variable is never copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_key(text: Column) -> Column:
    """128-bit key of a text: equal texts share it, and so share all work done per text."""
    return F.unhex(F.md5(text))
