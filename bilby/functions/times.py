"""Date and time expressions. All wall clocks are UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tweet timestamps look like "Tue Jul 08 21:15:03 +0000 2014". Spark's parser has no
# day-of-week field, so the first four characters are dropped before parsing and checked apart.
TWEET_TIME_FORM = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}\z"
TWEET_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tweet_time(col) -> Column:
    """Instant of a tweet ``created_at`` text; null if the text has another form, another offset than
    +0000, or a weekday that isn't the date's."""
    c = _col(col)
    day = F.try_to_date(F.concat(F.substring(c, 5, 6), F.substring(c, 26, 5)), "MMM dd yyyy")
    return F.when(c.rlike(TWEET_TIME_FORM) & (F.dayname(day) == F.substring(c, 1, 3)),
                  F.try_to_timestamp(F.substring(c, 5, 26), F.lit(TWEET_TIME_FORMAT)))


def utc_wall_clock(ts) -> Column:
    """A timestamp shifted so that session-zone field extraction yields UTC fields."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def tweet_hour(col) -> Column:
    """UTC hour 0-23 of a tweet timestamp text."""
    return F.hour(utc_wall_clock(parse_tweet_time(col)))


def utc_date(ts) -> Column:
    return F.to_date(utc_wall_clock(ts))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.date_trunc("hour", _col(ts))


def sale_date(col="date_sold") -> Column:
    """Date in the first ten characters of a ``YYYY-MM-DD 00:00:00`` text."""
    return F.try_to_date(F.substring(_col(col), 1, 10), "yyyy-MM-dd")


def parse_time(col, fmt: str | None = None) -> Column:
    return F.try_to_timestamp(_col(col), F.lit(fmt)) if fmt else F.try_to_timestamp(_col(col))


def date_parts(col):
    """Year, month and day of a date as integers."""
    c = _col(col)
    return F.year(c), F.month(c), F.dayofmonth(c)


def date_key(col) -> Column:
    """``yyyyMMdd`` as an integer."""
    return F.date_format(_col(col), "yyyyMMdd").cast("int")


def days_since(col, origin) -> Column:
    """Elapsed days as a double."""
    return F.datediff(_col(col), _col(origin)).cast("double")


def period_start(col, grain: str) -> Column:
    """First day of the month, or the Monday on or before the date, for ``grain`` week."""
    return F.to_date(F.date_trunc(grain, _col(col)))
