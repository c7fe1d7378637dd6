"""Integer date and month keys, and conversion of timestamps to UTC dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName

SECONDS_PER_DAY = 86_400


def month_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer yyyyMM key."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer yyyyMMdd key, the join key between facts and the date dimension."""
    return month_key(day) * 100 + F.dayofmonth(day)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
