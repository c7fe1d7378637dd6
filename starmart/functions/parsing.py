"""Strict parsers for string fields. Each returns null for invalid input.

Spark's built-in casts are too lenient for ingestion: they accept ``1d`` and ``NaN`` as numbers and ``2012`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column
from starmart.functions.money import MAX_DOUBLE

DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
SHORT_INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN}(?: {TIME_PATTERN})?\z"


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal in ASCII digits as a double. A sign, an exponent and surrounding spaces are allowed."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(
        number.between(-MAX_DOUBLE, MAX_DOUBLE) & text.rlike(DECIMAL_PATTERN), number
    )


def parse_integer(text: ColumnOrName, data_type: str) -> Column:
    """Parse a whole number that fits in ``data_type``: ``3.0`` becomes 3, while ``3.5`` becomes null.

    Values other than short plain integers are cast via decimal, because a double would lose precision on large ids.
    """
    text = as_column(text)
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = F.trim(text).try_cast("decimal(38, 19)")
    return (
        F.when(text.rlike(SHORT_INTEGER_PATTERN), text.try_cast(data_type))
        .when(~text.rlike(DECIMAL_PATTERN), None)
        .when(magnitude == 0, 0)
        .when(
            (magnitude >= 1) & (decimal_value % 1 == 0),
            decimal_value.try_cast(data_type),
        )
    )


def to_day(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, optionally followed by `` HH:mm:ss`` with up to six fractional digits."""
    text = as_column(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("date"))


def to_instant(text: ColumnOrName) -> Column:
    """Parse the formats accepted by :func:`to_day` as a UTC timestamp, regardless of the session time zone."""
    text = as_column(text)
    utc_text = F.concat(text, F.when(text.contains(":"), "Z").otherwise(" 00:00:00Z"))
    return F.when(text.rlike(TIMESTAMP_PATTERN), utc_text.try_cast("timestamp_ltz"))


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as ``double``, ``int``, ``bigint``, ``date`` or ``timestamp``."""
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    return {"double": to_number, "date": to_day, "timestamp": to_instant}[data_type](
        text
    )
