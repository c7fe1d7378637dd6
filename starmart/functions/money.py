"""Exact aggregation of monetary amounts.

A sum of doubles depends on how the rows are partitioned. Amounts are therefore converted to whole cents,
summed as 38-digit decimals, and converted back only for display.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column

MAX_DOUBLE = sys.float_info.max

# Cents use up to 28 digits, leaving ten digits of headroom for sums.
AMOUNT_LIMIT = 1e26


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, and false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) <= MAX_DOUBLE, F.lit(False))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, rounding half away from zero. Null and non-finite amounts become 0.

    A finite amount with a magnitude of ``AMOUNT_LIMIT`` or more raises an error, regardless of ANSI mode.
    """
    amount = as_column(amount)
    scaled = amount * 100
    rounded = F.rint(scaled)
    # Casting to decimal is several times slower, so use it only where floating-point rounding could be wrong.
    is_safe_to_round = (F.abs(amount) < 1e9) & (F.abs(scaled - rounded) < 0.49)
    overflow = F.raise_error(
        F.concat(
            F.lit("an amount is too large to be added exactly: "), amount.cast("string")
        )
    )
    return (
        F.when(is_safe_to_round, rounded.cast("bigint").cast("decimal(28, 0)"))
        .when(
            F.abs(amount) < AMOUNT_LIMIT,
            (amount.cast("decimal(28, 2)") * 100).cast("decimal(28, 0)"),
        )
        .when(is_finite(amount), overflow)
        .otherwise(0)
    )


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to currency units."""
    return as_column(cents).cast("double") / 100


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def total_cents(amount: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the amounts after applying :func:`to_cents`."""
    return sum_or_zero(to_cents(amount))


def total_amount(amount: ColumnOrName) -> Column:
    """Aggregate function: return :func:`total_cents` in currency units."""
    return from_cents(total_cents(amount))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return F.when(
        as_column(denominator) > 0,
        F.try_divide(as_column(numerator).cast("double"), denominator),
    )


def line_totals() -> list[Column]:
    """Return the standard order line aggregates: ``line_count``, ``units``, ``sales_amount`` and ``profit_amount``."""
    return [
        F.count("*").alias("line_count"),
        sum_or_zero("quantity").alias("units"),
        total_amount("sales").alias("sales_amount"),
        total_amount("profit").alias("profit_amount"),
    ]
