"""Expressions for composite keys: null checks, ordering, surrogate keys, salting and row hashes."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName


def all_not_null(*columns: str) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def null_safe_struct(columns: Sequence[str]) -> Column:
    """Build a struct with an is-null flag before each column, so that nulls sort last and affect the hash."""
    return F.struct(*(field for name in columns for field in (F.isnull(name), name)))


def min_struct(columns: Sequence[str], where: Column | None = None) -> Column:
    """Aggregate function: return the minimum tuple of ``columns`` among rows matching ``where``, as a named struct.

    Tuples compare left to right, with strings ordered by code point and nulls last. A plain ``min`` is partially
    aggregated before the shuffle, so even a heavily skewed key shuffles only one row per task.
    """
    return F.min(
        null_safe_struct(columns)
        if where is None
        else F.when(where, null_safe_struct(columns))
    )


def encode_key(columns: Sequence[str]) -> Column:
    """Encode a composite key of string columns as one string, such that only equal keys have equal encodings.

    Spark's hash functions skip nulls, so without this ``(null, x)`` and ``(x, null)`` would collide.
    """
    parts = (
        F.coalesce(F.concat(F.length(name), F.lit(":"), name), F.lit("-"))
        for name in columns
    )
    return F.concat_ws("|", *parts)


def hashed_key(text: ColumnOrName, attempt: int = 0) -> Column:
    """Hash a string to a deterministic, non-negative 60-bit key. Each ``attempt`` produces an independent hash."""
    digest = F.md5(F.concat(text, F.lit("#" * attempt)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def salt(columns: Sequence[ColumnOrName], num_buckets: Column) -> Column:
    """Compute a salt in ``[0, num_buckets)`` from a row's values and partition id, for splitting a skewed key.

    Unlike a random salt, it is stable across task retries. Including the partition id also spreads duplicate rows.
    """
    return F.pmod(F.hash(F.spark_partition_id(), *columns), num_buckets)


def row_hash(column_types: Mapping[str, str]) -> Column:
    """Compute a SHA-256 digest to shuffle or store in place of the given columns. Numbers are hashed by value."""
    # Adding zero normalizes -0.0 to 0.0.
    values = (
        F.col(name) + 0.0 if data_type == "double" else F.col(name)
        for name, data_type in column_types.items()
    )
    return F.unhex(
        F.sha2(F.to_json(F.array(*(value.cast("string") for value in values))), 256)
    )
