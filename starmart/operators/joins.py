"""Null-safe joins with skew handling for hot keys."""

import operator
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import salt
from starmart.operators.frequent import find_frequent_values
from starmart.operators.sizing import (
    is_broadcast_enabled,
    is_broadcastable,
    has_generator,
)
from starmart.session import run_concurrently, shuffle_partitions

# Hot keys get one salt value per shuffle partition, up to this limit.
MAX_SALTS = 4096

# Hash tables cannot spill to disk, so limit the size requested for a broadcast or for one shuffle hash join task.
MAX_HASH_TABLE_BYTES = 128 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe ``inner``, ``left``, ``semi`` or ``anti`` join on ``keys``. Assumes few rows per key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.equal_null(key, right_key) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def find_missing_members(
    members: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The ``members``, one row per key, whose keys ``stored`` lacks.

    An anti join shuffles all of a large ``stored`` however few the members are. If their keys can be broadcast, it
    is first narrowed to those, which takes only a scan.
    """
    existing_keys = stored.select(*keys)
    if not is_broadcastable(existing_keys) and is_broadcastable(members.select(*keys)):
        existing_keys = null_safe_join(existing_keys, members, keys, "semi")
    return null_safe_join(members, existing_keys, keys, "anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`null_safe_join` that handles skew in ``df``. ``lookup_df`` must have at most a few rows per key.

    If either side is below the session's broadcast threshold, Spark chooses the join strategy. Otherwise, hot keys
    are detected in one pass and salted across tasks, with the matching lookup rows replicated for each salt.
    An exploded ``df`` has no reliable size estimate and is never broadcast. ``keys_from`` is an optional DataFrame
    with the same keys as ``df`` that is cheaper to scan.
    """
    if is_broadcastable(lookup_df):
        return null_safe_join(
            df, F.broadcast(lookup_df) if has_generator(df) else lookup_df, keys, how
        )
    if has_generator(df):
        lookup_df = lookup_df.hint("merge")
    elif is_broadcastable(df):
        return null_safe_join(df, lookup_df, keys, how)
    return _salted_join(
        df,
        lookup_df,
        keys,
        how,
        hot_key_condition(df if keys_from is None else keys_from, keys),
    )


def lookup_join_all(
    df: DataFrame,
    lookups: Mapping[tuple[str, ...], DataFrame],
    growing: Collection[tuple[str, ...]] = (),
) -> DataFrame:
    """Left join each of ``lookups`` on its keys, like :func:`lookup_join`, detecting all hot keys in one pass.

    Each shuffle join moves all of ``df`` again, so lookup tables estimated to fit in memory are broadcast, unless the
    session disables broadcasting or their keys are in ``growing`` (tables that grow in proportion to ``df``).
    The remaining tables are joined first, in the given order, while the rows are still narrow. If a table's partitions
    fit in memory, a shuffle hash join is used to avoid sorting and spilling ``df``.
    """
    spark = df.sparkSession
    keys_to_estimate = [
        keys
        for keys, lookup_df in lookups.items()
        if keys in growing or not is_broadcastable(lookup_df)
    ]
    sizes = run_concurrently(
        spark,
        (
            partial(_estimate_hash_table_bytes, lookups[keys])
            for keys in keys_to_estimate
        ),
    )
    shuffle_hints = {
        keys: (
            "shuffle_hash"
            if size <= MAX_HASH_TABLE_BYTES * shuffle_partitions(spark)
            else "merge"
        )
        for keys, size in zip(keys_to_estimate, sizes)
        if keys in growing
        or size > MAX_HASH_TABLE_BYTES
        or not is_broadcast_enabled(spark)
    }
    hot_conditions = (
        hot_key_conditions(df, list(shuffle_hints))
        if shuffle_hints and not is_broadcastable(df)
        else {}
    )
    for keys, strategy in shuffle_hints.items():
        df = _salted_join(
            df, lookups[keys].hint(strategy), keys, "left", hot_conditions.get(keys)
        )
    for keys, lookup_df in lookups.items():
        if keys not in shuffle_hints:
            df = null_safe_join(df, F.broadcast(lookup_df), keys)
    return df


def _estimate_hash_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` as a join hash table. Compressed file size is a poor proxy for this."""
    column_sizes = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) + 16
        for name in df.columns
    )
    return df.agg(F.zeroifnull(F.sum(sum(column_sizes, F.lit(32))))).first()[0]


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    if is_hot is None:
        return null_safe_join(df, lookup_df, keys, how)
    num_salts = _num_salts(df)
    # Spark cannot hash map columns, so cast them to strings first.
    hash_cols = [
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in df.dtypes
    ]
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, salt(hash_cols, F.lit(num_salts))).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _num_salts(df: DataFrame) -> int:
    return min(shuffle_partitions(df.sparkSession), MAX_SALTS)


def hot_key_condition(
    df: DataFrame, keys: Sequence[str], min_share: float | None = None
) -> Column | None:
    """Return a predicate matching keys that occur in at least ``min_share`` of the rows, or None if there are none.

    At most ``1 / min_share`` keys qualify. By default, a key is hot if it alone fills half an average shuffle partition.
    """
    return hot_key_conditions(df, [tuple(keys)], min_share).get(tuple(keys))


def hot_key_conditions(
    df: DataFrame, key_sets: Sequence[tuple[str, ...]], min_share: float | None = None
) -> dict[tuple[str, ...], Column]:
    """Return a :func:`hot_key_condition` for each of ``key_sets`` that has hot keys, in a single pass over ``df``."""
    key_hashes = [
        F.xxhash64(*(F.col(key).cast("string") for key in keys)) for keys in key_sets
    ]
    hashed_df = df.select(F.posexplode(F.array(*key_hashes)).alias("name", "value"))
    hot_hashes = defaultdict(list)
    for row in find_frequent_values(
        hashed_df, min_share or 0.5 / _num_salts(df)
    ).collect():
        hot_hashes[row.name].append(row.value)
    return {
        key_sets[index]: key_hashes[index].isin(hashes)
        for index, hashes in hot_hashes.items()
    }
