"""Deduplication operators. Each aggregates map-side before its shuffle, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import min_struct
from starmart.scratch import materialize

# Maximum number of 64-bit words in the Bloom filter of duplicate keys (about 50 MB when broadcast).
FILTER_WORDS = 2**20

FLOATS = ("float", "double")


def distinct_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating nulls as equal."""
    return rows.select(*columns).distinct()


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)``, optimized for Spark's sort-based aggregation of strings and structs.

    The sort prefix is the first eight bytes of the first key, which most IDs have in common. Grouping by a hash
    first avoids most full-row comparisons.
    """
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def dedupe_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by`` and then the remaining columns, ascending with nulls last.

    Unlike ``dropDuplicates``, the result does not depend on row order or partitioning. Null keys are treated as
    equal. If given, ``count_as`` names an added column with the number of input rows per key.
    """
    sort_cols = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    agg_df = aggregate_by_key(
        rows,
        keys,
        min_struct(sort_cols).alias("_kept"),
        F.count("*").alias(count_as or "_rows"),
    )
    columns = [name if name in keys else f"_kept.{name}" for name in rows.columns]
    return agg_df.select(*columns, count_as) if count_as else agg_df.select(*columns)


def dedupe_sparse_duplicates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_as: str
) -> DataFrame:
    """Deduplicate like :func:`dedupe_by_key`, for wide rows with few duplicates. ``rows`` must be deterministic.

    The first pass shuffles only the key hashes and builds a Bloom filter of the duplicates. Rows that miss the filter
    have unique keys and are not shuffled. The rest are compared by value, so false positives only affect performance.
    """
    hashed_df = rows.withColumn("_key", F.xxhash64(*keys))
    word_index = F.shiftrightunsigned("_key", 32) % FILTER_WORDS
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_key, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    duplicate_hashes = hashed_df.groupBy("_key").count().filter("count > 1")
    bloom_filter = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    probed_df = hashed_df.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    in_filter = F.zeroifnull("_bits").bitwiseAND(mask) == mask

    # Add zero to normalize -0.0 to 0.0, matching what groupBy does to its keys.
    float_keys = {
        name: F.col(name) + F.lit(0).cast(dtype)
        for name, dtype in rows.select(*keys).dtypes
        if dtype in FLOATS
    }
    unique_df = (
        probed_df.filter(~in_filter)
        .select(*rows.columns)
        .withColumns(float_keys | {count_as: F.lit(1).cast("bigint")})
    )
    return unique_df.union(
        dedupe_by_key(
            probed_df.filter(in_filter).select(*rows.columns), keys, order_by, count_as
        )
    )
