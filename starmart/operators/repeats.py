"""Skew-tolerant operators for duplicate detection, multiset difference and row replication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import union_with_flag
from starmart.operators.dedupe import dedupe_by_key
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize
from starmart.session import shuffle_partitions

COPIES_PER_CHUNK = 10_000


def find_duplicates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all but the first row of each group with the same ``keys``. The input ``rows`` must be distinct.

    Each duplicate also gets the non-key columns of its group's first row, prefixed with ``original_``. No window is
    used, so groups can be arbitrarily skewed.
    """
    rows = materialize(rows)
    rename_map = {name: f"original_{name}" for name in rows.columns if name not in keys}
    originals_df = (
        dedupe_by_key(rows, keys, order_by, count_as="copies")
        .filter("copies > 1")
        .drop("copies")
    )
    joined_df = lookup_join(
        rows, originals_df.withColumnsRenamed(rename_map), keys, "inner"
    )
    return joined_df.filter(F.struct(*rename_map) != F.struct(*rename_map.values()))


def except_all(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Compute ``rows.exceptAll(other_df)``, generating each row's remaining duplicates across multiple tasks."""
    net_counts_df = (
        union_with_flag(rows, other_df, "_wanted")
        .groupBy(*rows.columns)
        .agg(F.sum(F.when(F.col("_wanted"), 1).otherwise(-1)).alias("_copies"))
    )
    return repeat_rows(net_counts_df, F.col("_copies"), number_as="_copy_no").select(
        *rows.columns
    )


def repeat_rows(
    rows: DataFrame, times: Column, number_as: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``times`` times, numbered from 0. Copies are generated in chunks distributed across tasks."""
    chunks_df = rows.filter(times > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), times - 1, F.lit(chunk)))
    )
    copy_numbers = F.sequence("_first", F.least(F.col("_first") + chunk, times) - 1)
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(rows.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn(number_as, F.explode(copy_numbers)).drop(
        "_first"
    )
