"""Approximate frequent value (heavy hitter) detection in a single pass with bounded memory."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 256

# Sketch counters per reportable value. Keeps the count error below a fifth of ``min_share``.
COUNTERS_PER_VALUE = 16


def merge_group() -> Column:
    """Return a grouping key for a two-stage sketch merge, so no task receives a sketch from every input partition."""
    return F.spark_partition_id() % MERGE_GROUPS


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Find each ``value`` estimated to occur in at least ``min_share`` of the rows for its ``name``.

    Returns ``name``, ``value`` and ``estimated_rows``, with at most ``1 / min_share`` rows per name. Null counts
    as a value.
    """
    top_k = ceil(1 / min_share)
    capacity = top_k * COUNTERS_PER_VALUE
    return (
        df.withColumn("merge_group", merge_group())
        .groupBy("name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {capacity})").alias("sketch"),
            F.count("*").alias("row_count"),
        )
        .groupBy("name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            F.sum("row_count").alias("row_count"),
        )
        .selectExpr(
            "name",
            "row_count",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimated_rows)",
        )
        .filter(F.col("estimated_rows") >= min_share * F.col("row_count"))
        .drop("row_count")
    )
