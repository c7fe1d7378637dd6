"""Approximate statistics from fixed-size sketches, used to size a load before it runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import null_safe_struct, all_not_null
from starmart.functions.money import sum_or_zero, total_amount
from starmart.model import LOCATION
from starmart.operators.columns import union_by_name
from starmart.operators.frequent import find_frequent_values, merge_group

# A HyperLogLog (HLL) sketch with 2 ** 15 buckets has a standard error of 0.6%.
SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Midpoint between the 1% share that must be detected and the 0.5% share that is too small to report.
HEAVY_HITTER_MIN_SHARE = 0.0075


def estimate_dimension_sizes(lines: DataFrame) -> DataFrame:
    """Count order lines and estimate distinct customers, products, orders and locations per period.

    The periods are each month, ``undated`` and ``all``. The overall estimate merges the monthly sketches, so the
    input is scanned and hashed only once.
    """
    dimension_keys = {
        "customer_count": F.col("customer_id"),
        "product_count": F.col("product_id"),
        "order_count": F.col("order_id"),
        "location_count": null_safe_struct(LOCATION.keys),
    }
    sketches = (
        lines.withColumn("merge_group", merge_group())
        .groupBy(F.trunc("order_date", "month").alias("month"), "merge_group")
        .agg(
            F.count("*").alias("line_count"),
            *(_hll_sketch(key).alias(name) for name, key in dimension_keys.items()),
        )
    )
    merge_aggs = [
        sum_or_zero("line_count").alias("line_count"),
        *(F.hll_union_agg(name).alias(name) for name in dimension_keys),
    ]
    period = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("undated"))
    monthly_sketches = sketches.groupBy(period.alias("period")).agg(*merge_aggs)
    period_sketches = union_by_name(
        monthly_sketches,
        monthly_sketches.agg(F.lit("all").alias("period"), *merge_aggs),
    )
    return period_sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in dimension_keys}
    )


def _hll_sketch(key: Column) -> Column:
    # Hash the keys first, because HLL sketches ignore empty strings as well as nulls.
    return F.hll_sketch_agg(F.when(key.isNotNull(), F.xxhash64(key)), SKETCH_BITS)


def order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Compute the order count and the approximate median and upper quantiles of order value per market."""
    orders = (
        lines.filter(all_not_null("order_id"))
        .groupBy("market", "order_id")
        .agg(total_amount("sales").alias("value"))
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy("market").agg(
        F.count("*").alias("order_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(
    lines: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find values of the string ``columns`` estimated to occur in at least ``min_share`` of all order lines."""
    values = lines.unpivot([], list(columns), "name", "value")
    return (
        find_frequent_values(values, min_share)
        .dropna(subset="value")
        .toDF("column_name", "member", "estimated_lines")
    )
