"""Running totals and ranks over a whole table, or over groups of any size.

Spark processes each window partition in a single task. To avoid that bottleneck, rows are range-partitioned evenly,
the window runs within each partition, and the result is combined with the aggregates of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.operators.joins import null_safe_join
from starmart.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``order_by`` must order a group's rows without ties. ``sums`` and ``maxima`` map each output column to the
    expression to aggregate. For a group's first row, sums are 0 and maxima are null.
    """
    maxima = maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    # Range boundaries can change between evaluations, so materialize to keep the partition IDs stable.
    ranged_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    values_df = ranged_df.withColumns({**sums, **maxima})

    # This window processes only one row per range partition in each group.
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        values_df.groupBy("_slice", *group_by)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(
            {
                f"_{name}": agg_func(name).over(offset_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .withColumn("_continued", F.count("*").over(offset_window) > 0)
        .filter("_continued")
        .drop(*agg_funcs)
    )

    local_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_df = values_df.withColumns(
        {
            name: agg_func(name).over(local_window)
            for name, agg_func in agg_funcs.items()
        }
    )
    # At most one group spans each partition boundary, so the broadcast has at most one row per partition.
    return null_safe_join(
        local_df, F.broadcast(offsets_df), ["_slice", *group_by]
    ).select(
        *df.columns,
        *((F.zeroifnull(name) + F.zeroifnull(f"_{name}")).alias(name) for name in sums),
        *(F.greatest(name, f"_{name}").alias(name) for name in maxima),
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``column``, beginning at ``start`` and ordered by ``order_by``."""
    return with_running_aggregates(df, order_by, {column: F.lit(1)}).withColumn(
        column, F.col(column) + start
    )
