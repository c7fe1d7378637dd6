"""SCD Type 2 dimension history and point-in-time lookups by order date.

Order lines and facts are first deduplicated to one row per member and day, so every window partition is bounded by
the date range, regardless of how many lines a member has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.keys import all_not_null
from starmart.operators.columns import union_with_flag
from starmart.operators.dedupe import dedupe_by_key, distinct_rows
from starmart.operators.dimensions import Dimension
from starmart.operators.joins import lookup_join


def build_dimension_history(dimension: Dimension, lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from the order lines with a non-null key and order date.

    For each member and day, the attributes that sort first are used. A new version starts when they differ from those
    on the member's previous order date. Each version is valid from ``valid_from`` (inclusive) to ``valid_to``
    (exclusive), which is null for the current version.
    """
    daily_keys = [*dimension.keys, "order_date"]
    valid_df = lines.filter(all_not_null(*daily_keys)).select(
        *daily_keys, *dimension.attributes
    )
    member_window = Window.partitionBy(*dimension.keys).orderBy("order_date")
    attributes = F.struct(*dimension.attributes)
    return (
        dedupe_by_key(valid_df, daily_keys)
        .withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(member_window))
        )
        .filter("changed")
        .select(
            *dimension.keys,
            F.row_number().over(member_window).alias("version_no"),
            *dimension.attributes,
            F.col("order_date").alias("valid_from"),
            F.lead("order_date").over(member_window).alias("valid_to"),
        )
    )


def with_dimension_version(
    dimension: Dimension, fact_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Add the ``version_no`` and attributes as of each fact's date, or nulls if unmatched. The row count is preserved.

    A range join would compare each fact with every version of its member. Instead, the distinct fact dates are
    unioned with the version start dates, and the latest version is forward-filled.
    """
    join_keys = [*dimension.keys, "date_key"]
    version_starts = history_df.select(
        *dimension.keys,
        date_key("valid_from").alias("date_key"),
        F.struct("version_no", *dimension.attributes).alias("version"),
    )
    as_of_window = Window.partitionBy(*dimension.keys).orderBy("date_key", "asked")
    lookup_df = (
        union_with_flag(
            distinct_rows(fact_df, join_keys).dropna(), version_starts, "asked"
        )
        .withColumn("version", F.last("version", ignorenulls=True).over(as_of_window))
        .filter("asked AND version IS NOT NULL")
        .select(*join_keys, "version.*")
    )
    return lookup_join(fact_df, lookup_df, join_keys)
