"""Reports that join facts to dimensions.

Facts are pre-aggregated by dimension key, so a join processes a few rows per member instead of every order line.
Dimensions are deduplicated by key to avoid double-counting, and unmatched facts are grouped under null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import min_struct
from starmart.functions.money import from_cents, safe_divide, sum_or_zero, total_cents
from starmart.model import CUSTOMER, LOCATION, ORDER, PRODUCT
from starmart.operators.columns import union_with_flag
from starmart.operators.dedupe import aggregate_by_key
from starmart.operators.joins import lookup_join, null_safe_join

TRAILING_DAYS = 7

# Grain labels for the segment and category cube, indexed by Spark's grouping ID.
CUBE_GRAINS = ["both", "segment", "category", "total"]


def _subtotals() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        total_cents("sales_amount").alias("sales_cents"),
        total_cents("profit_amount").alias("profit_cents"),
    ]


def _totals() -> list[Column]:
    return [
        sum_or_zero("line_count").alias("line_count"),
        sum_or_zero("units").alias("units"),
        from_cents(sum_or_zero("sales_cents")).alias("sales_amount"),
        from_cents(sum_or_zero("profit_cents")).alias("profit_amount"),
    ]


def _with_empty_subtotal(subtotals: DataFrame) -> DataFrame:
    """Append a zero-count row, because Spark's rollup and cube omit the grand total for empty input."""
    placeholder = subtotals.sparkSession.range(1, numPartitions=1).toDF("line_count")
    return subtotals.unionByName(placeholder, allowMissingColumns=True)


def quarterly_category_sales(
    facts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate line count, units, sales and profit by year, quarter and category code.

    ``products`` must have one row per product ID.
    """
    with_quarter = lookup_join(
        facts, calendar.select("date_key", "year", "quarter"), ["date_key"]
    )
    by_product = with_quarter.groupBy("year", "quarter", "product_id").agg(
        *_subtotals()
    )
    with_category = null_safe_join(by_product, products, PRODUCT.keys)
    return with_category.groupBy("year", "quarter", "product_category_code").agg(
        *_totals()
    )


def geography_rollup(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up totals by region, country, state and city. ``depth`` is the number of levels a row is grouped by."""
    levels = ["region", "country", "state", "city"]
    by_location = facts.groupBy(*LOCATION.keys).agg(*_subtotals())
    return (
        _with_empty_subtotal(
            null_safe_join(
                by_location, LOCATION.one_row_per_key(locations), LOCATION.keys
            )
        )
        .rollup(*levels)
        .agg((len(levels) - F.bit_count(F.grouping_id())).alias("depth"), *_totals())
        .filter("line_count > 0 OR depth = 0")
        .select(
            "depth", *levels, "line_count", "units", "sales_amount", "profit_amount"
        )
    )


def segment_category_cube(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of totals and exact customer counts by segment and category. ``grain`` names the grouping set."""
    categories = PRODUCT.one_row_per_key(products).select("product_id", "category")
    by_customer = (
        lookup_join(facts, categories, PRODUCT.keys)
        .groupBy("customer_id", "category")
        .agg(*_subtotals())
    )
    grain = F.get(F.lit(CUBE_GRAINS), F.grouping_id().cast("int"))
    return (
        _with_empty_subtotal(
            null_safe_join(
                by_customer, CUSTOMER.one_row_per_key(customers), CUSTOMER.keys
            )
        )
        .cube("segment", "category")
        .agg(
            grain.alias("grain"),
            F.count_distinct("customer_id").alias("customer_count"),
            *_totals(),
        )
        .filter("line_count > 0 OR grain = 'total'")
        .select(
            "grain",
            "segment",
            "category",
            "line_count",
            "customer_count",
            "sales_amount",
            "profit_amount",
        )
    )


def shipping_by_mode_priority(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare shipping cost with sales by order priority and ship mode.

    The order dimension grows with the fact table, so the two are unioned and aggregated by order instead of joined.
    Fact rows have null order attributes and nulls sort last, so the minimum selects the dimension's attributes.
    """
    by_order = aggregate_by_key(
        union_with_flag(facts, orders, "is_fact"),
        ORDER.keys,
        min_struct(ORDER.attributes).alias("member"),
        F.count_if("is_fact").alias("line_count"),
        total_cents("sales_amount").alias("sales_cents"),
        total_cents("shipping_cost").alias("shipping_cents"),
    )
    return (
        by_order.filter("line_count > 0")
        .groupBy("member.order_priority", "member.ship_mode")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("order_id").alias("order_count"),
            from_cents(F.sum("sales_cents")).alias("sales_amount"),
            from_cents(F.sum("shipping_cents")).alias("shipping_cost"),
        )
        .withColumn("shipping_share", safe_divide("shipping_cost", "sales_amount"))
    )


def daily_sales(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the line count, sales and trailing 7-day sales for every calendar date.

    Each daily total is exploded to the dates whose trailing period includes it, which avoids an unpartitioned window.
    """
    days = calendar.select("date_key", "date", "is_weekend")
    is_same_day = F.col("days_later") == 0
    rolling_totals = (
        facts.groupBy("date_key")
        .agg(F.count("*").alias("lines"), total_cents("sales_amount").alias("cents"))
        .join(days, "date_key")
        .withColumn("days_later", F.explode(F.lit(list(range(TRAILING_DAYS)))))
        .groupBy(F.date_add("date", "days_later").alias("date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("lines"))).alias("line_count"),
            from_cents(F.sum(F.when(is_same_day, F.col("cents")))).alias(
                "sales_amount"
            ),
            from_cents(F.sum("cents")).alias(f"sales_{TRAILING_DAYS}_days"),
        )
    )
    return (
        days.join(rolling_totals, "date", "left")
        .select(*days.columns, *rolling_totals.columns[1:])
        .fillna(0)
    )
