"""Reports on orders, discounts and markets, computed directly from order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_key
from starmart.functions.keys import all_not_null
from starmart.functions.money import (
    from_cents,
    is_finite,
    line_totals,
    safe_divide,
    total_amount,
    total_cents,
)


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate ``sales_cents`` by ``market`` and ``order_month``, excluding lines with a null order date."""
    by_month = lines.filter(all_not_null("order_date")).groupBy(
        "market", month_key("order_date").alias("order_month")
    )
    return by_month.agg(total_cents("sales").alias("sales_cents"))


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly sales, year-to-date sales and year-over-year growth per market."""
    # In yyyyMM format, months in the same year differ by at most 11, and the same month a year earlier is 100 less.
    month_window = Window.partitionBy("market").orderBy("order_month")
    year_to_date_cents = F.sum("sales_cents").over(month_window.rangeBetween(-11, 0))
    prior_year_cents = F.sum("sales_cents").over(month_window.rangeBetween(-100, -100))
    return monthly_sales(lines).select(
        "market",
        "order_month",
        from_cents("sales_cents").alias("sales_amount"),
        from_cents(year_to_date_cents).alias("year_to_date"),
        from_cents(prior_year_cents).alias("prior_year_sales"),
        safe_divide(F.col("sales_cents") - prior_year_cents, prior_year_cents).alias(
            "growth"
        ),
    )


def discount_profit(lines: DataFrame) -> DataFrame:
    """Compute totals, the number of loss-making lines and margin by sub-category and discount rate.

    Null and non-finite discounts are treated as 0.
    """
    rate = F.when(is_finite("discount"), F.col("discount")).otherwise(0.0)
    is_loss = is_finite("profit") & (F.col("profit") < 0)
    return (
        lines.groupBy("sub_category", rate.alias("discount_rate"))
        .agg(*line_totals(), F.count_if(is_loss).alias("loss_lines"))
        .withColumn("margin", safe_divide("profit_amount", "sales_amount"))
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Return one row per order with its totals and its distinct product and ship mode counts.

    A distinct count shuffles the sums in the same aggregation once per distinct value, so it is used only for the
    low-cardinality ship mode. Distinct products are counted as non-null product IDs minus duplicates, so only orders
    with duplicate products need to be joined back. Both sides of the join are already partitioned by order.
    """
    lines = lines.filter(all_not_null("order_id"))
    totals = lines.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        *line_totals(),
        total_amount("shipping_cost").alias("shipping_cost"),
        F.count("product_id").alias("product_count"),
        F.count_distinct("ship_mode").alias("ship_mode_count"),
    )
    duplicates = (
        lines.filter(all_not_null("product_id"))
        .groupBy("order_id", "product_id")
        .count()
        .filter("count > 1")
    )
    duplicate_counts = duplicates.groupBy("order_id").agg(
        F.sum(F.col("count") - 1).alias("repeats")
    )
    return (
        totals.join(duplicate_counts.hint("shuffle_hash"), "order_id", "left")
        .withColumn("product_count", F.col("product_count") - F.zeroifnull("repeats"))
        .drop("repeats")
    )
