"""Product ranking reports."""

from decimal import Decimal
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import all_not_null
from starmart.functions.money import from_cents, total_amount, total_cents
from starmart.operators.running import with_running_aggregates
from starmart.scratch import materialize

# Exclusive upper bounds for classes A and B, applied to the cumulative sales share of higher-ranked products.
CLASS_A_SHARE = Fraction(80, 100)
CLASS_B_SHARE = Fraction(95, 100)


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by sales per market and year. Each task shuffles only its local top ``n``."""
    rank_window = Window.partitionBy("market", "order_year").orderBy(
        F.desc("sales_amount"), "product_id"
    )
    return (
        lines.filter(all_not_null("product_id", "order_date"))
        .groupBy("market", F.year("order_date").alias("order_year"), "product_id")
        .agg(
            total_amount("sales").alias("sales_amount"),
            total_amount("profit").alias("profit_amount"),
        )
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= n)
        .select(
            "market",
            "order_year",
            "sales_rank",
            "product_id",
            "sales_amount",
            "profit_amount",
        )
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by cumulative sales share."""
    product_sales = (
        lines.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(total_cents("sales").alias("cents"))
    )
    products = materialize(product_sales.filter("cents > 0"))
    total = int(products.agg(F.sum("cents")).first()[0] or 1)

    cents = F.col("cents")
    cents_before = F.col("cents_before")
    ranked = with_running_aggregates(
        products,
        [-cents, "product_id"],
        {"products_before": F.lit(1), "cents_before": cents},
    )
    abc_class = (
        F.when(cents_before < F.lit(Decimal(ceil(total * CLASS_A_SHARE))), "A")
        .when(cents_before < F.lit(Decimal(ceil(total * CLASS_B_SHARE))), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        from_cents(cents).alias("sales_amount"),
        (F.col("products_before") + 1).alias("sales_rank"),
        ((cents_before + cents) / float(total)).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
