"""Market basket analysis: find items that are frequently ordered together."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import all_not_null
from starmart.operators.joins import lookup_join
from starmart.operators.pairs import find_frequent_pairs
from starmart.scratch import materialize
from starmart.session import run_concurrently

MIN_ORDERS = 3
MIN_SUPPORT = Fraction(5, 1000)


def _basket_items(order_lines: DataFrame, item_col: str) -> DataFrame:
    return (
        order_lines.filter(all_not_null("order_id", item_col))
        .select("order_id", item_col)
        .toDF("basket", "item")
    )


def _count_baskets(items: DataFrame) -> int:
    return items.select("basket").distinct().count()


def product_pairs(order_lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    raw_items = _basket_items(order_lines, "product_id")
    order_count, items = run_concurrently(
        order_lines.sparkSession,
        [lambda: _count_baskets(raw_items), lambda: materialize(raw_items.distinct())],
    )
    pairs = materialize(find_frequent_pairs(items, min_orders))
    item_counts = items.groupBy("item").count()
    enriched = pairs
    for side in ("a", "b"):
        enriched = lookup_join(
            enriched, item_counts.toDF(side, f"orders_{side}"), [side], keys_from=pairs
        )
    lift = (
        F.col("pair_orders")
        * float(order_count)
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return enriched.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    ).withColumn("lift", lift)


def frequent_subcategory_sets(
    order_lines: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Return all sub-category itemsets that reach ``min_support`` and occur in at least ``min_orders`` orders.

    Sub-categories with too few order lines to be frequent are pruned from the baskets, which bounds the basket size.
    """
    items = _basket_items(order_lines, "sub_category")
    order_count = _count_baskets(items)
    min_count = max(ceil(min_support * order_count), min_orders)
    if min_count > order_count:
        itemsets = order_lines.sparkSession.createDataFrame(
            [], "items array<string>, freq bigint"
        )
    else:
        frequent = materialize(
            items.groupBy("item").count().filter(F.col("count") >= min_count)
        )
        basket_items = F.collect_set(F.when(F.isnotnull("count"), F.col("item")))
        baskets = materialize(
            lookup_join(items, frequent, ["item"])
            .groupBy("basket")
            .agg(basket_items.alias("items"))
        )
        # Subtract half an order so floating-point error cannot change the count that FPGrowth derives from minSupport.
        itemsets = (
            FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / order_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        F.sort_array("items").alias("sub_categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / order_count).alias("support"),
    )
