"""Recommend the unpurchased products that each customer is most likely to buy.

A purchase is modelled as two choices: the customer picks a sub-category by personal preference, then a product by
its global popularity. For customers with few purchases, the preference is smoothed towards the global prior:

    score = product buyers / (customer purchases + PRIOR)
            * (customer purchases in sub-category / total purchases in sub-category + PRIOR / total purchases)

The score is monotonic in the number of buyers within a sub-category, and also across all sub-categories that the
customer never bought from. Their best products are therefore at the top of those bestseller lists, so the exact
top n can be found without a cross join of customers and products.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import all_not_null
from starmart.model import PRODUCT
from starmart.operators.columns import union_with_flag
from starmart.operators.dedupe import distinct_rows
from starmart.operators.joins import lookup_join
from starmart.operators.repeats import repeat_rows
from starmart.operators.running import with_running_aggregates
from starmart.scratch import materialize

# Weight of the global prior, as a pseudo-count of purchases per customer.
PRIOR = 20

# Name of the bestseller list of all products. Sub-category lists are named "in <sub_category>".
OVERALL = "overall"

PURCHASE_KEY = ["customer_id", "product_id"]

# A customer with at most this many products has them collected into arrays and is scored within a single task.
MAX_COLLECTED = 250

# Approximate upper bound on the number of candidates that each such task sorts.
CANDIDATES_PER_TASK = 4_000_000


def recommend_products(
    lines: DataFrame, n: int = 10, max_gathered: int = MAX_COLLECTED
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products, with ``recommendation_rank`` and ``score``.

    Candidates far outnumber purchases, so they are generated and ranked within the customer's partition. They are
    shuffled only for customers with more than ``max_gathered`` products. That threshold does not affect the result.
    """
    valid_lines = lines.filter(all_not_null(*PURCHASE_KEY))
    products = PRODUCT.one_row_per_key(valid_lines).select("product_id", "sub_category")
    purchases = materialize(
        lookup_join(
            distinct_rows(valid_lines, PURCHASE_KEY),
            products,
            PRODUCT.keys,
            keys_from=valid_lines,
        )
    )
    total = purchases.count()
    bestsellers = _bestsellers(_explode_by_list(purchases))
    hot_keys = materialize(
        purchases.groupBy("customer_id")
        .count()
        .filter(F.col("count") > max_gathered)
        .drop("count")
    )
    regular_df, skewed_df = (
        lookup_join(purchases, hot_keys, ["customer_id"], how)
        for how in ("anti", "semi")
    )

    affinity = F.when(F.col("list") == OVERALL, 0).otherwise(
        F.col("own_there") / F.col("all_there")
    )
    score = (
        F.col("buyers") / (F.col("own") + PRIOR) * (affinity + PRIOR / max(total, 1))
    )

    # Each purchase belongs to two lists and adds at most n + 1 candidates to each.
    num_partitions = max(
        ceil(2 * (n + 1) * total / CANDIDATES_PER_TASK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    top_sellers = materialize(bestsellers.filter(F.col("place") < max_gathered + n))
    collected = _collected_candidates(
        regular_df.repartition(num_partitions, "customer_id"), top_sellers, score, n
    )
    return _top_n_candidates(collected, n).union(
        _top_n_candidates(_distributed_candidates(skewed_df, bestsellers, score, n), n)
    )


def _top_n_candidates(candidates: DataFrame, n: int) -> DataFrame:
    # The rank limit is pushed down, so each task sends only its top n rows per customer to this window.
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    ranked = candidates.select(
        "customer_id", rank.alias("recommendation_rank"), "product_id", "score"
    )
    return ranked.filter(F.col("recommendation_rank") <= n)


def _collected_candidates(
    purchases: DataFrame, top_sellers: DataFrame, score: Column, n: int
) -> DataFrame:
    """Score the top unpurchased products of each list that a customer bought from, at least ``n`` if available."""
    preferences = _customer_preferences(
        purchases, F.collect_list("product_id").alias("bought")
    )
    ranks = preferences.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("own_there") + n - 1))
    )
    candidates = lookup_join(ranks, top_sellers, ["list", "place"], "inner").filter(
        "NOT array_contains(bought, product_id)"
    )
    return candidates.groupBy(*PURCHASE_KEY).agg(F.max(score).alias("score"))


def _distributed_candidates(
    purchases: DataFrame, bestsellers: DataFrame, score: Column, n: int
) -> DataFrame:
    """Like :func:`_collected_candidates`, but distribute each customer's rows across tasks to handle skew."""
    ranks = repeat_rows(
        materialize(_customer_preferences(purchases)),
        F.col("own_there") + n,
        number_as="place",
    )
    scored = lookup_join(ranks, bestsellers, ["list", "place"], "inner").select(
        *PURCHASE_KEY, score.alias("score")
    )
    return (
        union_with_flag(purchases.select(*PURCHASE_KEY), scored, "bought")
        .groupBy(*PURCHASE_KEY)
        .agg(F.max("score").alias("score"), F.bool_or("bought").alias("bought"))
        .filter("NOT bought")
    )


def _explode_by_list(purchases: DataFrame) -> DataFrame:
    """Explode each purchase into one row for its sub-category's ``list`` and one for the overall list."""
    list_names = F.array(F.concat_ws(" ", F.lit("in"), "sub_category"), F.lit(OVERALL))
    return purchases.withColumn("list", F.explode(list_names))


def _customer_preferences(purchases: DataFrame, *aggregates: Column) -> DataFrame:
    """Count purchases per customer and ``list``, adding the customer's total and any extra ``aggregates``."""
    return (
        _explode_by_list(purchases)
        .groupBy("customer_id", "list")
        .agg(F.count("*").alias("own_there"), *aggregates)
        .withColumn("own", F.max("own_there").over(Window.partitionBy("customer_id")))
    )


def _bestsellers(exploded: DataFrame) -> DataFrame:
    """Rank the products of each ``list`` by ``buyers``, adding a zero-based ``place`` and the list's purchase total."""
    products = exploded.groupBy("list", "product_id").agg(F.count("*").alias("buyers"))
    ranked = with_running_aggregates(
        products,
        [-F.col("buyers"), "product_id"],
        {"place": F.lit(1)},
        group_by=["list"],
    )
    return materialize(
        lookup_join(
            ranked,
            exploded.groupBy("list").agg(F.count("*").alias("all_there")),
            ["list"],
        )
    )
