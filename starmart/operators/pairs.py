"""Exact co-occurrence counts for frequent item pairs, for baskets of any size.

Generating all pairs in a large basket is quadratic, and nearly all of those pairs occur in no other basket. However,
a pair that occurs in n baskets must occur in one that is not among the n - 1 largest of either item. Each item
therefore skips its largest baskets, and only candidate pairs found elsewhere are checked against the skipped ones.
This is the prefix filtering technique from set similarity joins, and it produces no false negatives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.columns import union_by_name
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

# Approximate maximum number of items collected into one row. Larger baskets are split into blocks.
BLOCK_SIZE = 512


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the item pairs ``a`` < ``b`` that share at least ``min_baskets`` baskets, with the count in ``baskets``.

    ``items`` must contain distinct (``basket``, ``item``) rows.
    """
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    oversized_baskets = materialize(basket_sizes.filter(F.col("size") > block_size))
    if oversized_baskets.isEmpty():
        pair_counts = _count_pairs(
            _pairs_within_blocks(_collect_items(items, "basket"))
        )
    else:
        small_df = _collect_items(
            lookup_join(items, oversized_baskets, ["basket"], "anti"), "basket"
        )
        large_df = materialize(
            lookup_join(items, oversized_baskets, ["basket"], "inner")
        )
        skipped_df = materialize(_largest_baskets(large_df, min_baskets - 1))
        blocks = _split_into_blocks(
            large_df.join(skipped_df, ["basket", "item"], "anti"), block_size
        )
        candidates = materialize(
            _count_pairs(
                union_by_name(
                    _pairs_within_blocks(small_df),
                    _pairs_within_blocks(blocks),
                    _pairs_across_blocks(blocks),
                )
            )
        )
        pair_counts = _add_skipped_baskets(
            candidates, skipped_df, large_df, min_baskets
        )
    return pair_counts.filter(F.col("baskets") >= min_baskets)


def _largest_baskets(items: DataFrame, n: int) -> DataFrame:
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    return items.withColumn("place", F.row_number().over(size_window)).filter(
        F.col("place") <= n
    )


def _collect_items(items: DataFrame, *keys: str) -> DataFrame:
    return items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("members")
    )


def _split_into_blocks(items: DataFrame, block_size: int) -> DataFrame:
    num_blocks = F.ceil(F.col("size") / block_size)
    assigned_df = items.withColumns(
        {"blocks": num_blocks, "block": F.pmod(F.xxhash64("item"), num_blocks)}
    )
    return _collect_items(assigned_df, "basket", "blocks", "block")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded_df = blocks.selectExpr("members", "posexplode(members) AS (place, a)")
    return exploded_df.selectExpr(
        "a", "explode(slice(members, place + 2, size(members))) AS b"
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate item pairs across different blocks of a basket. Each pair of blocks gets its own join key."""
    replicated_df = blocks.selectExpr(
        "basket", "block", "members", "explode(sequence(0, blocks - 1)) AS other"
    )
    left = replicated_df.filter("block < other").selectExpr(
        "basket", "block AS low", "other AS high", "members AS xs"
    )
    right = replicated_df.filter("block > other").selectExpr(
        "basket", "other AS low", "block AS high", "members AS ys"
    )
    return (
        left.join(right.hint("merge"), ["basket", "low", "high"])
        .selectExpr("explode(xs) AS x", "ys")
        .selectExpr("x", "explode(ys) AS y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )


def _add_skipped_baskets(
    candidates: DataFrame, skipped_df: DataFrame, large_df: DataFrame, min_baskets: int
) -> DataFrame:
    """Add to each candidate pair's count the baskets that contain both items but were skipped for at least one."""
    skipped_by_item = skipped_df.groupBy("item").agg(F.collect_list("basket"))
    pairs = candidates
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            skipped_by_item.toDF(side, f"skipped_{side}"),
            [side],
            keys_from=candidates,
        )
    skipped_baskets = F.array_union(
        F.coalesce("skipped_a", F.array()), F.coalesce("skipped_b", F.array())
    )
    probe_df = (
        pairs.filter(F.col("baskets") + F.size(skipped_baskets) >= min_baskets)
        .withColumn("basket", F.explode_outer(skipped_baskets))
        .selectExpr(
            "a",
            "b",
            "baskets",
            "basket",
            "if(array_contains(skipped_a, basket), b, a) AS item",
        )
    )
    joined_df = lookup_join(probe_df, large_df, ["basket", "item"])
    return joined_df.groupBy("a", "b").agg(
        (F.min("baskets") + F.count("size")).alias("baskets")
    )
