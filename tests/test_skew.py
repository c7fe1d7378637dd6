"""Tests for operators that handle hot keys and skewed groups, forced onto their large-input code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.frequent import find_frequent_values
from starmart.operators.joins import find_missing_members, lookup_join
from starmart.operators.pairs import find_frequent_pairs
from starmart.operators.repeats import find_duplicates, repeat_rows, except_all
from starmart.operators.running import number_rows, with_running_aggregates
from starmart.operators.sizing import SMALL_BYTES_PER_CORE, repartition_if_small
from starmart.session import temporary_settings
from tests.support import (
    as_if_large,
    assert_same_rows,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    to_normalized_rows,
)


@pytest.fixture(autouse=True)
def large(spark):
    with as_if_large(spark):
        yield


@pytest.mark.parametrize("hot", ["k0", None, "unknown"])
def test_lookup_join_distributes_hot_key_without_losing_rows(spark, hot):
    keys = [hot if i % 2 else f"k{i}" for i in range(1200)]
    lookup = {None: -1, **{f"k{i}": i for i in range(0, 1200, 4)}}
    df = make_df(spark, "id int, key string", enumerate(keys)).coalesce(1)
    lookup_df = make_df(spark, "key string, value int", lookup.items())
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert_same_rows(
        joined_df, [(i, key, lookup.get(key)) for i, key in enumerate(keys)]
    )
    assert max_partition_fraction(joined_df) < 0.45
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "semi"),
        [row for row in enumerate(keys) if row[1] in lookup],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "anti"),
        [row for row in enumerate(keys) if row[1] not in lookup],
    )


def test_lookup_join_keeps_identical_rows_distributed(spark):
    joined_df = lookup_join(
        spark.range(800, numPartitions=32).selectExpr("0L AS id"),
        spark.range(5),
        ["id"],
        "inner",
    )
    assert joined_df.count() == 800 and max_partition_fraction(joined_df) < 0.45


def test_lookup_join_distributes_rows_differing_only_in_map_field(spark):
    df = spark.range(800, numPartitions=1).selectExpr(
        "0L AS id", "struct(map('number', id)) AS tags"
    )
    joined_df = lookup_join(df, spark.range(5), ["id"], "inner")
    assert joined_df.count() == 800 and max_partition_fraction(joined_df) < 0.45


def test_find_missing_members_broadcasts_small_member_set(spark):
    members_df = make_df(spark, "id bigint", [(None,), (1,), (-1,)])
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        missing_df = find_missing_members(members_df, spark.range(10_000), ["id"])
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(missing_df)
        assert to_normalized_rows(missing_df) == [(-1,), (None,)]


def test_finds_frequent_values_when_cardinality_exceeds_counters(spark):
    df = spark.range(60_000).selectExpr(
        "'n' AS name", "if(id % 3 = 0, NULL, if(id % 30 = 1, -1, id)) AS value"
    )
    estimated_counts = {
        value: estimate
        for _, value, estimate in find_frequent_values(df, 0.02).collect()
    }
    assert estimated_counts == pytest.approx(
        {None: 20_000, -1: 2000}, abs=0.004 * 60_000
    )


def test_running_aggregates_span_partitions_of_skewed_group(spark):
    rows = [(None if i % 4 else f"g{i % 12}", i, i * 7 % 11 - 5) for i in range(800)]
    expected, preceding = [], defaultdict(list)
    for group, position, value in rows:
        expected.append(
            (
                group,
                position,
                value,
                sum(preceding[group]),
                max(preceding[group], default=None),
            )
        )
        preceding[group].append(value)
    df = make_df(spark, "grp string, position int, value int", rows[::-1])
    value = F.col("value")
    running_df = with_running_aggregates(
        df, ["position"], {"total": value}, {"peak": value}, group_by=["grp"]
    )
    assert_same_rows(running_df, expected)
    assert max_partition_fraction(running_df) < 0.5


def test_row_numbers_are_contiguous_beyond_32_bits(spark):
    numbered_df = number_rows(spark.range(300), [-F.col("id")], "number", start=2**40)
    assert to_normalized_rows(numbered_df) == [(i, 2**40 + 299 - i) for i in range(300)]


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_when_baskets_are_split_into_blocks(spark, min_baskets):
    rng = random.Random(min_baskets)
    sizes = [40, 30, 25, 12, 9, 9, 5, *[3] * 30, 1]
    baskets = [sorted(rng.sample([f"p{i}" for i in range(40)], size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    items_df = make_df(
        spark,
        "basket int, item string",
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_same_rows(find_frequent_pairs(items_df, min_baskets, block_size=4), expected)


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    large_df = spark.range(100_000).selectExpr("'huge' AS basket", "string(id) AS item")
    small_df = make_df(
        spark,
        "basket string, item string",
        [(basket, item) for basket in "xy" for item in ("1", "2", "z")],
    )
    assert to_normalized_rows(find_frequent_pairs(large_df.union(small_df), 3)) == [
        ("1", "2", 3)
    ]


def test_connected_components_handles_chain_and_hub_across_tasks(spark):
    chain = [f"c{i}" for i in random.Random(1).sample(range(150), 150)]
    hub = ["hub", *(f"h{i}" for i in range(80))]
    edges_df = make_df(
        spark,
        "a string, b string",
        [*zip(chain, chain[1:]), *(("hub", node) for node in hub)],
    )
    nodes_df = make_df(spark, "node string", zip([*chain, *hub, "alone"]))
    components = defaultdict(set)
    for node, component in connected_components(
        nodes_df, edges_df, links_per_task=40
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=len) == [{"alone"}, set(hub), set(chain)]


def test_duplicates_reference_first_row_in_group(spark):
    df = make_df(
        spark,
        "text string, time int",
        [*((None, t) for t in (None, *range(200))), ("single", 0)],
    )
    assert_same_rows(
        find_duplicates(df, ["text"], ["time"]),
        [(None, t, 0) for t in (None, *range(1, 200))],
    )


def test_except_all_returns_multiset_difference(spark):
    left_df, right_df = (
        make_df(spark, "x string", zip(values))
        for values in (["a", "a", "a", "b", None, None], "abbc")
    )
    assert to_normalized_rows(except_all(left_df, right_df)) == [
        ("a",),
        ("a",),
        (None,),
        (None,),
    ]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        make_df(spark, "n int", [(1001,), (0,), (-1,), (None,)]),
        F.col("n"),
        "i",
        chunk=10,
    )
    assert to_normalized_rows(repeated_df) == [(1001, i) for i in range(1001)]
    assert max_partition_fraction(repeated_df) < 0.3


def test_tiny_and_large_inputs_are_not_repartitioned(spark):
    for df in (
        spark.range(10),
        spark.range(spark.sparkContext.defaultParallelism * SMALL_BYTES_PER_CORE),
    ):
        assert repartition_if_small(df) is df
