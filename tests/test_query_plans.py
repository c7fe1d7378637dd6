"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.model import ORDER, fact_sales, join_star
from starmart.operators.dimensions import merge_dimension
from starmart.operators.joins import lookup_join
from starmart.operators.records import bronze_lines
from starmart.plans.repairs import get_first_arrivals
from starmart.plans.star import build_star
from starmart.quality.star import reconcile
from starmart.reports import products, sales, star
from starmart.scratch import materialize
from starmart.session import temporary_settings
from starmart.snapshot import Snapshot
from tests.support import (
    as_if_large,
    assert_same_rows,
    make_csv_text,
    land,
    line,
    lines,
    get_physical_plan,
)


@pytest.fixture
def sample(spark, data_dir):
    with as_if_large(spark):
        yield Snapshot(spark, data_dir / "sf0.001")


def operators(df) -> list[str]:
    """Return the physical plan's operator names, from the scans up to the root."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_building_facts_from_files_needs_no_shuffle_or_python_udf(sample):
    assert set(operators(fact_sales(bronze_lines(sample.archive().files())))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
    }


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(
            lambda s: merge_dimension(ORDER, s.stored(ORDER), s.lines()), id="merge"
        ),
        pytest.param(lambda s: get_first_arrivals(s.lines()), id="first arrivals"),
        pytest.param(
            lambda s: reconcile(s.lines(), s.warehouse_facts()), id="reconcile"
        ),
        pytest.param(lambda s: ORDER.one_row_per_key(s.lines()), id="one row per key"),
    ],
)
def test_shuffles_once_after_partial_aggregation(sample, job):
    plan_nodes = operators(job(sample))
    assert plan_nodes.count("Exchange") == 1
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")


def test_dimension_scan_prunes_unused_columns(sample):
    plan = get_physical_plan(merge_dimension(ORDER, None, sample.lines()))
    assert (
        "ReadSchema: struct<order_id:string,order_priority:string,ship_mode:string>"
        in plan
    )


def test_order_dimension_is_neither_broadcast_nor_shuffled_twice(sample):
    report_df = star.shipping_by_mode_priority(
        sample.warehouse_facts(), sample.stored(ORDER)
    )
    assert [
        node for node in operators(report_df) if "Exchange" in node or "Join" in node
    ] == ["Exchange", "Exchange"]
    assert (
        "ReadSchema: struct<order_id:string,sales_amount:double,shipping_cost:double>"
        in get_physical_plan(report_df)
    )


def test_star_join_shuffles_facts_once_and_uses_sort_merge_only_as_fallback(
    spark, lake, monkeypatch
):
    lake.bronze.replace(
        lines(
            spark,
            line(),
            line(),
            line(order_id=None, customer_id=None, product_id="other"),
        )
    )
    tables = build_star(lake).after
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined_df = join_star(tables)
        plan_nodes = operators(joined_df)
        expected = joined_df.collect()
    assert (
        plan_nodes.count("ShuffledHashJoin"),
        plan_nodes.count("Exchange"),
        plan_nodes.count("Sort"),
    ) == (1, 2, 0)
    assert len(expected) == 3 and all(
        row.ship_mode and row.segment and row.category for row in expected
    )
    with as_if_large(spark):
        assert not {"Sort", "BroadcastExchange"} & set(operators(join_star(tables)))
        monkeypatch.setattr("starmart.operators.joins.MAX_HASH_TABLE_BYTES", 0)
        joined_df = join_star(tables)
        assert operators(joined_df).count("SortMergeJoin") == 5
        assert_same_rows(joined_df, expected)


def test_order_totals_avoid_expand_and_broadcast(sample):
    plan_nodes = operators(sales.order_totals(sample.lines()))
    assert not {"Expand", "BroadcastExchange"} & set(plan_nodes)
    assert plan_nodes[plan_nodes.index("ShuffledHashJoin") - 1] == "HashAggregate"


def test_top_products_applies_group_limit_before_shuffle(sample):
    report_df = products.top_products(sample.lines())
    assert "WindowGroupLimit Exchange" in " ".join(operators(report_df))
    assert "IsNotNull(order_date)" in get_physical_plan(report_df)


def test_modification_time_filter_is_pushed_down_to_file_scan(landing):
    land(landing, "a.csv", make_csv_text({}))
    recent_df = landing.files().filter(
        F.col("modified_at") >= F.timestamp_micros(F.lit(0))
    )
    assert "GreaterThanOrEqual(modificationTime" in get_physical_plan(recent_df)
    assert "content" not in get_physical_plan(recent_df.select("file_name"))


@pytest.mark.parametrize(
    ("threshold", "join"),
    [("10m", "HashJoin Inner BuildRight"), ("8k", "SortMergeJoin")],
)
def test_exploded_rows_are_not_broadcast_based_on_pre_explode_size(
    spark, threshold, join
):
    exploded_df = materialize(spark.range(10).coalesce(1)).selectExpr(
        "explode(sequence(id, 1000000)) AS key"
    )
    lookup_df = materialize(spark.range(20_000).toDF("key"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert join in get_physical_plan(
            lookup_join(exploded_df, lookup_df, ["key"], "inner", keys_from=lookup_df)
        )
