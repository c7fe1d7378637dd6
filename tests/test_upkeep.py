"""Failure recovery and idempotency tests for compaction, batch withdrawal and placeholder members."""

import re
from contextlib import nullcontext
from datetime import UTC, date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from starmart.model import (
    CUSTOMER,
    FACT_TABLE,
    LOCATION,
    ORDER,
    PRODUCT,
    WAREHOUSE_FACT,
    fact_sales,
)
from starmart.plans.compaction import compact_by_date
from starmart.plans.placeholders import (
    add_placeholders,
    fill_placeholders,
    inferred_members,
)
from starmart.plans.publish import publish_star, read_warehouse_tables
from starmart.plans.star import build_star
from starmart.plans.withdrawal import withdraw_batches
from tests.expectations import assert_compacted
from tests.support import (
    as_if_large,
    assert_same_rows,
    data_files,
    line,
    lines,
    outage,
    get_physical_plan,
    to_normalized_rows,
)

LOADED, LATER = date(2014, 1, 1), date(2016, 6, 1)
BAD_PERIOD = datetime(2015, 7, 1, tzinfo=UTC), datetime(2015, 10, 1, tzinfo=UTC)


def bad_line(**overrides) -> tuple:
    return line(batch_id=2, arrival_time=datetime(2015, 7, 1), **overrides)


def test_compaction_splits_skewed_date_and_preserves_append_labels(spark, warehouse):
    order_dates = (
        [date(2012, 1, 1 + i % 28) for i in range(100)]
        + [date(2012, 1, 9)] * 100
        + [None] * 10
    )
    facts_df = fact_sales(lines(spark, *(line(order_date=day) for day in order_dates)))
    table = warehouse.table(WAREHOUSE_FACT)
    table.append(facts_df, "first", maxRecordsPerFile=7)
    original_paths = table.locations()
    with outage(table, "commit"):
        compact_by_date(table, max_rows=40)
    assert (table.locations(), table.superseded()) == (original_paths, [])

    report = compact_by_date(table, max_rows=40)
    assert (
        report.rows_before == report.rows_after == 210
        and report.files_after < report.files_before
    )
    assert_compacted(table.read().select("*", "_metadata.file_name").toArrow(), 40)
    assert set(original_paths) < set(table.superseded())
    for label in ("first", "second"):
        table.append(facts_df, label)
    assert_same_rows(table.read(), facts_df.union(facts_df))


def test_withdrawal_resumes_after_failure_and_is_idempotent(spark, lake, warehouse):
    period = (datetime(2015, 7, 1, tzinfo=UTC), datetime(2015, 10, 1, tzinfo=UTC))
    bad_arrival_time = datetime(2015, 7, 1)
    valid_rows = [line(), line(), line(batch_id=None, arrival_time=None)]
    bad_rows = [
        line(batch_id=2, arrival_time=bad_arrival_time, customer_name="A Wrong Name"),
        line(batch_id=2, customer_id=None),
        line(batch_id=None, arrival_time=bad_arrival_time),
    ]
    lake.bronze.replace(lines(spark, *valid_rows, *bad_rows))
    build_star(lake, LOADED)
    publish_star(lake, warehouse)
    with outage(warehouse.table("DIM_CUSTOMER"), "commit"):
        withdraw_batches(lake, warehouse, *period)
    withdraw_batches(lake, warehouse, *period)
    files_before_rerun = data_files(lake.root) | data_files(warehouse.root)
    report_df = (
        withdraw_batches(lake, warehouse, *period)
        .filter("dimension = 'customer'")
        .drop("state", "country")
    )

    assert data_files(lake.root) | data_files(warehouse.root) == files_before_rerun
    assert to_normalized_rows(report_df) == [
        ("customer", "C-1", "changed", ["Customer One", "Household"], 2, 3),
        ("customer", None, "removed", None, 1, 0),
    ]
    assert to_normalized_rows(lake.gold[CUSTOMER.table].read()) == [
        ("C-1", "Customer One", "Household", "Retail", LOADED)
    ]
    assert_same_rows(lake.lines(), valid_rows)
    assert_same_rows(
        spark.read.parquet(*map(str, data_files(lake.path("quarantine")))), bad_rows
    )
    assert_same_rows(lake.gold[FACT_TABLE].read(), warehouse.read(WAREHOUSE_FACT))


def test_withdrawal_does_not_rescan_large_tables_per_dimension(spark, lake, warehouse):
    lake.bronze.replace(lines(spark, line(), bad_line()))
    build_star(lake, LOADED)
    publish_star(lake, warehouse)
    original_bronze_paths = lake.bronze.locations()
    with (
        patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy,
        patch.object(
            DataFrame, "collect", autospec=True, side_effect=DataFrame.collect
        ) as collect_spy,
    ):
        captured_dfs = [withdraw_batches(lake, warehouse, *BAD_PERIOD)]
    captured_dfs += [call.args[0]._df for call in write_spy.mock_calls] + [
        call.args[0] for call in collect_spy.mock_calls
    ]
    scanned_paths = [
        path
        for df in captured_dfs
        for path in re.findall(r"Location: \w+ \[file:(.*)]", get_physical_plan(df))
    ]

    def count_scans(paths: list[str]) -> int:
        return sum(map(scanned_paths.count, paths))

    assert (
        count_scans(lake.gold[FACT_TABLE].locations())
        == count_scans(warehouse.table(WAREHOUSE_FACT).locations())
        == 1
    )
    assert (
        count_scans(original_bronze_paths),
        count_scans(lake.bronze.locations()),
    ) == (3, 2)


@pytest.mark.parametrize("sizing", [nullcontext, as_if_large])
def test_withdrawal_distinguishes_null_keys_and_counts_duplicate_lines(
    spark, lake, warehouse, sizing
):
    null_keys = dict.fromkeys(
        ["order_id", "customer_id", "product_id", "city", "state", "country"]
    )
    valid_rows = [
        line(**null_keys, customer_name=None, segment=None, region=None),
        line(order_id="", state=None),
    ]
    bad_rows = [
        bad_line(**null_keys),
        bad_line(order_id="", ship_mode="Air", state="", product_name=None),
    ]
    lake.bronze.replace(lines(spark, *valid_rows * 3, *bad_rows * 2))
    build_star(lake, LOADED)
    publish_star(lake, warehouse)
    with sizing(spark):
        assert to_normalized_rows(withdraw_batches(lake, warehouse, *BAD_PERIOD)) == [
            (
                "customer",
                "C-1",
                None,
                None,
                "kept",
                ["Customer One", "Household"],
                2,
                3,
            ),
            ("customer", None, None, None, "changed", [None, None], 2, 3),
            ("location", "Town", "", "Land", "removed", None, 2, 0),
            ("location", None, None, None, "changed", [None], 2, 3),
            ("order", "", None, None, "changed", ["Routine", "Ground"], 2, 3),
            ("order", None, None, None, "kept", ["Routine", "Ground"], 2, 3),
            (
                "product",
                "P-1",
                None,
                None,
                "kept",
                ["Desk", "Office Goods", "Tables"],
                2,
                3,
            ),
            (
                "product",
                None,
                None,
                None,
                "kept",
                ["Desk", "Office Goods", "Tables"],
                2,
                3,
            ),
        ]
    assert_same_rows(lake.lines(), valid_rows * 3)


def test_withdrawal_keeps_unaffected_members_and_those_referenced_by_either_fact_table(
    spark, lake, warehouse
):
    def make_orders_df(*order_ids: str, row_factory=line, **overrides):
        return lines(
            spark,
            *(row_factory(order_id=order_id, **overrides) for order_id in order_ids),
        )

    lake.bronze.replace(
        make_orders_df("gold", "published", "unbuilt", row_factory=bad_line)
    )
    build_star(lake, LOADED)
    lake.gold[ORDER.table].append(
        ORDER.complete(
            make_orders_df("gold", "other", "other").select(*ORDER.line_columns)
        )
    )
    lake.bronze.append(make_orders_df("gold", "unbuilt", "other", ship_mode="Sea"))
    lake.gold[FACT_TABLE].append(fact_sales(make_orders_df("gold")))
    warehouse.replace(WAREHOUSE_FACT, fact_sales(make_orders_df("published")))
    report_df = withdraw_batches(lake, warehouse, *BAD_PERIOD).filter(
        "dimension = 'order'"
    )

    assert to_normalized_rows(report_df.select("member", "facts_left")) == [
        ("gold", 0),
        ("published", 1),
        ("unbuilt", 0),
    ]
    assert_same_rows(
        warehouse.read("DIM_ORDER").select("order_id", "ship_mode"),
        [*[("gold", "Sea"), ("other", "Ground")] * 2, ("published", "Ground")],
    )


def test_withdrawal_of_empty_period_leaves_rows_unchanged(spark, lake, warehouse):
    lake.bronze.replace(lines(spark, line(), line(batch_id=None, arrival_time=None)))
    expected_tables = build_star(lake, LOADED).after
    publish_star(lake, warehouse)
    assert withdraw_batches(lake, warehouse, *BAD_PERIOD).isEmpty()
    for table_name, df in read_warehouse_tables(warehouse).items():
        assert_same_rows(df, expected_tables[table_name.lower()])


def test_placeholders_are_added_once_and_filled_by_later_load(spark, lake):
    lake.bronze.replace(lines(spark, line()))
    build_star(lake, LOADED)
    facts_df = fact_sales(
        lines(spark, line(), line(customer_id=None, product_id="P-2", state=None))
    )
    with outage(lake.gold[PRODUCT.table], "commit"):
        add_placeholders(lake, facts_df, LATER)
    add_placeholders(lake, facts_df, LATER)
    lake.bronze.append(lines(spark, line(product_id="P-2")))
    fill_placeholders(lake)
    files_before_rerun = data_files(lake.root)
    add_placeholders(lake, facts_df)
    fill_placeholders(lake)

    assert data_files(lake.root) == files_before_rerun
    assert to_normalized_rows(
        inferred_members(lake, facts_df).select(
            "dimension", "member", "is_placeholder", "fact_rows"
        )
    ) == [
        ("customer", None, True, 1),
        ("location", "Town", True, 1),
        ("product", "P-2", False, 1),
    ]
    assert to_normalized_rows(lake.gold[CUSTOMER.table].read())[-1] == (
        None,
        None,
        None,
        "Retail",
        LATER,
    )
    assert to_normalized_rows(lake.gold[PRODUCT.table].read())[-1] == (
        "P-2",
        "Desk",
        "Office Goods",
        "Tables",
        "Office_Goods",
    )
    assert (
        len(
            {row.location_key for row in lake.gold[LOCATION.table].read().collect()}
            - {None}
        )
        == 2
    )
