"""Tests for order totals: shuffled columns and edge-case inputs."""

import re
from datetime import date
from math import inf, nan

import pytest

from starmart.reports.sales import order_totals
from tests.support import assert_same_rows, line, lines, get_physical_plan


def test_product_shuffle_excludes_sum_columns(spark):
    plan = re.sub(
        r"#\d+L?",
        "",
        get_physical_plan(order_totals(lines(spark, line(), line(product_id="P-2")))),
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+]: \[(.*)]", plan)
    assert [columns for columns in shuffle_inputs if "product_id" in columns] == [
        "order_id, product_id, count"
    ]


def test_handles_nulls_duplicates_and_edge_case_amounts(spark):
    null_fields = dict.fromkeys(
        [
            "order_date",
            "product_id",
            "ship_mode",
            "quantity",
            "sales",
            "profit",
            "shipping_cost",
        ]
    )
    duplicated_rows = [
        line(sales=1.005, profit=-0.125),
        line(
            product_id="p-1",
            ship_mode="Ground ",
            sales=nan,
            profit=inf,
            shipping_cost=-inf,
        ),
        line(product_id="", order_date=date(2011, 1, 1)),
        line(**null_fields),
        line(order_id="", **null_fields),
        line(order_id=None),
    ]
    split_order_rows = [
        line(order_id="split", ship_mode=mode)
        for mode in ("Air", "Sea", "Ground", None)
    ]
    assert_same_rows(
        order_totals(
            lines(
                spark,
                *duplicated_rows,
                *split_order_rows,
                line(order_id="single"),
                *duplicated_rows
            )
        ),
        [
            ("O-1", date(2011, 1, 1), 8, 12, 202.02, 19.74, 20.0, 3, 2),
            ("", None, 2, 0, 0.0, 0.0, 0.0, 0, 0),
            ("split", date(2012, 3, 4), 4, 8, 400.0, 40.0, 20.0, 1, 3),
            ("single", date(2012, 3, 4), 1, 2, 100.0, 10.0, 5.0, 1, 1),
        ],
    )


@pytest.mark.parametrize("rows", [[], [line(order_id=None)]])
def test_returns_no_rows_without_order_ids(spark, rows):
    assert order_totals(lines(spark, *rows)).isEmpty()
