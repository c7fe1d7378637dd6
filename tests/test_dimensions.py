"""Tests for the date dimension and for deriving, merging and versioning dimensions."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.functions.keys import hashed_key, encode_key
from starmart.model import CUSTOMER, LOCATION, PRODUCT, fact_sales
from starmart.operators.calendar import expand_date_range, dim_date
from starmart.operators.dimensions import (
    Dimension,
    get_latest_attributes,
    merge_dimension,
    find_new_members,
)
from starmart.operators.history import build_dimension_history, with_dimension_version
from starmart.operators.surrogate import MAX_HASH_ATTEMPTS
from starmart.schema import to_ddl
from tests.support import assert_same_rows, make_df, line, lines, to_normalized_rows

EARLIER = date(2014, 1, 1)
LATER = date(2016, 6, 1)


def test_dim_date_default_range_and_attributes(spark):
    days = {row.date_key: row for row in dim_date(spark).collect()}
    assert (len(days), sum(day.is_weekend for day in days.values())) == (1826, 522)
    assert days[20110101][1:] == (
        date(2011, 1, 1),
        2011,
        1,
        1,
        "Saturday",
        7,
        52,
        1,
        True,
    )
    assert days[20110102][5:] == ("Sunday", 1, 52, 1, True)
    assert days[20121231][5:] == ("Monday", 2, 1, 4, False)
    assert days[20151231][5:] == ("Thursday", 5, 53, 4, False)


def test_date_range_expands_by_whole_years(spark):
    orders_df = lines(spark, line(order_date=date(2017, 3, 4)), line(order_date=None))
    assert expand_date_range(orders_df) == (date(2011, 1, 1), date(2017, 12, 31))
    with pytest.raises(ValueError, match="before it starts"):
        dim_date(spark, LATER, EARLIER)


TEXT = st.sampled_from([None, "", "a", "A", "\uff5e", "\U0001f600"])
CUSTOMERS = st.lists(st.tuples(TEXT, TEXT, TEXT), max_size=8)


def deduplicate_by_key(rows):
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row], reverse=True
    )
    return {row[0]: row for row in sorted_rows}


@settings(max_examples=8, deadline=None, database=None)
@given(stored=CUSTOMERS, incoming=CUSTOMERS, partitions=st.integers(1, 4))
def test_merge_preserves_stored_members_and_is_idempotent(
    spark, stored, incoming, partitions
):
    stored_rows = [(*row, "Retail", EARLIER) for row in stored]
    expected = deduplicate_by_key(
        [(*row, "Retail", LATER) for row in incoming]
    ) | deduplicate_by_key(stored_rows)
    incoming_df = make_df(
        spark, "customer_id string, customer_name string, segment string", incoming
    ).repartition(partitions)
    merged_df = merge_dimension(
        CUSTOMER,
        make_df(spark, to_ddl(CUSTOMER.types), stored_rows),
        incoming_df,
        LATER,
    )
    assert_same_rows(merged_df, expected.values())
    assert_same_rows(
        merge_dimension(CUSTOMER, merged_df, incoming_df, date(2020, 1, 1)),
        expected.values(),
    )


def test_initial_load_takes_all_attributes_from_one_row(spark):
    incoming_df = lines(
        spark,
        line(product_name="Desk", category="A a"),
        line(product_name="Chair", category="Z  z"),
    )
    assert to_normalized_rows(merge_dimension(PRODUCT, None, incoming_df)) == [
        ("P-1", "Chair", "Z  z", "Tables", "Z__z")
    ]


def test_find_new_members_uses_null_safe_key_comparison(spark):
    stored_df = make_df(
        spark, to_ddl(LOCATION.types), [("Town", None, "Land", "South", 7)]
    )
    incoming_df = lines(spark, line(state=None), line(state=""))
    assert [
        row[:4]
        for row in to_normalized_rows(
            find_new_members(LOCATION, stored_df, incoming_df)
        )
    ] == [("Town", "", "Land", "North")]


def test_new_location_avoids_surrogate_key_collisions(spark):
    incoming_df = lines(spark, line())
    hashes = incoming_df.select(
        *(
            hashed_key(encode_key(LOCATION.keys), attempt)
            for attempt in range(MAX_HASH_ATTEMPTS)
        )
    ).first()

    def get_assigned_key(used_keys):
        stored_df = make_df(
            spark,
            to_ddl(LOCATION.types),
            [(f"other {key}", None, None, None, key) for key in used_keys],
        )
        return (
            merge_dimension(LOCATION, stored_df, incoming_df)
            .filter("city = 'Town'")
            .first()
            .location_key
        )

    assert [get_assigned_key(hashes[:n]) for n in range(2)] == list(hashes[:2])
    with pytest.raises(Exception, match="no free location_key"):
        get_assigned_key(hashes)


def test_merge_supports_custom_dimension_definition(spark):
    market = Dimension(
        "market",
        ("market",),
        ("region",),
        derived={"code": "upper(region)"},
        surrogate="market_key",
    )
    merged_df = merge_dimension(
        market, None, lines(spark, line(), line(region="South"))
    )
    assert merged_df.dtypes == list(market.types.items())
    assert [row[:3] for row in to_normalized_rows(merged_df)] == [
        ("M", "North", "NORTH")
    ]


def test_latest_attributes_take_precedence_even_when_null(spark):
    stored_df = make_df(
        spark,
        to_ddl(PRODUCT.types),
        [(key, "Desk", "Office Goods", "Tables", None) for key in "abc"],
    )
    incoming_df = lines(
        spark,
        line(product_id="a", product_name=None, arrival_time=datetime(2015, 1, 1)),
        line(product_id="a"),
        line(product_id="b", product_name="Bench", arrival_time=None),
        line(product_id="b"),
        line(product_id="d"),
    )
    latest_df = get_latest_attributes(PRODUCT, stored_df, incoming_df).select(
        "product_id", "product_name", "action"
    )
    expected = [
        ("a", None, "updated"),
        ("b", "Desk", "kept"),
        ("c", "Desk", "kept"),
        ("d", "Desk", "inserted"),
    ]
    assert to_normalized_rows(latest_df) == expected


def test_fact_joins_dimension_version_effective_on_order_date(spark):
    name_history = [(2, "old"), (3, "old"), (5, "new"), (7, "old")]
    incoming_df = lines(
        spark,
        *(
            line(order_date=date(2012, 1, day), customer_name=name)
            for day, name in name_history
        ),
    )
    orders = [line(order_date=date(2012, 1, day)) for day in (1, 2, 4, 5, 5, 9)]
    fact_df = fact_sales(
        lines(spark, *orders, line(order_date=None), line(customer_id=None))
    )
    versioned_df = with_dimension_version(
        CUSTOMER, fact_df, build_dimension_history(CUSTOMER, incoming_df)
    )
    assert to_normalized_rows(
        versioned_df.select("date_key", "version_no", "customer_name")
    ) == [
        (20120101, None, None),
        (20120102, 1, "old"),
        (20120104, 1, "old"),
        (20120105, 2, "new"),
        (20120105, 2, "new"),
        (20120109, 3, "old"),
        (20120304, None, None),
        (None, None, None),
    ]
