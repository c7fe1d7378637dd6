"""Tests for building and refreshing the gold tables and repairing their source data."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from starmart.model import (
    CALENDAR_TABLE,
    CUSTOMER,
    FACT_TABLE,
    LOCATION,
    ORDER,
    PRODUCT,
    STAR_TABLES,
    join_star,
)
from starmart.operators import dedupe
from starmart.plans import repairs
from starmart.plans.star import build_star, extend_calendar
from starmart.schema import to_ddl
from starmart.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    data_files,
    make_df,
    line,
    lines,
    outage,
    to_normalized_rows,
)

EARLIER = date(2014, 1, 1)
LATER = date(2016, 6, 1)


def get_gold_table_locations(lake) -> dict[str, list[str]]:
    return {name: table.locations() for name, table in lake.gold.items()}


def test_refresh_rebuilds_facts_and_preserves_members_and_calendar(spark, lake):
    lake.bronze.replace(lines(spark, line(), line(customer_id="gone")))
    build_star(lake, EARLIER)
    calendar_files = data_files(lake.gold[CALENDAR_TABLE].path)
    lake.bronze.replace(
        lines(spark, line(customer_name="A New Name"), *[line(customer_id=None)] * 2)
    )
    report = build_star(Lake(spark, lake.root), LATER)

    assert (
        len(calendar_files) == 1
        and data_files(lake.gold[CALENDAR_TABLE].path) == calendar_files
    )
    assert to_normalized_rows(
        report.after[CUSTOMER.table].select(
            "customer_id", "customer_name", "created_date"
        )
    ) == [
        ("C-1", "Customer One", EARLIER),
        ("gone", "Customer One", EARLIER),
        (None, "Customer One", LATER),
    ]
    changes = {name: counts for name, *counts in report.changes().collect()}
    assert [changes[name] for name in (CUSTOMER.table, CALENDAR_TABLE, FACT_TABLE)] == [
        [2, 1, 3],
        [1826, 0, 1826],
        [2, 3, 3],
    ]
    assert (
        report.line_count
        == join_star(report.after).dropna(subset="customer_name").count()
        == 3
    )
    assert all(lake.gold[name].path in str(report) for name in STAR_TABLES)


def test_build_commits_nothing_on_staging_failure_or_corrupt_dimension(spark, lake):
    lake.bronze.replace(lines(spark, line()))
    build_star(lake)
    locations_before = get_gold_table_locations(lake)
    with outage(lake.gold[FACT_TABLE], "stage"):
        build_star(lake)
    for path in data_files(lake.gold[ORDER.table].path):
        # Simulate a corrupt Parquet file.
        path.write_text("not Parquet")
    with pytest.raises(Exception, match="footer|Checksum"):
        build_star(Lake(spark, lake.root))
    assert get_gold_table_locations(lake) == locations_before


def test_calendar_is_rewritten_only_for_out_of_range_dates(spark, lake):
    calendar = lake.gold[CALENDAR_TABLE]
    orders_df = lines(spark, line(order_date=date(2016, 1, 1)))
    lake.bronze.replace(orders_df)
    build_star(lake, widen_calendar=True)
    extend_calendar(calendar, orders_df)
    assert (calendar.read().count(), calendar.superseded()) == (1826 + 366, [])
    extend_calendar(calendar, lines(spark, line(order_date=date(2010, 12, 31))))
    assert (calendar.read().count(), len(data_files(*calendar.locations()))) == (
        365 + 1826 + 366,
        1,
    )


def test_backfill_updates_only_missing_batch_ids(spark, lake):
    early = datetime(2011, 1, 1)
    late = datetime(2015, 1, 1)
    batches = [
        (9, late, 9),
        (None, late, 11),
        (None, early, 10),
        (None, early, 10),
        (None, None, None),
    ]
    bronze_df = lines(
        spark,
        *(line(batch_id=old_id, arrival_time=time) for old_id, time, _ in batches)
    )
    assert repairs.backfill_batch_ids(bronze_df, lake.bronze) == 10
    assert_same_rows(
        lake.bronze.read(),
        [line(batch_id=new_id, arrival_time=time) for _, time, new_id in batches],
    )


def test_surrogate_key_repair_is_persisted_and_idempotent(spark, lake):
    table = lake.gold[LOCATION.table]
    table.replace(
        make_df(
            spark,
            to_ddl(LOCATION.types),
            [(city, None, "Land", "North", 0) for city in (None, "b", "a")],
        )
    )
    repaired_df = repairs.repair_surrogate_keys(LOCATION, table)
    assert to_normalized_rows(repaired_df.select("city", "rekeyed")) == [
        ("a", False),
        ("b", True),
        (None, True),
    ]
    rerun_df = repairs.repair_surrogate_keys(LOCATION, table)
    assert rerun_df.filter("rekeyed").isEmpty()
    assert_same_rows(table.read(), repaired_df.select(*LOCATION.types))


def test_upsert_writes_result_without_action_column(spark, lake):
    table = lake.gold[PRODUCT.table]
    table.replace(
        make_df(spark, to_ddl(PRODUCT.types), [("P-1", "Old", "Old", "Old", "Old")])
    )
    repairs.upsert_dimension(PRODUCT, table, lines(spark, line()))
    assert to_normalized_rows(table.read()) == [
        ("P-1", "Desk", "Office Goods", "Tables", "Office_Goods")
    ]
    with pytest.raises(ValueError, match=CUSTOMER.table):
        repairs.upsert_dimension(CUSTOMER, lake.gold[CUSTOMER.table], lines(spark))


def test_dedupe_compares_full_rows_only_for_candidate_duplicates(spark):
    lines_df = lines(
        spark,
        *(line(quantity=quantity) for quantity in range(50)),
        line(quantity=7, batch_id=-1)
    )
    with patch.object(
        dedupe, "aggregate_by_key", wraps=dedupe.aggregate_by_key
    ) as aggregate_spy:
        deduped_rows = repairs.get_first_arrivals(lines_df).collect()
    assert aggregate_spy.call_args.args[0].count() == 2
    assert sorted(row.quantity for row in deduped_rows) == list(range(50))
    assert [
        (row.quantity, row.batch_id, row.copies)
        for row in deduped_rows
        if row.copies != 1
    ] == [(7, -1, 2)]


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_dedupe_is_exact_despite_hash_collisions_and_saturated_filter(
    spark, filter_words
):
    edge_cases = [
        ("x", None, 1.0),
        (None, "x", 1.0),
        ("z", "", 0.0),
        ("z", "", -0.0),
        ("alone", "", -0.0),
    ]
    keys = [
        *edge_cases,
        *[(None, None, None), ("", "", float("nan"))] * 2,
        *((str(i % 90), "", 1.0) for i in range(150)),
    ]
    df = make_df(
        spark,
        "a string, b string, c double, time int",
        [(*key, -i) for i, key in enumerate(keys)],
    )
    with patch.object(dedupe, "FILTER_WORDS", filter_words):
        actual_df = dedupe.dedupe_sparse_duplicates(
            df, ["a", "b", "c"], ["time"], "copies"
        )
    expected_df = dedupe.dedupe_by_key(df, ["a", "b", "c"], ["time"], "copies")
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
