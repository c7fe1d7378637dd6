"""Tests for column normalization, validation and casting, and for table inspection."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from starmart.model import conform_lines
from starmart.operators import columns, inspection
from starmart.schema import BRONZE_TYPES, LINE_HEADERS, LINEAGE_TYPES
from tests.support import make_df, line, lines, to_normalized_rows


def test_select_contract_matches_normalized_names_in_any_order(spark):
    df = make_df(spark, "a string, b string, c string", [("1", "2", "3")]).toDF(
        "Extra", " SALES ", "Order.ID"
    )
    selected_df = columns.select_contract(df, ["order_id", "sales"])
    assert (selected_df.columns, to_normalized_rows(selected_df)) == (
        ["order_id", "sales"],
        [("3", "2")],
    )


def test_normalize_columns_rejects_name_collisions(spark):
    with pytest.raises(columns.ColumnError, match="repeated columns: order_id"):
        columns.normalize_columns(
            make_df(spark, "a int, b int", []).toDF("Order.ID", "order_id")
        )


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(columns.ColumnError, match="missing columns: profit, market"):
        columns.require_columns(
            lines(spark).drop("market", "profit"), list(BRONZE_TYPES)
        )


def test_coerce_numeric_maps_invalid_values_to_zero_and_unrepresentable_numbers_to_null(
    spark,
):
    raw_df = make_df(
        spark,
        "sales string, quantity string",
        [(x, x) for x in (" 7 ", "3.0", "-4.25", "3e9", "n/a", None)],
    )
    numeric_df = columns.coerce_numeric(raw_df, {"sales": "double", "quantity": "int"})
    assert numeric_df.dtypes == [("sales", "double"), ("quantity", "int")]
    assert list(map(tuple, numeric_df.collect())) == [
        (7, 7),
        (3, 3),
        (-4.25, None),
        (3e9, None),
        (0, 0),
        (0, 0),
    ]


def test_parse_temporal_accepts_string_and_timestamp_columns(spark):
    timestamp = datetime(2012, 2, 29, 10, 11, 12)
    df = make_df(
        spark,
        "a string, b timestamp, c string, d timestamp",
        [(str(timestamp), timestamp) * 2],
    )
    assert to_normalized_rows(columns.parse_temporal(df, ["a", "b"], ["c", "d"])) == [
        (timestamp.date(),) * 2 + (timestamp,) * 2
    ]


def test_conforms_bronze_from_external_writer(spark):
    bronze_df = lines(spark, line())
    external_df = bronze_df.withColumns(
        {
            name: bronze_df[name].cast("string")
            for name in ("order_date", "arrival_time")
        }
    )
    conformed_df = conform_lines(
        external_df.toDF(
            *(name.replace(".", "_") for name in LINE_HEADERS), *LINEAGE_TYPES
        )
    )
    assert (conformed_df.dtypes, to_normalized_rows(conformed_df)) == (
        bronze_df.dtypes,
        [line()],
    )


def test_cast_rename_and_constants(spark):
    renamed_df = columns.cast_rename(
        make_df(spark, "a int, b int", [(1, 2)]),
        {"y": ("b", "double"), "x": ("a", "int")},
    )
    result_df = columns.with_constants(renamed_df, {"day": date(2016, 6, 1)})
    assert result_df.dtypes == [("y", "double"), ("x", "int"), ("day", "date")]
    assert to_normalized_rows(result_df) == [(2.0, 1, date(2016, 6, 1))]


def test_union_matches_columns_by_name_and_preserves_duplicates(spark):
    left_df = make_df(spark, "a int, b int", [(1, 2)])
    right_df = make_df(spark, "b int, a int", [(2, 1)])
    assert to_normalized_rows(columns.union_by_name(left_df, right_df)) == [
        (1, 2),
        (1, 2),
    ]
    with pytest.raises(AnalysisException):
        columns.union_by_name(left_df, right_df.drop("a"))


def test_empty_and_missing_tables_have_zero_row_count(spark):
    counts_df = inspection.compare_row_counts(
        old={"a": spark.range(2)}, new={"a": spark.range(3), "b": spark.range(0)}
    )
    assert to_normalized_rows(counts_df) == [("a", 2, 3), ("b", 0, 0)]


def test_previews_and_schema_descriptions(spark):
    df = make_df(
        spark, "n int, day date", [(n, None) for n in (None, *range(9, 0, -1))]
    )
    assert [row.n for row in inspection.preview(df, 2, order_by=["n"]).collect()] == [
        1,
        2,
    ]
    assert len(inspection.sample_text(df).splitlines()) == 1 + inspection.SAMPLE_ROWS
    assert to_normalized_rows(inspection.describe_schema(df)) == [
        ("day", 2, "date"),
        ("n", 1, "int"),
    ]
