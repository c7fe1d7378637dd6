"""Tests for column expressions. The invalid values and malformed CSV are synthetic test data."""

import csv
import io
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.csv_text import header_names, split_fields, split_records
from starmart.functions.dates import date_key, utc_date
from starmart.functions.keys import hashed_key, encode_key, row_hash
from starmart.functions.money import safe_divide, to_cents, total_amount
from starmart.functions.parsing import parse_as
from starmart.functions.spelling import plain_spelling
from starmart.schema import to_ddl
from starmart.session import temporary_settings
from tests.odd_rows import TIMESTAMPS, NUMBERS
from tests.plain_csv import parse_value
from tests.support import assert_same_rows, make_df


def apply_column_function(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function("value")).collect()]


def as_table(text):
    return F.transform(split_records(text), split_fields)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", ["double", "int", "bigint", "date", "timestamp"])
def test_parsers_match_python_reference(spark, data_type, ansi):
    texts = [*NUMBERS, *TIMESTAMPS, "1e999999999", "9" * 400, "0" * 400 + "1", None]
    with temporary_settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        parsed_df = make_df(spark, "text string", [(text,) for text in texts]).select(
            "text", parse_as("text", data_type)
        )
        assert_same_rows(
            parsed_df.toArrow(),
            [(text, parse_value(text, data_type)) for text in texts],
        )


FIELDS = st.text(st.sampled_from('",\r\n\\ aé\U0001f600'), max_size=5)
TABLES = st.lists(st.lists(FIELDS, min_size=1, max_size=4), max_size=4)


@settings(max_examples=15, deadline=None, database=None)
@given(
    tables=st.lists(TABLES, min_size=10, max_size=20),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip_preserves_records(spark, tables, quoting):
    texts = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(table)
        texts.append(buffer.getvalue())
    expected = [
        [[field or None for field in record] for record in table] for table in tables
    ]
    assert apply_column_function(spark, as_table, "string", texts) == expected


def test_unescaped_or_unclosed_quote_does_not_merge_records(spark):
    unescaped, truncated = apply_column_function(
        spark, as_table, "string", ['12" rod,a\n6" nail,b\n', 'a,b\nc,"cut sho']
    )
    assert unescaped == [['12" rod', "a"], ['6" nail', "b"]]
    assert truncated == [["a", "b"], ["c", "cut sho"]]


def test_long_quoted_field_is_not_truncated(spark):
    assert apply_column_function(
        spark, as_table, "string", ['"' + 'a""\n' * 200_000 + '",z']
    ) == [[['a"\n' * 200_000, "z"]]]


def test_header_names_ignore_blank_lines_padding_and_bom(spark):
    texts = ['\ufeff"Order.ID",\u00a0SALES\t,\nx,y,z', "\r\n\nCity", "", "\n"]
    assert apply_column_function(spark, header_names, "string", texts) == [
        ["order_id", "sales", ""],
        ["city"],
        [],
        [],
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(mills=st.lists(st.integers(-(10**14), 10**14), min_size=30))
def test_to_cents_matches_decimal_half_up_rounding(spark, mills):
    amounts = [Decimal(mill) / 1000 for mill in [*mills, 1005, -1005, 2675]]
    expected = [int((amount * 100).quantize(1, ROUND_HALF_UP)) for amount in amounts]
    assert (
        apply_column_function(spark, to_cents, "double", map(float, amounts))
        == expected
    )


def test_total_amount_is_exact_and_ignores_null_and_non_finite_values(spark):
    assert apply_column_function(
        spark, total_amount, "double", [0.1] * 10 + [nan, inf, -inf, None]
    ) == [1.0]
    assert apply_column_function(spark, total_amount, "double", []) == [0.0]


def test_safe_divide_returns_null_unless_denominator_is_positive(spark):
    assert apply_column_function(
        spark,
        lambda denominator: safe_divide(F.lit(1), denominator),
        "double",
        [4.0, 0.0, -4.0, None],
    ) == [0.25, *[None] * 3]


def test_date_keys(spark):
    assert apply_column_function(
        spark, date_key, "date", [date(2012, 2, 29), date(999, 1, 2), None]
    ) == [20120229, 9990102, None]


def test_utc_date_ignores_session_time_zone(spark):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        dates = apply_column_function(
            spark,
            utc_date,
            "timestamp",
            [datetime(2012, 1, 1, 23), datetime(1969, 12, 31, 23, 59, 59, 5)],
        )
    assert dates == [date(2012, 1, 1), date(1969, 12, 31)]


def test_hashed_keys_remain_compatible_with_stored_tables(spark):
    expected = [
        ("São Paulo", "SP", "Brazil", 739304275118506656),
        (None, "x", "y", 839667382018678316),
        ("x", None, "y", 715030578942247829),
        ("", "x", "y", 850851762326520007),
    ]
    locations_df = make_df(
        spark,
        "city string, state string, country string",
        [row[:3] for row in expected],
    )
    assert_same_rows(
        locations_df.select("*", hashed_key(encode_key(locations_df.columns))), expected
    )


def test_row_hash_distinguishes_nulls_and_compares_numbers_by_value(spark):
    types = {"a": "string", "b": "string", "x": "double"}
    rows = [
        ("v", None, 0.0),
        ("v", None, -0.0),
        (None, "v", 0.0),
        ("v", "", 0.0),
        ("v", None, nan),
        ("v", None, None),
    ]
    digests = [
        bytes(row[0])
        for row in make_df(spark, to_ddl(types), rows).select(row_hash(types)).collect()
    ]
    assert digests[0] == digests[1]
    assert len(set(digests)) == len(rows) - 1


def test_plain_spelling_preserves_accents_and_word_boundaries(spark):
    texts = [" CAFE\u0301\u00a0 Ware\t", "café ware", "cafe ware", "caféware", None]
    assert apply_column_function(spark, plain_spelling, "string", texts) == [
        texts[1],
        *texts[1:],
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_amount_sums_large_values_exactly_or_raises(spark, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(
            spark, total_amount, "double", [1e17, 1e20, 5.0]
        ) == [pytest.approx(1.001e20, rel=1e-15)]
        assert apply_column_function(
            spark, total_amount, "double", [1e20, 5.01, -1e20]
        ) == [5.01]
        with pytest.raises(Exception, match="too large to be added exactly"):
            apply_column_function(spark, total_amount, "double", [1e26])
