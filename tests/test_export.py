"""Tests for reading a raw export and landing it in batches. The malformed CSV is synthetic test data."""

import csv
import gzip
from datetime import datetime
from pathlib import Path

import pytest

from starmart.operators.columns import ColumnError
from starmart.plans.export import land_extract
from starmart.schema import LINE_HEADERS
from starmart.session import temporary_settings
from starmart.sources.extract import read_extract
from tests.odd_rows import TEXTS
from tests.support import (
    assert_same_rows,
    csv_record,
    make_csv_text,
    max_partition_fraction,
)


@pytest.fixture
def export(tmp_path):
    def write_parts(*contents: str) -> str:
        folder = tmp_path / "export"
        folder.mkdir()
        for index, content in enumerate(contents):
            (folder / f"part-{index}.csv").write_bytes(content.encode())
        return str(folder)

    return write_parts


def read_landing_tables(landing) -> dict[str, list[list[str]]]:
    tables = {}
    for path in Path(landing.path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            tables[path.name] = list(csv.reader(file))
    return tables


def test_land_extract_limits_records_per_file_and_adds_metadata_columns(
    spark, export, landing
):
    records = [{"product_name": ' Rod 12" long, red ', "sales": "n/a"}] * 450
    path = export(
        make_csv_text(
            *records, headers=["Remarks", *(f" {name} " for name in LINE_HEADERS[::-1])]
        )
    )
    land_extract(spark, path, landing.path, datetime(2016, 6, 1), customer_group="G-7")
    tables = read_landing_tables(landing).values()
    assert sorted(len(table) - 1 for table in tables) == [50, 200, 200]
    for header, first_row, *_ in tables:
        assert header == [*LINE_HEADERS, "simulated_customer_group", "event_time"]
        assert first_row[5:7] + first_row[22:] == [
            ' Rod 12" long, red ',
            "0.0",
            "G-7",
            "2016-06-01 00:00:00",
        ]


def test_land_extract_rerun_does_not_overwrite_files(spark, export, landing):
    path = export(make_csv_text({}))
    land_extract(spark, path, landing.path)
    tables_before = read_landing_tables(landing)
    land_extract(spark, path, landing.path)
    tables_after = read_landing_tables(landing)
    assert len(tables_after) == 2 and all(
        tables_after[name] == table for name, table in tables_before.items()
    )


def test_land_extract_fails_on_missing_columns_before_writing(spark, export, landing):
    path = export(
        make_csv_text(
            {},
            headers=[name for name in LINE_HEADERS if name not in ("Profit", "Market")],
        )
    )
    with pytest.raises(ColumnError, match="profit, market"):
        land_extract(spark, path, landing.path)
    assert not list(Path(landing.path).iterdir())


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_read_extract_preserves_strings_with_any_line_ending(spark, export, line_end):
    texts = [
        *TEXTS,
        "many\n\nlines, " * 500,
        '"\n"',
        'ends in a quote"\n',
        "x\r\ny",
        "x\ry",
        "x\ny",
    ]
    records = [(str(i), text, texts[-i]) for i, text in enumerate(texts)]
    content = line_end.join(map(csv_record, [("Row.No", "A", "B"), *records, ()]))
    df = read_extract(spark, export(content, "\ufeff" + content + line_end))
    assert df.columns == ["row_no", "a", "b"]
    assert_same_rows(
        df, [tuple(field or None for field in record) for record in records * 2]
    )


@pytest.mark.parametrize("splittable", [False, True])
def test_read_extract_handles_unescaped_quotes_blank_lines_and_mixed_line_endings(
    spark, export, splittable
):
    parts = [
        'id,address1\n1,24" monitor\n2,x\n',
        '\r\nid,address1\r\n3,6" nail\r\n',
        "id,address1\r4,y\r5,z",
        "",
    ]
    df = read_extract(spark, export(*parts), splittable)
    assert_same_rows(
        df, [("1", '24" monitor'), ("2", "x"), ("3", '6" nail'), ("4", "y"), ("5", "z")]
    )


def test_read_extract_splits_file_across_partitions_only_when_splittable(spark, export):
    path = export("a,b\n" + "1,2\n" * 5000)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        unsplit_df, split_df = (
            read_extract(spark, path, splittable) for splittable in (False, True)
        )
        assert (
            max_partition_fraction(unsplit_df) == 1
            and max_partition_fraction(split_df) < 0.2
        )
    assert_same_rows(split_df, unsplit_df)


def test_read_extract_handles_gzip_file_with_special_characters_in_name(
    spark, tmp_path
):
    (tmp_path / "sales [1] 5%.csv.gz").write_bytes(
        gzip.compress(b'a,b\r\n1,"x\r\ny"\r\n')
    )
    assert_same_rows(read_extract(spark, str(tmp_path)), [("1", "x\r\ny")])


def test_read_extract_rejects_mismatched_headers(spark, export):
    with pytest.raises(ValueError, match="header"):
        read_extract(spark, export("a,b\n1,2\n", "b,a\n2,1\n"))


@pytest.mark.parametrize("splittable", [False, True])
@pytest.mark.parametrize(
    "header",
    [",Order.ID,note,remark", "note,Order.ID,note,Note"],
    ids=["unnamed", "repeated"],
)
def test_read_extract_allows_unnamed_or_duplicate_extra_columns(
    spark, export, splittable, header
):
    df = read_extract(
        spark, export(f"{header}\n0,O-1,a,b\n", f"{header}\n1,O-2,c,d\n"), splittable
    )
    assert_same_rows(df.select("order_id"), [("O-1",), ("O-2",)])
    assert len(df.first()) == 4
