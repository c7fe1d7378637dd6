"""Helpers for building small synthetic inputs and comparing results."""

import csv
import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schema import BRONZE_TYPES, LINE_HEADERS, to_ddl, normalize_name
from starmart.session import temporary_settings
from starmart.sources.landing import LandingFolder

DEFAULT_LINE = {
    "order_id": "O-1",
    "order_date": date(2012, 3, 4),
    "customer_id": "C-1",
    "customer_name": "Customer One",
    "product_id": "P-1",
    "product_name": "Desk",
    "sales": 100.0,
    "quantity": 2,
    "profit": 10.0,
    "discount": 0.1,
    "shipping_cost": 5.0,
    "category": "Office Goods",
    "sub_category": "Tables",
    "city": "Town",
    "state": "Shire",
    "country": "Land",
    "region": "North",
    "segment": "Household",
    "order_priority": "Routine",
    "ship_mode": "Ground",
    "year": 2012,
    "market": "M",
    "batch_id": 1,
    "arrival_time": datetime(2012, 3, 5, 6, 7, 8),
    "simulated_customer_group": "G",
    "event_time": "2012-03-05 06:00:00",
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def line(**overrides) -> tuple:
    """Build a bronze row from ``DEFAULT_LINE`` with the given column overrides."""
    return tuple((DEFAULT_LINE | overrides).values())


def lines(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, to_ddl(BRONZE_TYPES), rows)


def make_csv_text(
    *records: dict, headers: Iterable[str] = LINE_HEADERS, line_end: str = "\n"
) -> str:
    """Build CSV text from ``records``, filling unspecified fields from ``DEFAULT_LINE``."""
    rows = [
        headers,
        *(
            [(DEFAULT_LINE | record).get(normalize_name(name)) for name in headers]
            for record in records
        ),
    ]
    return "".join(csv_record(row) + line_end for row in rows)


def csv_record(fields: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def land(
    landing: LandingFolder, name: str, content: str, modified_at: datetime | None = None
) -> None:
    """Write a file to the landing folder, optionally setting its mtime (arrival time) to ``modified_at`` in UTC."""
    path = Path(landing.path, name)
    path.write_bytes(content.encode())
    if modified_at:
        os.utime(path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)


def data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails during task execution, after a write has already started."""
    return df.where("assert_true(spark_partition_id() < 0, 'planned failure') IS NULL")


@contextmanager
def outage(target: object, method: str) -> Iterator[None]:
    """Patch a method to raise an error within the block, and assert that the block raises that error."""
    with patch.object(target, method, side_effect=OSError("planned outage")):
        with pytest.raises(Exception, match="planned outage"):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def as_if_large(spark: SparkSession):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    return temporary_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def run_sql(statement: str, snapshot_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in snapshot_dir.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def to_normalized_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return sorted rows for comparison, converting timestamps to naive UTC and NaN to a string."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).replace(tzinfo=None)
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    def sort_key(value):
        return (value is None, isinstance(value, str), 0 if value is None else value)

    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        (tuple(map(normalize_value, row)) for row in result),
        key=lambda row: tuple(map(sort_key, row)),
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a relative tolerance."""
    actual_rows = to_normalized_rows(actual)
    expected_rows = to_normalized_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-13)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)
