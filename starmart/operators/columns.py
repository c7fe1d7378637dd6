"""Naming, checking and typing columns. None of these operators shuffles or starts a job."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.parsing import parse_as, to_number
from starmart.schema import normalize_name


class ColumnError(ValueError):
    """A table does not have the columns that a step needs."""


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Trim and lower-case the column names, with underscores for dots. Names that become equal are an error."""
    names = [normalize_name(name) for name in rows.columns]
    if repeated := [name for name, count in Counter(names).items() if count > 1]:
        raise ColumnError(f"repeated columns: {', '.join(repeated)}")
    return rows if names == rows.columns else rows.toDF(*names)


def require_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pass ``rows`` on, or raise one error that names every missing column."""
    if missing := [name for name in names if name not in rows.columns]:
        raise ColumnError(f"missing columns: {', '.join(missing)}")
    return rows


def select_contract(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Exactly the agreed columns, in the agreed order, however ``rows`` spells and orders them."""
    return require_columns(normalize_columns(rows), names).select(*names)


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` in the column order and types of a table. Missing and surplus columns are both errors."""
    rows = require_columns(normalize_columns(rows), schema.names)
    if surplus := [name for name in rows.columns if name not in schema.names]:
        raise ColumnError(f"unexpected columns: {', '.join(surplus)}")
    return rows.to(schema)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """All rows of all frames, repeats included. Columns match by name; different sets of columns are an error."""
    return reduce(DataFrame.unionByName, frames)


def union_with_flag(marked: DataFrame, others: DataFrame, marker: str) -> DataFrame:
    """The rows of both frames, with a column ``marker`` that is true for those of the first. Absent columns are null.

    Aggregating the result compares two tables in one shuffle. Unlike in a join, each task sends one row for a key
    however hot it is, and a key that repeats on both sides multiplies nothing.
    """
    return marked.withColumn(marker, F.lit(True)).unionByName(
        others.withColumn(marker, F.lit(False)), allowMissingColumns=True
    )


def coerce_numeric(
    rows: DataFrame, types: Mapping[str, str], default: int = 0
) -> DataFrame:
    """Read text columns as numbers, with ``default`` for junk and gaps.

    A real number that does not fit an integer column becomes null, since the default would misstate it.
    """
    numbers = {}
    for name, kind in types.items():
        number = to_number(name)
        numbers[name] = F.when(number.isNull(), default).otherwise(
            number if kind == "double" else parse_as(name, kind)
        )
    return rows.withColumns(numbers)


def parse_text(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Read text columns as the given types, with null for junk. Columns that are not text stay as they are."""
    held = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: parse_as(name, kind)
            for name, kind in types.items()
            if held[name] == "string" and kind != "string"
        }
    )


def parse_temporal(
    rows: DataFrame, dates: Sequence[str] = (), timestamps: Sequence[str] = ()
) -> DataFrame:
    """Make dates and timestamps of the named columns, whether they hold text or are temporal already."""
    types = dict.fromkeys(dates, "date") | dict.fromkeys(timestamps, "timestamp")
    held = dict(rows.dtypes)
    casts = {
        name: F.col(name).cast(kind)
        for name, kind in types.items()
        if held[name] not in ("string", kind)
    }
    return parse_text(rows.withColumns(casts), types)


def with_constants(rows: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add columns that hold the same value in every row."""
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})


def cast_rename(rows: DataFrame, sources: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select the columns that ``sources`` describes as ``new name: (old name, type)``."""
    held = dict(rows.dtypes)
    typed = (
        old if held[old] == kind else F.col(old).cast(kind)
        for old, kind in sources.values()
    )
    return rows.select(*typed).toDF(*sources)
