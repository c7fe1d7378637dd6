"""Parse landing files into typed order lines.

The input has one row per file: ``file_name``, ``modified_at`` and ``content``. Each file includes its own header, so
parsing needs no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_text import header_names, split_fields, split_records
from starmart.operators.columns import parse_text
from starmart.schema import BATCH_KEY, BRONZE_TYPES, INGESTED_TYPES, LINE_COLUMNS


def with_header(files_df: DataFrame) -> DataFrame:
    """Add ``header``, an array of normalized column names, and the validation columns of :func:`check_headers`."""
    required_columns = F.lit(list(LINE_COLUMNS))
    checks = {
        "column_count": F.size("header"),
        "missing_columns": F.array_join(
            F.array_except(required_columns, "header"), ","
        ),
        "has_repeats": F.size(F.array_distinct("header")) < F.size("header"),
        "in_order": F.slice("header", 1, len(LINE_COLUMNS)) == required_columns,
    }
    is_accepted = (checks["missing_columns"] == "") & ~checks["has_repeats"]
    return files_df.withColumn("header", header_names("content")).withColumns(
        {**checks, "accepted": is_accepted}
    )


def check_headers(files_df: DataFrame) -> DataFrame:
    """Validate each file's header and return its metadata, the validation results and an ``accepted`` flag.

    A file is accepted if its header has every order line column and no duplicates. Column order and extra columns
    do not matter.
    """
    return with_header(files_df).drop("content", "header")


def get_rejected_files(header_checks_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``modified_at`` and ``reason`` for each file rejected by :func:`check_headers`."""
    missing_columns = F.regexp_replace("missing_columns", ",", ", ")
    errors = F.concat_ws(
        "; ",
        F.when(
            missing_columns != "", F.concat(F.lit("missing columns: "), missing_columns)
        ),
        F.when(F.col("has_repeats"), "repeated column names"),
    )
    reason = F.when(F.col("column_count") == 0, "no header").otherwise(errors)
    # Use explode because a filter would be pushed below the header projection, re-parsing the header for every check.
    rejection_reason = F.explode(F.when(~F.col("accepted"), F.array(reason)))
    return header_checks_df.select(
        "file_name", "modified_at", rejection_reason.alias("reason")
    )


def read_records(
    files_df: DataFrame, columns: Sequence[str] = tuple(BRONZE_TYPES)
) -> DataFrame:
    """Parse accepted files into one row per record, with ``columns`` as strings resolved by each file's header.

    Fields that are empty or missing from the header or record are null. Each row also has the raw ``record``, its
    1-based ``record_no`` and its ``field_count``; the file-level columns from :func:`check_headers`; and
    ``has_batch_id`` and ``has_arrival_time``, which indicate whether the header contains those columns.
    """
    field_indexes = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    header_flags = {
        f"has_{name}": F.array_contains("header", name) for name in BATCH_KEY
    }
    records = F.posexplode(F.when(F.col("accepted"), split_records("content")))
    return (
        with_header(files_df)
        .withColumns({"places": field_indexes, **header_flags})
        .select("*", records.alias("record_no", "record"))
        .filter("record_no > 0")
        .withColumn("fields", split_fields("record"))
        .withColumn("field_count", F.size("fields"))
        .selectExpr(
            "*",
            *(
                f"get(fields, get(places, {i})) AS {name}"
                for i, name in enumerate(columns)
            ),
        )
        .drop("content", "header", "places", "fields")
    )


def stamp_batch(records_df: DataFrame) -> DataFrame:
    """Fill ``batch_id`` or ``arrival_time`` from file metadata for typed records whose header lacks that column.

    The arrival time is the file's modification time. The batch ID is a hash of the file name, so it is stable across
    loads regardless of other files. It is negative to avoid collisions with sequential IDs from source systems.
    """
    defaults = {"batch_id": _generated_batch_id(), "arrival_time": F.col("modified_at")}
    return records_df.withColumns(
        {
            name: F.when(F.col(f"has_{name}"), F.col(name)).otherwise(default)
            for name, default in defaults.items()
        }
    )


def _generated_batch_id() -> Column:
    return F.bitwise_not(F.shiftrightunsigned(F.xxhash64("file_name"), 1))


def shared_batch_ids(
    lines_df: DataFrame, ingested_files_df: DataFrame | None = None
) -> DataFrame:
    """Return each ``batch_id`` generated by :func:`stamp_batch` that is used by more than one file.

    ``stamped_file`` is the file the ID was generated for and ``files`` is the file count. An ID can be shared through
    a hash collision or because a file sets it explicitly. ``ingested_files_df`` holds the ``file_name`` of previously
    loaded files.
    """
    file_batches_df = lines_df.filter("batch_id < 0").select("batch_id", "file_name")
    if ingested_files_df is not None:
        file_batches_df = file_batches_df.union(
            ingested_files_df.select(_generated_batch_id(), "file_name")
        )
    is_generated = F.col("batch_id") == _generated_batch_id()
    return (
        file_batches_df.distinct()
        .groupBy("batch_id")
        .agg(
            F.max(F.when(is_generated, F.col("file_name"))).alias("stamped_file"),
            F.count("*").alias("files"),
        )
        .filter("stamped_file IS NOT NULL AND files > 1")
    )


def require_unique_batch_ids(
    lines_df: DataFrame, ingested_files_df: DataFrame | None = None
) -> None:
    """Raise ``ValueError`` if :func:`shared_batch_ids` finds a collision."""
    if collision := shared_batch_ids(lines_df, ingested_files_df).first():
        raise ValueError(
            f"{collision.stamped_file} would share its batch number with another file; rename it"
        )


def bronze_lines(files_df: DataFrame) -> DataFrame:
    """Parse accepted files into typed order lines with batch key and ``file_name``. Unparseable values become null."""
    return stamp_batch(parse_text(read_records(files_df), BRONZE_TYPES)).select(
        *INGESTED_TYPES
    )
