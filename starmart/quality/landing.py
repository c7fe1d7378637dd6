"""Data quality checks for the raw export and landing files before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_as, to_number
from starmart.operators.records import read_records, with_header
from starmart.operators.repeats import find_duplicates
from starmart.operators.sizing import repartition_if_small
from starmart.schema import BRONZE_TYPES, MEASURE_TYPES, PARSED_TYPES


def coercion_report(extract: DataFrame) -> DataFrame:
    """Count the missing, unparseable, zero and nonzero values of each measure in an export.

    Cleaning coerces missing and unparseable values to 0, making them indistinguishable from real zeros.
    """

    def count_values(measure: str) -> Column:
        non_blank_count = F.count_if(F.trim(measure) != "")
        numeric_count = F.count(f"{measure}_value")
        zero_count = F.count_if(F.col(f"{measure}_value") == 0)
        return F.struct(
            F.lit(measure),
            F.count("*") - non_blank_count,
            non_blank_count - numeric_count,
            zero_count,
            numeric_count - zero_count,
        )

    return (
        extract.withColumns(
            {f"{measure}_value": to_number(measure) for measure in MEASURE_TYPES}
        )
        .agg(F.array(*map(count_values, MEASURE_TYPES)).alias("measures"))
        .select(F.inline("measures"))
        .toDF("measure", "missing_count", "junk_count", "zero_count", "nonzero_count")
    )


def header_layouts(files: DataFrame) -> DataFrame:
    """Return each distinct header with its file count, first and last landing times, and the columns ingest ignores."""
    ignored_columns = F.array_except("header", F.lit(list(BRONZE_TYPES)))
    layouts = with_header(files).groupBy(
        F.array_join("header", ",").alias("header"),
        "accepted",
        F.array_join(ignored_columns, ",").alias("ignored_columns"),
    )
    return layouts.agg(
        F.count("*").alias("file_count"),
        F.min("modified_at").alias("first_landed"),
        F.max("modified_at").alias("last_landed"),
    )


def find_malformed_records(files: DataFrame) -> DataFrame:
    """Return one row per error that ingest would silently accept, with the file, position and full ``record``.

    ``fault`` is ``field_count`` for a record that would be padded or truncated. Otherwise it names a column whose
    ``raw_value`` cannot be parsed and would become null.
    """

    def build_error(name: str, raw_value: Column) -> Column:
        return F.named_struct(
            F.lit("fault"), F.lit(name), F.lit("raw_value"), raw_value
        )

    parse_errors = (
        F.when(
            F.isnotnull(name) & F.isnull(parse_as(name, dtype)),
            build_error(name, F.col(name)),
        )
        for name, dtype in PARSED_TYPES.items()
    )
    field_count_error = F.array(build_error("field_count", F.lit(None).cast("string")))
    errors = F.when(
        F.col("field_count") == F.col("column_count"), F.array(*parse_errors)
    ).otherwise(field_count_error)
    records = read_records(repartition_if_small(files), list(PARSED_TYPES))
    return records.select("file_name", "record_no", F.inline(errors), "record").dropna(
        subset="fault"
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, with the original file and the delay in whole seconds.

    Contents are read once and compared by SHA-256, so only names and digests are shuffled.
    """
    digests = files.select(
        F.unhex(F.sha2("content", 256)).alias("digest"), "modified_at", "file_name"
    )
    return find_duplicates(
        digests, ["digest"], order_by=["modified_at", "file_name"]
    ).selectExpr(
        "file_name",
        "original_file_name AS original_file",
        "(unix_micros(modified_at) - unix_micros(original_modified_at)) DIV 1000000 AS delay_seconds",
    )
