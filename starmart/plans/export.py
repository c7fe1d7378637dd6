"""Clean a raw extract and write it to the landing folder in batches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.columns import coerce_numeric, select_contract, with_constants
from starmart.operators.sizing import repartition_if_small
from starmart.schema import LINE_COLUMNS, LINE_HEADERS, MEASURE_TYPES
from starmart.sources.extract import RECORDS_PER_FILE, export_batches, read_extract

# An extract with few part files gets few tasks, and writing its many small output files is far slower than reading it.
SMALL_EXPORT_BYTES_PER_CORE = 256 * 2**20


def clean_extract(extract_df: DataFrame) -> DataFrame:
    """Select the order line columns and cast the measures to numbers. Invalid or missing measures become 0."""
    return coerce_numeric(select_contract(extract_df, LINE_COLUMNS), MEASURE_TYPES)


def land_extract(
    spark: SparkSession,
    extract_path: str,
    landing_path: str,
    sent_at: datetime | None = None,
    customer_group: str = "",
    max_records: int = RECORDS_PER_FILE,
    splittable: bool = False,
) -> None:
    """Clean a CSV extract and write it to the landing folder as files of at most ``max_records`` records.

    Each record is tagged with ``customer_group`` and ``sent_at``, which defaults to the current time. If required
    columns are missing, the job fails before writing. Existing landing files are never overwritten. Set ``splittable``
    only if no field contains a line break; it allows multiple tasks to read one large part file.
    """
    extract_df = repartition_if_small(
        read_extract(spark, extract_path, splittable), SMALL_EXPORT_BYTES_PER_CORE
    )
    lines_df = clean_extract(extract_df).toDF(*LINE_HEADERS)
    metadata = {
        "simulated_customer_group": customer_group,
        "event_time": f"{sent_at or datetime.now(UTC):%Y-%m-%d %H:%M:%S}",
    }
    export_batches(with_constants(lines_df, metadata), landing_path, max_records)
