"""Queries that run the streaming jobs against a snapshot.

Each job first processes the data that arrived before the snapshot's earlier load, then stops. The remaining data is
then delivered and the job restarts from its checkpoint.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.model import CUSTOMER, KEY_COLUMNS, PRODUCT, WAREHOUSE_FACT
from starmart.operators.sizing import estimate_size_bytes, repartition_if_small
from starmart.schema import BATCH_KEY, INGESTED_TYPES, LINE_TYPES, MEASURE_TYPES, to_ddl
from starmart.scratch import scratch_path
from starmart.session import small_file_settings, temporary_settings
from starmart.snapshot import LOAD_DATE, Snapshot, split_by_time
from starmart.sources.table import KeyedTable, Table
from starmart.streaming import load, monitors
from starmart.streaming.runner import Checkpoint, await_all, stream_lines

# Each state partition holds the row digests for this many bytes of stored bronze data.
BYTES_PER_STATE_PARTITION = 2**30


def _replay(
    snapshot: Snapshot,
    columns: Iterable[str],
    start_query: Callable[[DataFrame, Checkpoint], StreamingQuery],
) -> None:
    """Write the given bronze ``columns`` to a source directory in two increments, running the job after each."""
    spark = snapshot.spark
    feed_path = scratch_path(spark, "feed")
    checkpoint = Checkpoint(scratch_path(spark, "checkpoint"))
    for new_lines in split_by_time(
        repartition_if_small(snapshot.lines()), "arrival_time"
    ):
        new_lines.select(*columns).write.mode("append").parquet(feed_path)
        await_all([start_query(stream_lines(spark, feed_path), checkpoint)])


def stream_ingest_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each landing file exactly once as it arrives and return the bronze table."""
    snapshot = Snapshot(spark, sf_dir)
    lake = snapshot.empty_lake()
    landing = snapshot.empty_landing_folder()
    with temporary_settings(spark, small_file_settings(spark)):
        for new_files in split_by_time(snapshot.archive().files(), "modified_at"):
            landing.restore(new_files)
            await_all(
                load.ingest_stream(
                    landing, lake, Checkpoint(lake.path("checkpoints", "ingest"))
                )
            )
    return spark.read.schema(to_ddl(INGESTED_TYPES)).parquet(lake.bronze.path)


def stream_publish_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream bronze lines into an empty warehouse and return its fact table."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.empty_warehouse()
    _replay(
        snapshot,
        [*KEY_COLUMNS, "order_date", *MEASURE_TYPES, *BATCH_KEY],
        lambda lines, checkpoint: load.publish_facts(lines, warehouse, checkpoint),
    )
    return warehouse.read(WAREHOUSE_FACT)


def stream_merge_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new members from the stream into the stored customer dimension and return it."""
    snapshot = Snapshot(spark, sf_dir)
    table = snapshot.lake().gold[CUSTOMER.table]
    _replay(
        snapshot,
        [*CUSTOMER.line_columns, "arrival_time"],
        lambda lines, checkpoint: load.merge_members(
            CUSTOMER, lines, table, checkpoint, LOAD_DATE
        ),
    )
    return table.read()


def stream_dedupe_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the stream and return the distinct order lines."""
    snapshot = Snapshot(spark, sf_dir)
    path = scratch_path(spark, "distinct-lines")
    min_partitions = estimate_size_bytes(snapshot.lines()) // BYTES_PER_STATE_PARTITION
    partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    _replay(
        snapshot,
        LINE_TYPES,
        lambda lines, checkpoint: load.dedupe_lines(
            lines, path, checkpoint, partitions
        ),
    )
    return spark.read.schema(to_ddl(LINE_TYPES)).parquet(path)


def stream_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored totals per day and market after the stream finishes."""
    totals = KeyedTable(
        spark, scratch_path(spark, "daily-sales"), monitors.DAILY_SALES_KEY
    )
    _replay(
        Snapshot(spark, sf_dir),
        [*totals.keys, "quantity", "sales", "profit"],
        lambda lines, checkpoint: monitors.track_daily_sales(lines, totals, checkpoint),
    )
    return totals.read()


def stream_feed_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stream's hourly counts of lines, batches and lines with a missing key."""
    ledger = Table(spark, scratch_path(spark, "arrivals"))
    _replay(
        Snapshot(spark, sf_dir),
        ["order_id", "order_date", "customer_id", "product_id", *BATCH_KEY],
        lambda lines, checkpoint: monitors.track_arrivals(lines, ledger, checkpoint),
    )
    return monitors.hourly_arrivals(ledger)


def stream_unknown_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customers and products referenced by the stream but missing from the stored dimensions."""
    snapshot = Snapshot(spark, sf_dir)
    dimensions = {
        dimension: snapshot.stored(dimension) for dimension in (CUSTOMER, PRODUCT)
    }
    ledger = Table(spark, scratch_path(spark, "unknown-members"))
    _replay(
        snapshot,
        ["customer_id", "product_id", "arrival_time"],
        lambda lines, checkpoint: monitors.track_unknown_members(
            lines, dimensions, ledger, checkpoint
        ),
    )
    return monitors.unknown_members(ledger)
