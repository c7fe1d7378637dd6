"""Queries that run each batch job against a snapshot and return its output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import model
from starmart.functions.dates import utc_date
from starmart.functions.money import total_amount
from starmart.model import (
    CALENDAR_TABLE,
    CUSTOMER,
    FACT_TABLE,
    LOCATION,
    ORDER,
    PRODUCT,
    WAREHOUSE_FACT,
)
from starmart.operators.calendar import dim_date
from starmart.operators.columns import parse_text
from starmart.operators.dimensions import Dimension
from starmart.operators.joins import null_safe_join
from starmart.operators.records import read_records
from starmart.plans import (
    compaction,
    etl,
    export,
    incremental,
    ingest,
    placeholders,
    publish,
    repairs,
    star,
    withdrawal,
)
from starmart.schema import BATCH_KEY, LINE_COLUMNS, MEASURE_TYPES
from starmart.scratch import scratch_path
from starmart.snapshot import (
    EARLIER_LOAD_TIME,
    LOAD_DATE,
    LOAD_TIME,
    Snapshot,
    split_by_time,
)
from starmart.sources.extract import write_extract
from starmart.sources.lake import Lake
from starmart.sources.landing import LandingFolder
from starmart.sources.monthly import PARTITION_COLUMN, MonthlyFacts
from starmart.sources.table import Table
from starmart.sources.warehouse import FolderWarehouse

# The monthly fact table is refreshed with rows that have arrived since this cutoff.
LAST_QUARTER_START = datetime(2015, 10, 1, tzinfo=UTC)

# The delivery to withdraw arrived between this timestamp and LAST_QUARTER_START.
BAD_DELIVERY_START = datetime(2015, 7, 1, tzinfo=UTC)

# Maximum rows per appended file, so that compaction has small files to merge.
APPENDED_FILE_ROWS = 2000


def extract_to_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the raw export, write it to the landing folder as small files and return the landed records."""
    export_path = scratch_path(spark, "export")
    landing = LandingFolder(spark, scratch_path(spark, "landing"))
    write_extract(Snapshot(spark, sf_dir).extract(), export_path)
    export.land_extract(spark, export_path, landing.path, LOAD_TIME)
    columns = [*LINE_COLUMNS, "event_time"]
    return parse_text(read_records(landing.files(), columns), MEASURE_TYPES).select(
        "file_name", *columns
    )


def ingest_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full ingest of the landing folder and return the bronze table."""
    snapshot = Snapshot(spark, sf_dir)
    lake = snapshot.empty_lake()
    ingest.ingest_bronze(snapshot.landing_folder(), lake)
    return lake.bronze.read()


def ingest_new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the earlier files, run twice over all files, and return each file's load, number and record count."""
    snapshot = Snapshot(spark, sf_dir)
    lake = snapshot.empty_lake()
    for landing_source in (
        snapshot.archive(as_of=EARLIER_LOAD_TIME),
        snapshot.archive(),
        snapshot.archive(),
    ):
        ingest.ingest_new_files(landing_source, lake)
    return ingest.ingested_record_counts(lake)


def build_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an initial load of the star schema and return the facts joined to the five dimensions."""
    report = star.build_star(
        Snapshot(spark, sf_dir).lake(with_dimensions=False), LOAD_DATE
    )
    return model.join_star(report.after)


def refresh_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load bronze on top of the existing dimensions and return the row count changes for each gold table."""
    return star.build_star(Snapshot(spark, sf_dir).lake(), LOAD_DATE).changes()


def fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the gold fact table from bronze and return it."""
    snapshot = Snapshot(spark, sf_dir)
    table = snapshot.lake().gold[FACT_TABLE]
    table.replace(model.fact_sales(snapshot.lines()))
    return table.read()


def extend_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend the default date dimension to cover every year with an order and return it."""
    snapshot = Snapshot(spark, sf_dir)
    calendar = snapshot.lake().gold[CALENDAR_TABLE]
    calendar.write_if_absent(dim_date(spark))
    star.extend_calendar(calendar, snapshot.lines())
    return calendar.read()


def _merge_dimension(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    table = snapshot.lake().gold[dimension.table]
    star.load_dimension(dimension, table, snapshot.lines(), LOAD_DATE)
    return table.read()


def merge_dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new customers from bronze and return one row per ID, preserving first-load dates."""
    return _merge_dimension(Snapshot(spark, sf_dir), CUSTOMER)


def merge_dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new products from bronze and return one row per ID."""
    return _merge_dimension(Snapshot(spark, sf_dir), PRODUCT)


def merge_dim_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new locations from bronze and return one row per location, preserving existing surrogate keys."""
    return _merge_dimension(Snapshot(spark, sf_dir), LOCATION)


def merge_dim_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new orders from bronze and return one row per ID."""
    return _merge_dimension(Snapshot(spark, sf_dir), ORDER)


def upsert_products_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each product's latest attributes and return the dimension with the action taken per row."""
    snapshot = Snapshot(spark, sf_dir)
    return repairs.upsert_dimension(
        PRODUCT, snapshot.lake().gold[PRODUCT.table], snapshot.lines()
    )


def refresh_fact_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the latest facts into a table partitioned by order month and compare each partition before and after."""
    facts = model.fact_sales(Snapshot(spark, sf_dir).lines())
    history, latest = split_by_time(facts, "arrival_time", LAST_QUARTER_START)
    table = MonthlyFacts(spark, scratch_path(spark, "facts-by-month"))
    table.add_missing(history)
    # Files are listed eagerly on read, so this DataFrame does not see the second load.
    before = (
        table.read().groupBy(PARTITION_COLUMN).agg(F.count("*").alias("rows_before"))
    )
    table.add_missing(latest)
    sales = total_amount("sales_amount").alias("sales_amount")
    after = (
        table.read()
        .groupBy(PARTITION_COLUMN)
        .agg(F.count("*").alias("rows_after"), sales)
    )
    months = null_safe_join(after, before, [PARTITION_COLUMN]).fillna(
        {"rows_before": 0}
    )
    return months.selectExpr(
        PARTITION_COLUMN,
        "rows_before",
        "rows_after",
        "rows_after > rows_before AS touched",
        "sales_amount",
    )


def publish_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the gold layer to the existing warehouse and return gold, written and warehouse row counts per table."""
    snapshot = Snapshot(spark, sf_dir)
    lake = snapshot.lake()
    lake.gold[CALENDAR_TABLE].write_if_absent(dim_date(spark))
    lake.gold[FACT_TABLE].replace(model.fact_sales(snapshot.lines()))
    return publish.publish_star(lake, snapshot.warehouse())


def publish_fact_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all facts from bronze, including those already published, and return the warehouse fact table."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    warehouse.append(WAREHOUSE_FACT, model.fact_sales(snapshot.lines()))
    return warehouse.read(WAREHOUSE_FACT)


def republish_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Republish every batch in bronze and return the warehouse fact table."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    publish.republish_batches(
        model.fact_sales(snapshot.lines()), warehouse, snapshot.lake()
    )
    return warehouse.read(WAREHOUSE_FACT)


def run_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landing folder into an empty lake and warehouse and return the warehouse row counts."""
    snapshot = Snapshot(spark, sf_dir)
    return etl.run_etl(
        snapshot.landing_folder(),
        snapshot.empty_lake(),
        snapshot.empty_warehouse(),
        LOAD_DATE,
    )


def run_incremental_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two incremental loads and return the warehouse facts with their lineage."""
    snapshot = Snapshot(spark, sf_dir)
    lake = snapshot.empty_lake()
    warehouse = snapshot.empty_warehouse()
    for as_of, load_date in (
        (EARLIER_LOAD_TIME, EARLIER_LOAD_TIME.date()),
        (None, LOAD_DATE),
    ):
        incremental.run_incremental_etl(
            snapshot.archive(as_of), lake, warehouse, load_date
        )
    return warehouse.read(WAREHOUSE_FACT)


class _SimulatedOutage(RuntimeError):
    """Injected failure used to exercise ETL recovery."""


class _WarehouseWithOutage(FolderWarehouse):
    """Warehouse that accepts dimension writes but fails just before the facts are published."""

    def stored_rows(self, name: str, like: DataFrame) -> DataFrame:
        raise _SimulatedOutage(f"{name} is unreachable")


def resume_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a second run failing between publishing dimensions and facts, then resume from persisted state.

    Returns the warehouse customers with their first-load date and fact count.
    """
    snapshot = Snapshot(spark, sf_dir)
    lake = snapshot.empty_lake()
    warehouse = snapshot.empty_warehouse()
    etl.run_etl(
        snapshot.archive(as_of=EARLIER_LOAD_TIME),
        lake,
        warehouse,
        EARLIER_LOAD_TIME.date(),
    )
    try:
        etl.run_etl(
            snapshot.archive(),
            lake,
            _WarehouseWithOutage(spark, warehouse.root),
            LOAD_DATE,
        )
    except _SimulatedOutage:
        lake, warehouse = Lake(spark, lake.root), FolderWarehouse(spark, warehouse.root)
        etl.resume_etl(snapshot.archive(), lake, warehouse)
    else:
        raise RuntimeError(
            "the second run was meant to stop before it published the facts"
        )

    customers = warehouse.read(CUSTOMER.table.upper()).select(
        "customer_id", "created_date"
    )
    fact_counts = (
        warehouse.read(WAREHOUSE_FACT)
        .groupBy("customer_id")
        .agg(F.count("*").alias("fact_rows"))
    )
    return null_safe_join(customers, fact_counts, CUSTOMER.keys).fillna(
        {"fact_rows": 0}
    )


def dedupe_resent_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the bronze order lines, keeping the first arrival of each."""
    return repairs.get_first_arrivals(Snapshot(spark, sf_dir).lines())


def backfill_batch_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing batch IDs and return each bronze batch with its line count and a ``backfilled`` flag."""
    snapshot = Snapshot(spark, sf_dir)
    bronze = snapshot.empty_lake().bronze
    first_new_id = repairs.backfill_batch_ids(snapshot.lines(), bronze)
    batches = bronze.read().groupBy(*BATCH_KEY).agg(F.count("*").alias("line_count"))
    return batches.withColumn(
        "backfilled", F.coalesce(F.col("batch_id") >= first_new_id, F.lit(False))
    )


def repair_location_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve surrogate key collisions in the location dimension and return the repaired rows."""
    return repairs.repair_surrogate_keys(
        LOCATION, Snapshot(spark, sf_dir).lake().gold[LOCATION.table]
    )


def compact_warehouse_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each year's warehouse facts as small files, compact by date and return the facts with file names."""
    snapshot = Snapshot(spark, sf_dir)
    facts = snapshot.warehouse_facts()
    table = snapshot.empty_warehouse().table(WAREHOUSE_FACT)
    arrival_year = F.year(utc_date("arrival_time"))
    for year in [
        year for (year,) in facts.select(arrival_year).distinct().collect()
    ] or [None]:
        table.append(
            facts.filter(arrival_year.eqNullSafe(year)),
            f"year-{year}",
            maxRecordsPerFile=APPENDED_FILE_ROWS,
        )
    compaction.compact_by_date(table)
    return table.read().select("*", "_metadata.file_name")


def withdraw_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Withdraw one quarter's batches from a loaded warehouse and report the affected dimension members."""
    snapshot = Snapshot(spark, sf_dir)
    lake = snapshot.empty_lake()
    warehouse = snapshot.empty_warehouse()
    lake.bronze = Table(spark, lake.bronze.path, seed=snapshot.path("bronze_lines"))
    star.build_star(lake, LOAD_DATE)
    publish.publish_star(lake, warehouse)
    return withdrawal.withdraw_batches(
        lake, warehouse, BAD_DELIVERY_START, LAST_QUARTER_START
    )


def infer_missing_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add placeholder members for orphaned warehouse facts, fill them from bronze where possible and return them."""
    snapshot = Snapshot(spark, sf_dir)
    lake = snapshot.lake()
    facts = snapshot.warehouse_facts()
    placeholders.add_placeholders(lake, facts, LOAD_DATE)
    placeholders.fill_placeholders(lake)
    return placeholders.inferred_members(lake, facts)
