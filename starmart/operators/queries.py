"""Individual load steps, run as read-only queries against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CUSTOMER, LOCATION, ORDER, PRODUCT
from starmart.operators import columns, dedupe, inspection
from starmart.operators.dimensions import derive_dimension, with_surrogate_key
from starmart.operators.history import build_dimension_history, with_dimension_version
from starmart.operators.records import bronze_lines
from starmart.operators.sizing import repartition_if_small
from starmart.schema import BATCH_KEY, FACT_SOURCES, LINE_COLUMNS, MEASURE_TYPES
from starmart.snapshot import LOAD_DATE, Snapshot


def select_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize and validate the extract's column names, then select the 22 order line columns in order."""
    return columns.select_contract(Snapshot(spark, sf_dir).extract(), LINE_COLUMNS)


def coerce_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the extract's order line columns with the five measures cast to numbers. Invalid values become 0."""
    return columns.coerce_numeric(select_contract(spark, sf_dir), MEASURE_TYPES)


def parse_temporal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each extract row's raw order date with its parsed date and UTC timestamp, or nulls if unparseable."""
    extract_df = Snapshot(spark, sf_dir).extract()
    raw_dates_df = extract_df.selectExpr(
        "row_no", "order_date AS written", "order_date", "order_date AS order_time"
    )
    return columns.parse_temporal(
        raw_dates_df, dates=["order_date"], timestamps=["order_time"]
    )


def stamp_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count order lines per landing file and batch, so that a fact can be traced to its source file."""
    lines_df = bronze_lines(
        repartition_if_small(Snapshot(spark, sf_dir).archive().files())
    )
    return (
        lines_df.groupBy("file_name", *BATCH_KEY)
        .count()
        .withColumnRenamed("count", "line_count")
    )


def cast_rename(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five measures of each bronze order line, cast and renamed to match the fact schema."""
    measures = {
        name: source
        for name, source in FACT_SOURCES.items()
        if source[0] in MEASURE_TYPES
    }
    return columns.cast_rename(Snapshot(spark, sf_dir).lines(), measures)


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct batch keys in bronze."""
    return dedupe.distinct_rows(Snapshot(spark, sf_dir).lines(), BATCH_KEY)


def dedupe_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the stored orders by order ID."""
    return dedupe.dedupe_by_key(Snapshot(spark, sf_dir).stored(ORDER), ORDER.keys)


def union_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer merge candidates: the union of the stored rows and those derived from bronze."""
    return columns.union_by_name(
        Snapshot(spark, sf_dir).stored(CUSTOMER), dim_customer(spark, sf_dir)
    )


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count at each pipeline stage."""
    snapshot = Snapshot(spark, sf_dir)
    return inspection.row_counts(
        {
            "source_extract": snapshot.extract(),
            "landing_files": snapshot.archive().files(),
            "bronze_lines": snapshot.lines(),
            **snapshot.stored_dimensions(),
            "warehouse_fact": snapshot.warehouse_facts(),
        }
    )


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of the warehouse facts: the first five by arrival time."""
    facts_df = Snapshot(spark, sf_dir).warehouse_facts()
    return inspection.preview(facts_df, order_by=["arrival_time", *facts_df.columns])


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every customer attribute combination in bronze as dimension rows, before merging."""
    return derive_dimension(CUSTOMER, Snapshot(spark, sf_dir).lines(), LOAD_DATE)


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every product attribute combination in bronze, with its category code."""
    return derive_dimension(PRODUCT, Snapshot(spark, sf_dir).lines())


def dim_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every location and region combination in bronze, with the location's surrogate key."""
    return derive_dimension(LOCATION, Snapshot(spark, sf_dir).lines())


def dim_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every order attribute combination in bronze as dimension rows, before merging."""
    return derive_dimension(ORDER, Snapshot(spark, sf_dir).lines())


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the effective-dated history of each customer's name and segment, which the dimension does not retain."""
    return build_dimension_history(CUSTOMER, Snapshot(spark, sf_dir).lines())


def fact_customer_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse facts with the customer's name and segment as of the order date."""
    return with_dimension_version(
        CUSTOMER,
        Snapshot(spark, sf_dir).warehouse_facts(),
        customer_history(spark, sf_dir),
    )


def fact_location_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse facts with their location surrogate keys."""
    snapshot = Snapshot(spark, sf_dir)
    return with_surrogate_key(
        LOCATION, snapshot.warehouse_facts(), snapshot.stored(LOCATION)
    )
