"""Data quality checks that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CALENDAR_TABLE, DIMENSIONS, KEY_COLUMNS
from starmart.operators.calendar import dim_date
from starmart.operators.records import check_headers
from starmart.quality import bronze, landing, star
from starmart.snapshot import Snapshot


def extract_coercion_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the measure values in the source extract that cleaning would coerce to 0."""
    return landing.coercion_report(Snapshot(spark, sf_dir).extract())


def landing_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each landing file's header and report any missing columns."""
    return check_headers(Snapshot(spark, sf_dir).archive().files().drop("modified_at"))


def landing_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report landing file header layouts over time to reveal schema drift, such as added or reordered columns."""
    return landing.header_layouts(Snapshot(spark, sf_dir).archive().files())


def landing_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write malformed landing records to the quarantine table and return their errors."""
    snapshot = Snapshot(spark, sf_dir)
    quarantine = snapshot.empty_lake().findings("quarantine")
    quarantine.replace(landing.find_malformed_records(snapshot.archive().files()))
    return quarantine.read().drop("record")


def landing_resent_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate files that were resent under a different name and would be loaded twice."""
    return landing.resent_files(Snapshot(spark, sf_dir).archive().files())


def bronze_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the bronze table: its stored schema and its row, null and distinct counts."""
    return bronze.profile(Snapshot(spark, sf_dir).read("bronze_lines"))


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the arrival delay of order lines by market and month."""
    return bronze.late_arrivals(Snapshot(spark, sf_dir).lines())


def line_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each validation rule, count the bronze order lines that parse correctly but violate it."""
    return bronze.rule_violations(Snapshot(spark, sf_dir).lines())


def resent_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find bronze batches that were resent under a new batch ID and would double-count sales in the warehouse."""
    return bronze.resent_batches(Snapshot(spark, sf_dir).lines())


def batch_number_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in the batch ID sequence across bronze and the warehouse combined."""
    snapshot = Snapshot(spark, sf_dir)
    return bronze.batch_gaps(
        snapshot.lines()
        .select("batch_id")
        .union(snapshot.warehouse_facts().select("batch_id"))
    )


def key_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find less common spellings of IDs and location names in bronze, which create duplicate dimension members."""
    return bronze.spelling_variants(Snapshot(spark, sf_dir).lines(), KEY_COLUMNS)


def dimension_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers, products, locations and orders with conflicting attributes in bronze."""
    return star.conflicts(DIMENSIONS, Snapshot(spark, sf_dir).lines())


def dimension_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored dimension members whose attributes differ from those in bronze."""
    snapshot = Snapshot(spark, sf_dir)
    return star.drift(DIMENSIONS, snapshot.stored_dimensions(), snapshot.lines())


def star_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit referential integrity between the warehouse fact table and each of the five dimensions."""
    snapshot = Snapshot(spark, sf_dir)
    return star.key_audit(
        snapshot.warehouse_facts(),
        snapshot.stored_dimensions() | {CALENDAR_TABLE: dim_date(spark)},
    )


def warehouse_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile bronze with the warehouse by batch."""
    snapshot = Snapshot(spark, sf_dir)
    return star.reconcile(snapshot.lines(), snapshot.warehouse_facts())
