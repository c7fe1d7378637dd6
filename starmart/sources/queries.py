"""Queries that run the readers and writers against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model import PRODUCT
from starmart.operators.dimensions import derive_dimension
from starmart.operators.records import read_records
from starmart.schema import BRONZE_TYPES
from starmart.scratch import scratch_path
from starmart.snapshot import Snapshot
from starmart.sources import extract
from starmart.sources.archive import LandingArchive


def read_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the raw export through CSV. Values are preserved, except that empty strings become null."""
    path = scratch_path(spark, "export")
    extract.write_extract(Snapshot(spark, sf_dir).extract(), path)
    return extract.read_extract(spark, path)


def read_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read landing records as strings using each file's own header, along with file name and record number."""
    records = read_records(Snapshot(spark, sf_dir).landing_folder().files())
    return records.select("file_name", "record_no", *BRONZE_TYPES)


def read_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read externally written bronze for the star schema build, validating column names and parsing dates and times."""
    return Snapshot(spark, sf_dir).lake().lines()


def archive_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the landing folder to a Parquet table and return the archived files."""
    archive = LandingArchive(spark, scratch_path(spark, "archive"))
    archive.add(Snapshot(spark, sf_dir).landing_folder())
    return archive.files()


def publish_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the stored products, overwrite them with those derived from bronze, and return the warehouse table."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.empty_warehouse()
    table_name = PRODUCT.table.upper()
    warehouse.replace(table_name, snapshot.stored(PRODUCT))
    warehouse.replace(table_name, derive_dimension(PRODUCT, snapshot.lines()))
    return warehouse.read(table_name)
