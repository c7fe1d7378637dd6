"""Access to snapshots: directories with a Parquet copy of each stage of a sales feed, from extract to warehouse.

The functions in each package's ``queries`` module run against a snapshot to report on it or to dry-run a job.
Snapshots are read-only: a job that writes gets a new lake and warehouse in the shared scratch directory.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.filesystem import join_path
from starmart.model import DIMENSIONS, WAREHOUSE_FACT
from starmart.operators.dimensions import Dimension
from starmart.schema import BRONZE_TYPES, FACT_TYPES, to_ddl
from starmart.scratch import scratch_path
from starmart.sources.archive import LandingArchive, RestoredFolder
from starmart.sources.lake import Lake
from starmart.sources.warehouse import FolderWarehouse

# Snapshots use a fixed load time so that results do not depend on the system clock.
LOAD_TIME = datetime(2016, 6, 1, tzinfo=UTC)
LOAD_DATE = LOAD_TIME.date()

# Stateful incremental jobs first load the data that arrived before this cutoff, and then the rest.
EARLIER_LOAD_TIME = datetime(2014, 1, 1, tzinfo=UTC)

# The first day after the last full year of orders.
YEAR_END = date(2016, 1, 1)

STORED_TABLES = {dimension: f"stored_{dimension.name}s" for dimension in DIMENSIONS}


def split_by_time(
    df: DataFrame, column: str, cutoff: datetime = EARLIER_LOAD_TIME
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows where ``column`` is null or before ``cutoff``, and the remaining rows."""
    is_earlier = F.isnull(column) | (F.col(column) < cutoff)
    return df.filter(is_earlier), df.filter(~is_earlier)


class Snapshot:
    """A read-only set of tables in ``folder``, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with the given schema, or infer the schema from its files if none is given."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def extract(self) -> DataFrame:
        """Read the raw source extract, whose columns are all strings."""
        return self.read("source_extract")

    def archive(self, as_of: datetime | None = None) -> LandingArchive:
        """Return the landing folder archive, either in full or as it was at ``as_of``."""
        return LandingArchive(self.spark, self.path("landing_files"), as_of)

    def lines(self) -> DataFrame:
        """Read the typed order lines from the bronze table."""
        return self.read("bronze_lines", to_ddl(BRONZE_TYPES))

    def stored(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table written by previous loads. It may contain duplicate keys."""
        return self.read(STORED_TABLES[dimension], to_ddl(dimension.types))

    def stored_dimensions(self) -> dict[str, DataFrame]:
        """Return the four stored dimensions, keyed by table name."""
        return {dimension.table: self.stored(dimension) for dimension in DIMENSIONS}

    def warehouse_facts(self) -> DataFrame:
        """Read the warehouse fact table in its state before the next publish."""
        return self.read("warehouse_fact", to_ddl(FACT_TYPES))

    def empty_landing_folder(self) -> RestoredFolder:
        return RestoredFolder(self.spark, scratch_path(self.spark, "landing"))

    def landing_folder(self) -> RestoredFolder:
        """Create a landing folder and restore all archived files into it."""
        folder = self.empty_landing_folder()
        folder.restore(self.archive().files())
        return folder

    def empty_lake(self) -> Lake:
        return Lake(self.spark, scratch_path(self.spark, "lake"))

    def lake(self, with_dimensions: bool = True) -> Lake:
        """Create a lake seeded with the snapshot's bronze table and optionally its dimensions, without copying data."""
        seeds = {
            dimension.table: self.path(name)
            for dimension, name in STORED_TABLES.items()
            if with_dimensions
        }
        return Lake(
            self.spark,
            scratch_path(self.spark, "lake"),
            self.path("bronze_lines"),
            seeds,
        )

    def empty_warehouse(self) -> FolderWarehouse:
        return FolderWarehouse(self.spark, scratch_path(self.spark, "warehouse"))

    def warehouse(self) -> FolderWarehouse:
        """Create a warehouse seeded with the snapshot's fact table, without copying data."""
        seeds = {WAREHOUSE_FACT: self.path("warehouse_fact")}
        return FolderWarehouse(self.spark, scratch_path(self.spark, "warehouse"), seeds)
