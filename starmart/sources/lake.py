"""Data lake layout: the location of each table under the lake root."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.filesystem import join_path, list_names
from starmart.model import STAR_TABLES, TABLE_KEYS, conform_lines
from starmart.sources.table import KeyedTable, Table


class Lake:
    """The bronze and gold tables under ``root``.

    ``bronze_path`` overrides the bronze table location. ``seeds`` maps gold tables to their initial Parquet data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bronze_path: str | None = None,
        seeds: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = str(root)
        self.bronze = Table(spark, bronze_path or self.path("bronze", "lines"))
        self.ingested_files = Table(spark, self.path("bronze", "ingested_files"))
        self.rejected_files = Table(spark, self.path("bronze", "rejected_files"))
        self.backup = Table(spark, self.path("repair", "warehouse_facts"))
        self.gold = {
            name: self._gold_table(name, (seeds or {}).get(name))
            for name in STAR_TABLES
        }

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def lines(self) -> DataFrame:
        """Read the bronze lines, conformed to the column names and types used to build the star schema."""
        return conform_lines(self.bronze.read())

    def findings(self, check_name: str) -> Table:
        """Return the table of findings for a data quality check."""
        return Table(self.spark, self.path("findings", check_name))

    def quarantine(self, withdrawal_name: str) -> Table:
        """Return the table of quarantined lines for a withdrawal."""
        return Table(self.spark, self.path("quarantine", withdrawal_name))

    def inferred_members(self, dimension: str) -> Table:
        """Return the table that tracks a dimension's inferred (placeholder) members."""
        return Table(self.spark, self.path("inferred", dimension))

    def superseded(self) -> list[str]:
        """List version folders, across all tables, that readers no longer see. The library never deletes them."""
        findings = map(self.findings, list_names(self.spark, self.path("findings")))
        inferred = map(
            self.inferred_members, list_names(self.spark, self.path("inferred"))
        )
        tables = [
            self.bronze,
            self.ingested_files,
            self.rejected_files,
            *self.gold.values(),
            *findings,
            self.backup,
        ]
        return [
            folder for table in (*tables, *inferred) for folder in table.superseded()
        ]

    def _gold_table(self, name: str, seed: str | None) -> Table:
        if name in TABLE_KEYS:
            return KeyedTable(
                self.spark, self.path("gold", name), TABLE_KEYS[name], seed
            )
        return Table(self.spark, self.path("gold", name), seed=seed)
