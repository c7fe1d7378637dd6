"""Warehouse targets for publishing the star schema. The caller supplies all connection details and credentials."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmart.filesystem import join_path
from starmart.operators.columns import align_to_schema, normalize_columns
from starmart.schema import normalize_name
from starmart.sources.table import Table

SECRET_OPTION_PATTERN = re.compile("password|secret|token|key", re.IGNORECASE)


class Warehouse(ABC):
    """A set of named tables."""

    # Whether writes are atomic and leave previously read DataFrames unchanged (snapshot isolation).
    versioned = False

    # Location of the tables, which uniquely identifies the warehouse.
    address: str

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table with lowercase column names."""

    @abstractmethod
    def stored_rows(self, name: str, template_df: DataFrame) -> DataFrame | None:
        """Read a target table before a write. If missing, create it with ``template_df``'s schema or return None."""

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table, creating it if needed."""

    @abstractmethod
    def _add(self, name: str, df: DataFrame) -> None:
        """Append rows that are already aligned to the table's schema."""

    def count_rows(self, name: str, group_by: Sequence[str] = ()) -> DataFrame:
        """Return ``row_count``, in total or per ``group_by`` group, pushing the count down where possible."""
        return self.read(name).groupBy(*group_by).agg(F.count("*").alias("row_count"))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating it if needed. Match columns by name and raise if the sets differ."""
        self._add(name, self._matched(name, df))

    def _matched(self, name: str, df: DataFrame) -> DataFrame:
        existing_df = self.stored_rows(name, df)
        return df if existing_df is None else align_to_schema(df, existing_df.schema)


class FolderWarehouse(Warehouse):
    """Parquet tables under a root folder. ``seeds`` maps tables to external Parquet data used as initial contents."""

    versioned = True

    def __init__(
        self, spark: SparkSession, root: str, seeds: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = self.address = str(root)
        self.seeds = dict(seeds or {})
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        return self._tables.setdefault(
            name,
            Table(self.spark, join_path(self.root, name), seed=self.seeds.get(name)),
        )

    def read(self, name: str) -> DataFrame:
        return normalize_columns(self.table(name).read())

    def stored_rows(self, name: str, template_df: DataFrame) -> DataFrame | None:
        return self.read(name) if self.table(name).exists() else None

    def replace(self, name: str, df: DataFrame) -> None:
        self.table(name).replace(df)

    def append_once(self, name: str, df: DataFrame, label: str) -> None:
        """Like :meth:`append`, but idempotent: repeated calls with the same label are no-ops."""
        self.table(name).append(self._matched(name, df), label)

    def _add(self, name: str, df: DataFrame) -> None:
        self.table(name).append(df)

    def _matched(self, name: str, df: DataFrame) -> DataFrame:
        schema = self.table(name).stored_schema()
        if schema is None:
            return df
        return align_to_schema(
            df,
            StructType(
                [StructField(normalize_name(f.name), f.dataType) for f in schema]
            ),
        )


class CatalogWarehouse(Warehouse):
    """Tables in a namespace of the session catalog. Missing tables are created with ``data_format`` and ``options``.

    Writes always insert into an existing table. ``saveAsTable`` would drop the table along with its grants and, if
    the write failed, leave an orphaned folder that blocks retries.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        data_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.namespace = self.address = namespace
        self.data_format = data_format
        self.options = dict(options or {})

    def read(self, name: str) -> DataFrame:
        return normalize_columns(self.spark.table(f"{self.namespace}.{name}"))

    def stored_rows(self, name: str, template_df: DataFrame) -> DataFrame:
        catalog = self.spark.catalog
        table = f"{self.namespace}.{name}"
        if not catalog.tableExists(table):
            catalog.createTable(
                table,
                source=self.data_format,
                schema=template_df.schema.toNullable(),
                **self.options,
            )
        return self.read(name)

    def replace(self, name: str, df: DataFrame) -> None:
        self._matched(name, df).write.insertInto(
            f"{self.namespace}.{name}", overwrite=True
        )

    def _add(self, name: str, df: DataFrame) -> None:
        df.write.insertInto(f"{self.namespace}.{name}")


class ConnectorWarehouse(Warehouse):
    """Tables accessed through a Spark data source such as ``jdbc``.

    ``options`` are passed to the source unchanged. The option named by ``table_option`` is set to ``prefix``
    followed by the table name. ``read_options`` adds per-table read options: a JDBC source reads the fact table
    over a single connection unless given a ``partitionColumn``. Publishing rarely reads that table, since row and
    batch counts are pushed down to the JDBC database.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_format: str,
        options: Mapping[str, str] | None = None,
        table_option: str = "dbtable",
        prefix: str = "",
        read_options: Mapping[str, Mapping[str, str]] | None = None,
    ):
        self.spark = spark
        self.data_format = data_format
        self.options = dict(options or {})
        self.table_option = table_option
        self.prefix = prefix
        self.read_options = dict(read_options or {})
        non_secret_options = sorted(
            (name, value)
            for name, value in self.options.items()
            if not SECRET_OPTION_PATTERN.search(name)
        )
        self.address = repr((data_format, non_secret_options, prefix))

    def read(self, name: str) -> DataFrame:
        options = {**self._options(name), **self.read_options.get(name, {})}
        return normalize_columns(
            self.spark.read.format(self.data_format).options(**options).load()
        )

    def count_rows(self, name: str, group_by: Sequence[str] = ()) -> DataFrame:
        if self.data_format.lower() != "jdbc":
            return super().count_rows(name, group_by)
        counts = (
            self.spark.read.format(self.data_format)
            .options(**self.count_options(name, group_by))
            .load()
        )
        return counts.toDF(*group_by, "row_count").withColumn(
            "row_count", F.col("row_count").cast("bigint")
        )

    def count_options(self, name: str, group_by: Sequence[str] = ()) -> dict[str, str]:
        """Build JDBC options to push the count down. Columns are quoted as they were when Spark created them."""
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.options["url"])
        quoted_columns = [dialect.quoteIdentifier(column) for column in group_by]
        query = f"SELECT {', '.join([*quoted_columns, 'COUNT(*) AS row_count'])} FROM {self.prefix}{name}"
        return {
            **self.options,
            "query": (
                f"{query} GROUP BY {', '.join(quoted_columns)}"
                if quoted_columns
                else query
            ),
        }

    def stored_rows(self, name: str, template_df: DataFrame) -> DataFrame:
        # Data sources have no standard way to report a missing table, so create an empty one if it does not exist.
        self._write(name, template_df.filter("false"), "ignore")
        return self.read(name)

    def replace(self, name: str, df: DataFrame) -> None:
        self._write(name, df, "overwrite")

    def _add(self, name: str, df: DataFrame) -> None:
        self._write(name, df, "append")

    def _options(self, name: str) -> dict[str, str]:
        return {**self.options, self.table_option: self.prefix + name}

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        df.write.format(self.data_format).options(**self._options(name)).mode(
            mode
        ).save()
