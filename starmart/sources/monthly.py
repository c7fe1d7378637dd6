"""Fact table partitioned by order month, for incremental loads that must not touch other partitions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.filesystem import list_names
from starmart.functions.keys import salt
from starmart.operators.batches import RecheckPolicy, find_missing_rows
from starmart.schema import FACT_TYPES, to_ddl
from starmart.session import shuffle_partitions

PARTITION_COLUMN = "order_month"


@dataclass(frozen=True)
class MonthlyFacts:
    """Plain Parquet partitioned as ``path/order_month=yyyyMM``. Facts with a null date have their own partition."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return any(
            name.startswith(f"{PARTITION_COLUMN}=")
            for name in list_names(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Read all facts, with ``order_month`` as the last column."""
        reader = self.spark.read.schema(to_ddl(FACT_TYPES | {PARTITION_COLUMN: "int"}))
        return reader.parquet(self.path) if self.exists() else reader.parquet()

    def read_months(self, months: Collection[int | None]) -> DataFrame:
        """Read facts for the given months, pruning all other partitions. Include None to select undated facts."""
        in_months = F.col(PARTITION_COLUMN).isin(list(months))
        return self.read().filter(
            (in_months | F.isnull(PARTITION_COLUMN)) if None in months else in_months
        )

    def add_missing(self, facts: DataFrame) -> None:
        """Append missing ``facts``, counting duplicates: a row stored once and supplied twice is appended once.

        Existing files are never rewritten. The operation is idempotent, so an interrupted load can be
        completed by rerunning it.
        """
        facts = facts.withColumn(
            PARTITION_COLUMN, F.floor(F.col("date_key") / 100).cast("int")
        )
        month_counts = dict(facts.groupBy(PARTITION_COLUMN).count().collect())
        if self.exists():
            facts, _ = find_missing_rows(
                facts, self.read_months(month_counts), RecheckPolicy.ALL
            )
        _cluster_by_month(facts, month_counts).write.mode("append").partitionBy(
            PARTITION_COLUMN
        ).parquet(self.path)


def _cluster_by_month(
    facts: DataFrame, month_counts: Mapping[int | None, int]
) -> DataFrame:
    """Repartition by month so each small month produces one file, salting large months to split them evenly."""
    target_rows = sum(month_counts.values()) / shuffle_partitions(facts.sparkSession)
    salt_buckets = (
        F.when(F.col(PARTITION_COLUMN).eqNullSafe(month), ceil(row_count / target_rows))
        for month, row_count in month_counts.items()
        if row_count > target_rows
    )
    salted_df = facts.withColumn(
        "_slice", salt(facts.columns, F.coalesce(*salt_buckets, F.lit(1)))
    )
    return salted_df.repartition(PARTITION_COLUMN, "_slice").drop("_slice")
