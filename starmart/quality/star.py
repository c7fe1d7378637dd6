"""Data quality checks for the dimensions and the warehouse.

Tables are compared with a union and an aggregation instead of a join. This avoids skew from hot keys and fan-out
from keys that are duplicated on both sides.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import from_cents, sum_or_zero, to_cents
from starmart.model import TABLE_KEYS
from starmart.operators.columns import union_with_flag, union_by_name
from starmart.operators.dimensions import Dimension
from starmart.schema import BATCH_KEY


def conflicts(dimensions: Iterable[Dimension], lines: DataFrame) -> DataFrame:
    """Find dimension keys with conflicting attributes in ``lines``, which would duplicate fact rows in a join."""
    return union_by_name(
        *(_find_conflicts(dimension, lines) for dimension in dimensions)
    )


def _find_conflicts(dimension: Dimension, lines: DataFrame) -> DataFrame:
    members = (
        lines.groupBy(*dimension.line_columns)
        .count()
        .groupBy(*dimension.keys)
        .agg(
            F.count("*").alias("description_count"), F.sum("count").alias("line_count")
        )
    )
    return _normalize_findings(dimension, members.filter("description_count > 1"))


def drift(
    dimensions: Iterable[Dimension], tables: Mapping[str, DataFrame], lines: DataFrame
) -> DataFrame:
    """Find members of ``tables`` with order lines whose attributes match none of the member's stored rows.

    A merge would discard these attribute changes.
    """
    return union_by_name(
        *(
            _find_drift(dimension, tables[dimension.table], lines)
            for dimension in dimensions
        )
    )


def _find_drift(dimension: Dimension, stored: DataFrame, lines: DataFrame) -> DataFrame:
    dimension_columns = dimension.line_columns
    attribute_variants = (
        union_with_flag(
            stored.select(*dimension_columns),
            lines.select(*dimension_columns, "order_date"),
            "is_stored",
        )
        .groupBy(*dimension_columns)
        .agg(
            F.bool_or("is_stored").alias("known"),
            F.count_if(~F.col("is_stored")).alias("lines"),
            F.max("order_date").alias("latest"),
        )
    )
    has_drift = ~F.col("known")
    members = attribute_variants.groupBy(*dimension.keys).agg(
        F.bool_or("known").alias("is_member"),
        F.sum("lines").alias("line_count"),
        F.sum(F.when(has_drift, F.col("lines"))).alias("differing_lines"),
        F.max(F.when(has_drift, F.col("latest"))).alias("last_differing_date"),
    )
    return _normalize_findings(
        dimension, members.filter("is_member AND differing_lines > 0").drop("is_member")
    )


def _normalize_findings(dimension: Dimension, findings: DataFrame) -> DataFrame:
    """Project findings onto a common schema: dimension name, member (ID or city), state, country and metrics."""
    first_key, *other_keys = dimension.keys
    location = [
        name if name in other_keys else F.lit(None).cast("string").alias(name)
        for name in ("state", "country")
    ]
    metrics = [name for name in findings.columns if name not in dimension.keys]
    return findings.select(
        F.lit(dimension.name).alias("dimension"),
        F.col(first_key).alias("member"),
        *location,
        *metrics,
    )


def key_audit(facts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan facts, facts with multiple matches and joined rows for each of the five dimension ``tables``."""
    audits = (
        _audit_keys(name.removeprefix("dim_"), facts, tables[name], keys)
        for name, keys in TABLE_KEYS.items()
    )
    return union_by_name(*audits)


def _audit_keys(
    dimension_name: str, facts: DataFrame, members: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return (
        union_with_flag(facts.select(*join_keys), members.select(*join_keys), "is_fact")
        .groupBy(*join_keys)
        .agg(
            F.count_if("is_fact").alias("facts"),
            F.count_if(~F.col("is_fact")).alias("members"),
        )
        .selectExpr(
            "coalesce(sum(facts), 0) AS fact_rows",
            "coalesce(sum(facts) FILTER (WHERE members = 0), 0) AS orphan_rows",
            "count_if(members = 0) AS orphan_keys",
            "coalesce(sum(facts) FILTER (WHERE members > 1), 0) AS ambiguous_rows",
            "coalesce(sum(facts * members), 0) AS joined_rows",
        )
        .select(F.lit(dimension_name).alias("dimension"), "*")
    )


def reconcile(lines: DataFrame, warehouse_facts: DataFrame) -> DataFrame:
    """Compare row counts and sales per batch between the lake and the warehouse. ``status`` classifies any mismatch."""
    in_lake, cents = F.col("in_lake"), F.col("cents")
    warehouse_facts = warehouse_facts.select(
        *BATCH_KEY, F.col("sales_amount").alias("sales")
    )
    batches = (
        union_with_flag(lines.select(*BATCH_KEY, "sales"), warehouse_facts, "in_lake")
        .withColumn("cents", to_cents("sales"))
        .groupBy(*BATCH_KEY)
        .agg(
            F.count_if(in_lake).alias("lake_rows"),
            F.count_if(~in_lake).alias("warehouse_rows"),
            sum_or_zero(F.when(in_lake, cents)).alias("lake_cents"),
            sum_or_zero(F.when(~in_lake, cents)).alias("warehouse_cents"),
        )
    )
    status = (
        F.when(batches.warehouse_rows == 0, "unpublished")
        .when(batches.lake_rows == 0, "warehouse_only")
        .when(batches.warehouse_rows < batches.lake_rows, "short")
        .when(batches.warehouse_rows > batches.lake_rows, "surplus")
        .when(batches.warehouse_cents != batches.lake_cents, "amount_differs")
        .otherwise("equal")
    )
    return batches.select(
        *BATCH_KEY,
        "lake_rows",
        "warehouse_rows",
        from_cents("lake_cents").alias("lake_sales"),
        from_cents("warehouse_cents").alias("warehouse_sales"),
        status.alias("status"),
    )
