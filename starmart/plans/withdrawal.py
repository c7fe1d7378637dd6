"""Roll back a bad delivery from bronze, the gold star schema and the warehouse."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.filesystem import create_marker, exists
from starmart.functions.keys import min_struct, all_not_null
from starmart.model import DIMENSIONS, FACT_TABLE, KEY_COLUMNS, ORDER, WAREHOUSE_FACT
from starmart.operators.columns import union_with_flag, union_by_name
from starmart.operators.dedupe import aggregate_by_key, distinct_rows
from starmart.operators.dimensions import (
    Dimension,
    member_id_columns,
    update_attributes,
)
from starmart.operators.joins import lookup_join, null_safe_join
from starmart.operators.sizing import is_broadcastable
from starmart.plans.publish import rewrite_facts
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.lake import Lake
from starmart.sources.warehouse import Warehouse


def withdraw_batches(
    lake: Lake, warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Withdraw the lines that arrived in ``[start, end)`` and all lines that share a batch ID with them.

    The lines are quarantined first and every later step is idempotent, so an interrupted withdrawal can be resumed
    by rerunning it. Rerunning a completed one changes nothing. A full ingest would reload the lines, so their
    source files should also be removed from the landing folder.

    Returns one row per affected dimension member: whether it was ``removed``, ``changed`` or ``kept``, its attributes
    in the warehouse, and its removed and remaining fact counts.
    """
    withdrawal_id = "-".join(
        f"{timestamp.astimezone(UTC):%Y%m%dT%H%M%S%f}" for timestamp in (start, end)
    )
    quarantine = lake.quarantine(withdrawal_id)
    marker_path = lake.path("withdrawals", withdrawal_id)
    in_period = (
        all_not_null("arrival_time")
        & (F.col("arrival_time") >= start)
        & (F.col("arrival_time") < end)
    )
    if not quarantine.exists():
        quarantine.replace(_lines_to_withdraw(lake.lines(), in_period))
    withdrawn = quarantine.read()
    is_finished = exists(lake.spark, marker_path)
    # Delete facts before their dimension members to preserve referential integrity.
    if not is_finished:
        _delete_withdrawn_rows(withdrawn, in_period, lake, warehouse)
    affected = _find_affected_members(
        withdrawn, lake.gold[FACT_TABLE].read(), warehouse.read(WAREHOUSE_FACT)
    )
    if not is_finished:
        _correct_dimensions(affected, lake, warehouse)
        create_marker(lake.spark, marker_path)
    return union_by_name(
        *(
            _report_member_changes(dimension, withdrawn, affected[dimension], warehouse)
            for dimension in DIMENSIONS
        )
    )


def _distinct_batch_ids(lines: DataFrame) -> DataFrame:
    return materialize(distinct_rows(lines, ["batch_id"]).dropna())


def _lines_to_withdraw(lines: DataFrame, in_period: Column) -> DataFrame:
    batch_ids = _distinct_batch_ids(lines.filter(in_period)).withColumn(
        "_shares_batch", F.lit(True)
    )
    return (
        lookup_join(lines, batch_ids, ["batch_id"])
        .filter(in_period | F.col("_shares_batch"))
        .drop("_shares_batch")
    )


def _delete_withdrawn_rows(
    withdrawn: DataFrame, in_period: Column, lake: Lake, warehouse: Warehouse
) -> None:
    batch_ids = _distinct_batch_ids(withdrawn)
    gold_facts = lake.gold[FACT_TABLE]

    def exclude_withdrawn(df: DataFrame) -> DataFrame:
        return lookup_join(df.filter(~in_period), batch_ids, ["batch_id"], "anti")

    delete_tasks = [
        lambda: rewrite_facts(warehouse, lake, exclude_withdrawn),
        lambda: gold_facts.replace(exclude_withdrawn(gold_facts.read())),
        lambda: lake.bronze.replace(exclude_withdrawn(lake.lines())),
    ]
    run_concurrently(lake.spark, delete_tasks)


def _group_by_dimension(
    df: DataFrame, columns: Mapping[Dimension, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Group by each dimension's ``columns`` in one scan. Rows are tagged by ``dimension``; other columns are null."""
    name = F.coalesce(
        *(F.when(F.grouping(dim.keys[0]) == 0, dim.name) for dim in columns)
    )
    return df.groupingSets([*columns.values()], *chain(*columns.values())).agg(
        name.alias("dimension"), *aggregates
    )


def _find_affected_members(
    withdrawn: DataFrame, gold_facts: DataFrame, published: DataFrame
) -> dict[Dimension, DataFrame]:
    """Return the keys referenced by withdrawn lines for each dimension.

    ``facts_left`` counts the remaining published facts. ``is_used`` flags keys that any fact still references.
    """
    facts = union_with_flag(
        published.select(*KEY_COLUMNS), gold_facts.select(*KEY_COLUMNS), "is_published"
    )
    members = _group_by_dimension(
        union_with_flag(withdrawn.select(*KEY_COLUMNS), facts, "is_withdrawn"),
        {dimension: dimension.keys for dimension in DIMENSIONS},
        F.bool_or("is_withdrawn").alias("is_affected"),
        F.bool_or(~F.col("is_withdrawn")).alias("is_used"),
        F.count_if("is_published").alias("facts_left"),
    )
    affected = materialize(members.filter("is_affected"))

    def materialize_members(dimension: Dimension) -> DataFrame:
        """Materialize one dimension's members separately so that joins get an accurate size estimate."""
        dimension_members = affected.filter(F.col("dimension") == dimension.name)
        return materialize(
            dimension_members.select(*dimension.keys, "is_used", "facts_left")
        )

    return {dimension: materialize_members(dimension) for dimension in DIMENSIONS}


def _correct_dimensions(
    affected: Mapping[Dimension, DataFrame], lake: Lake, warehouse: Warehouse
) -> None:
    """Delete unreferenced affected members and update the rest to their minimum attribute tuple left in bronze."""
    lines = lake.lines()
    # Pre-aggregate bronze to distinct member attributes in one scan. Orders have too few lines each to benefit.
    grouping_columns = {
        dimension: dimension.line_columns
        for dimension in DIMENSIONS
        if dimension is not ORDER
    }
    distinct_attributes = materialize(_group_by_dimension(lines, grouping_columns))

    def correct_dimension(dimension: Dimension) -> None:
        table = lake.gold[dimension.table]
        keys = dimension.keys
        members = affected[dimension]
        if dimension in grouping_columns:
            source = distinct_attributes.filter(F.col("dimension") == dimension.name)
            to_update = members
        else:
            # Most affected orders are deleted with their batch, so only a few need their attributes updated.
            source = lines
            to_update = materialize(members.filter("is_used"))
        updates = dimension.one_row_per_key(
            lookup_join(source, to_update.select(*keys), keys, "semi")
        )
        retained = null_safe_join(
            table.read(), members.filter("NOT is_used"), keys, "anti"
        )
        table.replace(update_attributes(dimension, retained, updates))
        warehouse.replace(dimension.table.upper(), table.read())

    run_concurrently(
        lake.spark, (partial(correct_dimension, dimension) for dimension in DIMENSIONS)
    )


def _report_member_changes(
    dimension: Dimension,
    withdrawn: DataFrame,
    affected: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Report whether each affected member was removed, changed or kept.

    Members held their minimum attribute tuple, so a member changed if a withdrawn tuple sorts before its current one.
    """
    members = warehouse.read(dimension.table.upper())
    if is_broadcastable(affected):
        members = null_safe_join(members, affected, dimension.keys, "semi")
    attribute_rows = union_with_flag(
        *(df.select(*dimension.line_columns) for df in (withdrawn, members)),
        "is_withdrawn",
    )
    is_withdrawn = F.col("is_withdrawn")
    current = F.col("now")
    totals = aggregate_by_key(
        attribute_rows.unionByName(affected, allowMissingColumns=True),
        dimension.keys,
        min_struct(dimension.attributes, where=is_withdrawn).alias("withdrawn"),
        min_struct(dimension.attributes, where=~is_withdrawn).alias("now"),
        F.count_if(is_withdrawn).alias("facts_removed"),
        F.sum("facts_left").alias("facts_left"),
    )
    action = (
        F.when(F.col("facts_left") == 0, "removed")
        .when(F.col("withdrawn") < current, "changed")
        .otherwise("kept")
    )
    description = F.when(
        current.isNotNull(), F.array(*(current[name] for name in dimension.attributes))
    )
    report_columns = (
        action.alias("action"),
        description.alias("description"),
        "facts_removed",
        "facts_left",
    )
    return totals.filter("facts_removed > 0").select(
        *member_id_columns(dimension), *report_columns
    )
