"""Repair data errors introduced by earlier loads and upstream sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import union_by_name
from starmart.operators.dedupe import (
    dedupe_by_key,
    dedupe_sparse_duplicates,
    distinct_rows,
)
from starmart.operators.dimensions import Dimension, get_latest_attributes
from starmart.operators.joins import lookup_join, null_safe_join
from starmart.operators.running import number_rows
from starmart.schema import LINE_COLUMNS
from starmart.scratch import materialize
from starmart.sources.table import Table


def get_first_arrivals(lines: DataFrame) -> DataFrame:
    """Deduplicate order lines, keeping the first arrival of each and counting occurrences in ``copies``."""
    sort_columns = [
        "arrival_time",
        "batch_id",
        "event_time",
        "simulated_customer_group",
    ]
    return dedupe_sparse_duplicates(
        lines, LINE_COLUMNS, sort_columns, count_as="copies"
    )


def upsert_dimension(dimension: Dimension, table: Table, lines: DataFrame) -> DataFrame:
    """Upsert each member's latest attributes (SCD Type 1) and return the dimension with the ``action`` taken."""
    if dimension.surrogate or dimension.first_loaded:
        raise ValueError(
            f"{dimension.table} has columns that do not follow from a member's description"
        )
    latest = dimension.complete(get_latest_attributes(dimension, table.read(), lines))
    result = materialize(latest.select(*dimension.types, "action"))
    table.replace(result.drop("action"))
    return result


def backfill_batch_ids(lines: DataFrame, target_table: Table) -> int:
    """Write ``lines`` to ``target_table``, assigning an ID to each batch that has an arrival time but no ID.

    New IDs continue from the current maximum in arrival order. Returns the first new ID. Lines that need
    no backfill are copied without a shuffle.
    """
    (max_batch_id,) = lines.agg(F.max("batch_id")).first()
    first_new_id = (max_batch_id or 0) + 1
    needs_batch_id = F.isnull("batch_id") & F.isnotnull("arrival_time")
    lines_without_id = lines.filter(needs_batch_id).drop("batch_id")
    arrival_times = distinct_rows(lines_without_id, ["arrival_time"])
    batch_ids = materialize(
        number_rows(arrival_times, ["arrival_time"], "batch_id", first_new_id)
    )
    target_table.replace(
        union_by_name(
            lines.filter(~needs_batch_id),
            lookup_join(lines_without_id, batch_ids, ["arrival_time"]),
        )
    )
    return first_new_id


def repair_surrogate_keys(dimension: Dimension, table: Table) -> DataFrame:
    """Rewrite a dimension, deduplicating by natural key and resolving surrogate key collisions.

    When members share a surrogate key, the one with the lowest natural key keeps it and the others are assigned unused
    keys. Returns the new rows with ``old_key`` and ``rekeyed`` so that foreign keys can be updated.
    """
    existing = table.read()
    members = dedupe_by_key(existing, dimension.keys).withColumnRenamed(
        dimension.surrogate, "old_key"
    )
    unchanged = dedupe_by_key(members, ["old_key"], order_by=dimension.keys)
    to_rekey = null_safe_join(members, unchanged, dimension.keys, "anti")
    repaired = union_by_name(
        unchanged.withColumn(dimension.surrogate, F.col("old_key")),
        dimension.assign_keys(to_rekey, existing),
    )
    is_rekeyed = F.col(dimension.surrogate) != F.col("old_key")
    result = materialize(
        repaired.select(*dimension.types, "old_key", is_rekeyed.alias("rekeyed"))
    )
    table.replace(result.select(*dimension.types))
    return result
