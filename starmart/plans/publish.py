"""Publish the gold star schema to the warehouse."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import FACT_TABLE, STAR_TABLES, WAREHOUSE_FACT
from starmart.operators.batches import RecheckPolicy, find_missing_rows
from starmart.operators.columns import align_to_schema, union_by_name
from starmart.operators.dedupe import distinct_rows
from starmart.operators.inspection import compare_row_counts
from starmart.operators.joins import lookup_join
from starmart.schema import BATCH_KEY
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.lake import Lake
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_star(
    lake: Lake, warehouse: Warehouse, complete_batches: bool = False
) -> DataFrame:
    """Overwrite the five warehouse dimensions, then append the unpublished facts.

    Returns ``table_name``, ``gold_rows``, ``rows_written`` and ``warehouse_rows`` for the six tables.
    """
    gold_tables = {name.upper(): table.read() for name, table in lake.gold.items()}
    publish_dimensions(lake, warehouse)
    appended_count = publish_facts(
        gold_tables[WAREHOUSE_FACT], warehouse, complete_batches
    )
    rows_written = F.when(
        F.col("table_name") == WAREHOUSE_FACT, appended_count
    ).otherwise(F.col("gold_rows"))
    warehouse_row_counts = warehouse_counts(warehouse).withColumnRenamed(
        "row_count", "warehouse_rows"
    )
    counts = compare_row_counts(gold_rows=gold_tables).join(
        warehouse_row_counts, "table_name"
    )
    return counts.select(
        "table_name", "gold_rows", rows_written.alias("rows_written"), "warehouse_rows"
    )


def warehouse_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for the six tables, as reported by the warehouse."""
    names = map(str.upper, STAR_TABLES)
    return union_by_name(
        *(
            warehouse.count_rows(name).select(F.lit(name).alias("table_name"), "*")
            for name in names
        )
    )


def read_warehouse_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the six star schema tables from the warehouse, keyed by warehouse table name."""
    return {name: warehouse.read(name) for name in map(str.upper, STAR_TABLES)}


def publish_dimensions(lake: Lake, warehouse: Warehouse) -> None:
    """Overwrite the five dimensions concurrently. Nothing is written if any is missing from the lake."""
    dimensions = {
        name.upper(): table.read()
        for name, table in lake.gold.items()
        if name != FACT_TABLE
    }
    run_concurrently(
        lake.spark,
        (partial(warehouse.replace, name, df) for name, df in dimensions.items()),
    )


def publish_facts(
    facts: DataFrame, warehouse: Warehouse, complete_batches: bool = False
) -> int:
    """Append the batches that have no rows in the warehouse and return the number of rows appended.

    With ``complete_batches``, also append the missing rows of partially loaded batches. This covers interrupted
    appends and batches that have since grown because another file had the same batch ID and arrival time.
    """
    unpublished, count = find_unpublished_facts(facts, warehouse, complete_batches)
    if unpublished is not None:
        warehouse.append(WAREHOUSE_FACT, unpublished)
    log.info("appended %d facts", count)
    return count


def find_unpublished_facts(
    facts: DataFrame, warehouse: Warehouse, complete_batches: bool
) -> tuple[DataFrame | None, int]:
    """Return the unpublished facts and their count, or ``(None, 0)`` if the table exists and is up to date."""
    published = warehouse.stored_rows(WAREHOUSE_FACT, facts)
    if published is None:
        return facts, facts.count()
    recheck_policy = RecheckPolicy.SHORT if complete_batches else RecheckPolicy.NONE
    batch_sizes = warehouse.count_rows(WAREHOUSE_FACT, BATCH_KEY)
    unpublished, count = find_missing_rows(
        align_to_schema(facts, published.schema), published, recheck_policy, batch_sizes
    )
    return unpublished if count else None, count


def republish_batches(facts: DataFrame, warehouse: Warehouse, lake: Lake) -> None:
    """Replace the warehouse rows of every batch in ``facts`` to repair duplicated, partial or stale batches."""

    def replace_batches(published: DataFrame) -> DataFrame:
        unaffected = lookup_join(
            published, materialize(distinct_rows(facts, BATCH_KEY)), BATCH_KEY, "anti"
        )
        return union_by_name(unaffected, align_to_schema(facts, published.schema))

    rewrite_facts(warehouse, lake, replace_batches)


def rewrite_facts(
    warehouse: Warehouse, lake: Lake, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite the warehouse fact table with the result of applying ``transform`` to it.

    An unversioned warehouse truncates the table before reloading it, so an interrupted write would lose data. For such
    a warehouse, the table is first backed up to the lake. If a non-empty backup exists, the rewrite resumes from it.
    """
    backup = lake.backup
    if warehouse.versioned:
        published = warehouse.read(WAREHOUSE_FACT)
    else:
        if not backup.exists() or backup.read().isEmpty():
            backup.replace(warehouse.read(WAREHOUSE_FACT))
        published = backup.read()

    warehouse.replace(WAREHOUSE_FACT, transform(published))
    if not warehouse.versioned:
        backup.replace(published.filter("false"))
