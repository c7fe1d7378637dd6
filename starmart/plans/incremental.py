"""Incremental load for large histories: parse only new files and write only new dimension members and facts.

Each append to bronze and the gold fact table is labelled with its latest load number, and the lake tracks a high-water
mark per warehouse. Each step therefore reads only later appends, and rerunning completes a run interrupted at any
point. Existing facts are reconciled with a warehouse only on its first run and after an interrupted run.
"""

import logging
from datetime import UTC, date, datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame

from starmart.filesystem import create_marker, exists
from starmart.model import (
    CALENDAR_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    WAREHOUSE_FACT,
    fact_sales,
)
from starmart.operators.calendar import dim_date
from starmart.operators.dedupe import distinct_rows
from starmart.operators.dimensions import Dimension, find_new_members
from starmart.operators.joins import find_missing_members, null_safe_join
from starmart.plans.ingest import LOADS, ingest_new_files
from starmart.plans.publish import find_unpublished_facts, warehouse_counts
from starmart.plans.star import extend_calendar
from starmart.schema import BRONZE_TYPES, to_ddl
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.lake import Lake
from starmart.sources.landing import Landing
from starmart.sources.table import Version, numbered_label
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_incremental_etl(
    landing: Landing,
    lake: Lake,
    warehouse: Warehouse,
    load_date: date | None = None,
    widen_calendar: bool = False,
) -> DataFrame:
    """Load new landing files into the warehouse and return ``table_name`` and ``row_count`` for its six tables.

    The facts match those of a full load, including lineage, so a warehouse can switch from full to incremental loads.
    """
    fact_table = lake.gold[FACT_TABLE]
    last_published_load = (
        _last_appended_load(lake)
        if exists(lake.spark, _published_marker_path(lake, warehouse))
        else None
    )
    ingest_new_files(landing, lake, renumber=False)
    extend_star(lake, load_date, widen_calendar)
    if not exists(lake.spark, marker_path := _published_marker_path(lake, warehouse)):
        if last_published_load:
            unpublished_df = fact_table.read_since(LOADS, last_published_load)
        else:
            unpublished_df, _ = find_unpublished_facts(
                fact_table.read(), warehouse, complete_batches=True
            )
        if unpublished_df is not None:
            _publish_increment(unpublished_df, lake, warehouse)
        create_marker(lake.spark, marker_path)
    return warehouse_counts(warehouse)


def _last_appended_load(lake: Lake) -> int | None:
    """Return the load number of the latest gold fact table version.

    If another job has rewritten the table, the number is unknown (``None``) and all facts are reprocessed.
    """
    latest_version = lake.gold[FACT_TABLE].newest()
    return latest_version and latest_version.position(LOADS)


def _published_marker_path(lake: Lake, warehouse: Warehouse) -> str:
    """Return the path of the marker file indicating that the warehouse has all facts currently in the lake."""
    warehouse_id = sha256(warehouse.address.encode()).hexdigest()[:8]
    return lake.path(
        "published",
        warehouse_id,
        numbered_label(LOADS, lake.gold[FACT_TABLE].position(LOADS) or 0),
    )


def extend_star(
    lake: Lake, load_date: date | None = None, widen_calendar: bool = False
) -> None:
    """Append facts and new dimension members to the gold tables from files ingested since the last update."""
    load_date = load_date or datetime.now(UTC).date()
    fact_table = lake.gold[FACT_TABLE]
    calendar_table = lake.gold[CALENDAR_TABLE]
    bronze_load_no = lake.bronze.position(LOADS) or 0
    if lake.bronze.exists() and not bronze_load_no:
        raise ValueError(
            f"the lake at {lake.root} is not loaded file by file, so its new lines cannot be told apart"
        )
    if fact_table.position(LOADS) == bronze_load_no:
        return
    gold_load_no = _last_appended_load(lake)
    lines_df = (
        lake.bronze.read_since(LOADS, gold_load_no)
        if gold_load_no
        else lake.bronze.read_if_exists()
    )
    if lines_df is None:
        lines_df = lake.spark.createDataFrame([], to_ddl(BRONZE_TYPES))

    def stage_facts() -> Version:
        return fact_table.stage(
            fact_sales(lines_df),
            "append" if gold_load_no else "replace",
            numbered_label(LOADS, bronze_load_no),
        )

    def append_new_members(dimension: Dimension) -> None:
        table = lake.gold[dimension.table]
        table.append(
            find_new_members(dimension, table.read_if_exists(), lines_df, load_date)
        )

    def update_calendar() -> None:
        if widen_calendar:
            extend_calendar(calendar_table, lines_df)
        else:
            calendar_table.write_if_absent(dim_date(lake.spark))

    steps = [
        stage_facts,
        update_calendar,
        *(partial(append_new_members, d) for d in DIMENSIONS),
    ]
    staged_facts, *_ = run_concurrently(lake.spark, steps)
    # Commit the facts last, because their load number is the high-water mark for the whole star schema.
    fact_table.commit(staged_facts)


def _publish_increment(
    unpublished_df: DataFrame, lake: Lake, warehouse: Warehouse
) -> None:
    """Append facts to the warehouse, first publishing any missing dimension members that they reference."""

    def publish_members(dimension: Dimension) -> None:
        table_name = dimension.table.upper()
        members_df = lake.gold[dimension.table].read()
        published_df = warehouse.stored_rows(table_name, members_df)
        if published_df is not None:
            referenced_keys_df = materialize(
                distinct_rows(unpublished_df, dimension.keys)
            )
            missing_keys_df = materialize(
                find_missing_members(referenced_keys_df, published_df, dimension.keys)
            )
            members_df = null_safe_join(
                members_df, missing_keys_df, dimension.keys, "semi"
            )
        warehouse.append(table_name, members_df)

    def publish_calendar() -> None:
        warehouse.replace(CALENDAR_TABLE.upper(), lake.gold[CALENDAR_TABLE].read())

    run_concurrently(
        lake.spark,
        [
            publish_calendar,
            *(partial(publish_members, dimension) for dimension in DIMENSIONS),
        ],
    )
    warehouse.append(WAREHOUSE_FACT, unpublished_df)
    log.info("published the facts up to load %d", lake.gold[FACT_TABLE].position(LOADS))
