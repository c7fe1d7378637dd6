"""Handle late-arriving dimensions with placeholder (inferred) members that a later load backfills.

For each dimension, a tracking table in the lake holds the inferred keys and their ``is_placeholder`` flag. It is
written before a placeholder is inserted and after it is backfilled, so both jobs are safe to rerun after a failure.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import DIMENSIONS
from starmart.operators.columns import union_by_name, with_constants
from starmart.operators.dedupe import distinct_rows
from starmart.operators.dimensions import (
    Dimension,
    member_id_columns,
    update_attributes,
)
from starmart.operators.joins import find_missing_members, lookup_join, null_safe_join
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.lake import Lake


def add_placeholders(
    lake: Lake, facts_df: DataFrame, load_date: date | None = None
) -> None:
    """Insert a member with null attributes for each fact key missing from a gold dimension, including null keys."""

    def add_to_dimension(dimension: Dimension) -> None:
        table = lake.gold[dimension.table]
        tracking_table = lake.inferred_members(dimension.name)
        keys = dimension.keys
        existing_df = table.read()
        inferred_df = tracking_table.read_if_exists()
        missing_df = materialize(
            find_missing_members(distinct_rows(facts_df, keys), existing_df, keys)
        )
        if missing_df.isEmpty():
            tracking_table.write_if_absent(_with_placeholder_flag(missing_df, True))
            return
        tracking_table.append(
            _with_placeholder_flag(
                (
                    missing_df
                    if inferred_df is None
                    else find_missing_members(missing_df, inferred_df, keys)
                ),
                True,
            )
        )
        placeholders_df = missing_df.withColumns(
            dict.fromkeys(dimension.attributes, F.lit(None).cast("string"))
        )
        table.append(
            dimension.assign_keys(
                dimension.complete(placeholders_df, load_date), existing_df
            ).select(*dimension.types)
        )
        if unmatched_key := find_missing_members(
            missing_df, table.read(), keys
        ).first():
            raise RuntimeError(
                f"{dimension.table} still has no row for the facts of {unmatched_key}"
            )

    _for_each_dimension(lake, add_to_dimension)


def fill_placeholders(lake: Lake) -> None:
    """Backfill each placeholder whose key appears in bronze, using the attribute combination that sorts first."""
    lines_df = lake.lines()

    def backfill_dimension(dimension: Dimension) -> None:
        table = lake.gold[dimension.table]
        tracking_table = lake.inferred_members(dimension.name)
        keys = dimension.keys
        inferred_df = tracking_table.read_if_exists()
        if inferred_df is None:
            return
        updates_df = materialize(
            dimension.one_row_per_key(
                lookup_join(
                    lines_df, inferred_df.filter("is_placeholder"), keys, "semi"
                )
            )
        )
        if not updates_df.isEmpty():
            table.replace(update_attributes(dimension, table.read(), updates_df))
            tracking_table.replace(
                union_by_name(
                    find_missing_members(inferred_df, updates_df, keys),
                    _with_placeholder_flag(updates_df.select(*keys), False),
                )
            )

    _for_each_dimension(lake, backfill_dimension)


def inferred_members(lake: Lake, facts_df: DataFrame) -> DataFrame:
    """Return each inferred member with its current placeholder status, attributes and ``fact_rows`` count."""

    def build_report(dimension: Dimension) -> DataFrame:
        keys = dimension.keys
        inferred_df = lake.inferred_members(dimension.name).read()
        members_df = null_safe_join(
            lake.gold[dimension.table].read(), inferred_df, keys, "inner"
        )
        return null_safe_join(members_df, facts_df.groupBy(*keys).count(), keys).select(
            *member_id_columns(dimension),
            "is_placeholder",
            F.when(~F.col("is_placeholder"), F.array(*dimension.attributes)).alias(
                "description"
            ),
            F.zeroifnull("count").alias("fact_rows"),
        )

    return union_by_name(*map(build_report, DIMENSIONS))


def _with_placeholder_flag(keys_df: DataFrame, is_placeholder: bool) -> DataFrame:
    return with_constants(keys_df, {"is_placeholder": is_placeholder})


def _for_each_dimension(lake: Lake, step: Callable[[Dimension], None]) -> None:
    run_concurrently(lake.spark, (partial(step, dimension) for dimension in DIMENSIONS))
