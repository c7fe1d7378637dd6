"""Build the six gold star schema tables from bronze."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import (
    CALENDAR_TABLE,
    CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    PRODUCT,
    TABLE_KEYS,
    fact_sales,
)
from starmart.operators.calendar import FIRST_DAY, LAST_DAY, expand_date_range, dim_date
from starmart.operators.columns import union_by_name
from starmart.operators.dedupe import distinct_rows
from starmart.operators.dimensions import Dimension, merge_dimension
from starmart.operators.inspection import compare_row_counts, sample_text
from starmart.session import run_concurrently
from starmart.sources.lake import Lake
from starmart.sources.table import Table, Version

log = logging.getLogger(__name__)

SAMPLED_TABLES = (FACT_TABLE, CUSTOMER.table, PRODUCT.table)


@dataclass(frozen=True)
class StarReport:
    """Summary of a star schema build. ``before`` holds the pre-existing gold tables and ``after`` holds all six."""

    line_count: int
    locations: Mapping[str, str]
    samples: Mapping[str, str]
    before: Mapping[str, DataFrame]
    after: Mapping[str, DataFrame]

    def __str__(self) -> str:
        locations = (f"{name}: {location}" for name, location in self.locations.items())
        samples = (f"{name}\n{sample}" for name, sample in self.samples.items())
        return "\n".join(
            [f"built the star from {self.line_count} lines", *locations, *samples]
        )

    def changes(self) -> DataFrame:
        """Return ``table_name``, ``rows_before``, ``rows_added`` and ``rows_after`` for each table.

        A row counts as added if its key is new. Facts have no key and are fully rebuilt, so all count as added.
        """
        existing_keys = {
            name: distinct_rows(df, TABLE_KEYS[name])
            for name, df in self.before.items()
            if name in TABLE_KEYS
        }
        counts = compare_row_counts(
            rows_before=self.before, rows_kept=existing_keys, rows_after=self.after
        )
        return counts.selectExpr(
            "table_name",
            "rows_before",
            "rows_after - rows_kept AS rows_added",
            "rows_after",
        )


def build_star(
    lake: Lake, load_date: date | None = None, widen_calendar: bool = False
) -> StarReport:
    """Merge bronze into the four dimensions, rebuild the fact table, and create the calendar if it is missing.

    Tables are staged concurrently and committed only after all writes succeed, so an unreadable dimension
    or a failed write leaves every table unchanged. Each table scans only the bronze columns it needs.
    With ``widen_calendar``, the calendar is extended to cover every year with an order.
    """
    spark, load_date = lake.spark, load_date or datetime.now(UTC).date()
    lines, *existing = run_concurrently(
        spark, [lake.lines, *(table.read_if_exists for table in lake.gold.values())]
    )
    before = {name: df for name, df in zip(lake.gold, existing) if df is not None}

    def build_calendar() -> DataFrame | None:
        if widen_calendar:
            return _build_extended_calendar(before.get(CALENDAR_TABLE), lines)
        return None if CALENDAR_TABLE in before else dim_date(spark)

    # Commit the fact table last so that readers never see facts with missing dimension members.
    builders = {
        CALENDAR_TABLE: build_calendar,
        **{
            dim.table: partial(
                merge_dimension, dim, before.get(dim.table), lines, load_date
            )
            for dim in DIMENSIONS
        },
        FACT_TABLE: partial(fact_sales, lines),
    }

    def stage_table(name: str) -> Version | None:
        df = builders[name]()
        return None if df is None else lake.gold[name].stage(df)

    line_count, *staged_versions = run_concurrently(
        spark, [lines.count, *(partial(stage_table, name) for name in builders)]
    )
    for name, version in zip(builders, staged_versions):
        if version:
            lake.gold[name].commit(version)

    after = {name: table.read() for name, table in lake.gold.items()}
    samples = run_concurrently(
        spark, (partial(sample_text, after[name]) for name in SAMPLED_TABLES)
    )
    locations = {name: table.path for name, table in lake.gold.items()}
    report = StarReport(
        line_count, locations, dict(zip(SAMPLED_TABLES, samples)), before, after
    )
    log.info("%s", report)
    return report


def load_dimension(
    dimension: Dimension, table: Table, lines: DataFrame, load_date: date | None = None
) -> None:
    """Merge order lines into a dimension table, creating it if it does not exist."""
    table.replace(merge_dimension(dimension, table.read_if_exists(), lines, load_date))


def extend_calendar(calendar: Table, lines: DataFrame) -> None:
    """Extend the calendar by whole years to cover every order date. Skip the write if it already does."""
    if (
        extended := _build_extended_calendar(calendar.read_if_exists(), lines)
    ) is not None:
        calendar.replace(extended)


def _build_extended_calendar(
    existing: DataFrame | None, lines: DataFrame
) -> DataFrame | None:
    min_date, max_date = (
        (None, None)
        if existing is None
        else existing.agg(F.min("date"), F.max("date")).first()
    )
    required_range = expand_date_range(
        lines, min_date or FIRST_DAY, max_date or LAST_DAY
    )
    if required_range == (min_date, max_date):
        return None
    dates = dim_date(lines.sparkSession, *required_range)
    if existing is None:
        return dates
    # The calendar is small enough for a single file regardless of the date range.
    return union_by_name(existing, dates.join(existing, "date_key", "anti")).coalesce(1)
