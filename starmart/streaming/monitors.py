"""Streaming jobs that maintain metrics about the feed.

Daily sales totals are small enough for the state store. Batch and member counts grow with the feed, so those jobs are
stateless: they append each micro-batch's counts to a ledger table and compact it periodically. A separate function
aggregates the ledger on read.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import line_totals
from starmart.operators.columns import union_by_name
from starmart.operators.dimensions import Dimension
from starmart.operators.joins import find_missing_members
from starmart.quality.bronze import LINE_RULES
from starmart.sources.table import KeyedTable, Table
from starmart.streaming.runner import Checkpoint, configure_state_store

DAILY_SALES_KEY = ("order_date", "market")
MEMBER_KEY = ["dimension", "member"]

# One state partition of the daily totals can merge the partial aggregates from this many cores.
CORES_PER_PARTITION = 4


def track_daily_sales(
    lines: DataFrame,
    totals: KeyedTable,
    checkpoint: Checkpoint,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the totals per day and market as they change. ``totals`` must be keyed by ``DAILY_SALES_KEY``.

    Lines are partially aggregated before the shuffle, and the state holds only one row per day and market.
    """
    daily_totals = lines.groupBy(*DAILY_SALES_KEY).agg(*line_totals())
    partitions = state_partitions or ceil(
        lines.sparkSession.sparkContext.defaultParallelism / CORES_PER_PARTITION
    )
    with configure_state_store(lines.sparkSession, partitions, on_disk=False):
        return checkpoint.for_each_batch(
            daily_totals, lambda batch_df, _label: totals.upsert(batch_df), "update"
        )


def track_arrivals(
    lines: DataFrame, ledger: Table, checkpoint: Checkpoint
) -> StreamingQuery:
    """Append line counts and missing-key counts per hour and batch ID to ``ledger``."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        counts = batch_df.groupBy(F.window("arrival_time", "1 hour"), "batch_id").agg(
            F.count("*").alias("line_count"),
            F.count_if("keyless").alias("keyless_lines"),
        )
        ledger.append(counts, label)
        ledger.fold_appends(_arrival_totals)

    missing_key = F.expr(LINE_RULES["missing_key"])
    return checkpoint.for_each_batch(
        lines.select("arrival_time", "batch_id", missing_key.alias("keyless")),
        write_batch,
    )


def _arrival_totals(entries: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("line_count", "keyless_lines"))
    return entries.groupBy("window", "batch_id").agg(*totals)


def hourly_arrivals(ledger: Table) -> DataFrame:
    """Return line, distinct batch and missing-key counts per UTC hour from the :func:`track_arrivals` ledger."""
    hourly = ledger.read().groupBy(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )
    return hourly.agg(
        F.sum("line_count").alias("line_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.sum("keyless_lines").alias("keyless_lines"),
    )


def track_unknown_members(
    lines: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    ledger: Table,
    checkpoint: Checkpoint,
) -> StreamingQuery:
    """Append the IDs in ``lines`` that are missing from the stored ``dimensions`` to ``ledger``.

    Each dimension must have a single key column. Lines are aggregated by ID before the join, so a hot key does not
    cause skew.
    """
    id_cols = {
        dimension: F.col(*dimension.keys).alias(dimension.name)
        for dimension in dimensions
    }
    known_ids = union_by_name(
        *(df.unpivot([], [id_cols[dim]], *MEMBER_KEY) for dim, df in dimensions.items())
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        referenced_ids = (
            batch_df.unpivot("arrival_time", None, *MEMBER_KEY)
            .dropna(subset="member")
            .groupBy(*MEMBER_KEY)
            .agg(
                F.count("*").alias("line_count"),
                F.min("arrival_time").alias("first_arrival"),
            )
        )
        ledger.append(
            find_missing_members(referenced_ids, known_ids, MEMBER_KEY), label
        )
        ledger.fold_appends(_member_totals)

    return checkpoint.for_each_batch(
        lines.select("arrival_time", *id_cols.values()), write_batch
    )


def unknown_members(ledger: Table) -> DataFrame:
    """Return each ID recorded by :func:`track_unknown_members`, with its line count and first arrival time."""
    return _member_totals(ledger.read())


def _member_totals(entries: DataFrame) -> DataFrame:
    by_member = entries.groupBy(*MEMBER_KEY)
    return by_member.agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_arrival").alias("first_arrival"),
    )
