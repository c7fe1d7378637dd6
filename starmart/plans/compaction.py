"""Compact the small files that repeated appends create in a fact table."""

import logging
from dataclasses import dataclass
from math import ceil

from pyspark.sql import functions as F

from starmart.functions.keys import salt
from starmart.session import shuffle_partitions
from starmart.sources.table import Table

log = logging.getLogger(__name__)

ROWS_PER_FILE = 50_000
ROWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class CompactionReport:
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def compact_by_date(table: Table, max_rows: int = ROWS_PER_FILE) -> CompactionReport:
    """Rewrite the fact table into files of at most ``max_rows`` rows with non-overlapping date ranges.

    Queries that filter by date can then skip most files. The file count is at most twice the minimum required. The
    rewrite is committed, and the old directories marked as superseded, only if the row count is unchanged.
    """
    if max_rows < 1:
        raise ValueError("a file holds at least one row")
    df = table.read()
    row_count = df.count()
    num_tasks = max(
        min(
            ceil(row_count / max_rows),
            max(shuffle_partitions(table.spark), row_count // ROWS_PER_TASK),
        ),
        1,
    )
    # Salting lets a skewed date be split across range partitions when it is too large for one task.
    ranged_df = df.withColumn(
        "_salt", salt(df.columns, F.lit(2**30))
    ).repartitionByRange(num_tasks, "date_key", "_salt")
    staged_version = table.stage(
        ranged_df.drop("_salt").sortWithinPartitions("date_key"),
        maxRecordsPerFile=max_rows,
    )
    compacted_df = table.read_versions(staged_version)
    report = CompactionReport(
        len(df.inputFiles()),
        row_count,
        len(compacted_df.inputFiles()),
        compacted_df.count(),
    )
    if report.rows_after != row_count:
        raise RuntimeError(f"compacting {table.path} would change its rows: {report}")
    table.commit(staged_version)
    log.info("%s: %s", table.path, report)
    return report
