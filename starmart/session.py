"""SparkSession defaults and a helper for submitting independent Spark jobs concurrently.

Every job uses the caller's session and produces the same results in any time zone, with or without ANSI mode.
These defaults only affect performance.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

STARTUP_DEFAULTS = {
    "spark.app.name": "starmart",
    "spark.ui.enabled": "false",
    # Each streaming query runs in its own session, and isolated sessions do not share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of each column operation makes building a wide plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this encoding has statistics, so filters on arrival time skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods above this size, and casting all order line columns generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid loading ICU on every executor just to lowercase header names.
    "spark.sql.icu.caseMappings.enabled": "false",
}

MIN_LISTING_TASKS = 16


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with this module's defaults.

    ``settings`` can override any default, while ``spark-submit`` can override only the SQL defaults.
    """
    spark = SparkSession.builder.config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    ).getOrCreate()
    for key, value in (
        filter_unset_settings(spark, SQL_DEFAULTS) | small_file_settings(spark)
    ).items():
        spark.conf.set(key, value)
    return spark


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for reading many small files, excluding any already set on the session."""
    listing_tasks = max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS)
    settings = {
        # With the 4 MB default, a task would read only 32 files and write a tiny Parquet file.
        "spark.sql.files.openCostInBytes": "32k",
        # By default, a streaming query launches one task per new file just to get its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    return filter_unset_settings(spark, settings)


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not already set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so one job's straggler tasks do not leave the cluster idle.

    Results are returned in input order. If any actions fail, the first error is raised after all have finished.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
