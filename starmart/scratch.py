"""Scratch storage that is shared by all executors and survives executor loss.

Each application writes to a single directory, ``starmart-<application id>``, which can be cleaned up after the
application ends. Spark stores the application's checkpoints in a sibling directory.
"""

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.filesystem import NO_SUCCESS_FILE, join_path
from starmart.session import temporary_settings

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

# Without this, Spark keeps a finished job's shuffle files until garbage collection triggers their cleanup.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch directory."""
    app_dir = f"starmart-{spark.sparkContext.applicationId}"
    return join_path(get_scratch_dir(spark), app_dir, f"{prefix}-{uuid4().hex}")


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.options(**NO_SUCCESS_FILE, **(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_by_key(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition ``df`` by ``key`` and checkpoint it, so later jobs can group by that key without another shuffle."""
    return checkpoint_preserving_partitioning(df.repartition(num_partitions, key))


def checkpoint_preserving_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, preserving its partitioning and sort order metadata for later jobs."""
    spark = df.sparkSession
    scratch_dir = get_scratch_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_dir)
    # Disable AQE, because checkpointing an adaptive plan loses its output partitioning.
    with temporary_settings(
        spark, SHUFFLE_CLEANUP_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        # The shuffle cleanup mode is fixed when a DataFrame is created, so create a new one with select("*").
        return df.select("*").checkpoint()
