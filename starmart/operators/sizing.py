"""Size-based broadcast and partitioning helpers. They use optimizer estimates and do not trigger a Spark job."""

from pyspark.sql import DataFrame, SparkSession

# Spark's default minimum split size. Less input per core than this leaves some cores idle.
SMALL_BYTES_PER_CORE = 4 * 2**20

# Minimum input size that justifies a separate task and output file.
MIN_BYTES_PER_TASK = 256 * 2**10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return spark._jconf.autoBroadcastJoinThreshold() > 0


def has_generator(df: DataFrame) -> bool:
    """Return whether the plan has a generator such as ``explode``. Spark's size estimate ignores the added rows."""
    tree_patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return (
        df._jdf.queryExecution()
        .optimizedPlan()
        .containsPattern(tree_patterns.GENERATE())
    )


def repartition_if_small(
    df: DataFrame, bytes_per_core: int = SMALL_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small input across the available cores. Large inputs are returned unchanged.

    Use this before work that costs far more than the shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * bytes_per_core
        else df
    )
