"""Generate unique, deterministic surrogate keys that do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import hashed_key, encode_key

MAX_HASH_ATTEMPTS = 3


def assign_surrogate_keys(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct rows of ``df`` with a surrogate key ``column`` that maps one-to-one to ``keys``.

    The surrogate key is a hash of the natural key, so no sequence is needed. If the hash collides with another
    member's, or already appears in the same column of ``existing_df``, the next candidate hash is used. The job fails
    if all candidates collide.
    """
    hashes = F.array(
        *(hashed_key("_owner", attempt) for attempt in range(MAX_HASH_ATTEMPTS))
    )
    candidates_df = df.withColumn("_owner", encode_key(keys)).select(
        "*", F.posexplode(hashes).alias("_attempt", "_claim")
    )
    if existing_df is not None:
        reserved_df = existing_df.select(
            F.col(column).alias("_claim"), F.lit("").alias("_owner")
        ).distinct()
        candidates_df = candidates_df.unionByName(reserved_df, allowMissingColumns=True)

    hash_window = Window.partitionBy("_claim")
    first_available_key = F.min_by("_claim", F.when(F.col("_free"), F.col("_attempt")))
    return (
        candidates_df.withColumn(
            "_free",
            F.min("_owner").over(hash_window) == F.max("_owner").over(hash_window),
        )
        .filter("_attempt IS NOT NULL")
        .groupBy(*df.columns)
        .agg(
            F.coalesce(first_available_key, F.raise_error(f"no free {column}")).alias(
                column
            )
        )
    )
