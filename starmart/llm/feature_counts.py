"""Count hashed features across a corpus, for models stored as a fixed-size table."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import chunks


def count_features(
    docs: DataFrame,
    label: Column,
    extract_features: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Count feature occurrences per label and return them as a matrix of ``shape`` (labels, features).

    Labels and features are zero-based indices. Counts are pre-aggregated per partition and then summed by Spark, so
    no more than the matrix is ever collected to the driver.
    """
    num_features = shape[1]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(num_features, np.int64))
        for chunk in chunks(batches):
            for label_id in chunk["label"].unique().to_pylist():
                texts = chunk["text"].filter(pc.equal(chunk["label"], label_id))
                counts[label_id] += np.bincount(
                    extract_features(texts), minlength=num_features
                )
        for label_id, label_counts in counts.items():
            feature_ids = np.flatnonzero(label_counts)
            yield pa.record_batch(
                {
                    "cell": label_id * num_features + feature_ids,
                    "n": label_counts[feature_ids],
                }
            )

    cells = (
        docs.select(label.alias("label"), F.make_valid_utf8("text").alias("text"))
        .mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    matrix = np.zeros(shape, np.int64)
    matrix.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return matrix
