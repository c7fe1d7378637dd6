import numpy as np
import pyarrow as pa

from starmart.llm.count_lookup import (
    lookup_counts,
    counts_from_responses,
    build_requests,
)
from starmart.llm.ngrams import PackedCounts
from tests.support import make_df


def test_compressed_requests_use_under_three_bytes_per_key():
    keys = np.random.default_rng(0).integers(2**64, size=500_000, dtype=np.uint64)
    assert pa.compress(
        build_requests(0, keys, buckets=100).serialize(), "lz4"
    ).size < 3 * len(keys)


def test_lookup_distinguishes_keys_with_shared_prefix_and_applies_min_count(spark):
    # Synthetic hashes: consecutive values at both ends of the range and on both sides of each bucket boundary.
    boundaries = [-(-bucket * 2**32 // 3) << 32 for bucket in (1, 2)]
    starts = [0, *(boundary - 4 for boundary in boundaries), 2**64 - 8]
    keys = np.array(
        [start + offset for start in starts for offset in range(8)], np.uint64
    )
    counts = np.resize([0, 1, 2, 70_000, 0], len(keys))
    rows = [
        (1 + key % 3, key, count)
        for key, count in zip(keys.view(np.int64).tolist(), counts.tolist())
        if count
    ]
    packed = PackedCounts.of(
        make_df(spark, "n bigint, key bigint, count bigint", rows), bucket_ngrams=7
    )
    assert packed.buckets == 3

    min_counts = (1, 2, 100_000)
    lookup_keys = np.tile(keys[::-1], 2)
    requests = pa.Table.from_batches(
        [build_requests(n, lookup_keys, packed.buckets, n) for n in min_counts]
    )
    responses = lookup_counts(spark.createDataFrame(requests), packed).toArrow()
    for min_count in min_counts:
        actual = counts_from_responses(
            responses.filter(responses["block"].to_numpy() == min_count), lookup_keys
        )
        assert actual.tolist() == 2 * (counts * (counts >= min_count))[::-1].tolist()
