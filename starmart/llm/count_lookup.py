"""Look up exact counts for blocks of text, without a row per n-gram and without shuffling the stored counts.

A block sends each bucket only the prefixes (leading bits) of the distinct keys that it needs, about two bytes each.
The response holds the full keys with those prefixes and their counts, from which the block selects its own. A hot key
is therefore requested only once per block, and a key that has no count is never sent in full.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.batches import sizes_to_offsets, run_ids, concat_ranges
from starmart.llm.ngrams import PackedCounts, iter_count_tables
from starmart.llm.packing import (
    assign_buckets,
    lookup_key_counts,
    pack,
    pack_counts,
    pack_keys,
    approx_argsort,
    run_bounds,
    unpack,
    unpack_counts,
    unpack_keys,
)

# A bucket has 2^(PREFIX_BITS - 1) to 2^PREFIX_BITS prefixes, so collisions among its roughly 1M keys are rare.
PREFIX_BITS = 26

REQUEST_SCHEMA = (
    "block bigint, bucket bigint, min_count bigint, first_prefix bigint, gaps binary"
)
RESPONSE_SCHEMA = "block bigint, bucket bigint, keys binary, counts binary"


def build_requests(
    block: int, keys: np.ndarray, buckets: int, min_count: int = 1
) -> pa.RecordBatch:
    """Build a block's ``REQUEST_SCHEMA`` rows, which request the ``keys`` with a count of at least ``min_count``."""
    keys = np.sort(keys)
    keys = keys.take(run_bounds(keys)[:-1])
    bucket_ids = assign_buckets(keys, buckets)
    prefixes = (keys >> _suffix_bits(buckets)).view(np.int64)
    bounds = run_bounds(bucket_ids)
    starts = bounds[:-1]
    deltas = np.diff(prefixes.astype(np.uint32), prepend=np.uint32(0))
    deltas[starts] = 0
    return pa.record_batch(
        {
            "block": np.full(len(starts), block),
            "bucket": bucket_ids[starts],
            "min_count": np.full(len(starts), min_count),
            "first_prefix": prefixes[starts],
            "gaps": pack(deltas, bounds),
        }
    )


def lookup_counts(requests_df: DataFrame, counts: PackedCounts) -> DataFrame:
    """Return a ``RESPONSE_SCHEMA`` row for each row of :func:`build_requests` whose prefixes match a stored key."""
    suffix_bits = _suffix_bits(counts.buckets)

    def lookup_bucket(requests: pa.Table, stored_counts: pa.Table) -> pa.Table:
        empty = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint8)
        request_indices, keys, key_counts = map(
            np.concatenate,
            zip(empty, *_find_matches(requests, stored_counts, suffix_bits)),
        )
        order = np.lexsort((keys, request_indices))
        bounds = run_bounds(request_indices[order])
        matched_requests = requests.select(["block", "bucket"]).take(
            request_indices[order[bounds[:-1]]]
        )
        packed = pack_keys(keys[order], bounds), pack_counts(key_counts[order], bounds)
        return pa.table(
            [*matched_requests.columns, *packed], ["block", "bucket", "keys", "counts"]
        )

    return (
        requests_df.groupBy("bucket")
        .cogroup(counts.rows.groupBy("bucket"))
        .applyInArrow(lookup_bucket, RESPONSE_SCHEMA)
    )


def counts_from_responses(responses: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return each key's count from all responses to a block's :func:`build_requests` rows, or 0 if it is missing."""
    responses = responses.sort_by("bucket")
    return lookup_key_counts(
        [(unpack_keys(responses["keys"]), unpack_counts(responses["counts"]))], keys
    )


def _suffix_bits(buckets: int) -> np.uint64:
    return np.uint64(64 - PREFIX_BITS - (buckets.bit_length() - 1))


def _find_matches(
    requests: pa.Table, stored_counts: pa.Table, suffix_bits: np.uint64
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices into ``requests``, with the matching keys and counts from ``stored_counts``."""
    if not len(requests):
        return
    request_indices, prefixes = _decode_prefixes(requests)
    min_counts = requests["min_count"].to_numpy()
    tables = list(iter_count_tables(stored_counts))
    suffix_mask = (np.uint64(1) << suffix_bits) - np.uint64(1)
    for min_count in np.unique(min_counts).tolist():
        selected = np.flatnonzero((min_counts == min_count).take(request_indices))
        # Search in sorted order for CPU cache locality.
        selected = selected.take(approx_argsort(prefixes.take(selected) << suffix_bits))
        lower_bounds = prefixes.take(selected) << suffix_bits
        for keys, counts in tables:
            if min_count > 1:
                keys, counts = (
                    values.compress(counts >= min_count) for values in (keys, counts)
                )
            range_indices, key_indices = _range_join(
                keys, lower_bounds, lower_bounds | suffix_mask
            )
            yield request_indices.take(selected.take(range_indices)), keys.take(
                key_indices
            ), counts.take(key_indices)


def _decode_prefixes(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the delta-encoded prefixes from :func:`build_requests`, returning (request row indices, prefixes)."""
    offsets = sizes_to_offsets(
        pc.binary_length(requests["gaps"]).to_numpy() // np.uint32().itemsize
    )
    request_indices = run_ids(offsets)
    prefixes = np.cumsum(unpack(requests["gaps"], np.uint32), dtype=np.int64)
    prefixes += (requests["first_prefix"].to_numpy() - prefixes[offsets[:-1]]).take(
        request_indices
    )
    return request_indices, prefixes.view(np.uint64)


def _range_join(
    keys: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join inclusive ranges to the sorted ``keys`` that they contain, returning (range indices, key indices)."""
    starts = np.searchsorted(keys, lower_bounds)
    range_indices = np.flatnonzero(starts < len(keys))
    range_indices = range_indices.compress(
        keys.take(starts.take(range_indices)) <= upper_bounds.take(range_indices)
    )
    sizes = np.searchsorted(
        keys, upper_bounds.take(range_indices), "right"
    ) - starts.take(range_indices)
    return np.repeat(range_indices, sizes), concat_ranges(
        starts.take(range_indices), sizes
    )
