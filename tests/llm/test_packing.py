import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.batches import sizes_to_offsets
from starmart.llm.packing import (
    distinct_keys,
    key_bounds,
    pack_counts,
    pack_keys,
    unpack_counts,
    unpack_keys,
)

NUMBERS = st.integers(0, 300) | st.integers(0, 2**41) | st.integers(0, 2**64 - 1)
BATCHES = st.lists(st.lists(st.lists(NUMBERS, min_size=1), max_size=4), max_size=3)


def flat(runs: list[list]) -> list:
    return [value for run in runs for value in run]


def pack_batches(pack_fn, batches: list[list[list[int]]]) -> pa.ChunkedArray:
    chunks = [
        pack_fn(
            np.array(flat(runs), np.uint64),
            sizes_to_offsets([len(run) for run in runs]),
        )
        for runs in batches
    ]
    return pa.chunked_array(chunks, pa.binary())


@settings(deadline=None, database=None)
@given(BATCHES)
def test_keys_and_counts_round_trip_across_batches(batches):
    keys = pack_batches(pack_keys, batches)
    runs = flat(batches)
    assert unpack_keys(keys).tolist() == flat(runs)
    assert np.diff(key_bounds(keys)).tolist() == [len(run) for run in runs]
    assert unpack_counts(pack_batches(pack_counts, batches)).tolist() == flat(runs)


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS))
def test_distinct_keys_and_inverse_indices_reconstruct_input(numbers):
    keys, inverse_indices = distinct_keys(np.array(2 * numbers, np.uint64))
    assert keys[inverse_indices].tolist() == 2 * numbers


def test_outlier_count_does_not_inflate_packed_size():
    assert pack_batches(pack_counts, [[[2**40, *[1] * 1000]]]).nbytes < 1100
