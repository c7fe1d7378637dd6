"""Pack hashes and small integers into binary columns to avoid shuffling one row per n-gram."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.batches import lookup_sorted, sizes_to_offsets

# Approximate number of rows a task buffers before packing them.
PACK_BATCH_ROWS = 2**18

# Counts at or above this value overflow the one-byte encoding and are stored separately.
LARGE_COUNT = 255


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` between ``offsets``. Bytes are grouped by significance so small values compress well."""
    value_bytes = values.view(np.uint8).reshape(-1, values.itemsize)
    return pa.array(
        [value_bytes[start:end].T.copy().tobytes() for start, end in pairwise(offsets)],
        pa.binary(),
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column produced by :func:`pack` into a flat array, preserving order."""
    width = np.dtype(dtype).itemsize
    runs = [
        np.frombuffer(run, np.uint8).reshape(width, -1)
        for run in [b"", *column.to_pylist()]
    ]
    return np.stack(np.concatenate(runs, axis=1), axis=1).view(dtype).ravel()


def pack_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack runs of unsigned 64-bit keys, like :func:`pack`. Any order works, but sorted keys are the most compact.

    Each run stores its length, the high 32 bits of its first key, the low 32 bits of every key, and the delta-encoded
    high bits in as few bytes as needed.
    """
    low_bits = keys.astype(np.uint32)
    high_bits = (keys >> np.uint64(32)).astype(np.uint32)
    deltas = np.diff(high_bits, prepend=np.uint32(0))
    deltas[offsets[:-1]] = 0
    width = ceil(int(deltas.max(initial=1)).bit_length() / 8)
    delta_bytes = deltas.view(np.uint8).reshape(-1, 4).T[:width].copy()
    runs = (
        (
            np.array([end - start, high_bits[start]], np.uint32),
            low_bits[start:end],
            *delta_bytes[:, start:end],
        )
        for start, end in pairwise(offsets)
    )
    return pa.array([b"".join(run) for run in runs], pa.binary())


def unpack_keys(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by :func:`pack_keys` into a flat array of keys, preserving order."""
    runs = column.to_pylist()
    offsets = key_bounds(column)
    sized_runs = list(zip(runs, np.diff(offsets).tolist()))

    def read_bytes(start: int, end: int, dtype: type) -> np.ndarray:
        """Read the given byte range for every key, zero-filling delta bytes that a run omits."""
        return np.frombuffer(
            b"".join(
                run[8 + start * n : 8 + end * n] or bytes(n) for run, n in sized_runs
            ),
            dtype,
        )

    deltas = np.zeros(offsets[-1], np.uint32)
    for byte_index in reversed(
        range(4, max(((len(run) - 8) // n for run, n in sized_runs), default=4))
    ):
        deltas <<= 8
        deltas |= read_bytes(byte_index, byte_index + 1, np.uint8)
    first_high_bits = np.frombuffer(b"".join(run[4:8] for run in runs), np.uint32)
    last_high_bits = first_high_bits + np.add.reduceat(
        deltas, offsets[:-1], dtype=np.uint32
    )
    deltas[offsets[:-1]] = first_high_bits
    deltas[offsets[1:-1]] -= last_high_bits[:-1]
    halves = np.empty((len(deltas), 2), np.uint32)
    halves[:, 0] = read_bytes(0, 4, np.uint32)
    np.cumsum(deltas, dtype=np.uint32, out=halves[:, 1])
    return halves.view(np.uint64).ravel()


def key_bounds(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each row's start offset in the output of :func:`unpack_keys`, followed by the final end offset."""
    return sizes_to_offsets(
        np.frombuffer(b"".join(pc.binary_slice(column, 0, 4).to_pylist()), np.uint32)
    )


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack counts of any size, like :func:`pack`. A run stores its length, one byte per count, and large counts in full."""
    clipped_counts = np.minimum(counts, LARGE_COUNT).astype(np.uint8)
    large_indices = np.flatnonzero(clipped_counts == LARGE_COUNT)
    large_counts = counts[large_indices].astype(np.uint64)
    runs = (
        (
            np.array([end - start], np.uint32),
            clipped_counts[start:end],
            large_counts[lo:hi],
        )
        for (start, end), (lo, hi) in zip(
            pairwise(offsets), pairwise(np.searchsorted(large_indices, offsets))
        )
    )
    return pa.array([b"".join(run) for run in runs], pa.binary())


def unpack_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by :func:`pack_counts` into the smallest dtype that fits, preserving order."""
    runs = [np.frombuffer(run, np.uint8) for run in [bytes(4), *column.to_pylist()]]
    ends = [4 + int.from_bytes(run[:4], "little") for run in runs]
    clipped_counts = np.concatenate([run[4:end] for run, end in zip(runs, ends)])
    large_counts = np.concatenate([run[end:] for run, end in zip(runs, ends)]).view(
        np.uint64
    )
    counts = clipped_counts.astype(np.min_scalar_type(large_counts.max(initial=0)))
    counts[clipped_counts == LARGE_COUNT] = large_counts
    return counts


def approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Return indices that sort uint64 keys by at least their high 32 bits, several times faster than ``argsort``."""
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    indexed_keys = keys & ~index_mask
    indexed_keys |= np.arange(len(keys), dtype=np.uint64)
    indexed_keys.sort()
    indexed_keys &= index_mask
    return indexed_keys.view(np.int64)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in :func:`approx_argsort` order with adjacent duplicates removed, and the inverse indices."""
    order = approx_argsort(keys)
    sorted_keys = keys.take(order)
    is_first = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    inverse_indices = np.empty(len(keys), np.uint32)
    inverse_indices[order] = np.cumsum(is_first, dtype=np.uint32) - 1
    return sorted_keys.compress(is_first), inverse_indices


def lookup_key_counts(
    tables: Iterable[tuple[np.ndarray, np.ndarray]], query_keys: np.ndarray
) -> np.ndarray:
    """Return each query key's count from the first of ``tables`` (sorted keys, counts) that contains it, or 0."""
    result = np.zeros(len(query_keys), np.int64)
    # Search in sorted order for CPU cache locality.
    pending = approx_argsort(query_keys)
    for keys, counts in tables:
        result[pending] = matched_counts = lookup_sorted(
            keys, query_keys[pending], counts
        )
        pending = pending[matched_counts == 0]
    return result


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each key to one of ``num_buckets`` equal-width hash ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


def pack_rows(
    df: DataFrame, group_col: str, group_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Group rows by ``group_fn`` of their ``key`` and pack each column. Non-key columns must hold values below 256."""
    value_cols = [name for name in df.columns if name != "key"]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            keys = table["key"].to_numpy().view(np.uint64)
            yield pack_groups(
                group_col,
                group_fn(keys),
                keys,
                {name: table[name].to_numpy() for name in value_cols},
            )

    return df.mapInArrow(
        pack_batches,
        ", ".join(
            [
                f"{group_col} bigint",
                *(f"{name} binary" for name in ["key", *value_cols]),
            ]
        ),
    )


def pack_groups(
    group_col: str,
    group_ids: np.ndarray,
    keys: np.ndarray,
    columns: dict[str, np.ndarray],
) -> pa.RecordBatch:
    """Return one row per group ID with its packed ``key`` and ``columns``. Values in ``columns`` must be below 256."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    offsets = run_bounds(group_ids[order])
    packed = {
        name: pack(column.astype(np.uint8)[order], offsets)
        for name, column in columns.items()
    }
    return pa.record_batch(
        {
            group_col: group_ids[order[offsets[:-1]]],
            "key": pack_keys(keys[order], offsets),
            **packed,
        }
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine ``batches`` into tables large enough to pack efficiently."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= PACK_BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
