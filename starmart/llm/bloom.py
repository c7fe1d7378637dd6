"""A log-frequency Bloom filter, based on Talbot and Osborne (ACL 2007).

Each count is quantized to a level, its bit length, and a key is inserted once for each level up to its own. A lookup
probes successive levels until a membership test fails. The space per key is therefore logarithmic in its count, and
the level is never underestimated.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.batches import GOLDEN_RATIO_64, concat_ranges
from starmart.llm.packing import pack_groups, pack_rows, unpack, unpack_keys
from starmart.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize
from starmart.session import temporary_settings

# An entry sets bits in a single 64-bit word, so a probe is one memory access. The false positive rate is about 0.5%.
BITS_PER_ENTRY = 16
BITS_SET = 5

# Lookup table from two concatenated 6-bit positions to the mask with those two bits set.
BIT_PAIRS = np.array(
    [1 << high | 1 << low for high in range(64) for low in range(64)], np.uint64
)

# All entries of a key are in the same segment, so tasks can build segments independently.
SEGMENT_WORDS = 2**16
MAX_LEVEL = 63

# Number of keys probed per batch, sized to keep the working arrays in the CPU cache.
PROBE_BATCH_SIZE = 2**17

# Representative count for each level: the geometric mean of its bounds.
LEVEL_COUNTS = np.array(
    [
        0.0,
        *(
            (2 ** (level - 1) * (2**level - 1)) ** 0.5
            for level in range(1, MAX_LEVEL + 1)
        ),
    ]
)

SHARD_SCHEMA = "segment bigint, key binary, first_level binary, level binary"


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count. A count of 0 has level 0."""
    return np.frexp(counts)[1].astype(np.uint8)


def filter_bytes(num_entries: int) -> int:
    """Return the size in bytes of a filter with ``num_entries`` entries."""
    return _num_segments(num_entries) * SEGMENT_WORDS * 8


def _num_segments(num_entries: int) -> int:
    return max(ceil(num_entries * BITS_PER_ENTRY / (64 * SEGMENT_WORDS)), 1)


def build_filter(keys: DataFrame, num_entries: int) -> np.ndarray:
    """Build a filter sized for ``num_entries``, inserting each ``key`` at levels ``first_level`` through ``level``."""
    num_segments = _num_segments(num_entries)
    shards = pack_rows(
        keys.select("key", "first_level", "level"),
        "segment",
        lambda key: _segment_index(key, num_segments),
    )
    return build_from_shards(shards, num_entries)


def pack_segment_shards(
    keys: np.ndarray, levels: np.ndarray, num_entries: int
) -> pa.RecordBatch:
    """Pack keys at levels 1 through their own into per-segment ``SHARD_SCHEMA`` rows for a ``num_entries`` filter."""
    level_columns = {"first_level": np.ones_like(levels), "level": levels}
    return pack_groups(
        "segment", _segment_index(keys, _num_segments(num_entries)), keys, level_columns
    )


def build_from_shards(shards: DataFrame, num_entries: int) -> np.ndarray:
    """Like :func:`build_filter`, but for keys already packed by :func:`pack_segment_shards`."""
    num_segments = _num_segments(num_entries)

    def build_segment(group: pa.Table) -> pa.Table:
        first, last = (
            unpack(group[name], np.uint8).astype(np.int64)
            for name in ("first_level", "level")
        )
        sizes = last - first + 1
        word_indices, masks = _locate(
            np.repeat(unpack_keys(group["key"]), sizes), concat_ranges(first, sizes)
        )
        words = np.zeros(SEGMENT_WORDS, np.uint64)
        np.bitwise_or.at(words, word_indices, masks)
        return pa.table({"segment": group["segment"][:1], "words": [words.tobytes()]})

    # Materialize the segments so that they are built in parallel but streamed to the driver one partition at a time.
    with temporary_settings(shards.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        segments = materialize(
            shards.groupBy("segment").applyInArrow(
                build_segment, "segment bigint, words binary"
            )
        )
    bits = np.zeros((num_segments, SEGMENT_WORDS), np.uint64)
    for segment, words in segments.toLocalIterator():
        bits[segment] = np.frombuffer(words, np.uint64)
    return bits


def probe_levels(
    bits: np.ndarray, keys: np.ndarray, first_level: int, max_levels: np.ndarray
) -> np.ndarray:
    """Return each key's level, capped by ``max_levels``, or 0 if the key is absent at ``first_level``."""
    levels = np.zeros(len(keys), np.uint8)
    candidates = np.flatnonzero(max_levels >= first_level)
    for start in range(0, len(candidates), PROBE_BATCH_SIZE):
        active = candidates[start : start + PROBE_BATCH_SIZE]
        active_keys = keys.take(active)
        segment_starts = _segment_index(active_keys, len(bits)) * SEGMENT_WORDS
        for level in range(first_level, MAX_LEVEL + 1):
            word_indices, masks = _locate(active_keys, np.uint64(level))
            word_indices += segment_starts
            hits = np.flatnonzero(bits.take(word_indices) & masks == masks)
            if not len(hits):
                break
            active = active.take(hits)
            active_keys = active_keys.take(hits)
            segment_starts = segment_starts.take(hits)
            levels[active] = level
    return np.minimum(levels, max_levels)


def _segment_index(keys: np.ndarray, num_segments: int) -> np.ndarray:
    return (keys >> np.uint64(32)).view(np.int64) % num_segments


def _locate(keys: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's word index within its key's segment, and its bit mask."""
    mixed = keys + levels.astype(np.uint64)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    masks = np.uint64(1) << (mixed >> np.uint64(58))
    for shift in range(64 - 6 * BITS_SET, 58, 12):
        masks |= BIT_PAIRS.take(
            (mixed >> np.uint64(shift)).view(np.int64) & (len(BIT_PAIRS) - 1)
        )
    return (mixed >> np.uint64(16)).view(np.int64) & (SEGMENT_WORDS - 1), masks
