"""b-bit MinHash signatures of word shingles, and their join keys for a multi-index Hamming join.

Signatures follow Li and König (WWW 2010) and are compared by Hamming distance, the number of differing positions.
The index follows Norouzi, Punjani and Fleet (CVPR 2012). Signatures are split into ``chunks`` parts. If two differ in
fewer than ``2 * chunks`` positions, then by the pigeonhole principle some chunk has at most one mismatch. Each chunk
produces one key per possible mismatch position, so every such pair is guaranteed to share a key.
"""

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.batches import Words, ngram_hashes

VALUE_TYPE = np.dtype("<u2")

# Number of shingles permuted per batch, sized to fit in the CPU cache.
SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``similarity_pct``.
    With the defaults, a pair at exactly 80% falls within the radius with probability 0.9999, and a pair at 85% is
    missed less than once in ten million. A lower similarity threshold needs shorter chunks: see :meth:`recall`.
    """

    shingle_words: int = 5
    similarity_pct: int = 80
    chunks: int = 24
    chunk_values: int = 6
    bits: int = 16
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.bits <= 8 * VALUE_TYPE.itemsize:
            raise ValueError(f"bits must be from 1 to {8 * VALUE_TYPE.itemsize}")
        if self.recall(self.similarity_pct / 100) < 0.99:
            raise ValueError(
                "pairs of this similarity would be missed; use more or shorter chunks"
            )

    @property
    def values(self) -> int:
        return self.chunks * self.chunk_values

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return 2 * self.chunks - 1

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures within the radius."""
        p_mismatch = (1 - similarity) * (1 - 0.5**self.bits)
        distances = range(min(self.radius, self.values) + 1)
        return sum(
            comb(self.values, d) * p_mismatch**d * (1 - p_mismatch) ** (self.values - d)
            for d in distances
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text with fewer than ``shingle_words`` words has a single shingle, or none if it has no words.
        """
        words = Words.split(texts)
        ngrams = ngram_hashes(words.hashes(), self.shingle_words)
        shingle_sizes = np.clip(np.diff(words.offsets), 1, self.shingle_words)
        bounds = zip(
            shingle_sizes.tolist(),
            words.offsets[:-1].tolist(),
            words.offsets[1:].tolist(),
        )
        return [
            _sorted_distinct(ngrams[size - 1][start + size - 1 : end])
            for size, start, end in bounds
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: the lowest ``bits`` bits of its minimum under each of ``values`` permutations."""
        scale, shift = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.values, 1), dtype=np.uint32
        )
        scale |= 1
        min_hashes = np.full((len(shingle_sets), self.values), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                permuted = scale * shingles[start : start + SHINGLE_BATCH_SIZE].astype(
                    np.uint32
                )
                permuted += shift
                np.minimum(row, permuted.min(axis=1), out=row)
        return (min_hashes % 2**self.bits).astype(VALUE_TYPE)

    def chunk_numbers(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.chunks - 1))

    def chunk_keys(self, signature: Column, chunk_index: Column) -> Column:
        """Return the join keys for one chunk of a binary signature: one leave-one-out hash per value in the chunk."""
        value_bytes = VALUE_TYPE.itemsize
        chunk_bytes = self.chunk_values * value_bytes
        start = chunk_index * chunk_bytes + 1

        def hash_excluding(offset: int) -> Column:
            prefix = F.substring(signature, start, offset)
            suffix = F.substring(
                signature,
                start + offset + value_bytes,
                chunk_bytes - offset - value_bytes,
            )
            return F.xxhash64(start + offset, prefix, suffix)

        return F.array(*map(hash_excluding, range(0, chunk_bytes, value_bytes)))


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
