"""Executor-side helpers that split Arrow batches into size-bounded chunks and tokenize texts into NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Processing a chunk uses up to 50x its size in memory. Texts are never split, so a long text makes a larger chunk.
CHUNK_BYTES = 2 * 2**20

# Transferring an Arrow batch to Python holds several copies of it in off-heap memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // chunk_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in chunk_slices(batch["text"], chunk_bytes))


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one chunk of texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``, returning 0 for empty runs."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty])
    sums = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def lookup_sorted(
    keys: np.ndarray, query_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Binary-search the sorted ``keys`` for each of ``query_keys`` and return its value, or 0 if it is missing."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def extend_hash(prefix_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next element into a 64-bit sequence hash."""
    mixed = prefix_hashes * GOLDEN_RATIO_64
    return (mixed ^ (mixed >> np.uint64(29))) + hashes


def ngram_hashes(hashes: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the hash of the n-gram ending at each element, for each n from 1 to ``order``.

    The caller must exclude n-grams that extend past the start of their text.
    """
    ngrams = [hashes]
    while len(ngrams) < order:
        ngrams.append(extend_hash(np.roll(ngrams[-1], 1), hashes))
    return ngrams


def positions_in_run(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))


@dataclass(frozen=True)
class Words:
    """A chunk's dictionary-encoded words. Text ``i`` is ``vocabulary`` at ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace. Null texts have no words."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        sizes = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
        )

    def rewrite(self, func: Callable[[pa.Array], pa.Array]) -> "Words":
        """Replace each word with the tokenized output of ``func``, which is computed once per distinct word."""
        replacements = self.split(func(self.vocabulary))
        sizes = np.diff(replacements.offsets)[self.codes]
        codes = replacements.codes[
            concat_ranges(replacements.offsets[self.codes], sizes)
        ]
        return Words(
            replacements.vocabulary, codes, sizes_to_offsets(sizes)[self.offsets]
        )

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        return self.vocabulary_hashes()[self.codes]
