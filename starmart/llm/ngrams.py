"""Exact word n-gram counts for a corpus, keyed by 64-bit hash."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.llm.batches import (
    SMALL_BATCHES,
    Words,
    chunks,
    ngram_hashes,
    positions_in_run,
)
from starmart.llm.bloom import MAX_LEVEL, quantize_counts
from starmart.llm.packing import (
    assign_buckets,
    coalesce_batches,
    key_bounds,
    pack_counts,
    pack_keys,
    run_bounds,
    unpack_counts,
    unpack_keys,
)
from starmart.scratch import materialize, checkpoint_preserving_partitioning
from starmart.session import temporary_settings

# Words are never empty, so the hash of the empty string can serve as the end-of-sequence (EOS) marker.
EOS_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))

# Every token has several hashes and counts, so chunks are smaller here than for other operators.
TOKENIZED_BYTES = 2**19

# Bytes of text a task pre-aggregates before emitting counts, and approximate bytes of text per hash bucket.
COMBINED_BYTES = 16 * 2**20
BUCKET_BYTES = 8 * 2**20

# Buckets are counted in up to COUNTING_PASSES jobs, so only part of the shuffle is on disk at any time. Each pass
# scans all texts, which only pays off with at least TURN_BYTES of text per pass.
COUNTING_PASSES = 2
TURN_BYTES = 32 * 2**20

# Target number of n-grams per bucket when packing counts from rows.
BUCKET_NGRAMS = 2**20
BUCKETS_PER_TASK = 4

# Maximum number of n-grams per batch returned from Python, which caps a batch at 1.5 MB.
SENT_NGRAMS = 2**17

# A bucket's partial counts are merged in batches of about this size.
MERGED_COUNTS = 2**22

# Make Parquet delta-encode the sorted keys, so each takes about five bytes instead of eight.
DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#key": "false",
}

SHARD_SCHEMA = "n bigint, bucket bigint, keys binary, counts binary"


@dataclass(frozen=True)
class Tokens:
    """A tokenized chunk: each text's words and an EOS token, preceded by an extra EOS as the initial context.

    ``codes`` holds indices into the token hashes in ``vocabulary``.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Tokens":
        words = Words.split(texts)
        codes = np.insert(
            words.codes, np.repeat(words.offsets, 2)[1:-1], len(words.vocabulary)
        )
        return cls(
            np.append(words.vocabulary_hashes(), EOS_HASH),
            codes,
            words.offsets + 2 * np.arange(len(words.offsets)),
        )

    @property
    def hashes(self) -> np.ndarray:
        return self.vocabulary.take(self.codes)

    def context_sizes(self) -> np.ndarray:
        """Return each element's position within its text. Position 0 is the initial context, not a token."""
        return positions_in_run(self.offsets)

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hashes of the n-grams that end in a token."""
        return ngram_hashes(self.hashes, n)[-1][self.context_sizes() >= max(n - 1, 1)]


@dataclass(frozen=True)
class PackedCounts:
    """N-gram counts packed into one row of sorted ``keys`` and their ``counts`` per ``n`` and hash ``bucket``.

    ``rows`` is partitioned by bucket, so lookups are shuffled to match and the counts are never reshuffled.
    """

    rows: DataFrame
    buckets: int

    @classmethod
    def of(
        cls, counts: "DataFrame | PackedCounts", bucket_ngrams: int = BUCKET_NGRAMS
    ) -> "PackedCounts":
        """Pack rows of ``n``, ``key`` and ``count``. Already packed counts are returned unchanged."""
        if isinstance(counts, cls):
            return counts
        buckets = max(ceil(counts.count() / bucket_ngrams), 1)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in coalesce_batches(batches):
                lengths, keys, key_counts = (
                    column.to_numpy() for column in table.columns
                )
                for n in np.unique(lengths):
                    yield _pack_shards(
                        n,
                        *_merge_counts(
                            [
                                (
                                    keys[lengths == n].view(np.uint64),
                                    key_counts[lengths == n],
                                )
                            ]
                        ),
                        buckets
                    )

        rows = counts.select(F.col("n").cast("bigint"), "key", "count")
        return _added_up(rows.mapInArrow(pack_batches, SHARD_SCHEMA), buckets)

    def of_length(self, n: int) -> "PackedCounts":
        return PackedCounts(self.rows.filter(F.col("n") == n), self.buckets)

    def map(
        self, func: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the ``n``, keys and counts of each packed row, and return the resulting rows."""

        def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for n, (keys, counts) in zip(
                    batch["n"].to_pylist(), iter_count_tables(batch)
                ):
                    yield func(n, keys, counts)

        return self.rows.mapInArrow(map_rows, schema)

    def unpacked(self, first_level: int = 1, last_level: int = MAX_LEVEL) -> DataFrame:
        """Return ``n``, ``key`` and ``count`` for n-grams whose quantization level is in the given inclusive range."""

        def to_rows(n: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            levels = quantize_counts(counts)
            in_range = (levels >= first_level) & (levels <= last_level)
            keys = keys[in_range].view(np.int64)
            counts = counts[in_range].astype(np.int64)
            return pa.record_batch(
                {"n": np.full(len(keys), n), "key": keys, "count": counts}
            )

        return self.map(to_rows, "n bigint, key bigint, count bigint")

    def sizes(self) -> list[Row]:
        """Return the number of ``keys`` and the ``total`` of their counts for each ``n`` and ``level``."""

        def summarize_levels(
            n: int, _: np.ndarray, counts: np.ndarray
        ) -> pa.RecordBatch:
            unique_counts, num_keys = np.unique(counts, return_counts=True)
            levels = quantize_counts(unique_counts).astype(np.int64)
            totals = unique_counts.astype(np.int64) * num_keys
            return pa.record_batch(
                {
                    "n": np.full(len(num_keys), n),
                    "level": levels,
                    "keys": num_keys,
                    "total": totals,
                }
            )

        partial_stats = self.map(
            summarize_levels, "n bigint, level bigint, keys bigint, total bigint"
        )
        with temporary_settings(self.rows.sparkSession, SMALL_BATCHES):
            return (
                partial_stats.groupBy("n", "level")
                .agg(F.sum("keys").alias("keys"), F.sum("total").alias("total"))
                .collect()
            )


def iter_count_tables(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted keys and their counts for each of the given :class:`PackedCounts` rows."""
    for i in range(len(rows)):
        yield unpack_keys(rows["keys"][i : i + 1]), unpack_counts(
            rows["counts"][i : i + 1]
        )


def count_ngrams(
    docs: DataFrame, order: int, packed: bool = False
) -> DataFrame | PackedCounts:
    """Count all n-grams of 1 to ``order`` tokens, returning ``n``, ``key`` and ``count``.

    Tokens are a text's words with ASCII letters lowercased, followed by EOS; a null text has only EOS. Counts are
    shuffled as packed arrays, one per hash range, and are combined on both the map and reduce sides. Task memory
    therefore does not grow with n-gram frequency or corpus size. To limit disk usage, the ranges of a large corpus are
    counted in multiple passes, so ``docs`` must return the same texts on every read.

    If ``packed`` is true, the same counts are returned as :class:`PackedCounts`. The models accept either format, and
    the packed one avoids creating a row per n-gram.
    """
    text_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    buckets = max(
        ceil(text_bytes / BUCKET_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism * BUCKETS_PER_TASK,
    )
    num_passes = min(max(text_bytes // TURN_BYTES, 1), COUNTING_PASSES)

    def count_and_pack(
        pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket_mask = np.arange(buckets) % num_passes == pass_index
        token_chunks, buffered_bytes = [], 0
        for chunk in chunks(batches, TOKENIZED_BYTES):
            token_chunks.append(Tokens.split(chunk["text"]))
            buffered_bytes += chunk.nbytes
            if buffered_bytes >= COMBINED_BYTES:
                yield from _combine_counts(token_chunks, order, bucket_mask)
                token_chunks, buffered_bytes = [], 0
        if token_chunks:
            yield from _combine_counts(token_chunks, order, bucket_mask)

    shards_by_pass = (
        docs.select("text").mapInArrow(partial(count_and_pack, i), SHARD_SCHEMA)
        for i in range(num_passes)
    )
    # All passes have the same partitioning, which the union preserves.
    counts = PackedCounts(
        reduce(
            DataFrame.union,
            [_added_up(shards, buckets).rows for shards in shards_by_pass],
        ),
        buckets,
    )
    if packed:
        return counts
    with temporary_settings(docs.sparkSession, SMALL_BATCHES):
        return materialize(counts.unpacked(), DELTA_ENCODING_OPTIONS)


def _added_up(shards: DataFrame, buckets: int) -> PackedCounts:
    """Sum each bucket's partial counts (``SHARD_SCHEMA`` rows) and checkpoint them, preserving the partitioning."""

    @F.arrow_udf("keys binary, counts binary")
    def merge_shards(keys: pa.Array, counts: pa.Array) -> dict:
        batch_bounds = run_bounds(key_bounds(keys)[:-1] // MERGED_COUNTS)
        merged = np.zeros(0, np.uint64), np.zeros(0, np.uint8)
        for start, end in pairwise(batch_bounds):
            merged = _merge_counts(
                [
                    merged,
                    (unpack_keys(keys[start:end]), unpack_counts(counts[start:end])),
                ]
            )
        bounds = np.array([0, len(merged[0])])
        return {
            "keys": pack_keys(merged[0], bounds)[0].as_py(),
            "counts": pack_counts(merged[1], bounds)[0].as_py(),
        }

    # Unlike a grouped map UDF, an aggregate lets Spark see that the output is still partitioned by bucket.
    groups = shards.repartition(ceil(buckets / BUCKETS_PER_TASK), "bucket").groupBy(
        "bucket", "n"
    )
    rows = groups.agg(merge_shards("keys", "counts").alias("sums")).select(
        "bucket", "n", "sums.*"
    )
    with temporary_settings(shards.sparkSession, SMALL_BATCHES):
        return PackedCounts(
            checkpoint_preserving_partitioning(rows.sortWithinPartitions("bucket")),
            buckets,
        )


def _combine_counts(
    token_chunks: list[Tokens], order: int, bucket_mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for the n-grams in ``token_chunks`` whose bucket is selected by ``bucket_mask``.

    An n-gram that spans a batch boundary has a partial count in each batch.
    """
    buckets = len(bucket_mask)

    def filter_by_bucket(keys: np.ndarray) -> np.ndarray:
        return keys.compress(bucket_mask.take(assign_buckets(keys, buckets)))

    for n in range(1, order + 1):
        ngrams = np.concatenate(
            [filter_by_bucket(tokens.ngrams(n)) for tokens in token_chunks]
        )
        ngrams.sort()
        for start in range(0, len(ngrams), SENT_NGRAMS):
            yield _count_sorted_ngrams(n, ngrams[start : start + SENT_NGRAMS], buckets)


def _count_sorted_ngrams(n: int, ngrams: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Count the occurrences of each key in sorted ``ngrams``, returning one packed row per non-empty bucket."""
    bounds = run_bounds(ngrams)
    return _pack_shards(n, ngrams[bounds[:-1]], np.diff(bounds), buckets)


def _pack_shards(
    n: int, keys: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    bucket_ids = assign_buckets(keys, buckets)
    bounds = run_bounds(bucket_ids)
    return pa.record_batch(
        {
            "n": np.full(len(bounds) - 1, n),
            "bucket": bucket_ids[bounds[:-1]],
            "keys": pack_keys(keys, bounds),
            "counts": pack_counts(counts, bounds),
        }
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys[sort_indices]
    run_starts = run_bounds(keys)[:-1]
    return keys[run_starts], np.add.reduceat(
        counts[sort_indices].astype(np.uint64), run_starts
    )
