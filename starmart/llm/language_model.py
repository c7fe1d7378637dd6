"""An n-gram language model backed by a log-frequency Bloom filter, for scoring texts without a shuffle.

Probabilities use Jelinek-Mercer interpolation, down to unigram frequencies with add-one-half smoothing. Rare n-grams
are not pruned, so training texts score higher than unseen ones. N-grams that do not fit in the filter are looked up
with a join, which shuffles their prefixes, the tokens and the levels already read from the filter.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    SMALL_BATCHES,
    chunks,
    ngram_hashes,
    positions_in_run,
    run_sums,
    text_udf,
)
from starmart.llm.bloom import (
    LEVEL_COUNTS,
    MAX_LEVEL,
    SHARD_SCHEMA,
    build_from_shards,
    filter_bytes,
    quantize_counts,
    probe_levels,
    pack_segment_shards,
)
from starmart.llm.count_lookup import (
    REQUEST_SCHEMA,
    lookup_counts,
    counts_from_responses,
    build_requests,
)
from starmart.llm.documents import MAX_BROADCAST_IDS, unique_column_name
from starmart.llm.ngrams import BUCKET_NGRAMS, TOKENIZED_BYTES, PackedCounts, Tokens
from starmart.llm.packing import distinct_keys, pack, unpack
from starmart.llm.shipping import make_evicting_loader
from starmart.llm.unigram_model import add_half_probability
from starmart.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize
from starmart.session import temporary_settings

MAX_FILTER_BYTES = 128 * 2**20

# Lookups of rare n-grams are batched per block of roughly this much text.
BLOCK_BYTES = 3 * 2**20
BLOCKS_PER_TASK = 8

# Each block is one large, already compressed value, so Spark should buffer only a few at a time.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
BLOCK_READ_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
}

# Process the blocks in this many sequential jobs, so that only a fraction of their n-grams is on disk at any time.
TURNS = 8


@dataclass(frozen=True)
class BloomLanguageModel:
    """Stores n-grams at level ``floor`` or above in the Bloom filter ``bits`` and looks up the rest in ``counts``."""

    order: int
    tokens: int
    distinct_tokens: int
    context_weight: float
    bits: Broadcast
    floor: int
    counts: PackedCounts

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame | PackedCounts,
        context_weight: float = 0.2,
        max_filter_bytes: int = MAX_FILTER_BYTES,
    ) -> "BloomLanguageModel":
        """Build the model from :func:`starmart.llm.ngrams.count_ngrams`.

        Each longer context that is known gets ``context_weight`` against the shorter ones. The filter takes the levels
        from the highest down while it stays within ``max_filter_bytes``. The rarer n-grams are then fetched by a join.
        No level is read too low under any bound. The filter reads about 1 in 200 too high while the join is exact, and
        only by that do the scores depend on the bound.
        """
        counts = PackedCounts.of(counts, BUCKET_NGRAMS)
        sizes = counts.sizes()

        def count_entries(min_level: int) -> int:
            return sum(
                size.level * size.keys for size in sizes if size.level >= min_level
            )

        floor = 1
        while (
            count_entries(floor)
            and filter_bytes(count_entries(floor)) > max_filter_bytes
        ):
            floor += 1
        return cls(
            order=max((size.n for size in sizes), default=1),
            tokens=sum(size.total for size in sizes if size.n == 1),
            distinct_tokens=sum(size.keys for size in sizes if size.n == 1),
            context_weight=context_weight,
            bits=counts.rows.sparkSession.sparkContext.broadcast(
                _build_bloom_filter(counts, floor, count_entries(floor))
            ),
            floor=floor,
            counts=counts,
        )

    @property
    def overflow(self) -> DataFrame | None:
        """The ``key`` and ``level`` of n-grams that did not fit in the filter, or None if all of them fit."""
        if self.floor == 1:
            return None
        return self.counts.unpacked(last_level=self.floor - 1).select(
            "key", F.length(F.bin("count")).alias("level")
        )

    def score(self, docs: DataFrame, learned: Column | None = None) -> DataFrame:
        """Add ``score``, the total log10 probability of the tokens in each row's ``text``.

        A null text is scored as an empty one, which has only the end token. Text length is unlimited. The score depends
        only on the text, so ids may be null or duplicated. A model trained on no text scores every text as 0.
        Empty input returns no rows. An existing ``score`` is replaced; all other columns pass through.

        ``learned`` optionally flags rows whose texts were in the training data, and must not flag any others. It does
        not affect scores. Each n-gram in such a text occurred at least once, so only counts above 1 need to be fetched.
        """
        load_bits = make_evicting_loader(self.bits)
        order = self.order
        floor = self.floor
        score_fn = partial(
            _log_probabilities,
            weight=self.context_weight,
            totals=(self.tokens, self.distinct_tokens),
        )

        def probe(texts: pa.Array) -> _Probed:
            return _Probed.of(Tokens.split(texts), order, load_bits(), floor)

        def score_batch(texts: pa.Array) -> pa.Array:
            probed = probe(texts)
            return pa.array(score_fn(probed.levels, probed.offsets))

        if floor == 1:
            return docs.withColumn(
                "score", text_udf(score_batch, "double", TOKENIZED_BYTES)("text")
            )

        join_key = F.struct(
            F.xxhash64("doc_id", "text").alias("with_id"),
            F.xxhash64("text").alias("text"),
        )
        in_training_set = F.lit(False) if learned is None else learned.eqNullSafe(True)
        texts = docs.select(
            join_key.alias("row"), in_training_set.alias("learned"), "text"
        )
        scores = _scores_with_overflow(texts, self.counts, probe, score_fn)
        key_col = unique_column_name(docs, "row")
        score_col = unique_column_name(docs, "score")
        strategy = (
            "broadcast" if scores.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
        )
        scored_df = docs.withColumn(key_col, join_key).join(
            scores.toDF(key_col, score_col).hint(strategy), key_col, "left"
        )
        return scored_df.withColumn("score", F.col(score_col)).drop(key_col, score_col)


def _build_bloom_filter(
    counts: PackedCounts, floor: int, num_entries: int
) -> np.ndarray:
    def build_shards(
        _: int, keys: np.ndarray, key_counts: np.ndarray
    ) -> pa.RecordBatch:
        in_filter = key_counts >= 2 ** (floor - 1)
        return pack_segment_shards(
            keys[in_filter], quantize_counts(key_counts[in_filter]), num_entries
        )

    with temporary_settings(counts.rows.sparkSession, SMALL_BATCHES):
        return build_from_shards(counts.map(build_shards, SHARD_SCHEMA), num_entries)


@dataclass(frozen=True)
class _Probed:
    """A chunk's tokens and, for each order, the ``levels`` of the n-grams ending at them (0 if not in the filter)."""

    vocabulary: np.ndarray
    codes: np.ndarray
    levels: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, order: int, bits: np.ndarray, floor: int) -> "_Probed":
        """Probe the filter once for each distinct n-gram.

        The filter holds no n-gram below ``floor``, so a lower result is a false positive and is treated as a miss.

        An n-gram cannot be more frequent than its prefix or suffix (n-1)-gram. Capping probes at their levels avoids
        most probes and most false positives, and keeps every conditional frequency at or below 1.
        """

        def read_levels(keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
            raw_levels = probe_levels(bits, keys, 1, max_levels)
            return raw_levels * (raw_levels >= floor)

        ngrams = ngram_hashes(tokens.hashes, order)
        levels = np.zeros((order, len(tokens.codes)), np.uint8)
        levels[0] = read_levels(
            tokens.vocabulary, np.full(len(tokens.vocabulary), MAX_LEVEL, np.uint8)
        ).take(tokens.codes)
        for hashes, lower_order_levels, current_levels in zip(
            ngrams[1:], levels, levels[1:]
        ):
            max_levels = np.minimum(lower_order_levels, np.roll(lower_order_levels, 1))
            probe_positions = np.flatnonzero(max_levels > 0)
            keys, inverse_indices = distinct_keys(hashes.take(probe_positions))
            key_max_levels = np.zeros(len(keys), np.uint8)
            key_max_levels[inverse_indices] = max_levels.take(probe_positions)
            current_levels[probe_positions] = read_levels(keys, key_max_levels).take(
                inverse_indices
            )
        return cls(tokens.vocabulary, tokens.codes, levels, tokens.offsets)

    def missing(self) -> np.ndarray:
        ngrams = ngram_hashes(self.vocabulary.take(self.codes), len(self.levels))
        return np.concatenate(
            [
                hashes.compress(levels == 0)
                for hashes, levels in zip(ngrams, self.levels)
            ]
        )


def _log_probabilities(
    levels: np.ndarray, offsets: np.ndarray, weight: float, totals: tuple[int, int]
) -> np.ndarray:
    counts = LEVEL_COUNTS[levels]
    probabilities = add_half_probability(counts[0], *totals)
    context_sizes = positions_in_run(offsets)
    for size in range(1, len(counts)):
        context_counts = np.roll(counts[size - 1], 1)
        has_context = (context_counts > 0) & (context_sizes >= size)
        probabilities += (
            has_context
            * weight
            * (counts[size] / np.maximum(context_counts, 1) - probabilities)
        )
    return run_sums(np.log10(probabilities) * (context_sizes > 0), offsets)


def _scores_with_overflow(
    texts: DataFrame,
    counts: PackedCounts,
    probe: Callable[[pa.Array], _Probed],
    score_fn: Callable[..., np.ndarray],
) -> DataFrame:
    """Return the ``score`` for each distinct ``row`` key in ``texts``.

    Each block of texts is tokenized and probed once, and n-grams missing from the filter are looked up in ``counts``.
    Responses are cogrouped with the block's ``draft`` (its tokens and partial levels) instead of its text. An n-gram
    with no response defaults to the minimum possible count: 1 in ``learned`` texts and 0 otherwise. Blocks are
    materialized first, so a retried task issues the same requests.
    """
    spark = texts.sparkSession
    buckets = counts.buckets
    schema = texts.select("row", F.lit(0.0).alias("score")).schema

    def probe_block(block_id: int, block: pa.Table) -> pa.RecordBatch:
        probed = probe(block["text"].combine_chunks())
        default_count = int(block["learned"][0].as_py())
        requests = _as_list(
            build_requests(
                block_id, probed.missing(), buckets, min_count=default_count + 1
            ).to_struct_array()
        )
        return pa.record_batch(
            {
                "block": [block_id],
                "draft": [_serialize_partial_levels(block, probed, default_count)],
                "asked": requests,
            }
        )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                probe_block,
                batch["block"].to_pylist(),
                map(_decompress, batch["texts"]),
            )

    def score_block(partials: pa.Table, responses: pa.Table) -> pa.Table:
        row_keys, levels, offsets = _fill_missing_levels(
            partials["draft"][0], responses
        )
        return pa.table({"row": row_keys, "score": score_fn(levels, offsets)})

    def score_pass(pass_df: DataFrame, num_blocks: int) -> DataFrame:
        pass_df = pass_df.coalesce(
            max(
                ceil(num_blocks / BLOCKS_PER_TASK),
                spark.sparkContext.defaultParallelism,
            )
        )
        probed = pass_df.mapInArrow(
            probe_partition,
            f"block bigint, draft binary, asked array<struct<{REQUEST_SCHEMA}>>",
        )
        probed.persist(StorageLevel.DISK_ONLY)
        try:
            # Populate the cache first; otherwise both branches below would compute the blocks concurrently.
            probed.count()
            partials = probed.select("block", "draft")
            responses = lookup_counts(probed.select(F.inline("asked")), counts)
            return materialize(
                partials.groupBy("block")
                .cogroup(responses.groupBy("block"))
                .applyInArrow(score_block, schema)
            )
        finally:
            probed.unpersist()

    with temporary_settings(
        spark, SHUFFLE_CLEANUP_SETTINGS | SMALL_BATCHES | BLOCK_READ_SETTINGS
    ):
        blocks = texts.mapInArrow(_compress_blocks, "texts binary").withColumn(
            "block", F.monotonically_increasing_id()
        )
        blocks = materialize(
            blocks.withColumn(
                "turn", (F.col("block") + F.spark_partition_id()) % TURNS
            ),
            BLOCK_WRITE_OPTIONS,
        )
        pass_sizes = sorted(blocks.groupBy("turn").count().collect()) or [(0, 0)]
        scores = [
            score_pass(blocks.filter(F.col("turn") == pass_id).drop("turn"), size)
            for pass_id, size in pass_sizes
        ]
        return materialize(reduce(DataFrame.union, scores).dropDuplicates(["row"]))


def _serialize_partial_levels(
    block: pa.Table, probed: _Probed, default_count: int
) -> bytes:
    fields = {
        "rows": block["row"].combine_chunks(),
        "codes": pack(probed.codes.astype(np.uint32), np.array([0, len(probed.codes)])),
        "vocabulary": pa.array(probed.vocabulary),
        "levels": pa.array(probed.levels.ravel()),
        "offsets": pa.array(probed.offsets),
        "least_count": pa.array([default_count]),
    }
    return _compress(
        [pa.record_batch({name: _as_list(values) for name, values in fields.items()})]
    )


def _fill_missing_levels(
    serialized: pa.Scalar, responses: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode :func:`_serialize_partial_levels` output into row keys, levels (filled from ``responses``) and offsets."""
    row_keys, codes, *numeric_arrays = (
        column[0].values for column in _decompress(serialized).columns
    )
    vocabulary, levels, offsets, default_count = (
        values.to_numpy().copy() for values in numeric_arrays
    )
    probed = _Probed(
        vocabulary, unpack(codes, np.uint32), levels.reshape(-1, offsets[-1]), offsets
    )
    fetched_counts = np.maximum(
        counts_from_responses(responses, probed.missing()), default_count
    )
    probed.levels.put(np.flatnonzero(levels == 0), quantize_counts(fetched_counts))
    return row_keys, probed.levels, offsets


def _as_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group whole rows by ``learned`` into blocks of about ``BLOCK_BYTES``, and yield each as one compressed value."""
    buffers: dict[bool, list[pa.RecordBatch]] = {}
    for chunk in chunks(batches, TOKENIZED_BYTES):
        for learned in chunk["learned"].unique().to_pylist():
            buffers.setdefault(learned, []).append(
                chunk.filter(pc.equal(chunk["learned"], learned))
            )
            if sum(batch.nbytes for batch in buffers[learned]) >= BLOCK_BYTES:
                yield pa.record_batch({"texts": [_compress(buffers.pop(learned))]})
    for buffer in buffers.values():
        yield pa.record_batch({"texts": [_compress(buffer)]})


def _compress(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        block.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
