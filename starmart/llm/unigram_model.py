"""Exact unigram model with add-one-half smoothing, used as the baseline for larger language models."""

from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    SMALL_BATCHES,
    Words,
    sizes_to_offsets,
    run_sums,
    make_struct_array,
    text_udf,
)
from starmart.llm.count_lookup import (
    REQUEST_SCHEMA,
    lookup_counts,
    counts_from_responses,
    build_requests,
)
from starmart.llm.documents import unique_column_name
from starmart.llm.ngrams import EOS_HASH, PackedCounts
from starmart.llm.packing import lookup_key_counts
from starmart.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize
from starmart.session import temporary_settings

# Each broadcast token takes 16 bytes.
MAX_BROADCAST_TOKENS = 1_000_000

Counts = TypeVar("Counts", np.ndarray, Column)


def add_half_probability(counts: Counts, total_tokens: int, vocab_size: int) -> Counts:
    """Return the smoothed probability for each token count. All unseen tokens share one extra vocabulary entry."""
    return (counts + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))


def unigram_scores(
    docs: DataFrame,
    counts: DataFrame | PackedCounts,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Replace each row's ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``base_score``.

    ``counts`` comes from :func:`starmart.llm.ngrams.count_ngrams`. The most frequent tokens are broadcast and the rest
    are joined, so frequent tokens are never shuffled. A null text is scored as an empty text, which has one token, and
    each row is scored on its text alone. If ``counts`` is empty, no token is known and every score is 0.
    """
    unigrams = (
        counts.of_length(1)
        if isinstance(counts, PackedCounts)
        else PackedCounts.of(counts.filter("n = 1"))
    )
    sizes = unigrams.sizes()
    totals = sum(size.total for size in sizes), sum(size.keys for size in sizes)
    min_level = 1
    while (
        sum(size.keys for size in sizes if size.level >= min_level)
        > max_broadcast_tokens
    ):
        min_level += 1
    table = unigrams.unpacked(first_level=min_level).select("key", "count").toArrow()
    hashes = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent_counts_bc = docs.sparkSession.sparkContext.broadcast(
        (hashes[order], table["count"].to_numpy()[order])
    )

    def score_frequent_tokens(texts: pa.Array) -> pa.StructArray:
        """Score each text from the broadcast counts, treating other tokens as unseen and returning them in ``rest``."""
        words = Words.split(texts)
        vocabulary = np.append(words.vocabulary_hashes(), EOS_HASH)
        codes = np.insert(words.codes, words.offsets[1:], len(vocabulary) - 1)
        offsets = words.offsets + np.arange(len(words.offsets))
        token_counts = lookup_key_counts([frequent_counts_bc.value], vocabulary)
        is_unmatched = (token_counts == 0)[codes]
        unmatched_keys = vocabulary[codes[is_unmatched]].view(np.int64)
        return make_struct_array(
            place=np.arange(len(texts)),
            tokens=np.diff(offsets),
            score=run_sums(
                np.log10(add_half_probability(token_counts, *totals))[codes], offsets
            ),
            rest=pa.ListArray.from_arrays(
                sizes_to_offsets(run_sums(is_unmatched, offsets)), unmatched_keys
            ),
        )

    row_col, partial_col, correction_col = (
        unique_column_name(docs, name) for name in ("row", "partial", "found")
    )
    score_udf = text_udf(
        score_frequent_tokens,
        "place bigint, tokens bigint, score double, rest array<bigint>",
    )
    temp_cols = {
        row_col: F.monotonically_increasing_id(),
        partial_col: score_udf("text"),
    }
    with temporary_settings(
        docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS | SMALL_BATCHES
    ):
        scored = materialize(docs.withColumns(temp_cols).drop("text"))
    # Each batch of texts forms a block, identified by its first row ID.
    unmatched = scored.select(
        F.col(row_col) - F.col(partial_col).place, row_col, F.col(partial_col).rest
    ).toDF("block", "row", "rest")
    corrections = _score_corrections(unmatched, unigrams).select(
        F.col("row").alias(row_col), F.struct("tokens", "gain").alias(correction_col)
    )
    output_cols = {
        "n_tokens": F.col(partial_col).tokens,
        "n_known": F.col(partial_col).tokens
        - F.size(F.col(partial_col).rest)
        + F.zeroifnull(F.col(correction_col).tokens),
        "train_tokens": F.lit(totals[0]).cast("bigint"),
        "base_score": F.col(partial_col).score
        + F.zeroifnull(F.col(correction_col).gain),
    }
    return (
        scored.join(corrections, row_col, "left")
        .withColumns(output_cols)
        .drop(row_col, partial_col, correction_col)
    )


def _score_corrections(unmatched: DataFrame, unigrams: PackedCounts) -> DataFrame:
    """Return, per ``row``, the number of in-vocabulary ``tokens`` in ``rest`` and the resulting score ``gain``."""
    num_buckets = unigrams.buckets

    def flatten_keys(block: pa.Table) -> np.ndarray:
        return pc.list_flatten(block["rest"]).to_numpy().view(np.uint64)

    def build_block_requests(block: pa.Table) -> pa.Table:
        return pa.table(
            build_requests(block["block"][0].as_py(), flatten_keys(block), num_buckets)
        )

    def sum_gains(block: pa.Table, responses: pa.Table) -> pa.Table:
        token_counts = counts_from_responses(responses, flatten_keys(block))
        offsets = sizes_to_offsets(pc.list_value_length(block["rest"]).to_numpy())
        gains = run_sums(np.log10(2.0 * token_counts + 1), offsets)
        return pa.table(
            {
                "row": block["row"],
                "tokens": run_sums(token_counts > 0, offsets),
                "gain": gains,
            }
        )

    blocks = unmatched.groupBy("block")
    responses = lookup_counts(
        blocks.applyInArrow(build_block_requests, REQUEST_SCHEMA), unigrams
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        sum_gains, "row bigint, tokens bigint, gain double"
    )
