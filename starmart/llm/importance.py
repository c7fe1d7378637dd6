"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al., "Data selection for language models via importance resampling" (NeurIPS 2023). The target and raw
corpora are each modeled as a bag of hashed word unigrams and bigrams. A document's importance weight is the ratio of
its probabilities under the two generative models. Adding Gumbel noise to the log weights and taking the top k samples
k documents without replacement, in proportion to their weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    Words,
    ngram_hashes,
    positions_in_run,
    run_sums,
    text_udf,
)
from starmart.llm.feature_counts import count_features
from starmart.llm.text import has_words
from starmart.operators.running import number_rows
from starmart.scratch import materialize

BUCKETS = 2**16

# Prior strength, in pseudocounts per bucket, for smoothing the target model towards the raw model. This keeps a small
# target corpus from penalizing every feature it happens to lack.
PRIOR_FEATURES = 1.0


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each feature bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, buckets: int = BUCKETS
    ) -> "ImportanceModel":
        """Fit the model on feature counts from each row's full ``text``. An empty target makes all weights equal."""

        def featurize(texts: pa.Array) -> np.ndarray:
            unigrams, bigrams, has_bigram, _ = _extract_features(texts, buckets)
            return np.concatenate([unigrams, bigrams[has_bigram]])

        target_counts, raw_counts = (
            count_features(df, F.lit(0), featurize, (1, buckets))[0]
            for df in (target, raw)
        )
        raw_probabilities = (raw_counts + 1) / (raw_counts.sum() + buckets)
        prior = PRIOR_FEATURES * buckets
        return cls(
            np.log(
                (target_counts / raw_probabilities + prior)
                / (target_counts.sum() + prior)
            )
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add the ``log_weight`` (natural log) of each row's full ``text``, or 0 if it is null or has no words."""
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(self.log_ratios)

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            log_ratios = broadcast_ratios.value
            unigrams, bigrams, has_bigram, offsets = _extract_features(
                texts, len(log_ratios)
            )
            return pa.array(
                run_sums(
                    log_ratios[unigrams] + log_ratios[bigrams] * has_bigram, offsets
                )
            )

        return docs.withColumn(
            "log_weight",
            text_udf(compute_log_weights, "double")(F.make_valid_utf8("text")),
        )


def resample(
    docs: DataFrame, model: ImportanceModel, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample by weight, returning ``doc_id``, ``log_weight``, ``key``, ``draw`` (1-based rank) and ``kept`` per row.

    Exactly ``fraction`` of the rows, rounded to the nearest row, are marked ``kept``. The noise is a hash of the id and
    text, so results are deterministic and a smaller sample is a subset of a larger one. Ids may be null or duplicated:
    identical rows tie and get consecutive ranks. Texts that are null or have no words get a null ``key`` and rank last.
    Text length is unlimited, other columns are ignored regardless of name, and empty input returns no rows.
    """
    key = F.when(has_words("text"), F.col("log_weight") + gumbel_noise(seed))
    keyed_df = materialize(
        model.weigh(docs).select("doc_id", "log_weight", key.alias("key"))
    )
    ranked_df = number_rows(keyed_df, [F.desc_nulls_last("key"), "doc_id"], "draw")
    return ranked_df.withColumn(
        "kept", F.col("draw") <= round(fraction * keyed_df.count())
    )


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise for each document, deterministic across task retries and reruns."""
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit("gumbel"), F.lit(seed), "doc_id", "text"), 12
        )
        + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def _extract_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each word, a valid-bigram mask, and per-text offsets."""
    words = Words.split(texts)
    unigrams, bigrams = (
        (hashes % np.uint64(buckets)).view(np.int64)
        for hashes in ngram_hashes(words.hashes(), 2)
    )
    return unigrams, bigrams, positions_in_run(words.offsets) > 0, words.offsets
