import math
import random
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import bloom, ngrams
from starmart.llm.language_model import MAX_FILTER_BYTES, BloomLanguageModel
from starmart.llm.ngrams import Tokens, count_ngrams
from starmart.llm.unigram_model import unigram_scores
from starmart.scratch import checkpoint_by_key, checkpoint_preserving_partitioning
from tests.llm.corpus import column_by_id, documents, split_lowercase_words
from tests.support import as_if_large, make_df, get_physical_plan


def generate_sentence(rng: random.Random, size: int = 60) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    states = [rng.randrange(200)]
    for _ in range(size):
        states.append((3 * states[-1] + rng.randrange(3)) % 200)
    return " ".join(f"w{state}" for state in states)


TRAINING_TEXTS = [
    *(generate_sentence(random.Random(seed)) for seed in range(100)),
    "",
    None,
]
FLUENT_TEXT = generate_sentence(random.Random("held out"), 300)
TEXTS_TO_SCORE = [
    FLUENT_TEXT,
    " ".join(sorted(FLUENT_TEXT.split())),
    "never seen",
    TRAINING_TEXTS[0].upper(),
    "",
    None,
]


def extract_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the n-grams of order 1 to 3 that end at each token."""
    tokens = [None, *split_lowercase_words(text), None]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3) if n <= end]
        for end in range(2, len(tokens) + 1)
    ]


NGRAM_COUNTS = Counter(
    gram for text in TRAINING_TEXTS for grams in extract_ngrams(text) for gram in grams
)
DENOMINATOR = (
    sum(count + 0.5 for gram, count in NGRAM_COUNTS.items() if len(gram) == 1) + 0.5
)


def interpolated_score(text: str | None) -> float:
    def get_quantised_count(gram):
        return bloom.LEVEL_COUNTS[NGRAM_COUNTS[gram].bit_length()]

    total = 0.0
    for unigram, *higher_order_grams in extract_ngrams(text):
        probability = (get_quantised_count(unigram) + 0.5) / DENOMINATOR
        for gram in higher_order_grams:
            if get_quantised_count(gram[:-1]):
                probability = 0.8 * probability + 0.2 * get_quantised_count(
                    gram
                ) / get_quantised_count(gram[:-1])
        total += math.log10(probability)
    return total


@pytest.fixture(scope="module")
def counts(spark):
    return count_ngrams(documents(spark, TRAINING_TEXTS).repartition(3), order=3)


def test_counts_are_exact(counts):
    assert sorted((row.n, row["count"]) for row in counts.collect()) == sorted(
        (len(g), n) for g, n in NGRAM_COUNTS.items()
    )


def test_counts_are_independent_of_batch_size(spark, counts):
    batch_sizes = {
        "TOKENIZED_BYTES": 500,
        "COMBINED_BYTES": 2000,
        "SENT_NGRAMS": 50,
        "MERGED_COUNTS": 100,
    }
    with patch.multiple("starmart.llm.ngrams", **batch_sizes):
        small_batch_counts = count_ngrams(
            documents(spark, TRAINING_TEXTS).coalesce(1), order=3
        )
    assert sorted(small_batch_counts.collect()) == sorted(counts.collect())


def test_counting_large_corpus_splits_shuffle_across_passes(spark, counts):
    with patch.object(ngrams, "TURN_BYTES", 1), patch.object(
        ngrams, "_added_up", wraps=ngrams._added_up
    ) as sum_spy:
        multipass_counts = count_ngrams(
            documents(spark, TRAINING_TEXTS), order=3, packed=True
        )
    shuffle_bytes = [
        call.args[0].agg(F.sum(F.length("keys"))).first()[0]
        for call in sum_spy.call_args_list
    ]
    assert max(shuffle_bytes) < 0.6 * sum(shuffle_bytes)
    assert sorted(multipass_counts.unpacked().collect()) == sorted(counts.collect())

    lookups = spark.range(5).toDF("bucket").groupBy("bucket")
    for stored in (multipass_counts, multipass_counts.of_length(1)):
        cogrouped = lookups.cogroup(stored.rows.groupBy("bucket")).applyInArrow(
            lambda left, _: left, "bucket bigint"
        )
        assert get_physical_plan(cogrouped).count(") Exchange") == 1
    scored = BloomLanguageModel.from_counts(multipass_counts, max_filter_bytes=0).score(
        documents(spark, TEXTS_TO_SCORE).coalesce(1)
    )
    assert column_by_id(scored, "score") == pytest.approx(
        [interpolated_score(text) for text in TEXTS_TO_SCORE]
    )


def test_stored_counts_are_smaller_than_raw_hashes(spark):
    counts_df = count_ngrams(
        documents(spark, [" ".join(f"w{i}" for i in range(100_000))]), order=3
    )
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in counts_df.inputFiles())
        < 7 * counts_df.count()
    )


def test_full_bloom_filter_never_underestimates_and_rarely_overestimates(spark):
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 130_000), dtype=np.uint64)
    levels = rng.integers(1, 8, len(keys))
    rows = zip(keys.view(np.int64).tolist(), [1] * len(keys), levels.tolist())
    bits = bloom.build_filter(
        make_df(spark, "key bigint, first_level int, level int", rows), levels.sum()
    )
    limits = np.full(len(keys), bloom.MAX_LEVEL)
    estimated_levels = bloom.probe_levels(bits, keys, 1, limits)
    assert bits.nbytes == bloom.filter_bytes(levels.sum()) == 2**20
    assert (estimated_levels >= levels).all()
    assert (estimated_levels > levels).mean() < 0.01
    assert (bloom.probe_levels(bits, absent_keys, 1, limits) > 0).mean() < 0.01


def test_scores_match_reference_and_favour_fluent_text(spark, counts):
    scored = BloomLanguageModel.from_counts(counts).score(
        documents(spark, TEXTS_TO_SCORE)
    )
    scores = column_by_id(scored, "score")
    assert "Exchange" not in get_physical_plan(scored)
    assert scores == pytest.approx(
        [interpolated_score(text) for text in TEXTS_TO_SCORE]
    )
    assert scores[0] > scores[1] / 2


@pytest.mark.parametrize("max_filter_bytes", [MAX_FILTER_BYTES, 0])
def test_singleton_ngrams_contribute_to_score(spark, max_filter_bytes):
    docs = documents(spark, ["a b"])
    model = BloomLanguageModel.from_counts(
        count_ngrams(docs, order=3), max_filter_bytes=max_filter_bytes
    )
    bigram_prob = 0.8 * 1.5 / 5 + 0.2
    trigram_prob = 0.8 * bigram_prob + 0.2
    assert column_by_id(model.score(docs), "score") == pytest.approx(
        [math.log10(bigram_prob * trigram_prob**2)]
    )


def test_overflow_join_handles_duplicate_and_null_ids(spark, counts):
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(doc_id, text) for doc_id in (1, 1, None) for text in TEXTS_TO_SCORE],
    )
    with as_if_large(spark):
        scored = (
            BloomLanguageModel.from_counts(counts, max_filter_bytes=0)
            .score(docs)
            .collect()
        )
    assert len(scored) == 3 * len(TEXTS_TO_SCORE)
    assert [row.score for row in scored] == pytest.approx(
        [interpolated_score(row.text) for row in scored]
    )


def test_overflow_join_scores_are_independent_of_blocks_buckets_and_passes(
    spark, counts
):
    texts = [*TEXTS_TO_SCORE, *TRAINING_TEXTS[:20]]
    with patch.multiple(
        "starmart.llm.language_model", BLOCK_BYTES=1000, BUCKET_NGRAMS=1000, TURNS=2
    ):
        scored = BloomLanguageModel.from_counts(counts, max_filter_bytes=0).score(
            documents(spark, texts)
        )
    assert scored.columns == [*documents(spark, texts).columns, "score"]
    assert column_by_id(scored, "score") == pytest.approx(
        [interpolated_score(text) for text in texts]
    )


@pytest.mark.parametrize("floor", [1, 2, 4])
def test_flagging_training_texts_does_not_change_scores(spark, counts, floor):
    capacity = sum(
        count.bit_length()
        for count in NGRAM_COUNTS.values()
        if count.bit_length() >= floor
    )
    with patch("starmart.llm.language_model.filter_bytes", lambda entries: entries):
        model = BloomLanguageModel.from_counts(counts, max_filter_bytes=capacity)
    texts = [*TEXTS_TO_SCORE, *TRAINING_TEXTS]
    in_training_set = F.when(
        F.col("doc_id") > 0, F.col("doc_id") >= len(TEXTS_TO_SCORE)
    )
    scored = model.score(documents(spark, texts).coalesce(1), in_training_set)
    assert model.floor == floor
    assert column_by_id(scored, "score") == pytest.approx(
        [interpolated_score(text) for text in texts]
    )


def test_overflow_join_tokenizes_each_text_once(spark, counts):
    model = BloomLanguageModel.from_counts(counts, max_filter_bytes=0)
    tokenized_count = spark.sparkContext.accumulator(0)

    class TokensSpy:
        @staticmethod
        def split(texts):
            tokenized_count.add(len(texts))
            return Tokens.split(texts)

    with patch("starmart.llm.language_model.Tokens", TokensSpy):
        scores = column_by_id(model.score(documents(spark, TEXTS_TO_SCORE)), "score")
    assert scores == pytest.approx(
        [interpolated_score(text) for text in TEXTS_TO_SCORE]
    )
    assert tokenized_count.value == len(TEXTS_TO_SCORE)


def test_overflow_join_returns_no_rows_for_empty_input(spark, counts):
    assert (
        BloomLanguageModel.from_counts(counts, max_filter_bytes=0)
        .score(documents(spark, []))
        .collect()
        == []
    )


def test_partitioned_checkpoint_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    df = spark.range(100).selectExpr("id % 5 AS bucket").repartition(3, "bucket")
    checkpointed = checkpoint_preserving_partitioning(df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
    assert checkpointed.count() == 100


def test_grouping_by_checkpoint_key_avoids_shuffle(spark):
    checkpointed = checkpoint_by_key(
        spark.range(100).selectExpr("id % 5 AS bucket"), "bucket", 3
    )
    assert "Exchange" not in get_physical_plan(checkpointed.groupBy("bucket").count())
    assert checkpointed.count() == 100


def test_bloom_false_positives_do_not_mask_overflow_ngrams(spark, counts):
    capacity = sum(count.bit_length() for count in NGRAM_COUNTS.values() if count >= 32)
    with patch("starmart.llm.language_model.filter_bytes", lambda entries: entries):
        model = BloomLanguageModel.from_counts(counts, max_filter_bytes=capacity)
    assert 0 < model.overflow.count() < len(NGRAM_COUNTS)

    # Inject false positives so that every n-gram in the scored texts passes its first probe.
    docs = documents(spark, TEXTS_TO_SCORE)
    noise_bits = bloom.build_filter(
        count_ngrams(docs, order=3).selectExpr("key", "1 AS first_level", "1 AS level"),
        1,
    )
    noisy_model = replace(
        model, bits=spark.sparkContext.broadcast(model.bits.value | noise_bits)
    )
    assert column_by_id(noisy_model.score(docs), "score") == pytest.approx(
        [interpolated_score(text) for text in TEXTS_TO_SCORE]
    )


def test_tokens_over_broadcast_limit_fall_back_to_join(spark, counts):
    with as_if_large(spark):
        scored = sorted(
            unigram_scores(
                documents(spark, TEXTS_TO_SCORE), counts, max_broadcast_tokens=100
            ).collect()
        )
    for row, text in zip(scored, TEXTS_TO_SCORE, strict=True):
        token_counts = [NGRAM_COUNTS[grams[0]] for grams in extract_ngrams(text)]
        assert row.n_known == sum(map(bool, token_counts))
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / DENOMINATOR) for count in token_counts)
        )
