"""Identify the language of a text, and of each span in a multilingual text.

A word's script determines its candidate languages. Each candidate is scored by naive Bayes on character unigrams and
trigrams, and the Viterbi algorithm finds the best language sequence, with a penalty for each language switch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import sizes_to_offsets, run_ids, make_struct_array, text_udf
from starmart.llm.documents import unique_column_name
from starmart.llm.feature_counts import count_features
from starmart.llm.scripts import MARK, Letters, script_table
from starmart.llm.shipping import broadcast_with_code
from starmart.llm.viterbi import best_paths

UNDETERMINED = "und"

# Each language adds 256 KB to the broadcast model.
FEATURE_BITS = 16
FEATURES = 2**FEATURE_BITS
MAX_LANGUAGES = 256

# A language is a candidate for a script if at least this fraction of its training words use that script.
MIN_SCRIPT_SHARE = 0.02

# Smoothing weight for interpolating each language's feature distribution with the one pooled over all languages.
POOLED_SHARE = 0.02

# Cap one word's evidence against a candidate language, so that a single name or loanword never creates a span.
MAX_WORD_EVIDENCE = 12.0
SWITCH_PENALTY = 30.0

# A task holds one score per word and language for a chunk, so this budget is divided by the number of languages.
SCORING_CHUNK_BYTES = 8 * 2**20

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Feature ``log_probabilities`` and a script mask (``uses``) for each of ``languages``, most frequent first."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses: np.ndarray
    scripts: np.ndarray
    switch_penalty: float

    @classmethod
    def train(
        cls, docs: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> "LanguageIdentifier":
        """Train on the full ``text`` of every row where both ``text`` and ``lang`` are non-null."""
        labelled_df = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
        languages_df = (
            docs.filter("lang IS NOT NULL")
            .select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
        )
        names = sorted(row.lang for row in languages_df.collect())
        if len(names) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        table = script_table()

        def featurize(texts: pa.Array) -> np.ndarray:
            letters = Letters.split(texts, table)
            return np.concatenate(
                [
                    *_extract_features(letters),
                    letters.word_scripts.astype(np.int32) + FEATURES,
                ]
            )

        label = (
            F.array_position(
                F.array(*map(F.lit, names)).cast("array<string>"), F.col("lang")
            )
            - 1
        )
        counts = count_features(
            labelled_df, label, featurize, (len(names), FEATURES + MARK)
        )
        word_counts = counts[:, FEATURES:].sum(axis=1)
        lang_ids = [
            index
            for index in np.argsort(-word_counts, kind="stable")
            if word_counts[index]
        ]
        feature_counts = counts[lang_ids, :FEATURES]
        script_counts = counts[lang_ids, FEATURES:]
        pooled = (feature_counts.sum(axis=0) + 1) / (feature_counts.sum() + FEATURES)
        smoothed = (1 - POOLED_SHARE) * feature_counts / feature_counts.sum(
            axis=1, keepdims=True
        ) + POOLED_SHARE * pooled
        uses_script = script_counts >= MIN_SCRIPT_SHARE * word_counts[lang_ids, None]
        return cls(
            [names[i] for i in lang_ids],
            np.log(smoothed).astype(np.float32),
            uses_script,
            table,
            switch_penalty,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans``, computed solely from each row's full ``text``.

        ``spans`` holds the ``start``, exclusive ``end`` (0-based code point offsets) and ``lang`` of each monolingual
        span; words in a script that no language uses are labelled ``und``. ``lang_pred`` is the trained language with
        the most letters, with ties going to the more frequent one in training, and ``score`` is its fraction of all
        letters. Texts that are null or have no letters get ``und`` and 0, as do all texts if no language was trained.

        Text length is unlimited, duplicate rows are preserved, and empty input returns no rows. Existing columns with
        the output names are replaced; all other columns pass through.
        """
        temp_col = unique_column_name(docs, "prediction")
        fields = {
            field: F.col(temp_col)[field] for field in ("lang_pred", "score", "spans")
        }
        return (
            docs.withColumn(temp_col, self._prediction(docs.sparkSession))
            .withColumns(fields)
            .drop(temp_col)
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float, languages: list[str] | None = None
    ) -> DataFrame:
        """Filter ``docs`` to rows identified as one of ``languages`` (default: any) with at least ``min_score``."""
        allowed_languages = self.languages if languages is None else languages
        prediction = self._prediction(docs.sparkSession)
        return docs.filter(
            prediction.lang_pred.isin(allowed_languages)
            & (prediction.score >= min_score)
        )

    def _prediction(self, spark: SparkSession) -> Column:
        model = broadcast_with_code(spark, self)
        chunk_bytes = SCORING_CHUNK_BYTES // max(len(self.languages), 4)
        return text_udf(
            lambda texts: model.value.predict(texts), PREDICTION_SCHEMA, chunk_bytes
        )(F.make_valid_utf8("text"))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language, score and spans of each text in a chunk."""
        letters = Letters.split(texts, self.scripts)
        unknown_label = len(self.languages)
        names = pa.array([*self.languages, UNDETERMINED])
        labels = np.full(len(letters.word_starts), unknown_label)
        if self.languages and len(labels):
            path = best_paths(
                self._word_scores(letters), letters.offsets, self.switch_penalty
            )
            labels = np.where(
                self.uses.any(axis=0)[letters.word_scripts], path, unknown_label
            )

        text_lang_keys = run_ids(letters.offsets) * len(names) + labels
        letter_counts = np.bincount(
            text_lang_keys,
            letters.word_ends - letters.word_starts,
            len(texts) * len(names),
        )
        letter_counts = letter_counts.reshape(len(texts), len(names))
        totals = letter_counts.sum(axis=1)
        letter_counts[:, unknown_label] = 0

        first_words = np.flatnonzero(np.diff(text_lang_keys, prepend=-1))
        last_words = np.flatnonzero(np.diff(text_lang_keys, append=-1))
        text_starts = letters.text_starts[text_lang_keys[first_words] // len(names)]
        spans = make_struct_array(
            start=(letters.word_starts[first_words] - text_starts).astype(np.int32),
            end=(letters.word_ends[last_words] - text_starts).astype(np.int32),
            lang=names.take(labels[first_words]),
        )
        return make_struct_array(
            lang_pred=names.take(
                np.where(totals > 0, letter_counts.argmax(axis=1), unknown_label)
            ),
            score=letter_counts.max(axis=1) / np.maximum(totals, 1),
            spans=pa.ListArray.from_arrays(
                np.searchsorted(first_words, letters.offsets), spans
            ),
        )

    def _word_scores(self, letters: Letters) -> np.ndarray:
        """Return a word-by-language matrix of log-likelihoods relative to each word's best candidate language."""
        unigrams, trigrams = _extract_features(letters)
        starts = sizes_to_offsets(letters.word_ends - letters.word_starts)[:-1]
        letter_scores = (
            row.take(unigrams) + row.take(trigrams) for row in self.log_probabilities
        )
        scores = np.array([np.add.reduceat(values, starts) for values in letter_scores])
        is_candidate = self.uses[:, letters.word_scripts]
        scores -= scores.max(
            axis=0, where=is_candidate, initial=np.finfo(np.float32).min
        )
        # A word with no candidate scores 0 for every language, so it does not affect neighbouring words.
        excluded_scores = np.where(is_candidate.any(axis=0), -np.inf, 0).astype(
            np.float32
        )
        return np.where(
            is_candidate, np.maximum(scores, -MAX_WORD_EVIDENCE), excluded_scores
        ).T


def _extract_features(letters: Letters) -> list[np.ndarray]:
    """Return the hash buckets of each letter's unigram and of the within-word trigram centred on it."""
    code_points = letters.code_points
    multiplier = np.uint32(0x9E3779B1)
    unigrams = code_points[1:-1] * multiplier
    trigrams = (
        ((unigrams ^ (unigrams >> 15)) + code_points[:-2]) * multiplier
        + code_points[2:]
    ) * multiplier
    is_letter = code_points[1:-1] != 0
    return [
        (hashes[is_letter] >> (32 - FEATURE_BITS)).view(np.int32)
        for hashes in (unigrams, trigrams)
    ]
