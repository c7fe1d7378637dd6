from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.batches import sizes_to_offsets
from starmart.llm.language_id import LanguageIdentifier
from starmart.llm.viterbi import best_paths
from tests.llm.corpus import random_text
from tests.support import make_df, get_physical_plan, to_normalized_rows

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "abcdefgh", "bb": "ghijklmn", "cy": "абвгдежз"}
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (random_text(3000 - 500 * rank, lang, ALPHABETS[lang]), lang)
        for rank, lang in enumerate(ALPHABETS)
    ]
    rows += [(None, "null"), ("123", "digits"), ("αβγ δεζ", None)]
    return LanguageIdentifier.train(make_df(spark, SCHEMA, rows))


@pytest.mark.parametrize("stride", [1, 2, 256])
def test_viterbi_finds_optimal_path(stride):
    def score_path(scores, path):
        return scores[range(len(path)), list(path)].sum() - 2.0 * sum(
            a != b for a, b in pairwise(path)
        )

    offsets = sizes_to_offsets([3, 0, 6, 1, 6, 5, 2, 0])
    scores = np.random.default_rng(0).normal(0, 2, (offsets[-1], 3))
    paths = best_paths(scores, offsets, 2.0, stride)
    for start, end in pairwise(offsets):
        best_score = max(
            score_path(scores[start:end], path)
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(scores[start:end], paths[start:end]) == pytest.approx(
            best_score
        )


@pytest.mark.parametrize("penalty", [0.0, 3.0, 30.0, 1e6])
def test_viterbi_paths_of_long_sequences_are_independent_of_stride(penalty):
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets([3000, 0, 1, 257, 700])
    scores = rng.normal(0, 2, (offsets[-1], 4)).astype(np.float32)
    scores[rng.random(len(scores)) < 0.1, 0] = -np.inf
    assert (
        best_paths(scores, offsets, penalty, 8)
        == best_paths(scores, offsets, penalty, len(scores))
    ).all()


def test_trains_only_on_labelled_texts_with_letters(identifier):
    assert identifier.languages == ["aa", "bb", "cy"]


def test_detects_spans_in_mixed_language_text(identifier):
    first, second, third = (
        random_text(size, "new", ALPHABETS[lang])
        for size, lang in ((20, "aa"), (40, "bb"), (1, "cy"))
    )
    with_loan_word = f"{first} {random_text(1, 'loan', ALPHABETS['bb'])} {first}"
    text = f"🙂 {first}. {second.upper()}, {third} αβγ 42"
    loan, mixed = identifier.predict(pa.array([with_loan_word, text])).to_pylist()
    assert (loan["lang_pred"], loan["score"], len(loan["spans"])) == ("aa", 1.0, 1)
    spans = [
        (text[span["start"] : span["end"]], span["lang"]) for span in mixed["spans"]
    ]
    assert spans == [
        (first, "aa"),
        (second.upper(), "bb"),
        (third, "cy"),
        ("αβγ", "und"),
    ]
    assert (mixed["lang_pred"], mixed["score"]) == (
        "bb",
        sum(map(str.isalpha, second)) / sum(map(str.isalpha, text)),
    )


@pytest.mark.parametrize(
    ("text", "prediction"),
    [
        *((text, ("und", 0.0)) for text in (None, "", "12 ?", "\u0301")),
        ("αβγ", ("aa", 0.0)),
        ("абв abc", ("aa", 0.5)),
        ("kl\u0301mn", ("bb", 1.0)),
    ],
)
def test_predictions_for_ambiguous_text(identifier, text, prediction):
    actual = identifier.predict(pa.array([text], pa.string()))[0].as_py()
    assert (actual["lang_pred"], actual["score"]) == prediction


def test_filter_uses_full_text_and_ignores_labels(spark, identifier):
    mixed_text = f"{random_text(5000, 1, ALPHABETS['aa'])} {random_text(10_000, 2, ALPHABETS['bb'])}"
    rows = [
        (mixed_text, "aa"),
        (mixed_text, None),
        (mixed_text, None),
        ("abc", "bb"),
        (None, "bb"),
    ]
    filtered = identifier.keep_identified(make_df(spark, SCHEMA, rows), 0.5, ["bb"])
    assert "Exchange" not in get_physical_plan(filtered)
    assert to_normalized_rows(filtered) == rows[:3]


def test_predicts_undetermined_when_trained_without_labels(spark):
    docs = make_df(spark, SCHEMA, [("abc", None)])
    assert to_normalized_rows(
        LanguageIdentifier.train(docs).identify(docs).select("lang_pred", "score")
    ) == [("und", 0.0)]
