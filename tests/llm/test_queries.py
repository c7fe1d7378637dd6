"""Validate each corpus query against its SQL statement, a brute-force reference or held-out labels."""

import math
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import pytest

from starmart.catalog import sql_statements
from starmart.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import (
    TO_LOWER,
    split_lowercase_words,
    read_rows,
    split_words,
    write_empty_corpus,
    write_edge_case_corpus,
)
from tests.support import assert_same_rows, run_sql

QUERIES = """
    near_duplicate_classes source_mix language_model_scores importance_sample repeated_lines host_quality
    benchmark_contamination document_languages page_texts url_verdicts
""".split()


@pytest.fixture(scope="module")
def corpus(data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_edge_case_corpus(data_dir / "sf0.001", corpus_dir)
    return corpus_dir


@pytest.fixture(scope="module")
def results(spark, corpus, data_dir, tmp_path_factory):
    """Run the queries concurrently on the edge-case and empty corpora, yielding futures by query name."""
    empty_dir = tmp_path_factory.mktemp("empty")
    write_empty_corpus(data_dir / "sf0.001", empty_dir)

    def run_query(name, input_dir):
        return getattr(queries, name)(spark.newSession(), str(input_dir)).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: [
                pool.submit(run_query, name, input_dir)
                for input_dir in (corpus, empty_dir)
            ]
            for name in QUERIES
        }


@pytest.fixture
def paired(results, corpus):
    """Return a function that pairs input rows one-to-one with a query's result rows by key."""

    def pair_rows(name, table="documents", key="doc_id"):
        result_rows = sorted(
            results[name][0].result().to_pylist(), key=lambda row: row[key]
        )
        input_rows = sorted(read_rows(corpus, table), key=lambda row: row[key])
        assert [row[key] for row in result_rows] == [row[key] for row in input_rows]
        return list(zip(input_rows, result_rows))

    return pair_rows


def assign_fold(doc: dict, n_folds: int) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize("name", QUERIES)
def test_empty_corpus_returns_no_rows_with_same_schema(results, name):
    edge_case, empty = (future.result() for future in results[name])
    assert (empty.num_rows, empty.schema.names, empty.schema.types) == (
        0,
        edge_case.schema.names,
        edge_case.schema.types,
    )


@pytest.mark.parametrize("name", sql_statements(["llm"]))
def test_result_matches_sql_reference(results, corpus, name):
    actual = results[name][0].result()
    expected = run_sql(sql_statements(["llm"])[name], corpus)
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual, expected)


def test_contamination_matches_brute_force_search(paired, corpus):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").casefold())

    items = {
        item["item_id"]: words
        for item in read_rows(corpus, "benchmark")
        if (words := tokenize(item["text"]))
    }
    pairs = paired("benchmark_contamination")
    for doc, row in pairs:
        words = tokenize(doc["text"])
        vocabulary = set(words)
        candidates = {
            i: item
            for i, item in items.items()
            if sum(w not in vocabulary for w in item) <= len(item) // 10
        }
        edits = {
            i: brute_force.min_substring_edit_distance(item, words)
            for i, item in candidates.items()
        }
        expected = sorted(
            (i, count) for i, count in edits.items() if count <= len(items[i]) // 10
        )
        assert [
            (match["item_id"], match["edits"]) for match in row["matches"]
        ] == expected
        assert row["contaminated"] == bool(expected)
    assert sum(row["contaminated"] for _, row in pairs) > 1


def test_quality_metrics_and_filter_decisions(paired):
    for doc, row in paired("host_quality"):
        expected = brute_force.compute_text_metrics(doc["text"])
        assert {name: row[name] for name in expected} == expected
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["kept"] and (row["base_failed"] or row["host_blocked"]))


@pytest.mark.parametrize("name", ["host_quality", "importance_sample"])
def test_filters_keep_high_quality_and_drop_low_quality_documents(paired, corpus, name):
    quality = {
        label["doc_id"]: label["quality"] for label in read_rows(corpus, "labels")
    }
    bad_kept, good_kept = (
        [row["kept"] for _, row in paired(name) if quality.get(row["doc_id"]) == value]
        for value in (0, 1)
    )
    assert mean(good_kept) > 0.9
    assert mean(bad_kept) < 0.5


def test_page_texts_contain_headline_and_no_markup(paired):
    for page, row in paired("page_texts", "pages", "page_id"):
        assert (row["text"] is None) == (page["html"] is None)
        for headline in re.findall(r"<h1>([^<&]+)</h1>", page["html"] or ""):
            assert " ".join(headline.split()) in row["text"].split("\n")
        assert not re.search(r"</?p>|track\(|margin:|&copy;", row["text"] or "")


def test_url_parsing_and_rule_matching(paired):
    for page, row in paired("url_verdicts", "pages", "page_id"):
        host_and_path = re.split("[?#]", (page["url"] or "").partition("://")[2])[0]
        host, slash, rest = host_and_path.partition("/")
        host, path = host.translate(TO_LOWER), slash + rest
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        verdict = (
            rule.verdict if rule else "block" if row["term_weight"] >= 1 else "allow"
        )
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            rule and rule.name,
            verdict,
        )


def test_unigram_scores_are_exact_and_trigram_model_meets_baseline(paired):
    pairs = [
        (doc, [*split_lowercase_words(doc["text"]), None], row)
        for doc, row in paired("language_model_scores")
    ]
    counts = Counter(
        token
        for doc, tokens, _ in pairs
        if assign_fold(doc, 5) != 1
        for token in tokens
    )
    total = counts.total()
    for doc, tokens, row in pairs:
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        assert (row["held_out"], row["train_tokens"]) == (
            assign_fold(doc, 5) == 1,
            total,
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-11)
        assert -math.inf < row["score"] < 0
    score, base_score = (
        sum(row[name] for *_, row in pairs if row["held_out"])
        for name in ("score", "base_score")
    )
    assert score > 1.02 * base_score


def test_source_mix_meets_all_targets(paired):
    pairs = paired("source_mix")
    source_sizes, sampled_sizes, max_doc_sizes = Counter(), Counter(), Counter()
    for doc, row in pairs:
        assert row["size"] == len(split_words(doc["text"]))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        source_sizes[doc["source"]] += row["size"]
        sampled_sizes[doc["source"]] += row["taken"]
        max_doc_sizes |= {doc["source"]: row["size"]}
    targets = brute_force.mix_targets(source_sizes, (3, 1, 2), 1.5, 2)
    for doc, row in pairs:
        assert (row["source_size"], row["target"]) == (
            source_sizes[doc["source"]],
            pytest.approx(targets[doc["source"]]),
        )
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_language_id_accuracy_on_held_out_documents(paired):
    pairs = paired("document_languages")
    known_languages = {doc["lang"] for doc, _ in pairs} - {None}
    for doc, row in pairs:
        assert row["held_out"] == (assign_fold(doc, 4) == 2)
        assert row["lang_pred"] in (
            known_languages if any(map(str.isalpha, doc["text"] or "")) else {"und"}
        )
        assert 0 <= row["score"] <= 1
    assert (
        mean(
            doc["lang"] == row["lang_pred"]
            for doc, row in pairs
            if row["held_out"] and doc["lang"]
        )
        > 0.95
    )
