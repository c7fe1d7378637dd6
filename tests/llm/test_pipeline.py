"""Test each pipeline stage on the output of the previous stage."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from starmart.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    BOILERPLATE,
    read_rows,
    split_words,
    write_empty_corpus,
    write_edge_case_corpus,
)
from tests.support import make_df, to_normalized_rows


@pytest.fixture(scope="module")
def corpus(data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_edge_case_corpus(data_dir / "sf0.001", corpus_dir)
    return corpus_dir


@pytest.fixture(scope="module")
def empty_run(spark, data_dir, tmp_path_factory):
    """Yield a future for the pipeline result on an empty corpus, computed while the other tests run."""
    empty_dir = tmp_path_factory.mktemp("empty")
    write_empty_corpus(data_dir / "sf0.001", empty_dir)
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(
            lambda: corpus_pipeline.run(spark.newSession(), str(empty_dir)).toArrow()
        )


@pytest.fixture(scope="module")
def stages(spark, corpus, empty_run):
    """Return each stage's input and output rows. The first input includes a duplicate row and a row with a null ID."""
    docs = spark.read.parquet(str(corpus / "documents.parquet"))
    docs = docs.union(docs.filter("doc_id = 1")).unionByName(
        docs.filter("doc_id = 2").drop("doc_id"), True
    )
    snapshots = [docs.toArrow().to_pylist()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(corpus)))
        snapshots.append(docs.toArrow().to_pylist())
    return {
        name: snapshots[index : index + 2]
        for index, (name, _) in enumerate(corpus_pipeline.STAGES)
    }


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_stages_preserve_input_columns(stages):
    for name, (before, after) in stages.items():
        assert list(after[0]) == list(before[0])
        passthrough_columns = (
            set(CONFLICTING_COLUMNS) - {"copy"}
            if name == "source_mixing"
            else CONFLICTING_COLUMNS
        )
        assert {row[column] for row in after for column in passthrough_columns} == {
            "mine"
        }


def test_language_id_drops_texts_with_unknown_language(stages):
    before, after = stages["language_id"]
    assert not {None, "", "12 34 !?", "Ж" * 30} & {row["text"] for row in after}
    assert count_doc_ids([row for row in before if row["lang"]]) <= count_doc_ids(after)


def test_language_id_keeps_texts_with_letters_in_unlabelled_corpus(spark, corpus):
    docs = make_df(
        spark,
        "text string, lang string",
        [(text, None) for text in ("abc", "Ж", "12 !", "", None)],
    )
    assert to_normalized_rows(
        corpus_pipeline.keep_known_languages(spark, docs, str(corpus))
    ) == [("abc", None), ("Ж", None)]


def test_line_dedup_keeps_shared_line_in_one_document(stages):
    before, after = stages["line_dedup"]
    expected = brute_force.remove_repeated_lines(
        [(row["doc_id"], row["text"]) for row in before]
    )
    assert Counter((row["doc_id"], row["text"]) for row in after) == Counter(
        r for r in expected if split_words(r[1])
    )
    assert [
        sum(BOILERPLATE.lower() in row["text"].lower() for row in rows)
        for rows in (before, after)
    ] == [3, 1]
    assert all(row["n_chars"] == len(row["text"]) for row in after)


def test_near_dedup_keeps_one_document_per_cluster(stages):
    before, after = stages["near_dedup"]
    clusters = brute_force.copy_classes(
        {row["doc_id"]: row["text"] for row in before if row["doc_id"] is not None}, 5
    )
    assert count_doc_ids(after) == Counter([*set(clusters.values()), None])
    assert len(set(clusters.values())) < len(clusters)


def test_decontamination_drops_documents_quoting_benchmark(stages, corpus):
    before, after = stages["decontamination"]
    items = [
        item["text"]
        for item in read_rows(corpus, "benchmark")
        if len(split_words(item["text"])) > 1
    ]
    passages = items + [
        line
        for item in items
        for line in item.split("\n")
        if len(split_words(line)) >= 13
    ]
    clean = [
        row
        for row in before
        if not any(passage.casefold() in row["text"].casefold() for passage in passages)
    ]
    assert count_doc_ids(after) == count_doc_ids(clean) != count_doc_ids(before)


def test_decontamination_drops_quotes_shortened_by_line_dedup(spark, tmp_path):
    # Synthetic benchmark item.
    item = [
        " ".join(f"{prefix}{word}" for word in range(size))
        for prefix, size in (("a", 11), ("b", 30), ("c", 11))
    ]
    benchmark = make_df(spark, "item_id bigint, text string", [(1, "\n".join(item))])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    contaminated_rows = [
        (doc_id, f"before{doc_id} " + "\n".join(item) + f" after{doc_id}")
        for doc_id in range(3)
    ]
    docs = make_df(
        spark, "doc_id bigint, text string", [*contaminated_rows, (3, item[0])]
    )
    deduplicated = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert sum(item[1] in row.text for row in deduplicated.collect()) == 1
    assert to_normalized_rows(
        corpus_pipeline.remove_benchmark_quotes(
            spark, deduplicated, str(tmp_path)
        ).select("doc_id")
    ) == [(3,)]


def test_source_mixing_upsamples_documents_to_meet_targets(stages):
    before, after = stages["source_mixing"]
    source_sizes, sampled_sizes, max_doc_sizes = Counter(), Counter(), Counter()
    for rows, totals in ((before, source_sizes), (after, sampled_sizes)):
        for row in rows:
            totals[row["source"]] += len(split_words(row["text"]))
            max_doc_sizes |= {row["source"]: len(split_words(row["text"]))}
    targets = brute_force.mix_targets(source_sizes, (3, 1, 2), 1.5, 2)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )
    assert {(row["doc_id"], row["copy"]) for row in after} == {
        (doc_id, copy + 1)
        for doc_id, copies in count_doc_ids(after).items()
        for copy in range(copies)
    }


def test_empty_corpus_returns_empty_mix(empty_run):
    mix = empty_run.result()
    assert (mix.num_rows, mix.schema.names) == (
        0,
        ["doc_id", "text", "lang", "source", "n_chars", "copy"],
    )
