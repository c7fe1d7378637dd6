import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.minhash import VALUE_TYPE, MinHashScheme
from starmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from starmart.llm.similar_links import confirmed_links, prefix_filter_keys
from tests.llm.brute_force import copy_classes
from tests.llm.corpus import documents, random_text, replace_words
from tests.support import as_if_large, make_df

SCHEME = MinHashScheme()


def test_pairs_within_hamming_radius_share_a_key_and_bound_is_tight(spark):
    rng = np.random.default_rng(0)
    chunk_indices = np.arange(SCHEME.values).reshape(SCHEME.chunks, -1)
    mismatches = [
        rng.permuted(chunk_indices, axis=1)[:, :2].ravel() for _ in range(100)
    ]
    mismatches += [
        np.delete(indices, rng.integers(len(indices))) for indices in mismatches
    ]
    rows = []
    for indices in mismatches:
        signature = rng.integers(2**16, size=SCHEME.values).astype(VALUE_TYPE)
        perturbed = signature.copy()
        perturbed[indices] ^= 1
        rows.append((len(indices), signature.tobytes(), perturbed.tobytes()))

    def build_keys(column):
        return F.flatten(
            F.transform(
                SCHEME.chunk_numbers(),
                lambda index: SCHEME.chunk_keys(F.col(column), index),
            )
        )

    pairs = make_df(spark, "distance int, a binary, b binary", rows)
    actual = set(
        pairs.select(
            "distance", F.arrays_overlap(build_keys("a"), build_keys("b"))
        ).collect()
    )
    assert actual == {(SCHEME.radius, True), (SCHEME.radius + 1, False)}


@pytest.mark.parametrize("scheme", [SCHEME, MinHashScheme(bits=1)])
def test_signature_mismatch_rate_reflects_jaccard_distance(scheme):
    texts = [random_text(104, seed) for seed in range(500)]
    truncated_texts = [text.rsplit(" ", 20)[0] for text in texts]
    first, second = (
        scheme.signatures(scheme.shingle_sets(pa.array(group)))
        for group in (texts, truncated_texts)
    )
    distances = (first != second).sum(axis=1)
    mismatch_prob = 0.2 * (1 - 0.5**scheme.bits)
    assert distances.mean() == pytest.approx(scheme.values * mismatch_prob, rel=0.03)
    assert distances.var() == pytest.approx(
        scheme.values * mismatch_prob * (1 - mismatch_prob), rel=0.2
    )


def test_rejects_scheme_with_low_recall():
    assert SCHEME.recall(0.8) > 0.9998 and SCHEME.recall(0.85) > 1 - 1e-7
    with pytest.raises(ValueError, match="would be missed"):
        MinHashScheme(similarity_pct=60)


def test_clusters_match_brute_force_when_groups_span_many_blocks(spark):
    rng = random.Random(0)
    base = random_text(200, "base")
    boundary = random_text(104, "limit")
    chain = random_text(700, "chain").split()
    texts = [
        replace_words(base, rng.sample(range(200), rng.randint(1, 7)), tag)
        for tag in range(90)
    ]
    # Each of these is a near-duplicate of exactly one member of the group.
    texts += [
        replace_words(text, rng.sample(range(200), 3), "twin") for text in texts[:40]
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 10)]
    texts += [
        boundary,
        boundary.rsplit(" ", 20)[0],
        boundary.split(" ", 21)[-1],
        "few words",
        "Few\nwords",
        "",
        "",
        None,
        None,
    ]
    texts += [random_text(30, "copied")] * 100
    rng.shuffle(texts)
    rows = [*enumerate(texts), (5, texts[5]), (None, base), (None, base)]
    with as_if_large(spark):
        actual = cluster_near_duplicates(
            make_df(spark, "doc_id bigint, text string", rows), block_docs=16
        ).collect()
    expected = copy_classes(dict(enumerate(texts)), 5) | {None: None}
    assert len(actual) == len(rows)
    assert {(row.doc_id, row.component_id, row.kept) for row in actual} == {
        (i, c, i == c) for i, c in expected.items()
    }


def test_duplicate_ids_keep_min_text_regardless_of_other_columns(spark):
    rows = [
        ("c", 1, "first"),
        ("b", 1, "first"),
        ("a", 1, "second"),
        ("a", 2, "second"),
    ]
    docs = make_df(spark, "tags string, doc_id bigint, text string", rows)
    deduplicated = drop_near_duplicates(
        docs.withColumn("tags", F.create_map(F.lit("crawl"), "tags"))
    )
    assert deduplicated.collect() == [({"crawl": "b"}, 1, "first")]


def test_pairs_at_threshold_share_a_prefix_key_when_unique_shingles_sort_first(spark):
    common = random_text(84, "common")
    # The anchor has the 80 common shingles. The pairs at the similarity threshold add 0 and 20, or 10 and 10,
    # unique shingles. The last two variants add too many.
    texts = [
        common,
        *(
            f"{common} {random_text(n_unique, seed)}"
            for seed, n_unique in enumerate([0, 20, 10, 10, 11, 21])
        ),
        None,
    ]
    schema = (
        "doc_id bigint, group bigint, anchors int, others bigint, is_anchor boolean"
    )
    tiles = [
        (doc_id, 0, 0, tile, doc_id == 0)
        for tile in range(1, len(texts))
        for doc_id in (0, tile)
    ]
    keys = prefix_filter_keys(
        make_df(spark, schema, tiles), documents(spark, texts), SCHEME
    ).collect()
    (shared_key,) = {row.key for row in keys if row.doc_id == 1} & {
        row.key for row in keys if row.doc_id == 2
    }
    is_early_by_doc_id = {
        row.doc_id: row.is_early for row in keys if row.key == shared_key
    }
    assert is_early_by_doc_id == {1: True, 2: False, 3: True, 4: True, 5: False}


def test_templated_pages_avoid_all_pairs_comparison(spark):
    template = random_text(120, "template")
    texts = [f"{template} {random_text(20 + page % 40, page)}" for page in range(600)]
    texts += [replace_words(text, [130], "twin") for text in texts[::10]]
    with patch(
        "starmart.llm.near_duplicates.confirmed_links", wraps=confirmed_links
    ) as compare_spy:
        actual = cluster_near_duplicates(
            documents(spark, texts), block_docs=16
        ).collect()
    assert {row.doc_id: row.component_id for row in actual} == copy_classes(
        dict(enumerate(texts)), 5
    )
    assert sum(call.args[0].count() for call in compare_spy.call_args_list) < 5 * len(
        texts
    )
