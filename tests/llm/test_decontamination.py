import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.decontamination import (
    BenchmarkIndex,
    substring_edit_distances,
    drop_contaminated,
    with_benchmark_matches,
)
from tests.llm.brute_force import min_substring_edit_distance
from tests.llm.corpus import column_by_id, documents, random_text, replace_words
from tests.support import make_df, get_physical_plan, to_normalized_rows


def matches(
    items: list[str], texts: list[str | None], max_edit_ratio: float = 0.1
) -> list[list[tuple]]:
    index = BenchmarkIndex.build(
        pa.table({"item_id": range(len(items)), "text": items}), max_edit_ratio, 0.98, 0
    )
    return [
        [tuple(match.values()) for match in hits]
        for hits in index.matches(pa.array(texts)).to_pylist()
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=8),
    st.lists(st.integers(1, 3), max_size=12),
)
def test_substring_edit_distance_matches_brute_force(pattern, region):
    distances, _ = substring_edit_distances(np.array([pattern]), np.array([region]))
    assert distances[0] == min_substring_edit_distance(pattern, region)


def test_finds_exact_matches_of_any_length_at_correct_position():
    lengths = [*range(1, 70), 127, 128, 129, 1000]
    items = [random_text(length, length) for length in lengths]
    actual = matches(
        items,
        [
            *items,
            *(
                f"{random_text(5, 'before')} {item} {random_text(5, 'after')}"
                for item in items
            ),
        ],
    )
    assert actual == [
        [(i, 0, start + length - 1)]
        for start in (0, 5)
        for i, length in enumerate(lengths)
    ]


@pytest.mark.parametrize("share", [0.1, 0.2])
def test_recall_meets_target_at_max_edit_distance(share):
    rng = random.Random(1)
    items = [random_text(rng.randint(10, 90), i) for i in range(400)]
    texts = []
    for item in items:
        words = item.split()
        for _ in range(int(len(words) * share)):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["other"], ["other", words[position]]]
            )
        texts.append(
            " ".join([random_text(20, "before"), *words, random_text(20, "after")])
        )
    actual = matches(items, texts, share)
    assert sum(map(bool, actual)) >= 0.96 * len(items)
    for item_id, (item, text, hits) in enumerate(zip(items, texts, actual)):
        assert [hit[:2] for hit in hits] in (
            [],
            [(item_id, min_substring_edit_distance(item.split(), text.split()))],
        )


def test_dissimilar_partial_and_empty_texts_do_not_match():
    item = random_text(30, "item")
    words = item.split()
    halves = [" ".join(words[:15]), " ".join(words[15:])]
    assert (
        matches(
            [item],
            [
                replace_words(item, [0, 1, 2, 29]),
                " ".join(reversed(words)),
                *halves,
                "",
                None,
            ],
        )
        == [[]] * 6
    )


def test_matching_tolerates_case_punctuation_and_missing_spaces():
    items = ["Wie groß ist die Fläche, in Metern?", "这是一个为测试编造的问题"]
    texts = [
        "Q:WIE GROSS IST DIE FLÄCHE — IN “METERN”",
        "开头这是一个为测试编造的问题结尾",
    ]
    assert matches(items, texts) == [[(0, 0, 7)], [(1, 0, 13)]]


def test_reports_first_match_with_lowest_edit_distance():
    item = random_text(20, "item")
    assert matches([item], [f"{replace_words(item, [19])} {item} {item}"]) == [
        [(0, 0, 39)]
    ]


def test_matches_large_benchmark_in_blocks(spark):
    texts = [random_text(20, seed) for seed in range(9)]
    items = documents(spark, texts).toDF("item_id", "text")
    matched_df = with_benchmark_matches(
        documents(spark, [" ".join(texts), "clean"]), items, block_bytes=600
    )
    assert [
        [match.item_id for match in hits]
        for hits in column_by_id(matched_df, "matches")
    ] == [list(range(9)), []]


def test_drop_contaminated_filters_rows_independently_without_shuffle(spark):
    item = random_text(20, "item")
    rows = [
        (None, item),
        (None, "clean"),
        (1, item),
        (1, "clean"),
        (1, "clean"),
        (2, None),
    ]
    items = make_df(spark, "item_id bigint, text string", [(None, item)])
    clean_df = drop_contaminated(
        make_df(spark, "doc_id bigint, text string", rows), items
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert to_normalized_rows(clean_df) == to_normalized_rows(
        [row for row in rows if row[1] != item]
    )
