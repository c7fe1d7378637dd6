from itertools import combinations

import pytest

from starmart.llm.decontamination import BLOCK_BYTES
from starmart.llm.partial_quotes import drop_partial_quotes
from tests.llm.corpus import column_by_id, documents
from tests.support import make_df


def item(prefix: str, word_counts: list[int]) -> list[str]:
    """Return the lines of a synthetic benchmark item with the given word count per line."""
    return [
        " ".join(f"{prefix}{line}w{word}" for word in range(n_words))
        for line, n_words in enumerate(word_counts)
    ]


def quote(lines: list[str]) -> str:
    return "Before " + "\n".join(lines).upper() + ", after."


def kept(
    spark, items: list[list[str]], texts: list[str | None], **options
) -> list[str | None]:
    benchmark = make_df(
        spark,
        "item_id bigint, text string",
        [(0, None), *((1, "\n".join(lines)) for lines in items)],
    )
    return column_by_id(
        drop_partial_quotes(documents(spark, texts), benchmark, **options), "text"
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 700])
def test_drops_quotes_of_any_line_subsequence_meeting_min_word_count(
    spark, block_bytes
):
    short_item = item("a", [7, 5, 20, 1, 4, 6])
    long_item = item("b", [1] * 120)
    excerpts = [
        lines
        for size in range(len(short_item) + 1)
        for lines in combinations(short_item, size)
    ] + [long_item[::9], long_item[::10]]
    too_short = [
        quote(lines) for lines in excerpts if len(" ".join(lines).split()) < 13
    ]
    assert (
        kept(
            spark,
            [short_item, long_item],
            list(map(quote, excerpts)),
            block_bytes=block_bytes,
        )
        == too_short
    )


def test_keeps_quotes_with_reordered_separated_or_cross_item_lines(spark):
    item_a = item("a", [7, 7, 7, 7])
    item_b = item("b", [7, 7, 7, 7])
    excerpts = [
        [item_a[2], item_a[0]],
        [item_a[1], item_a[1]],
        [item_a[0], "some other words", item_a[2]],
        [item_a[0], item_b[2]],
    ]
    texts = [*map(quote, excerpts), "", None]
    assert kept(spark, [item_a, item_b], texts) == texts


def test_drops_quote_of_first_and_last_lines_with_one_edit(spark):
    lines = item("a", [11, 30, 8, 11])
    assert kept(
        spark,
        [lines],
        [quote([lines[0].replace("a0w5", "changed"), lines[-1]]), "clean"],
    ) == ["clean"]
