"""Detect quotes of benchmark items with some lines missing, for example after line deduplication.

Any of an item's lines may be missing, so there are too many subsequences to index. Instead, short lines are matched
individually, and matches that are adjacent in a text are chained together.
"""

from collections import defaultdict
from math import ceil

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_udf
from starmart.llm.decontamination import (
    BLOCK_BYTES,
    SEPARATORS,
    drop_contaminated,
    normalize_words,
    with_long_lines,
)
from starmart.llm.text import lines
from starmart.scratch import materialize


def drop_partial_quotes(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows of ``docs`` that fully or partially quote any of ``items`` (item_id, text). Other rows are unchanged.

    A partial quote is any subsequence of an item's lines with at least ``min_words`` words in total. Verbatim partial
    quotes are always detected. Fuzzy matching, as in :func:`drop_contaminated`, applies to the whole item, any line
    that is long enough on its own, the first and last lines concatenated, and all short lines concatenated.

    Each row is evaluated on its text alone. Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    nonempty_lines = F.filter(
        lines(F.make_valid_utf8("text")), lambda line: _word_count(line) > 0
    )
    short_lines = F.filter("lines", lambda line: _word_count(line) < min_words)
    multiline_items = (
        items.select("item_id", nonempty_lines.alias("lines"))
        .filter(F.size("lines") > 1)
        .withColumn("short", short_lines)
    )
    first_and_last = F.concat_ws("\n", F.slice("lines", 1, 1), F.slice("lines", -1, 1))
    variants = multiline_items.select(
        "item_id",
        F.explode(F.array(first_and_last, F.concat_ws("\n", "short"))).alias("text"),
    )
    passages = with_long_lines(items, min_words).union(
        variants.filter(_word_count(F.col("text")) >= min_words)
    )
    clean_docs = drop_contaminated(docs, passages, block_bytes=block_bytes)

    candidates = (
        multiline_items.select("short")
        .filter(_word_count(F.concat_ws("\n", "short")) >= min_words)
        .distinct()
    )
    num_blocks = ceil(
        candidates.agg(
            F.zeroifnull(F.sum(F.octet_length(F.concat_ws("\n", "short"))))
        ).first()[0]
        / block_bytes
    )

    def has_match_in_block(block_id: int) -> Column:
        block_items = candidates.filter(
            F.pmod(F.xxhash64("short"), F.lit(num_blocks)) == block_id
        )
        index = _build_line_index(
            block_items.withColumn("words", F.transform("short", _word_count)).toArrow()
        )
        index_bc = docs.sparkSession.sparkContext.broadcast(index)

        def match_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _has_line_sequence(text, index_bc.value, min_words)
                    for text in _normalize_and_pad(texts)
                ],
                pa.bool_(),
            )

        return (
            text_udf(match_texts, "boolean")(F.make_valid_utf8("text"))
            if len(index)
            else F.lit(False)
        )

    for block_id in range(num_blocks):
        clean_docs = (materialize(clean_docs) if block_id else clean_docs).filter(
            ~has_match_in_block(block_id)
        )
    return clean_docs


def _word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, SEPARATORS), ""))


def _normalize_and_pad(texts: pa.Array) -> list[str]:
    """Join each text's normalized words with single spaces and pad both ends with a space."""
    words = normalize_words(texts)
    word_lists = pa.ListArray.from_arrays(
        words.offsets, words.vocabulary.cast(pa.string()).take(words.codes)
    )
    return [f" {text} " for text in pc.binary_join(word_lists, " ").to_pylist()]


def _build_line_index(items: pa.Table) -> ahocorasick.Automaton:
    """Build an automaton mapping each ``short`` line to its length, word count and ascending line numbers per item."""
    short_lines, word_counts = (
        items[name].combine_chunks() for name in ("short", "words")
    )
    rows = zip(
        _normalize_and_pad(short_lines.flatten()),
        word_counts.flatten().to_pylist(),
        pc.list_parent_indices(short_lines).to_pylist(),
    )
    index = ahocorasick.Automaton()
    for line_number, (line, num_words, item) in enumerate(rows):
        if line not in index:
            index.add_word(line, (len(line) - 1, num_words, {}))
        index.get(line)[2].setdefault(item, []).append(line_number)
    index.make_automaton()
    return index


def _has_line_sequence(text: str, index: ahocorasick.Automaton, min_words: int) -> bool:
    """Return whether ``text`` has adjacent, in-order lines from one item totalling at least ``min_words`` words."""
    chains_by_end = defaultdict(list)
    for end, (length, num_words, line_numbers) in index.iter(text):
        chains = [(num_words, line_numbers)]
        for total_words, prev_numbers in chains_by_end.get(end - length, ()):
            shared_items = prev_numbers.keys() & line_numbers.keys()
            next_numbers = {
                item: [n for n in line_numbers[item] if n > prev_numbers[item][0]]
                for item in shared_items
            }
            if continuations := {
                item: numbers for item, numbers in next_numbers.items() if numbers
            }:
                chains.append((total_words + num_words, continuations))
        if any(total_words >= min_words for total_words, _ in chains):
            return True
        chains_by_end[end] += chains
    return False
