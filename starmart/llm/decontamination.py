"""Detect documents that contain an exact or near-exact copy of a benchmark item.

The items are indexed by :mod:`starmart.llm.cgk` and the index is broadcast, so the corpus is scanned without a
shuffle. Every candidate is verified by its exact edit distance, so there are no false positives.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import Words, make_struct_array, text_udf
from starmart.llm.cgk import Candidates, HashTable, build_tables
from starmart.llm.documents import unique_column_name
from starmart.llm.shipping import broadcast_with_code
from starmart.llm.text import lines
from starmart.scratch import materialize

# Maximum amount of benchmark text (about 50,000 items) to index and broadcast at once.
BLOCK_BYTES = 16 * 2**20

# Maximum number of edit-distance matrix cells that a task holds in memory at once.
VERIFY_BATCH_CELLS = 2**20

SEPARATORS = r"[^\pL\pN\pM]+"
# Scripts that are written without spaces, in which each character counts as a word.
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

MATCHES_SCHEMA = "array<struct<item_id: bigint, edits: int, last_word: int>>"


def with_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    column: str = "matches",
    max_edit_share: float = 0.1,
    target_recall: float = 0.98,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``column``, which lists the benchmark ``items`` (item_id, text) found in each document's text.

    Words are runs of letters and digits, compared case-insensitively. An item matches if its word-level edit distance
    to some span of the text is at most ``max_edit_share`` times the item's word count, rounded down. Exact matches
    are always found, and matches at the threshold are found with probability ``target_recall``. Each match has the
    ``item_id``, the minimum number of ``edits``, and the zero-based index of the ``last_word`` of the first such span.

    Each row is matched on its text alone, whatever its length, so ids may be null or duplicated. Documents and items
    with null text or no words match nothing; duplicate items count once. A benchmark larger than ``block_bytes`` is
    matched block by block, with one pass over the documents per block. An empty benchmark matches nothing, and empty
    ``docs`` give an empty result. An existing ``column`` is overwritten, and all other columns pass through.
    """
    if not 0 <= max_edit_share < 0.5:
        raise ValueError("max_edit_share must be at least 0 and below 0.5")
    items = items.select(
        F.col("item_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    ).distinct()
    num_blocks = max(
        ceil(
            items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
            / block_bytes
        ),
        1,
    )

    def match_block(block: int) -> Column:
        block_items = items.filter(
            (F.col("text") != "")
            & (F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block)
        )
        index = BenchmarkIndex.build(
            block_items.toArrow(), max_edit_share, target_recall, seed
        )
        broadcast_index = broadcast_with_code(docs.sparkSession, index)
        return text_udf(
            lambda texts: broadcast_index.value.matches(texts), MATCHES_SCHEMA
        )(F.make_valid_utf8("text"))

    matched = docs.withColumn(column, match_block(0))
    for block in range(1, num_blocks):
        matched = materialize(matched).withColumn(
            column, F.sort_array(F.concat(column, match_block(block)))
        )
    return matched


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`with_benchmark_matches` finds no match."""
    column = unique_column_name(docs, "matches")
    return (
        with_benchmark_matches(docs, items, column, **options)
        .filter(F.size(column) == 0)
        .drop(column)
    )


def with_long_lines(items: DataFrame, min_words: int = 13) -> DataFrame:
    """Return ``items`` plus a row, with the same id, for each of their lines that is too long to match by chance."""
    item_lines = items.select("item_id", F.explode(lines("text")).alias("text"))
    long_lines = item_lines.filter(
        F.size(F.array_remove(F.split("text", SEPARATORS), "")) >= min_words
    )
    return items.select("item_id", "text").union(long_lines)


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize ``texts`` into case-folded words with punctuation removed."""

    def normalize(words: pa.Array) -> pa.Array:
        separated = pc.replace_substring_regex(pc.utf8_lower(words), SEPARATORS, " ")
        return pc.replace_substring_regex(
            pc.replace_substring(separated, "ß", "ss"), UNSPACED_SCRIPTS, r" \0 "
        )

    return Words.split(texts).rewrite(normalize)


def substring_edit_distances(
    patterns: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the minimum edit distance from the pattern to a span of the region, and that span's end."""
    col_indices = np.arange(regions.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(regions), len(col_indices)), np.int32)
    for word in patterns.T:
        costs[:, 1:] = np.minimum(
            costs[:, 1:] + 1, costs[:, :-1] + (regions != word[:, None])
        )
        costs[:, 0] += 1
        costs = np.minimum.accumulate(costs - col_indices, axis=1) + col_indices
    return costs.min(axis=1), costs.argmin(axis=1)


@dataclass(frozen=True)
class BenchmarkIndex:
    """An LSH index of benchmark items. Item ``i`` has the word hashes ``words[bounds[i]:bounds[i + 1]]``."""

    item_ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    max_edits: np.ndarray
    tables: list[HashTable]

    @classmethod
    def build(
        cls, items: pa.Table, max_edit_share: float, target_recall: float, seed: int
    ) -> "BenchmarkIndex":
        items = items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        tokens = normalize_words(items["text"].combine_chunks())
        item_ids = items["item_id"].combine_chunks().filter(np.diff(tokens.offsets) > 0)
        words = tokens.hashes()
        bounds = np.unique(tokens.offsets)
        max_edits = np.floor(np.round(np.diff(bounds) * max_edit_share, 9)).astype(
            np.int64
        )
        tables = list(build_tables(words, bounds, max_edits, target_recall, seed))
        return cls(item_ids, words, bounds, max_edits, tables)

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the verified matches for each text."""
        tokens = normalize_words(texts)
        words = tokens.hashes()
        probes = [np.array(table.probe(words)) for table in self.tables]
        candidates = Candidates(
            *np.concatenate([np.empty((3, 0), np.int64), *probes], axis=1)
        )
        text_idx = (
            np.searchsorted(tokens.offsets, candidates.position, side="right") - 1
        )
        text_idx, item_idx, start = np.unique(
            [text_idx, candidates.item, candidates.position - candidates.offset], axis=1
        )
        edits, end = self._verify(
            words,
            item_idx,
            start,
            tokens.offsets[text_idx],
            tokens.offsets[text_idx + 1],
        )

        verified = np.flatnonzero(edits <= self.max_edits[item_idx])
        verified = verified[np.lexsort([end[verified], edits[verified]])]
        best = verified[
            np.unique(
                [text_idx[verified], item_idx[verified]], axis=1, return_index=True
            )[1]
        ]
        values = make_struct_array(
            item_id=self.item_ids.take(item_idx[best]),
            edits=edits[best].astype(np.int32),
            last_word=(end[best] - 1 - tokens.offsets[text_idx[best]]).astype(np.int32),
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx[best], np.arange(len(texts) + 1)), values
        )

    def _verify(
        self,
        words: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
        text_start: np.ndarray,
        text_end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end of the best span around each ``start``, batching items of equal length."""
        edits, end = np.zeros((2, len(item_idx)), np.int64)
        sizes = np.diff(self.bounds)[item_idx]
        for size in np.unique(sizes).tolist():
            group = np.flatnonzero(sizes == size)
            padding = self.max_edits[item_idx[group[0]]]
            for batch in np.array_split(
                group, min(len(group), ceil(len(group) * size / VERIFY_BATCH_CELLS))
            ):
                positions = start[batch, None] + np.arange(-padding, size + padding)
                in_bounds = (positions >= text_start[batch, None]) & (
                    positions < text_end[batch, None]
                )
                regions = np.where(
                    in_bounds, words.take(positions, mode="clip"), np.uint64(0)
                )
                patterns = self.words[
                    self.bounds[item_idx[batch], None] + np.arange(size)
                ]
                edits[batch], end[batch] = substring_edit_distances(patterns, regions)
                end[batch] += positions[:, 0]
        return edits, end
