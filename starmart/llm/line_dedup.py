"""Remove boilerplate lines repeated across documents, such as menus and notices, using only DataFrame functions.

Only line hashes are sorted, and the result is a small bitmap for each document that has lines to drop.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import text
from starmart.llm.documents import unique_column_name
from starmart.operators.joins import hot_key_condition
from starmart.operators.sizing import is_broadcastable
from starmart.scratch import materialize

# Use two 64-bit hashes, since a single hash would have collisions on a large corpus.
KEY_COLUMNS = ["high", "low"]
LINES_PER_WORD = 64


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, newest_first: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document that has lines to drop.

    A line's key is the line with surrounding whitespace stripped and ASCII letters lowercased. If a key has at least
    ``min_chars`` code points and occurs in at least ``min_docs`` documents, its lines are kept only in the first
    document: the one with the largest id if ``newest_first``, otherwise the one with the smallest.

    ``keep`` is a sparse bitmap of 64-bit words that omits words with all bits set: line ``i`` is kept unless
    ``keep[i div 64]`` exists and its bit ``i mod 64`` is 0.

    A null or empty text counts as one empty line, and texts may have any length. Rows with the same id count as one
    document, and ``text_hash`` distinguishes their bitmaps. Null ids are treated as a single id that sorts last. Other
    columns are ignored regardless of name, and empty input produces no bitmaps.
    """
    stripped_lines = F.transform(text.lines("text"), text.strip)
    occurrences = materialize(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(stripped_lines).alias("position", "line"),
        )
        .filter(F.length("line") >= min_chars)
        .withColumn("key", text.ascii_lower(F.col("line")))
        .withColumns({"high": F.xxhash64("key"), "low": F.xxhash64(F.lit(1), "key")})
        .drop("line", "key")
    )
    line_mask = F.expr(f"shiftleft(1L, position % {LINES_PER_WORD})")
    return materialize(
        _find_duplicate_occurrences(occurrences, min_docs, newest_first)
        .groupBy("doc_id", "text_hash", _word_index(F.col("position")).alias("number"))
        .agg(F.bitwise_not(F.bit_or(line_mask)).alias("word"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("number", "word")))
            ).alias("keep")
        )
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_docs: int, newest_first: bool
) -> DataFrame:
    """Return occurrences of keys found in at least ``min_docs`` documents, excluding each key's first document.

    Rows are range-partitioned by key and sorted by document and position, so each key's run starts with its first
    document. To handle skew, a hot key gets one run per document, which lets it span partitions, and its first
    document comes from a separate aggregation.
    """
    is_hot = hot_key_condition(occurrences, KEY_COLUMNS)
    is_hot = F.lit(False) if is_hot is None else is_hot
    first_doc_agg, sort_order = (
        (F.max, F.desc_nulls_last) if newest_first else (F.min, F.asc_nulls_last)
    )
    hot_keys = (
        occurrences.filter(is_hot)
        .groupBy(*KEY_COLUMNS)
        .agg(
            first_doc_agg("doc_id").alias("hot_first_doc"),
            F.count_distinct(F.struct("doc_id")).alias("hot_docs"),
        )
    )
    run_window = Window.partitionBy(*KEY_COLUMNS, "run").orderBy(sort_order("doc_id"))
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        occurrences.withColumn("run", F.when(is_hot, F.col("doc_id")))
        .repartitionByRange(*KEY_COLUMNS, "run")
        .sortWithinPartitions(*KEY_COLUMNS, "run", sort_order("doc_id"), "position")
        .withColumns(
            {
                "first_doc": F.first("doc_id").over(run_window),
                "doc_number": F.dense_rank().over(run_window),
            }
        )
        .withColumn("docs", F.max("doc_number").over(full_run_window))
        # Safe to broadcast: a hot key must account for a fixed fraction of all lines, which bounds their number.
        .join(F.broadcast(hot_keys), KEY_COLUMNS, "left")
        .filter(F.coalesce("hot_docs", "docs") >= min_docs)
        .filter(~F.equal_null("doc_id", F.coalesce("hot_first_doc", "first_doc")))
    )


def _word_index(position: Column) -> Column:
    return F.floor(position / LINES_PER_WORD).cast("int")


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, dropped_column: str | None = None
) -> DataFrame:
    """Filter the lines of ``text`` by ``bitmaps`` and rejoin them with newlines, preserving all rows and columns.

    A text with no dropped lines is unchanged, even if null. If given, ``dropped_column`` holds the dropped line count.
    """
    bitmap_column = unique_column_name(docs, "bitmap")
    bitmap = F.col(bitmap_column)
    bitmaps = bitmaps.select(
        F.struct("doc_id", "text_hash", "keep").alias(bitmap_column)
    )
    joined = docs.join(
        bitmaps if is_broadcastable(bitmaps) else bitmaps.hint("shuffle_hash"),
        F.equal_null("doc_id", bitmap.doc_id)
        & (F.xxhash64("text") == bitmap.text_hash),
        "left",
    )

    def should_keep_line(_: Column, position: Column) -> Column:
        word = F.try_element_at(bitmap.keep, _word_index(position))
        return F.coalesce(F.getbit(word, position % LINES_PER_WORD) == 1, F.lit(True))

    filtered_text = F.array_join(F.filter(text.lines("text"), should_keep_line), "\n")
    updates = {
        "text": F.when(bitmap.keep.isNull(), F.col("text")).otherwise(filtered_text)
    }
    if dropped_column:
        num_dropped = F.aggregate(
            F.map_values(bitmap.keep),
            F.lit(0),
            lambda acc, word: acc + F.bit_count(F.bitwise_not(word)),
        )
        updates[dropped_column] = F.zeroifnull(num_dropped).cast("bigint")
    return joined.withColumns(updates).drop(bitmap_column)


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove the duplicate lines found by :func:`build_keep_bitmaps`, preserving all rows and columns of ``docs``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, **options))
