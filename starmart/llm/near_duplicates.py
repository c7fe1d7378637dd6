"""Cluster exact and near-duplicate documents using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are linked by digest, and only one representative is processed further.
2. Documents that share a join key from :mod:`starmart.llm.minhash` form a bucket, and overlapping buckets form a
   candidate group.
3. Only texts in candidate groups are re-read, and compared in tiles by :mod:`starmart.llm.similar_links`. A large
   group of loosely similar documents is first split by their rare shingles (prefix filtering).
4. The connected components of the resulting graph are the duplicate clusters.
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import chunks
from starmart.llm.documents import filter_by_id
from starmart.llm.minhash import MinHashScheme
from starmart.llm.similar_links import assign_block, confirmed_links, prefix_filter_keys
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize
from starmart.session import temporary_settings

# Approximate number of keys aggregated per task, which takes about 100 MB.
KEYS_PER_TASK = 2**20

# Target block size in bytes of text, or in documents if they are short. A tile holds at most two blocks.
BLOCK_BYTES = 2 * 2**20
BLOCK_DOCS = 1024

# A group is split, up to MAX_SPLITS times, if more than MAX_UNSPLIT_BLOCKS blocks are outside its main component.
# Neither setting affects the result: unsplit groups are compared exhaustively.
MAX_SPLITS = 2
MAX_UNSPLIT_BLOCKS = 8


def cluster_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if the exact Jaccard similarity of their shingle sets is at or above the threshold of
    ``scheme``. ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document.

    A text that is null or has no words has no shingles and is never linked; texts may have any length. Rows with the
    same id count as one document with the edges of all its texts. A row with a null id is never linked, has no
    component and is kept. Other columns are ignored regardless of name, and empty input produces no rows.
    """
    with temporary_settings(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        sketches = materialize(_compute_sketches(docs, scheme))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        first_doc = F.min(F.struct("doc_id", "text_bytes", "signature")).alias("first")
        representatives = materialize(
            valid_sketches.groupBy("digest")
            .agg(first_doc, F.count("*").alias("copies"))
            .select("digest", "copies", "first.*")
        )
        duplicate_digests = representatives.filter("copies > 1").select(
            "digest", F.col("doc_id").alias("a")
        )
        exact_edges = lookup_join(
            valid_sketches.select("digest", F.col("doc_id").alias("b")),
            duplicate_digests,
            ["digest"],
            "inner",
        )
        groups = _candidate_groups(
            _signature_keys(representatives, scheme),
            _compute_block_loads(representatives, block_docs),
            F.lit(True),
        )
        texts = materialize(
            filter_by_id(docs.select("doc_id", "text"), groups, "semi").distinct()
        )
        clusters = _components(
            exact_edges.select("a", "b").union(
                _find_near_duplicate_edges(texts, groups, scheme)
            )
        )
    component_ids = clusters.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return (
        sketches.join(
            lookup_join(clusters, component_ids, ["component"]), "doc_id", "left"
        )
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.equal_null("doc_id", "component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Deduplicate ``docs`` with :func:`cluster_near_duplicates`. For repeated ids, keep the text that sorts first."""
    id_counts = (
        cluster_near_duplicates(docs, scheme)
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    unique_docs = filter_by_id(docs, duplicate_ids, "anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    # Break ties on the row's JSON, since some types, such as maps, are not orderable.
    first_row = F.min_by(
        F.struct("*"), F.struct("text", F.to_json(F.struct("*")))
    ).alias("row")
    repeated_id_docs = filter_by_id(docs, duplicate_ids.filter("kept"), "semi")
    return unique_docs.union(
        repeated_id_docs.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _compute_sketches(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingle_sets = scheme.shingle_sets(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": [
                        signature.tobytes()
                        for signature in scheme.signatures(shingle_sets)
                    ],
                }
            )

    schema = "doc_id bigint, text_bytes bigint, n_shingles bigint, digest binary, signature binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch_batches, schema
    )


def _signature_keys(representatives: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return one row per ``doc_id`` and multi-index ``key``.

    Partitions are sized by key count, since the exploded keys are much larger than the input.
    """
    num_partitions = max(
        ceil(representatives.count() * scheme.values / KEYS_PER_TASK), 1
    )
    signatures = representatives.select("doc_id", "signature").repartition(
        num_partitions, "doc_id", "signature"
    )
    chunked = signatures.withColumn("chunk", F.explode(scheme.chunk_numbers()))
    return chunked.select(
        "doc_id",
        F.explode(scheme.chunk_keys(F.col("signature"), F.col("chunk"))).alias("key"),
    )


def _compute_block_loads(representatives: DataFrame, block_docs: int) -> DataFrame:
    """Compute the ``load`` of each ``doc_id``: the fraction of a block that it occupies."""
    load = F.greatest(
        F.least(F.col("text_bytes") / BLOCK_BYTES, F.lit(1.0)), F.lit(1 / block_docs)
    )
    return representatives.select("doc_id", load.cast("decimal(8, 7)").alias("load"))


def _candidate_groups(
    keys: DataFrame, loads: DataFrame, bucket_condition: Column
) -> DataFrame:
    """Assign documents to candidate groups, returning ``group``, ``doc_id`` and ``load``.

    Any two documents with a common key share a group, provided ``bucket_condition`` holds for some row of that key.
    Near duplicates share many keys, so buckets are merged to avoid comparing them once per key: each bucket is labeled
    with its smallest id, and assigned to the group of the smallest id that shares a bucket with that document. Labels
    are propagated only once, so that a long chain of similar documents does not collapse into one group.
    """
    is_needed = (F.min("doc_id") < F.max("doc_id")) & F.bool_or(bucket_condition)
    buckets = keys.groupBy("key").agg(
        F.min("doc_id").alias("bucket"), is_needed.alias("is_needed")
    )
    shared_keys = materialize(buckets.filter("is_needed").drop("is_needed"))
    members = materialize(
        lookup_join(keys, shared_keys, ["key"], "inner")
        .select("bucket", "doc_id")
        .distinct()
    )
    groups = members.groupBy("doc_id").agg(F.min("bucket")).toDF("bucket", "group")
    return materialize(
        lookup_join(members, groups, ["bucket"])
        .select("group", "doc_id")
        .distinct()
        .join(loads, "doc_id")
    )


def _find_near_duplicate_edges(
    texts: DataFrame,
    groups: DataFrame,
    scheme: MinHashScheme,
    max_splits: int = MAX_SPLITS,
) -> DataFrame:
    """Return edges that yield the same connected components as all near-duplicate pairs within ``groups``.

    Each block is first compared with its group's first block, an unbiased sample of the group. This resolves
    single-block groups, and connects a large group of close duplicates in linear time. Documents outside a large
    group's main component must then be compared with the whole group. If there are many, as with pages built from one
    template, the group is instead split by its rare shingles, and the subgroups are processed recursively.
    """
    block_counts = materialize(
        groups.groupBy("group").agg(
            F.ceil(F.sum("load")).cast("bigint").alias("blocks")
        )
    )
    members = lookup_join(groups, block_counts, ["group"]).withColumn(
        "block", assign_block(F.col("blocks"))
    )
    edges = materialize(confirmed_links(_first_tiles(members), texts, scheme))
    if block_counts.filter("blocks > 1").isEmpty():
        return edges
    unresolved = materialize(
        members.filter("block > 0")
        .join(_components(edges), "doc_id", "left")
        .select(
            "group",
            "doc_id",
            "load",
            F.coalesce("component", "doc_id").alias("component"),
        )
    )
    plans = materialize(_remaining_blocks(unresolved))
    needs_split = F.col("anchor_blocks") > MAX_UNSPLIT_BLOCKS
    if max_splits and not plans.filter(needs_split).isEmpty():
        oversized_groups = lookup_join(
            members, plans.filter(needs_split), ["group"], "semi"
        )
        prefix_keys = materialize(
            prefix_filter_keys(_first_tiles(oversized_groups), texts, scheme)
        )
        subgroups = _candidate_groups(
            prefix_keys,
            unresolved.select("doc_id", "load").distinct(),
            F.col("is_early"),
        )
        edges = edges.union(
            _find_near_duplicate_edges(texts, subgroups, scheme, max_splits - 1)
        )
        plans = plans.filter(~needs_split)
    return edges.union(
        materialize(confirmed_links(_remaining_tiles(unresolved, plans), texts, scheme))
    )


def _first_tiles(members: DataFrame) -> DataFrame:
    """Assign documents to tiles that compare each group's first ``block`` (the anchors) with each of its ``blocks``."""
    is_anchor = F.col("block") == 0
    last_block = F.col("blocks") - 1
    tiles = F.when(
        is_anchor, F.sequence(F.least(last_block, F.lit(1)), last_block)
    ).otherwise(F.array("block"))
    return members.select(
        "doc_id",
        "group",
        F.lit(0).alias("anchors"),
        F.explode(tiles).alias("others"),
        is_anchor.alias("is_anchor"),
    )


def _remaining_blocks(members: DataFrame) -> DataFrame:
    """Compute block counts for each group with multiple components.

    ``main`` is the largest component by load, ``main_blocks`` its block count, and ``anchor_blocks`` that of the rest.
    """
    total_load = F.sum("load").alias("load")
    return (
        members.groupBy("group", "component")
        .agg(total_load)
        .groupBy("group")
        .agg(F.max(F.struct("load", "component")).alias("main"), total_load)
        .select(
            "group",
            F.col("main.component").alias("main"),
            F.ceil(F.col("load") - F.col("main.load"))
            .cast("bigint")
            .alias("anchor_blocks"),
            F.ceil("main.load").cast("bigint").alias("main_blocks"),
        )
        .filter("anchor_blocks > 0")
    )


def _remaining_tiles(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Assign documents to tiles that compare those outside the main ``component`` (the anchors) with their group."""
    # Anchor blocks are numbered first, and each is paired with every later block.
    anchor_blocks = F.col("anchor_blocks")
    block = F.col("block")
    partner = F.col("partner")
    in_main = F.col("component") == F.col("main")
    assigned_block = F.when(
        in_main, anchor_blocks + assign_block(F.col("main_blocks"))
    ).otherwise(assign_block(anchor_blocks))
    num_partners = F.when(in_main, anchor_blocks).otherwise(
        anchor_blocks + F.col("main_blocks")
    )
    return (
        lookup_join(members, plans, ["group"], "inner")
        .select(
            "doc_id",
            "group",
            assigned_block.alias("block"),
            F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
        )
        .filter(block != partner)
        .withColumns(
            {"anchors": F.least(block, partner), "others": F.greatest(block, partner)}
        )
        .select(
            "doc_id", "group", "anchors", "others", (block < partner).alias("is_anchor")
        )
    )


def _components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``doc_id`` that has an edge."""
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(nodes, edges).withColumnRenamed("node", "doc_id")
