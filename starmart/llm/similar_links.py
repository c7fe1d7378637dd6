"""Compare a group's texts in bounded-size tiles, each of which returns a spanning forest instead of all pairs."""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    lookup_sorted,
    sizes_to_offsets,
    run_ids,
    positions_in_run,
    run_sums,
)
from starmart.llm.minhash import MinHashScheme

TILE_KEY = ("group", "anchors", "others")
NO_SHINGLES = np.empty(0, np.uint64)


def assign_block(num_blocks: Column) -> Column:
    """Assign each document to one of ``num_blocks`` blocks by hashing its ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def confirmed_links(
    assignments: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return edges (a, b) that span the connected components of each tile's near-duplicate pairs.

    ``assignments`` maps a ``doc_id`` to a tile (``group``, ``anchors``, ``others``) with an ``is_anchor`` flag, and
    ``texts`` provides its ``text``. Each anchor is compared with every other document in its tile. A tile always
    returns fewer edges than it has documents.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_anchor", "descending"), ("doc_id", "ascending")])
        shingle_sets = scheme.shingle_sets(tile["text"].combine_chunks())
        doc_ids = tile["doc_id"].to_numpy()
        roots = doc_ids[
            _cluster_shingle_sets(
                shingle_sets, tile["is_anchor"].to_numpy().sum(), scheme
            )
        ]
        return pa.table({"a": roots[roots != doc_ids], "b": doc_ids[roots != doc_ids]})

    return (
        assignments.join(texts, "doc_id")
        .groupBy(*TILE_KEY)
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
    )


def prefix_filter_keys(
    assignments: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Generate blocking keys for non-anchor documents, so that any two near duplicates in a group share at least one.

    Implements the prefix filter of Xiao et al. (WWW 2008), which has no false negatives. All tiles of a group must have
    the same anchors so that they order shingles consistently, by document frequency among the anchors. At similarity t,
    the first shingle two sets share is preceded by at most ``1 - t`` of either set and ``(1 - t) / (1 + t)`` of the
    smaller one. Each shingle within the first bound is a ``key`` for its ``doc_id``, and is flagged ``is_early`` if it
    is also within the second.
    """
    threshold_pct = scheme.similarity_pct

    def build_tile_keys(tile: pa.Table) -> pa.Table:
        shingle_sets = scheme.shingle_sets(tile["text"].combine_chunks())
        is_anchor = tile["is_anchor"].to_numpy()
        anchor_shingles, doc_freqs = np.unique(
            np.concatenate([NO_SHINGLES, *compress(shingle_sets, is_anchor)]),
            return_counts=True,
        )
        non_anchor_sets = list(compress(shingle_sets, ~is_anchor))
        sizes = np.array([len(shingles) for shingles in non_anchor_sets], np.int64)
        prefixes = [
            shingles[
                np.argsort(
                    lookup_sorted(anchor_shingles, shingles, doc_freqs), kind="stable"
                )[: last_index + 1]
            ]
            for shingles, last_index in zip(
                non_anchor_sets, sizes * (100 - threshold_pct) // 100
            )
        ]
        offsets = sizes_to_offsets([len(prefix) for prefix in prefixes])
        doc_indices = run_ids(offsets)
        return pa.table(
            {
                "doc_id": tile["doc_id"].to_numpy()[~is_anchor][doc_indices],
                "key": np.concatenate([NO_SHINGLES, *prefixes]).view(np.int64),
                "is_early": positions_in_run(offsets)
                <= sizes[doc_indices] * (100 - threshold_pct) // (100 + threshold_pct),
            }
        )

    tiles = assignments.join(texts, "doc_id").groupBy(*TILE_KEY)
    return tiles.applyInArrow(
        build_tile_keys, "doc_id bigint, key bigint, is_early boolean"
    )


def _cluster_shingle_sets(
    shingle_sets: list[np.ndarray], num_anchors: int, scheme: MinHashScheme
) -> np.ndarray:
    """Return the index of each set's cluster root. The first ``num_anchors`` sets are compared with all later ones.

    A pair is verified by exact Jaccard similarity if its signatures are within the Hamming radius and it is not already
    connected.
    """
    signatures = scheme.signatures(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_ids = np.split(encoded.indices.to_numpy(), sizes_to_offsets(sizes)[1:-1])
    in_anchor = np.zeros(len(encoded.dictionary), bool)

    roots = np.arange(len(shingle_sets))
    for anchor in np.flatnonzero(sizes[:num_anchors]):
        candidates = anchor + np.flatnonzero(roots[anchor:] != roots[anchor])
        candidates = candidates[
            np.count_nonzero(signatures[candidates] != signatures[anchor], axis=1)
            <= scheme.radius
        ]
        if not len(candidates):
            continue
        in_anchor[shingle_ids[anchor]] = True
        overlap = run_sums(
            in_anchor.take(np.concatenate([shingle_ids[i] for i in candidates])),
            sizes_to_offsets(sizes[candidates]),
        )
        in_anchor[shingle_ids[anchor]] = False
        matches = candidates[
            100 * overlap
            >= scheme.similarity_pct * (sizes[anchor] + sizes[candidates] - overlap)
        ]
        roots[np.isin(roots, roots[matches])] = roots[anchor]
    return roots
