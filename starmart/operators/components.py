"""Distributed connected components using randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each pass ranks the nodes
by a newly seeded hash and merges every node into the lowest-ranked node it is found to reach. This removes a constant
fraction of the nodes, so even a single long chain takes a logarithmic number of passes.
"""

from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a ``component``. Nodes share a label if and only if ``edges`` (a, b) connect them.

    Each task processes about ``links_per_task`` edges, regardless of component size.
    """
    mappings = []
    for seed in count():
        edges = materialize(edges.filter("a <> b").distinct())
        num_tasks = ceil(edges.count() / links_per_task)
        if num_tasks == 0:
            break
        mappings.append(materialize(_merge_pass(edges, num_tasks, seed)))
        if num_tasks == 1:
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )

    labelled_df = nodes.withColumn("component", F.col("node"))
    for mapping_df in mappings:
        labelled_df = materialize(_relabel_nodes(labelled_df, "component", mapping_df))
    return labelled_df


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined_df = lookup_join(df, mapping_df.toDF(column, "_target"), [column])
    return joined_df.withColumn(column, F.coalesce("_target", column)).drop("_target")


def _merge_pass(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to its merge ``target``.

    Edges are hash-partitioned, so those of a high-degree node are spread across all tasks.
    """

    def find_local_roots(batch: pa.Table) -> pa.Table:
        """Run union-find on one task's edges. Nodes are indexed by rank, so each root has its tree's lowest rank."""
        endpoints = (
            pa.chunked_array(batch["a"].chunks + batch["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        nodes = endpoints.dictionary
        endpoint_indices = endpoints.indices.to_numpy()
        rank = np.empty(len(nodes), np.int64)
        rank[endpoint_indices] = np.concatenate(
            [batch["rank_a"].to_numpy(), batch["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(rank)
        a, b = np.split(np.argsort(rank_order)[endpoint_indices], 2)

        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        targets = rank_order[root]
        return pa.table(
            {
                "node": nodes.take(rank_order),
                "target": nodes.take(targets),
                "rank": rank[targets],
            }
        )

    hash_cols = {
        "rank_a": F.xxhash64(F.lit(seed), "a"),
        "rank_b": F.xxhash64(F.lit(seed), "b"),
        "task": F.pmod(F.xxhash64(F.lit(seed), "a", "b"), F.lit(num_tasks)),
    }
    node_type = dict(edges.dtypes)["a"]
    return (
        edges.withColumns(hash_cols)
        .groupBy("task")
        .applyInArrow(
            find_local_roots, f"node {node_type}, target {node_type}, rank bigint"
        )
        .groupBy("node")
        .agg(F.min_by("target", "rank").alias("target"))
    )
