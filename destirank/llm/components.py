"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.operators.joins import skew_join
from destirank.runtime.scratch import materialize

EDGES_PER_TASK = 1_000_000

# This odd multiplier permutes 64-bit values, so a chain of increasing node ids contracts as fast as any other.
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def find_local_roots(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return (node, root) for each node in the given edges. Nodes connected by these edges share a root."""
    endpoints = np.concatenate([left, right])
    _, first_indices, inverse = np.unique(
        endpoints * _HASH_MULTIPLIER, return_index=True, return_inverse=True
    )
    parent = np.arange(len(first_indices))
    edges = inverse.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch(
        {"node": endpoints[first_indices], "root": endpoints[first_indices][parent]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield find_local_roots(
            *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for each node in `edges` (two bigint columns). The root is an arbitrary component member.

    Edges are partitioned round-robin rather than by key, so high-degree nodes do not cause skew. Each partition
    is contracted locally. A node that appears in multiple partitions links its local roots, and these links form
    a much smaller graph that is solved recursively.
    """
    edges = materialize(edges.toDF("left", "right").distinct())
    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    local_roots = materialize(
        edges.repartition(n_partitions).mapInArrow(
            _contract_edges, "node bigint, root bigint"
        )
    )
    if n_partitions == 1:
        return local_roots
    roots = materialize(
        local_roots.groupBy("node").agg(
            F.min("root").alias("root"), F.collect_set("root").alias("all")
        )
    )
    root_edges = roots.select("root", F.explode(F.array_remove("all", F.col("root"))))
    merged_roots = connected_components(root_edges, edges_per_task).toDF(
        "root", "merged"
    )
    relabelled_df = skew_join(roots.drop("all"), merged_roots, ["root"])
    return materialize(
        relabelled_df.select("node", F.coalesce("merged", "root").alias("root"))
    )
