"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.frames import aggregate
from docloom.llm.batches import mix64
from docloom.llm.frames import salted_join, materialize_to_scratch

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, scratch_folder: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint in an edge list with two long columns.

    Each component is identified by one of its nodes. In each iteration, every task contracts its local components
    to their first node in a new random order, and roots that share a node form the next, smaller graph. This takes
    a logarithmic number of iterations, even for long chains. Range partitioning splits the edges of high-degree
    nodes, so no task holds much more than ``edges_per_task`` edges. The first iteration is always distributed,
    regardless of input size; only a contracted graph within that limit is finished in a single task. Each iteration
    is materialized in ``scratch_folder``.
    """
    edges_df = materialize_to_scratch(
        edges_df.toDF("node", "other").filter("node != other").distinct(),
        scratch_folder,
    )
    edge_count, root_mappings = edges_df.count(), []
    while edge_count > (edges_per_task if root_mappings else 0):
        bidirectional_df = edges_df.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        partitioned_df = bidirectional_df.repartitionByRange(
            2 * math.ceil(edge_count / edges_per_task), "node", "other"
        )
        local_components_df = materialize_to_scratch(
            _compute_local_components(partitioned_df, len(root_mappings)),
            scratch_folder,
        )
        root_mappings.append(
            materialize_to_scratch(
                local_components_df.groupBy("node").agg(
                    F.min("component").alias("root")
                ),
                scratch_folder,
            )
        )
        overlaps_df = local_components_df.join(root_mappings[-1], "node").filter(
            "component != root"
        )
        edges_df = materialize_to_scratch(
            overlaps_df.selectExpr("component AS node", "root AS other").distinct(),
            scratch_folder,
        )
        edge_count = edges_df.count()
    components_df = (
        _compute_local_components(edges_df.coalesce(1), len(root_mappings))
        if edge_count
        else edges_df.toDF("node", "component")
    )
    for roots_df in reversed(root_mappings):
        components_df = _propagate_components(roots_df, components_df, scratch_folder)
    return components_df


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node ``0..num_nodes-1``."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent


def _compute_local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Compute each node's ``component`` per partition, using only that partition's edges."""
    return edges_df.mapInArrow(
        partial(_merge_partition_edges, seed), "node long, component long"
    )


def _propagate_components(
    roots_df: DataFrame, components_df: DataFrame, scratch_folder: str
) -> DataFrame:
    """Assign each node its root's component. The join is salted because a large component's root can be a hot key."""
    root_counts_df = aggregate(roots_df, ["root"], "count(*) AS uses")
    root_components_df = materialize_to_scratch(
        components_df.withColumnRenamed("node", "root").join(root_counts_df, "root"),
        scratch_folder,
    )
    joined_df = salted_join(roots_df, root_components_df, ["root"], "left")
    return materialize_to_scratch(
        joined_df.selectExpr("node", "coalesce(component, root) AS component"),
        scratch_folder,
    )


def _merge_partition_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["node"], batch["other"]]).ravel() for batch in batches
    ]
    if endpoints:
        endpoints = np.concatenate(endpoints)
        _, first_indices, node_indices = np.unique(
            mix64(mix64(endpoints) + np.uint64(seed)),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        roots = find_component_roots(len(nodes), node_indices[0::2], node_indices[1::2])
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
