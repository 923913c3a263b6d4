"""Connected components of a graph with bigint node IDs.

Each task contracts its partition's edges into star graphs. A node in several stars links their roots,
and those links form a smaller graph that is contracted recursively. Root selection is re-randomized at
each step, which shrinks even a long chain by a constant factor (Bögeholz, Brand and Todor, ICDE 2020).
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from holdfast.operators.frames import project, summarize
from holdfast.operators.joins import join_lookup, join_salted
from holdfast.operators.ordering import global_rank
from holdfast.scratch import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Two million edges, at Spark's default of 10,000 rows per Arrow batch.
_BATCHES_PER_CHUNK = 200
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to each ``node`` in the edge list ``(a, b)``. Pass isolated nodes as self-loops.

    Components are numbered from 0, ordered by their minimum node ID.
    """
    node_roots = find_component_roots(edges)
    ranked_roots = global_rank(
        summarize(node_roots, ["leader"], smallest="min(node)"), ["smallest"]
    )
    component_ids = project(ranked_roots, "leader", component="rank - 1")
    return project(
        join_lookup(node_roots, component_ids, ["leader"], component_ids.count()),
        "node",
        "component",
    )


def find_component_roots(edges: DataFrame, step: int = 0) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to ``leader``, an arbitrary representative of its component."""
    # The result is independent of partitioning, so Spark can split the skewed partitions of high-degree nodes.
    rebalanced_edges = project(edges, "a", "b").hint("rebalance", "a")
    stars = rebalanced_edges.mapInArrow(
        partial(_contract_partition, step), "node bigint, root bigint"
    )
    # A node has at most one root per task and edge chunk, regardless of its degree.
    nodes = checkpoint(
        summarize(stars, ["node"], leader="min(root)", roots="collect_set(root)")
    )
    node_roots = project(nodes, "node", "leader")
    multi_root_nodes = nodes.filter("size(roots) > 1")
    if multi_root_nodes.isEmpty():
        return node_roots
    root_edges = project(
        multi_root_nodes, a="explode(array_remove(roots, leader))", b="leader"
    ).distinct()
    parent_roots = project(
        find_component_roots(root_edges, step + 1), top="leader", leader="node"
    )
    joined_df = join_salted(node_roots, parent_roots, ["leader"], "left")
    return checkpoint(project(joined_df, "node", leader="coalesce(top, leader)"))


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the minimum node ID in each node's local component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return nodes, nodes[parent]


def _contract_partition(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number modulo 2**64 is an invertible permutation of the node IDs.
    multiplier, inverse = (
        np.uint64(pow(_ODD_MULTIPLIER, sign * (step + 1), 2**64)) for sign in (1, -1)
    )
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = (
            column.to_numpy().view(np.uint64) * multiplier
            for column in pa.Table.from_batches(chunk).columns
        )
        yield pa.record_batch(
            [(nodes * inverse).view(np.int64) for nodes in contract_edges(*endpoints)],
            ["node", "root"],
        )
