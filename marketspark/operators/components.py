"""Connected components by iterative graph contraction."""

import math
import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from marketspark.session import checkpoint_to_shared_dir

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_SLICE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected bigint edges (a, b) with its `component`.

    A component is identified by one of its nodes. In each iteration, every task finds the local
    components of its partition. Each node is then merged into the lowest-ranked node that any task
    connected it to, and the edges are remapped to the merged nodes. Edges are partitioned
    round-robin, at most about EDGES_PER_SLICE per partition, so high-degree nodes cause no skew.

    Ranks are hashes reseeded on each iteration. Even if partitions only revealed a node's direct
    neighbours, each iteration would remove a constant fraction of the nodes, so the iteration count
    is at most logarithmic in the size of the largest component (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Nodes with only a self-loop are omitted.
    """
    remaining_edges = _normalize_edges(edges)
    mappings = []
    for iteration in count():
        if not (n_edges := remaining_edges.count()):
            break
        ranks = (
            xxhash64(endpoint, lit(iteration)).alias(f"rank_{endpoint}")
            for endpoint in ("a", "b")
        )
        mapping = checkpoint_to_shared_dir(
            remaining_edges.repartition(math.ceil(n_edges / EDGES_PER_SLICE))
            .select("a", "b", *ranks)
            .mapInArrow(
                _find_local_components, "node bigint, target bigint, rank bigint"
            )
            .groupBy("node")
            .agg(min_by("target", "rank").alias("target"))
        )
        mappings.append(mapping)
        remapped_edges = remaining_edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        remaining_edges = _normalize_edges(
            remapped_edges.select("new_a", "new_b").toDF("a", "b")
        )

    labels = mappings.pop() if mappings else remaining_edges
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("target", "component"), "target", "left"
        ).select("node", coalesce("component", "target"))
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and checkpoint to truncate the lineage."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return checkpoint_to_shared_dir(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct()
    )


def find_component_roots(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map nodes 0 to `n_nodes` - 1 to their component's lowest node, given a 2 x E edge array."""
    roots = np.arange(n_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition of edges to the lowest-ranked node of its local component."""
    if not (edge_batches := list(batches)):
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
    )
    ranks, first_indices, endpoints = np.unique(
        np.r_[rank_a, rank_b], return_index=True, return_inverse=True
    )
    nodes = np.r_[a, b][first_indices]
    roots = find_component_roots(endpoints.reshape(2, -1), len(ranks))
    yield pa.record_batch({"node": nodes, "target": nodes[roots], "rank": ranks[roots]})
