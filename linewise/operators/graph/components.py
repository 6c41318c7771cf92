"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the smallest hash, which shrinks the graph by a
constant factor regardless of chain length or hub degree (Boegeholz, Brand and Todor, "In-database
Connected Component Analysis", 2020). Once small enough, the contracted graph is solved in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from linewise.operators.graph.in_cell import (
    UNREACHED,
    Digraph,
    distinct_values,
    positions,
)
from linewise.runtime import limits
from linewise.runtime.scratch import materialize, materialize_measured

# Takes a node array and edge endpoints (as indices into that array) and returns one value per node.
NodeFunction = Callable[[pa.Array, np.ndarray], pa.Array]

# Enough rounds to leave a few dozen edges per partition of the largest single-task graph.
_BISECTION_ROUNDS = 12


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component_id`` and ``component_size``, treating edges as undirected."""
    return assign_component_ids(nodes, compute_component_labels(edges))


def assign_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Group nodes by label and use the minimum node id as the component id. Unlabelled nodes become singletons."""
    labelled = materialize(
        nodes.join(
            labels.withColumnRenamed("node", "stop_id"), "stop_id", "left"
        ).select("stop_id", F.coalesce("label", "stop_id").alias("label"))
    )
    components = labelled.groupBy("label").agg(
        F.min("stop_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return labelled.join(components, "label").drop("label")


def compute_component_labels(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each non-isolated ``node`` with its component's representative node as ``label``."""
    undirected_edges, edge_count = materialize_measured(_to_undirected(edges))
    if edge_count <= limits.MAX_GROUP_ROWS.of(edges.sparkSession):
        return _solve_in_single_task(
            undirected_edges,
            _min_node_per_component,
            "label",
            undirected_edges.schema["src"].dataType,
        )
    leaders = _elect_leaders(undirected_edges, seed)
    labels = compute_component_labels(
        _contract_edges(undirected_edges, leaders), seed + 1
    ).withColumnRenamed("node", "leader")
    return leaders.join(labels, "leader", "left").select(
        "node", F.coalesce("label", "leader").alias("label")
    )


def compute_locality_keys(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each non-isolated ``node`` with an ``address`` sort key that keeps nearby nodes together.

    The key lists the clusters the node is contracted into, largest first. Random contraction would give large
    clusters irregular boundaries, so the final contracted graph is ordered by recursive bisection instead.
    """
    undirected_edges, edge_count = materialize_measured(_to_undirected(edges))
    if edge_count <= limits.MAX_GROUP_ROWS.of(edges.sparkSession):
        return _solve_in_single_task(
            undirected_edges, _order_by_bisection, "address", LongType()
        ).withColumn("address", F.array("address"))
    # Assign each elected leader to its own cluster. This keeps clusters connected and their boundaries short.
    initial_leaders = _elect_leaders(undirected_edges, seed)
    self_assignments = (
        initial_leaders.select("leader", "leader").toDF("node", "itself").distinct()
    )
    leaders = initial_leaders.join(self_assignments, "node", "left").select(
        "node", F.coalesce("itself", "leader").alias("leader")
    )
    clusters = compute_locality_keys(
        _contract_edges(undirected_edges, leaders), seed + 1
    ).withColumnRenamed("node", "leader")
    cluster_prefix = F.coalesce("address", F.array(F.xxhash64("leader")))
    node_suffix = F.array(F.xxhash64("node"))
    return leaders.join(clusters, "leader", "left").select(
        "node", F.concat(cluster_prefix, node_suffix).alias("address")
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("src") != F.col("dst"))
    return non_loop_edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoint_cols = ("src", "dst")
    min_hash_endpoint = F.least(
        *[
            F.struct(
                F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("id")
            )
            for name in endpoint_cols
        ]
    )
    candidates = edges.select(
        F.explode(F.array(*endpoint_cols)).alias("node"),
        min_hash_endpoint.alias("offer"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("src", "src_leader"), "src")
        .join(leaders.toDF("dst", "dst_leader"), "dst")
        .select(F.col("src_leader").alias("src"), F.col("dst_leader").alias("dst"))
    )


def _solve_in_single_task(
    edges: DataFrame, node_fn: NodeFunction, output_col: str, data_type: DataType
) -> DataFrame:
    """Apply ``node_fn`` to a graph that fits in one task, returning each ``node`` with its result in ``output_col``."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            edge_table = pa.Table.from_batches(all_batches)
            nodes = distinct_values(edge_table["src"], edge_table["dst"])
            ends = np.stack(
                [
                    positions(edge_table["src"], nodes),
                    positions(edge_table["dst"], nodes),
                ]
            )
            yield pa.record_batch({"node": nodes, output_col: node_fn(nodes, ends)})

    schema = (
        StructType()
        .add("node", edges.schema["src"].dataType)
        .add(output_col, data_type)
    )
    return edges.coalesce(1).mapInArrow(solve_partition, schema)


def _min_node_per_component(nodes: pa.Array, ends: np.ndarray) -> pa.Array:
    return nodes.take(_find_roots(ends, len(nodes)))


def _find_roots(ends: np.ndarray, num_nodes: int) -> np.ndarray:
    """Find each node's component root using vectorised union-find with pointer jumping."""
    root = np.arange(num_nodes)
    while np.any(root[ends[0]] != root[ends[1]]):
        np.minimum.at(root, root[ends].max(axis=0), root[ends].min(axis=0))
        while np.any(root != root[root]):
            root = root[root]
    return root


def _order_by_bisection(nodes: pa.Array, ends: np.ndarray) -> pa.Array:
    """Rank nodes by recursive bisection, assigning each to the nearer of two distant pivots in its partition."""
    partition_ids = _find_roots(ends, len(nodes))
    edges = np.concatenate([ends, ends[::-1]], axis=1)
    edges = edges[:, np.argsort(edges[0])]
    for _ in range(_BISECTION_ROUNDS):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        graph = Digraph(*edges, len(nodes))
        initial_hops = _hops_from_farthest(
            graph, partition_ids, np.zeros_like(partition_ids)
        )
        pivot_hops = _hops_from_farthest(graph, partition_ids, initial_hops)
        partition_ids = 2 * partition_ids + (
            _hops_from_farthest(graph, partition_ids, pivot_hops) < pivot_hops
        )
    return pa.array(np.argsort(np.lexsort((pivot_hops, partition_ids))))


def _hops_from_farthest(
    graph: Digraph, partition_ids: np.ndarray, distance: np.ndarray
) -> np.ndarray:
    """Return each node's hop count from the node with the maximum ``distance`` in its partition."""
    order = np.lexsort((-distance, partition_ids))
    sources = order[np.diff(partition_ids[order], prepend=-1) != 0]
    hops = np.full(graph.width, UNREACHED)
    hops[sources] = 0
    graph.relax(hops, sources, lambda tail, edge, head: hops[tail] + 1)
    return hops
