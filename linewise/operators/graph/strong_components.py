"""Strongly connected components: groups of mutually reachable stops.

Nodes get random priorities, and the minimum priority is propagated both forwards and backwards. A node
whose two minima match is in the same component as the node with that priority. An edge whose endpoints
have different minima is not within any component, so it is dropped before the next iteration (based on
Fleischer, Hendrickson and Pinar, "On Identifying Strongly Connected Components in Parallel", 2000).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.graph.components import assign_component_ids
from linewise.operators.graph.in_cell import Digraph, distinct_values, positions
from linewise.operators.graph.route_rule import RouteRule
from linewise.operators.graph.router import Router
from linewise.operators.graph.search import DEFAULT_LAYER
from linewise.relational.combine import union_all
from linewise.runtime.scratch import materialize


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component_id`` (the minimum id in its component) and ``component_size``."""
    labels = []
    router = _build_reachability_router(edges)
    while router.cells.has_gates:
        resolved, remaining_edges = _peel_boundary_components(router)
        labels.append(resolved)
        router = _build_reachability_router(remaining_edges)
    labels.append(
        router.cells.links.groupBy("cell").applyInArrow(
            _label_cell, "node string, label string"
        )
    )
    return assign_component_ids(nodes, union_all(labels))


def with_endpoint_components(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``src_component`` and ``dst_component``."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            components.select("stop_id", "component_id").toDF(
                endpoint, f"{endpoint}_component"
            ),
            endpoint,
        )
    return edges


def with_sink_flag(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``is_trap``: whether the node's component is a sink, with incoming edges but no outgoing ones."""
    cross_edges = with_endpoint_components(edges, components).filter(
        F.col("src_component") != F.col("dst_component")
    )
    endpoints = cross_edges.select(
        F.posexplode(F.array("src_component", "dst_component")).alias(
            "side", "component_id"
        )
    )
    sink_flags = endpoints.groupBy("component_id").agg(
        F.every(F.col("side") == 1).alias("is_trap")
    )
    return (
        components.join(sink_flags, "component_id", "left")
        .select(*components.columns, "is_trap")
        .fillna(False)
    )


def _build_reachability_router(edges: DataFrame) -> Router:
    return Router.over(
        edges.select("src", "dst", F.lit(0).cast("long").alias("priority")),
        ["priority"],
    )


def _peel_boundary_components(router: Router) -> tuple[DataFrame, DataFrame]:
    """Run one cross-cell iteration with priorities on boundary nodes; return resolved labels and remaining edges."""
    boundary_nodes = (
        router.cells.members.filter("is_gate")
        .select("node")
        .distinct()
        .sortWithinPartitions(F.xxhash64("node"))
    )
    boundary_nodes = materialize(
        boundary_nodes.withColumn("priority", F.monotonically_increasing_id())
    )
    seeds = boundary_nodes.withColumns(
        {"layer": F.lit(DEFAULT_LAYER), "search": F.lit("least priority")}
    )
    upstream, downstream = (
        directed_router.flood(seeds, RouteRule(router.costs)).select(
            "node", F.col("priority").alias(name)
        )
        for name, directed_router in (
            ("upstream", router),
            ("downstream", router.reversed()),
        )
    )
    min_priorities = materialize(upstream.join(downstream, "node", "full"))

    is_resolved = F.coalesce(F.col("upstream") == F.col("downstream"), F.lit(False))
    resolved = (
        min_priorities.filter(is_resolved)
        .join(boundary_nodes.toDF("label", "upstream"), "upstream")
        .select("node", "label")
    )
    remaining_edges = (
        router.cells.links.join(
            min_priorities.toDF("src", "upstream", "downstream"), "src", "left"
        )
        .join(
            min_priorities.toDF("dst", "dst_upstream", "dst_downstream"), "dst", "left"
        )
        .filter(
            ~is_resolved
            & F.equal_null("upstream", "dst_upstream")
            & F.equal_null("downstream", "dst_downstream")
        )
    )
    return resolved, remaining_edges


def _label_cell(links: pa.Table) -> pa.Table:
    """Label all components in a cell that has no boundary nodes, giving every node a priority."""
    nodes = distinct_values(links["src"], links["dst"])
    nodes = nodes.take(np.random.default_rng(0).permutation(len(nodes)))
    src = positions(links["src"], nodes)
    dst = positions(links["dst"], nodes)
    labels = np.arange(len(nodes))
    while len(src):
        upstream = _min_reaching_node(src, dst, len(nodes))
        downstream = _min_reaching_node(dst, src, len(nodes))
        is_resolved = upstream == downstream
        labels = np.where(is_resolved, np.minimum(labels, upstream), labels)
        edge_mask = (
            ~is_resolved[src]
            & (upstream[src] == upstream[dst])
            & (downstream[src] == downstream[dst])
        )
        src, dst = src[edge_mask], dst[edge_mask]
    return pa.table({"node": nodes, "label": nodes.take(labels)})


def _min_reaching_node(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    order = np.argsort(src)
    min_node = np.arange(node_count)
    Digraph(src[order], dst[order], node_count).relax(
        min_node, np.unique(src), lambda tail, edge, head: min_node[tail]
    )
    return min_node
