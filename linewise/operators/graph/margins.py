"""Extend each cell with a halo of edges replicated from neighbouring cells.

A shortest path along a cell boundary crosses it repeatedly, and each crossing costs one search iteration.
A halo lets a single task follow the path across those crossings. Halo edges are copies of real edges, so they
affect only how quickly a search converges, never its result.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.graph.cells import PartitionedGraph
from linewise.runtime import limits
from linewise.runtime.scratch import (
    materialize,
    materialize_measured,
    materialize_with_cleanup,
)

HALO_HOPS = 12


def with_halos(graph: PartitionedGraph) -> PartitionedGraph:
    """Expand halos hop by hop from boundary nodes, stopping at hubs and capping each at half the cell capacity."""
    if not graph.has_through_cells:
        return graph
    return replace(
        graph,
        margins=materialize_with_cleanup(
            graph.links.sparkSession, lambda: _build_halos(graph)
        ),
    )


def _build_halos(graph: PartitionedGraph) -> DataFrame:
    spark = graph.links.sparkSession
    hubs = (
        graph.links.groupBy("src")
        .count()
        .filter(F.col("count") > limits.HUB_DEGREE_THRESHOLD.of(spark))
    )
    edges = materialize(
        graph.links.join(hubs, "src", "left_anti").withColumnRenamed("cell", "owner")
    )
    boundary_nodes = graph.places(F.col("is_gate") & ~F.col("is_dead_end")).select(
        F.col("node").alias("src"), "cell"
    )
    halo_edges, halo_size = graph.links.limit(0), 0
    for _ in range(HALO_HOPS):
        reached = boundary_nodes.union(halo_edges.select("dst", "cell")).distinct()
        expanded, expanded_size = materialize_measured(
            edges.join(reached, "src").filter("owner != cell").drop("owner")
        )
        if 2 * expanded_size > limits.MAX_CELL_EDGES.of(spark):
            oversized = (
                expanded.groupBy("cell")
                .count()
                .filter(2 * F.col("count") > limits.MAX_CELL_EDGES.of(spark))
            )
            capped = expanded.join(oversized, "cell", "left_anti").unionByName(
                halo_edges.join(oversized, "cell", "left_semi")
            )
            expanded, expanded_size = materialize_measured(capped)
        if expanded_size == halo_size:
            break
        halo_edges, halo_size = expanded, expanded_size
    return halo_edges
