"""Partition a graph into cells that each fit in a single task.

Every link belongs to exactly one cell. A stop with links in several cells is a *boundary node* (``is_gate``).
Searches are exact for any partitioning but faster with fewer boundary nodes, so the graph is split only as
far as needed, in three steps:

1. Each connected component becomes a cell with no boundary nodes. Small components share a cell.
2. Large components are split at their hubs. A city attached through one hub has it as its only boundary node.
3. Cells that are still oversized are split by locality. The resulting cells belong to the same *district*.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.paths import path_edges
from linewise.operators.graph.cells import PartitionedGraph
from linewise.operators.graph.components import (
    compute_component_labels,
    compute_locality_keys,
)
from linewise.relational.combine import with_lookup_hint
from linewise.relational.ordering import RunningTotal, along
from linewise.runtime import limits
from linewise.runtime.scratch import materialize, materialize_measured

# Up to this many links, searching a cell directly is cheaper than partitioning it further.
_SMALL_GRAPH_LINKS = 10_000

# Target average fill ratio of the bins that components are hashed into.
_BIN_FILL_RATIO = 0.05


def cut_edges(edges: DataFrame) -> PartitionedGraph:
    """Partition a graph given as an edge list with ``src`` and ``dst`` columns."""
    return GraphPartitioner(
        F.array("src", "dst"), F.lit(1), limits.MAX_CELL_EDGES.of(edges.sparkSession)
    ).cut(edges)


@dataclass(frozen=True)
class GraphPartitioner:
    """Partitions graphs where each row links an array of two or more ``stops`` and uses ``size`` of a cell's capacity."""

    stops: Column
    size: Column
    capacity: int

    def cut(self, links: DataFrame) -> PartitionedGraph:
        """Materialize the links and assign each to a cell."""
        links, fill_ratio = materialize_measured(links, self._fill)
        by_component = materialize(
            self._by_component(links, bins=int(fill_ratio / _BIN_FILL_RATIO) + 1)
        )
        split_at_hubs = (
            by_component
            if fill_ratio <= 1
            else _split_oversized_cells(
                by_component, self._fill > 1, self._between_hubs
            )
        )
        if split_at_hubs is by_component:
            return self._closed_cells(by_component)
        districts = split_at_hubs.withColumn("district", F.col("cell"))
        return self._gated_cells(
            _split_oversized_cells(
                districts, F.sum(self.size) > self.capacity, self._by_neighbourhood
            )
        )

    @property
    def _fill(self) -> Column:
        """Aggregate fill ratio, which exceeds 1 when the link count or total size calls for a split."""
        return F.greatest(
            F.count("*") / _SMALL_GRAPH_LINKS, F.sum(self.size) / self.capacity
        )

    def _by_component(self, links: DataFrame, bins: int) -> DataFrame:
        labelled = _with_label(
            links, self.stops[0], compute_component_labels(self._adjacent(links))
        )
        return labelled.select(
            *links.columns, F.pmod(F.xxhash64("_label"), bins).alias("cell")
        )

    def _between_hubs(self, links: DataFrame) -> DataFrame:
        """Split into hub-only and non-hub components. A link with both kinds of stop is assigned by its non-hub stop."""
        edges = materialize(self._adjacent(links).distinct())
        degrees = (
            edges.select(F.explode(F.array("src", "dst")).alias("node"))
            .groupBy("node")
            .count()
        )
        hubs = degrees.filter(
            F.col("count") > limits.HUB_DEGREE_THRESHOLD.of(links.sparkSession)
        )
        same_type_edges = (
            edges.join(hubs.toDF("src", "src_degree"), "src", "left")
            .join(hubs.toDF("dst", "dst_degree"), "dst", "left")
            .filter(F.isnull("src_degree") == F.isnull("dst_degree"))
        )
        links_with_hub = links.join(
            hubs.select(F.col("node").alias("_hub")),
            self.stops[0] == F.col("_hub"),
            "left",
        )
        join_key = F.coalesce(
            F.get(F.array_except(self.stops, F.array("_hub")), 0), "_hub"
        )
        labelled = _with_label(
            links_with_hub, join_key, compute_component_labels(same_type_edges)
        )
        return labelled.withColumn("cell", F.xxhash64("_label")).select(*links.columns)

    def _by_neighbourhood(self, links: DataFrame) -> DataFrame:
        locality_keys = compute_locality_keys(self._adjacent(links)).toDF(
            "_first", "_address"
        )
        keyed_links = links.withColumns(
            {"_first": self.stops[0], "_size": self.size}
        ).join(locality_keys, "_first", "left")
        with_running_size = along(
            materialize(keyed_links),
            ["cell"],
            ["_address"],
            {"_filled": RunningTotal("_size")},
        )
        split_index = F.floor((F.col("_filled") - F.col("_size")) / self.capacity)
        return with_running_size.withColumn(
            "cell", F.xxhash64("cell", split_index)
        ).select(*links.columns)

    def _adjacent(self, links: DataFrame) -> DataFrame:
        return links.select(F.inline(path_edges(self.stops)))

    def _memberships(self, links: DataFrame, *columns: str) -> DataFrame:
        return links.select(
            F.explode(self.stops).alias("node"), "cell", *columns
        ).distinct()

    def _closed_cells(self, links: DataFrame) -> PartitionedGraph:
        flags = {
            "is_gate": F.lit(False),
            "is_dead_end": F.lit(False),
            "is_closed": F.lit(True),
        }
        members = self._memberships(links).withColumns(
            {**flags, "node_count": F.lit(None).cast("long")}
        )
        return PartitionedGraph(links, members)

    def _gated_cells(self, links: DataFrame) -> PartitionedGraph:
        memberships = materialize(self._memberships(links, "district"))
        is_border = F.min("district") != F.max("district")
        nodes = memberships.groupBy("node").agg(
            (F.count("*") > 1).alias("is_gate"), is_border.alias("is_border")
        )
        members = memberships.join(nodes, "node")
        cell_stats = members.groupBy("cell").agg(
            F.count("*").alias("node_count"), F.count_if("is_gate").alias("gates")
        )
        border_counts = (
            members.filter("is_border")
            .groupBy("district")
            .agg(F.count_distinct("node").alias("borders"))
        )
        flags = {
            "is_dead_end": F.col("is_gate") & (F.col("gates") == 1),
            "is_closed": F.col("gates") == 0,
            "is_entrance": F.col("is_border") & (F.col("borders") == 1),
        }
        members = (
            members.join(cell_stats, "cell")
            .join(border_counts, "district", "left")
            .withColumns(flags)
        )
        members, graph_flags = materialize_measured(
            members, F.array(F.bool_or("is_gate"), F.bool_or(F.col("gates") > 1))
        )
        return PartitionedGraph(
            links.drop("district"),
            members,
            has_gates=graph_flags[0],
            has_through_cells=graph_flags[1],
        )


def _split_oversized_cells(
    links: DataFrame, is_oversized: Column, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``split_fn`` to the links of oversized cells. Return the same DataFrame object if there are none."""
    oversized_cells = (
        links.groupBy("cell")
        .agg(is_oversized.alias("is_too_large"))
        .filter("is_too_large")
    )
    oversized_cells, num_oversized = materialize_measured(oversized_cells)
    if not num_oversized:
        return links
    oversized_cells = with_lookup_hint(oversized_cells, num_oversized)
    unchanged = links.join(oversized_cells, "cell", "left_anti")
    return materialize(
        unchanged.unionByName(
            split_fn(links.join(oversized_cells, "cell", "left_semi"))
        )
    )


def _with_label(links: DataFrame, node: Column, labels: DataFrame) -> DataFrame:
    labels = with_lookup_hint(*materialize_measured(labels.toDF("_node", "_label")))
    labelled = links.withColumn("_node", node).join(labels, "_node", "left")
    return labelled.withColumn("_label", F.coalesce("_label", "_node"))
