"""Exact batch shortest-path queries over a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.graph.cells import PartitionedGraph
from linewise.operators.graph.cutting import cut_edges
from linewise.operators.graph.margins import with_halos
from linewise.operators.graph.route_rule import RouteRule
from linewise.operators.graph.search import DEFAULT_LAYER, SEARCH_KEY, Search
from linewise.operators.graph.tracing import trace_routes


@dataclass(frozen=True)
class Router:
    """Shortest-path router over a directed graph that is partitioned once and reused across queries."""

    cells: PartitionedGraph
    costs: tuple[str, ...]

    @classmethod
    def over(cls, edges: DataFrame, costs: Sequence[str] = ("weight",)) -> Router:
        """Build a router from ``src`` to ``dst`` edges, whose ``costs`` must not be null or negative.

        Multiple costs are minimised lexicographically. An optional array column ``layers`` restricts
        an edge to queries in those layers, so that variants of a network can share one run.
        """
        optional_cols = [
            name for name in ("layers", "closed_for") if name in edges.columns
        ]
        links = edges.filter(F.col("src") != F.col("dst")).select(
            "src", "dst", *map(_validate_cost, costs), *optional_cols
        )
        return cls(with_halos(cut_edges(links)), tuple(costs))

    def by(self, *costs: str) -> Router:
        """Return a router that minimises only the given costs, in the given order."""
        return replace(self, costs=costs)

    def reversed(self) -> Router:
        """Return a router with every edge reversed."""
        return replace(self, cells=self.cells.reversed())

    def between(
        self, pairs: DataFrame, hops: bool = False, path: bool = False
    ) -> DataFrame:
        """Find the best route, if any, for each distinct ``origin``, ``destination`` and optional ``layer``.

        The result has those columns and the costs, plus ``hops`` or both ``hops`` and ``path`` if requested.
        An origin equal to its destination gives a route with no edges. Pairs with the same origin share one
        search; pairs with the same destination share one if their paths may cross several cells.
        """
        rule = RouteRule(self.costs, hops, path)
        layer_cols = ["layer"] if "layer" in pairs.columns else []
        queries = pairs.select(
            (F.col("layer") if layer_cols else F.lit(DEFAULT_LAYER)).alias("layer"),
            F.col("origin").alias("search"),
            F.col("destination").alias("node"),
        )
        targets = queries.filter(F.col("search") != F.col("node"))
        seeds = rule.at_start(
            targets.withColumn("node", F.col("search")).distinct(), self.cells.links
        )
        if path and self.cells.has_through_cells:
            routes = self.search(rule).in_closed_cells(seeds, targets)
            routes = routes.unionByName(trace_routes(self.cells, self.costs, targets))
        else:
            routes = self.search(rule).to_targets(seeds, targets)
        zero_hop_routes = rule.at_start(
            queries.filter(F.col("search") == F.col("node")), self.cells.links
        )
        return _as_routes(routes.unionByName(zero_hop_routes), *layer_cols, *rule.rank)

    def from_origins(
        self, origins: DataFrame, hops: bool = False, path: bool = False
    ) -> DataFrame:
        """Find routes as in ``between``, from each distinct ``origin`` to every reachable stop, including itself."""
        rule = RouteRule(self.costs, hops, path)
        return _as_routes(self.flood(self.seeds_at(origins, rule), rule), *rule.rank)

    def trees_from(self, origins: DataFrame) -> DataFrame:
        """Build shortest-path trees: ``from_origins`` with ``hops`` and the ``previous`` stop instead of a path.

        Full paths are tracked only up to boundary nodes, where they are needed to break ties in the next cell.
        """
        rule = RouteRule(self.costs, path=True)
        settled = self.search(rule).to_gates(self.seeds_at(origins, rule))
        boundary = settled.withColumn(
            "previous", F.try_element_at("path", F.lit(-2))
        ).drop("path")
        interior = self.cells.run(
            rule.tree_inside,
            boundary.schema.toNullable(),
            self.cells.place_widely(settled),
        )
        return _as_routes(
            boundary.unionByName(interior), *self.costs, "hops", "previous"
        )

    def flood(self, seeds: DataFrame, rule: RouteRule) -> DataFrame:
        """Return the best label at every reachable stop, for searches seeded at one stop or several boundary nodes."""
        settled = self.search(rule).to_gates(seeds)
        interior = self.cells.run(
            rule.label_inside,
            settled.schema.toNullable(),
            self.cells.place_widely(settled),
        )
        return settled.unionByName(interior)

    def search(self, rule: RouteRule) -> Search:
        """Create a search that applies ``rule`` to this graph."""
        return Search(self.cells, rule.label_ends, rule.rank)

    def seeds_at(self, origins: DataFrame, rule: RouteRule) -> DataFrame:
        """Create a seed label for each ``origin``, using the origin as the search id."""
        start_nodes = origins.select(F.lit(DEFAULT_LAYER), "origin", "origin").toDF(
            *SEARCH_KEY, "node"
        )
        return rule.at_start(start_nodes, self.cells.links)


def _validate_cost(cost: str) -> Column:
    """Fail the job on a null or negative cost, since a negative cycle would prevent convergence."""
    error = F.raise_error(f"The {cost} of every edge must be zero or more")
    return F.when(F.col(cost) >= 0, F.col(cost)).otherwise(error).alias(cost)


def _as_routes(labels: DataFrame, *columns: str) -> DataFrame:
    return labels.select(
        F.col("search").alias("origin"), F.col("node").alias("destination"), *columns
    )
