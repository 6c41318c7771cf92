"""Path reconstruction across many cells, without storing a full path at every boundary node.

1. Search backwards from the destinations, tracking only costs and hops.
2. Build a *routing table* in one more pass. For each origin and boundary node, it holds the next boundary node on the
   best route and the cell between them. Breaking ties by the minimum next stop gives the lexicographically smallest path.
3. Follow the routing table from the origins by pointer jumping, doubling the distance with each join.
4. Expand only the legs that were used into full paths, once each regardless of how many routes share them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.graph.cells import PartitionedGraph
from linewise.operators.graph.route_rule import RouteRule
from linewise.operators.graph.search import LABEL_KEY, SEARCH_KEY, Search
from linewise.runtime.scratch import (
    materialize,
    materialize_measured,
    materialize_with_cleanup,
)


def trace_routes(
    cells: PartitionedGraph, costs: tuple[str, ...], pairs: DataFrame
) -> DataFrame:
    """Return the costs, ``hops`` and ``path`` from each ``search`` to its ``node``, if open cells connect them."""

    def build_routes() -> DataFrame:
        origins = materialize(pairs.select("layer", "node", "search").toDF(*LABEL_KEY))
        routing_table = materialize(
            _build_routing_table(cells.reversed(), RouteRule(costs, hops=True), origins)
        )
        legs = materialize(
            _find_waypoints(origins, routing_table).join(routing_table, LABEL_KEY)
        )
        path_tail = F.slice("path", 2, F.size("path")).alias("stops")
        ordered_legs = F.sort_array(
            F.collect_list(F.struct("hops", path_tail)), asc=False
        )
        path = F.concat(F.array("origin"), F.flatten(ordered_legs["stops"]))
        return (
            _with_paths(cells, RouteRule(costs, path=True), legs)
            .groupBy("layer", "origin", "search")
            .agg(*[F.max_by(cost, "hops") for cost in costs], F.size(path) - 1, path)
            .toDF(*LABEL_KEY, *costs, "hops", "path")
        )

    return materialize_with_cleanup(pairs.sparkSession, build_routes)


def _build_routing_table(
    reversed_graph: PartitionedGraph, rule: RouteRule, origins: DataFrame
) -> DataFrame:
    """Return the cost from each ``node`` to its destination ``search``, and the ``cell`` it crosses to ``entry``."""
    seeds = rule.at_start(
        origins.withColumn("node", F.col("search")).distinct(), reversed_graph.links
    )
    pointers = {
        "previous": F.col("node"),
        "entry": F.col("node"),
        "cell": F.lit(0).cast("long"),
    }
    schema = seeds.withColumns(pointers).schema.toNullable()
    candidates = Search(reversed_graph, rule.label_ends, rule.rank).retraced(
        seeds, origins, rule.retrace_ends, schema
    )
    best = F.min(F.struct(*rule.rank, *pointers))
    return (
        candidates.groupBy(*LABEL_KEY)
        .agg(best.alias("best"))
        .select(*LABEL_KEY, "best.*")
    )


def _find_waypoints(origins: DataFrame, routing_table: DataFrame) -> DataFrame:
    """Pair each ``origin`` with every ``node`` that starts a leg of its route."""
    waypoints = origins.withColumn("origin", F.col("node"))
    jumps = routing_table.filter(F.col("entry") != F.col("search")).select(
        *LABEL_KEY, "entry"
    )
    while True:
        new_waypoints = (
            waypoints.join(jumps, LABEL_KEY)
            .withColumn("node", F.col("entry"))
            .drop("entry")
        )
        new_waypoints, count = materialize_measured(new_waypoints)
        if not count:
            return waypoints
        waypoints = waypoints.unionByName(new_waypoints)
        doubled_jumps = jumps.join(
            jumps.toDF(*SEARCH_KEY, "entry", "beyond"), [*SEARCH_KEY, "entry"]
        )
        jumps = materialize(
            doubled_jumps.select(*LABEL_KEY, F.col("beyond").alias("entry"))
        )


def _with_paths(cells: PartitionedGraph, rule: RouteRule, legs: DataFrame) -> DataFrame:
    """Add each leg's ``path``. Subpaths of a shortest path are also shortest, so only the leg's cell is searched."""
    leg_key = ["layer", "node", "entry"]
    targets = legs.groupBy(*leg_key).agg(F.min("cell")).toDF(*LABEL_KEY, "cell")
    targets = materialize(targets.join(cells.places(), ["node", "cell"]))
    seeds = rule.at_start(
        targets.withColumn("node", F.col("search")).distinct(), cells.links
    )
    schema = seeds.select(*LABEL_KEY, *rule.rank).schema.toNullable()
    paths = replace(cells, has_gates=False).run(rule.label_ends, schema, seeds, targets)
    return legs.join(paths.select(*LABEL_KEY, "path").toDF(*leg_key, "path"), leg_key)
