"""Reachability metrics per origin. Tasks pre-aggregate their results to avoid a row per origin-destination pair."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linewise.operators.graph.cells import PartitionedGraph
from linewise.operators.graph.route_rule import RouteRule
from linewise.operators.graph.router import Router
from linewise.relational.combine import union_all
from linewise.runtime.scratch import materialize


def compute_reachability_totals(router: Router, origins: DataFrame) -> DataFrame:
    """Return the ``reached`` count and the ``total`` and ``farthest`` weight per ``origin`` that reaches other stops."""
    rule = RouteRule(("weight",))
    settled = router.search(rule).to_gates(router.seeds_at(origins, rule))
    partial_totals = union_all(
        [
            _summarize_interior_nodes(
                router.cells, router.cells.place_widely(settled), rule
            ),
            _summarize_boundary_nodes(settled),
        ]
    )
    return partial_totals.groupBy(F.col("search").alias("origin")).agg(
        F.sum("reached").alias("reached"),
        F.sum("total").alias("total"),
        F.max("farthest").alias("farthest"),
    )


def count_reachable_within(
    router: Router, origins: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Count other stops within each weight limit as ``within_<limit>``, for each ``origin`` with any in range."""
    rule = RouteRule(("weight",), limit=max(limits))
    graph = router.cells
    settled = router.search(rule).to_gates(router.seeds_at(origins, rule))
    if graph.has_gates:
        partial_counts = _count_across_boundaries(graph, settled, rule, limits)
    else:
        partial_counts = _summarize_interior_nodes(
            graph, graph.place(settled), rule, limits
        )
    return (
        partial_counts.groupBy("search")
        .sum(*_count_column_names(limits))
        .toDF("origin", *_count_column_names(limits))
    )


def _count_across_boundaries(
    graph: PartitionedGraph, settled: DataFrame, rule: RouteRule, limits: Sequence[int]
) -> DataFrame:
    """Compute partial counts without fanning every search out to every dead-end cell attached to a hub.

    The stops in range in a dead-end cell depend only on the weight at its boundary node, and the limit bounds
    the number of distinct weights. Each (boundary node, weight) pair is therefore explored once for all searches.
    The exception is the origin's own cell, whose counts are subtracted and recomputed from the origin.
    """
    count_cols = _count_column_names(limits)
    is_dead_end = F.col("is_dead_end")
    arrivals = settled.withColumn("arrival", F.concat_ws(":", "weight", "node"))
    shared_seeds = arrivals.select(
        "layer", F.col("arrival").alias("search"), "node", "weight"
    ).distinct()
    dead_end_counts = _summarize_interior_nodes(
        graph, graph.place_widely(shared_seeds, is_dead_end), rule, limits
    )
    dead_end_counts = materialize(
        dead_end_counts.select(F.col("search").alias("arrival"), "cell", *count_cols)
    )
    counts_by_arrival = (
        dead_end_counts.groupBy("arrival").sum(*count_cols).toDF("arrival", *count_cols)
    )

    origin_cells = graph.places(~F.col("is_gate")).select(
        F.col("node").alias("search"), "cell"
    )
    origin_cell_arrivals = arrivals.join(
        origin_cells.join(graph.places(is_dead_end), "cell"), ["search", "node"]
    )
    per_search_seeds = graph.place(settled, ~is_dead_end).unionByName(
        origin_cell_arrivals.drop("arrival")
    )
    partial_counts = [
        _summarize_interior_nodes(graph, per_search_seeds, rule, limits),
        _summarize_boundary_nodes(settled, limits),
        arrivals.join(counts_by_arrival, "arrival"),
        origin_cell_arrivals.join(dead_end_counts, ["arrival", "cell"]).withColumns(
            {name: -F.col(name) for name in count_cols}
        ),
    ]
    return union_all(df.select("search", *count_cols) for df in partial_counts)


def _summarize_interior_nodes(
    graph: PartitionedGraph,
    assigned_seeds: DataFrame,
    rule: RouteRule,
    limits: Sequence[int] = (),
) -> DataFrame:
    """Aggregate reached interior stops per search and cell."""
    columns = [
        f"{name} long"
        for name in ("cell", "reached", "farthest", *_count_column_names(limits))
    ]
    schema = StructType.fromDDL(", ".join(["search string", "total double", *columns]))
    return graph.run(
        partial(rule.summarise_inside, limits=limits), schema, assigned_seeds
    )


def _summarize_boundary_nodes(
    settled: DataFrame, limits: Sequence[int] = ()
) -> DataFrame:
    """Return a summary row per search and reached boundary node, since these nodes belong to multiple cells."""
    weight = F.col("weight")
    within_flags = [(weight <= limit).cast("long") for limit in limits]
    boundary_rows = settled.filter(F.col("search") != F.col("node")).select(
        "search", F.lit(1), weight, weight, *within_flags
    )
    return boundary_rows.toDF(
        "search", "reached", "total", "farthest", *_count_column_names(limits)
    )


def _count_column_names(limits: Sequence[int]) -> list[str]:
    return [f"within_{limit}" for limit in limits]
