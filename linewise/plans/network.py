"""Jobs that build the stop network and analyse its topology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import network
from linewise.operators.graph import centrality
from linewise.operators.graph.components import connected_components
from linewise.operators.graph.strong_components import (
    strongly_connected_components,
    with_sink_flag,
)
from linewise.operators.network import EDGE_KEY
from linewise.operators.stops import (
    find_nearby_pairs,
    filter_platforms,
    with_straight_line_estimate,
)
from linewise.plans.inputs import load_network, load_segments
from linewise.runtime.scratch import materialize
from linewise.sources.tables import read_table, read_tables

__all__ = [
    "approx_stop_betweenness",
    "approx_stop_closeness",
    "edges_faster_than_estimate",
    "nearby_stop_pairs",
    "network_components",
    "network_edges",
    "network_nodes",
    "network_size",
    "platform_transfer_edges",
    "round_trip_components",
    "transfer_edges",
    "travel_edges",
]


def travel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum scheduled travel time and its route for each pair of adjacent stops."""
    return network.travel_edges(load_segments(spark, data_dir))


def network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the network's nodes, including unserved stops and stops referenced only in the timetable."""
    return network.network_nodes(
        read_table(spark, data_dir, "stops"), travel_edges(spark, data_dir)
    )


def transfer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weighted transfer edges and flag those whose endpoints are both network nodes."""
    edges = network.transfer_edges(read_table(spark, data_dir, "transfers"))
    return network.mark_valid_transfers(edges, load_network(spark, data_dir).nodes)


def network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge travel and transfer edges into a directed graph with one edge per ordered pair of stops."""
    return load_network(spark, data_dir).edges


def network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the network's nodes and edges, with separate counts for those that indicate data quality issues."""
    return load_network(spark, data_dir).size()


def edges_faster_than_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges faster than the straight-line estimate, which are why routing never uses it for pruning."""
    edges = load_network(spark, data_dir).usable_edges
    stops = read_table(spark, data_dir, "stops")
    return (
        with_straight_line_estimate(edges, stops, *EDGE_KEY)
        .filter(F.col("estimate_sec") > F.col("weight"))
        .select(*EDGE_KEY, "edge_type", "weight", "distance_m", "estimate_sec")
        .withColumn("speed_mps", F.try_divide("distance_m", "weight"))
    )


def platform_transfer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand station-level transfers to the platforms where trips actually stop."""
    return network.platform_transfer_edges(
        *read_tables(spark, data_dir, "transfers", "stops")
    )


def nearby_stop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find platform pairs within walking distance and flag those already connected by a transfer."""
    stops, transfers = read_tables(spark, data_dir, "stops", "transfers")
    endpoints = ("from_stop_id", "to_stop_id")
    transfer_pairs = transfers.select(
        F.least(*endpoints), F.greatest(*endpoints), F.lit(True)
    ).toDF("stop_a", "stop_b", "has_transfer")
    return (
        find_nearby_pairs(filter_platforms(stops))
        .join(transfer_pairs.distinct(), ["stop_a", "stop_b"], "left")
        .fillna(False)
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's weakly connected components over travel and transfer edges."""
    graph = load_network(spark, data_dir)
    return connected_components(graph.nodes, graph.usable_edges)


def round_trip_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strongly connected components and flag sinks, which have incoming but no outgoing edges."""
    graph = load_network(spark, data_dir)
    edges = materialize(graph.usable_edges)
    return with_sink_flag(
        materialize(strongly_connected_components(graph.nodes, edges)), edges
    )


def approx_stop_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality (the fraction of shortest paths through each stop) to find critical stops."""
    graph = load_network(spark, data_dir)
    edges = materialize(graph.usable_edges)
    return centrality.betweenness(connected_components(graph.nodes, edges), edges)


def approx_stop_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stop's mean travel time to the stops in its strongly connected component."""
    graph = load_network(spark, data_dir)
    edges = materialize(graph.usable_edges)
    return centrality.closeness(
        materialize(strongly_connected_components(graph.nodes, edges)), edges
    )
