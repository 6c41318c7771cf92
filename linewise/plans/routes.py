"""Jobs that find best-case routes through the stop network."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import routing
from linewise.operators.graph.closures import compute_detours
from linewise.operators.graph.reach import count_reachable_within
from linewise.operators.graph.router import Router
from linewise.operators.network import (
    EDGE_KEY,
    Network,
    build_network,
    platform_transfer_edges,
)
from linewise.operators.requests import (
    REQUEST_ENDPOINT_COLUMNS,
    deduplicate_requests,
    get_top_pairs,
    with_request_column_names,
)
from linewise.operators.stops import with_straight_line_estimate
from linewise.plans.feeds import build_store
from linewise.plans.inputs import read_calls, load_network, read_requests, load_segments
from linewise.runtime.scratch import materialize, materialize_measured
from linewise.sources.schemas import TIMETABLE_TABLES
from linewise.sources.store import Store
from linewise.sources.tables import (
    read_parquet_feed,
    read_table,
    read_tables,
    with_declared_columns,
)

__all__ = [
    "approx_frequent_journeys",
    "closure_detours",
    "edge_request_load",
    "fewest_transfer_routes",
    "plan_fastest_routes",
    "route_directions",
    "route_legs",
    "routes_by_time_band",
    "station_to_station_times",
    "stop_accessibility",
    "straight_line_errors",
    "straight_line_estimates",
    "travel_time_matrix",
    "travel_times_from_hub",
]

log = logging.getLogger(__name__)

ACCESSIBILITY_MINUTES = (15, 30, 45)


def plan_fastest_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables required for routing and use them to find the fastest route for each journey request."""
    store = Store.at(spark, output_dir)
    routing_tables = ("stops", "transfers")
    build_store(
        read_parquet_feed(spark, data_dir, (*TIMETABLE_TABLES, *routing_tables)),
        store,
        routing_tables,
    )
    return route_from_store(store, read_requests(spark, data_dir))[0]


def route_from_store(
    store: Store, requests: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Route the requests over an existing store's network and return the routes with node and edge counts."""
    network = load_stored_network(store)
    nodes, node_count = materialize_measured(network.nodes)
    edge_metrics = F.struct(
        F.count("*").alias("edges"),
        F.count_if(~F.col("is_usable")).alias("unusable_edges"),
    )
    edges, edge_counts = materialize_measured(network.edges, edge_metrics)
    network_size = {"nodes": node_count, **edge_counts.asDict()}
    log.info(
        "Routing over %(nodes)d nodes and %(edges)d edges, of which %(unusable_edges)d are unusable",
        network_size,
    )
    request_endpoints = requests.select("request_id", *REQUEST_ENDPOINT_COLUMNS)
    return (
        routing.find_fastest_routes(
            request_endpoints, nodes, Router.over(edges.filter("is_usable"))
        ),
        network_size,
    )


def load_stored_network(store: Store) -> Network:
    """Build the network from a timetable store. Transfers are optional in a feed, so that table may be missing."""
    segments = store.read("trip_segments")
    stops = store.read("stops")
    transfers = (
        store.read("transfers") if store.has("transfers") else store.spark.range(0)
    )
    return build_network(
        segments,
        with_declared_columns(stops, "stops"),
        with_declared_columns(transfers, "transfers"),
    )


def straight_line_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's great-circle distance and estimated travel time at 10 metres per second."""
    requests = deduplicate_requests(
        read_requests(spark, data_dir).select("request_id", *REQUEST_ENDPOINT_COLUMNS)
    )
    estimates = with_straight_line_estimate(
        requests, read_table(spark, data_dir, "stops"), *REQUEST_ENDPOINT_COLUMNS
    )
    return estimates.select("request_id", "distance_m", "estimate_sec")


def straight_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the straight-line estimate of each routable journey with its exact fastest time."""
    network = load_network(spark, data_dir)
    pairs = routing.get_known_node_pairs(read_requests(spark, data_dir), network.nodes)
    travel_times = with_request_column_names(
        Router.over(network.usable_edges).between(pairs)
    )
    times_with_estimates = with_straight_line_estimate(
        travel_times, read_table(spark, data_dir, "stops"), *REQUEST_ENDPOINT_COLUMNS
    )
    return (
        times_with_estimates.filter(F.isnotnull("distance_m"))
        .select(
            *REQUEST_ENDPOINT_COLUMNS,
            F.col("weight").alias("total_sec"),
            "estimate_sec",
        )
        .withColumn("error_sec", F.col("estimate_sec") - F.col("total_sec"))
    )


def approx_frequent_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most requested journeys, whose routes are candidates for caching."""
    return get_top_pairs(read_requests(spark, data_dir)).withColumnRenamed(
        "request_count", "approx_requests"
    )


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directions for the first five legs of each request's fastest route."""
    return routing.route_legs(
        read_requests(spark, data_dir), load_network(spark, data_dir)
    )


def route_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full directions for each requested journey, with one row per single-line ride or continuous walk."""
    return routing.build_directions(
        read_requests(spark, data_dir), load_network(spark, data_dir)
    )


def edge_request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to its fastest route and count the requests on each edge."""
    return routing.compute_edge_load(
        read_requests(spark, data_dir), load_network(spark, data_dir)
    )


def fewest_transfer_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each requested journey's route with the fewest walking transfers, and its extra travel time."""
    return routing.find_fewest_transfer_routes(
        read_requests(spark, data_dir), load_network(spark, data_dir)
    )


def routes_by_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested journey's fastest time in the morning peak, the evening peak and off peak."""
    stops, transfers = read_tables(spark, data_dir, "stops", "transfers")
    return routing.compute_times_by_band(
        read_requests(spark, data_dir), load_segments(spark, data_dir), stops, transfers
    )


def station_to_station_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route requests at station level, with station transfers expanded to their platforms."""
    stops, transfers = read_tables(spark, data_dir, "stops", "transfers")
    network = replace(
        load_network(spark, data_dir),
        walks=materialize(platform_transfer_edges(transfers, stops)),
    )
    return routing.compute_station_times(
        read_requests(spark, data_dir), stops, network.usable_edges
    )


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path tree from the node with the most calls to every reachable stop."""
    network = load_network(spark, data_dir)
    calls_per_node = (
        read_calls(spark, data_dir)
        .groupBy("stop_id")
        .count()
        .join(network.nodes, "stop_id", "right")
    )
    hub = (
        calls_per_node.orderBy(F.desc("count"), "stop_id")
        .limit(1)
        .select(F.col("stop_id").alias("origin"))
    )
    return (
        Router.over(network.usable_edges)
        .trees_from(materialize(hub))
        .select(
            F.col("destination").alias("stop_id"),
            F.col("origin").alias("origin_stop_id"),
            F.col("weight").alias("total_sec"),
            "hops",
            F.col("previous").alias("previous_stop_id"),
        )
    )


def travel_time_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the best-case travel time between all pairs of connected stops to ``travel_time_matrix``."""
    network = load_network(spark, data_dir)
    routes = Router.over(network.usable_edges).from_origins(
        _all_origins(network), hops=True
    )
    matrix = with_request_column_names(
        routes.filter(F.col("hops") > 0)
    ).withColumnRenamed("weight", "total_sec")
    return Store.at(spark, output_dir).write("travel_time_matrix", matrix)


def stop_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other stops that can be reached from each stop within 15, 30 and 45 minutes."""
    network = load_network(spark, data_dir)
    origins = materialize(_all_origins(network))
    thresholds_sec = [60 * minutes for minutes in ACCESSIBILITY_MINUTES]
    reachable_counts = count_reachable_within(
        Router.over(network.usable_edges), origins, thresholds_sec
    )
    count_columns = [f"within_{minutes}" for minutes in ACCESSIBILITY_MINUTES]
    return (
        origins.join(reachable_counts, "origin", "left")
        .toDF("stop_id", *count_columns)
        .fillna(0)
    )


def closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each travel edge between adjacent stops, find the fastest detour when only that edge is closed."""
    is_travel_edge = (F.col("edge_type") == "travel") & (F.col("src") != F.col("dst"))
    edges = materialize(load_network(spark, data_dir).usable_edges)
    detours = compute_detours(edges, is_travel_edge).withColumnRenamed(
        "weight", "detour_sec"
    )
    closures = (
        edges.filter(is_travel_edge)
        .select(*EDGE_KEY, "weight")
        .join(detours, list(EDGE_KEY), "left")
    )
    return closures.withColumn("extra_sec", F.col("detour_sec") - F.col("weight"))


def _all_origins(network: Network) -> DataFrame:
    return network.nodes.select(F.col("stop_id").alias("origin"))
