"""Best-case routes for journey requests.

These routes use each ride's fastest scheduled time and ignore waiting, dwell and service days. The
``journeys`` package provides time-dependent routing for the same requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.clock import hour_of_day
from linewise.functions.paths import path_edges
from linewise.operators.graph.router import Router
from linewise.operators.network import (
    EDGE_KEY,
    Network,
    build_network_from_rides,
    travel_edges,
)
from linewise.operators.requests import (
    ENDPOINT_COLUMNS,
    REQUEST_ENDPOINT_COLUMNS,
    deduplicate_requests,
    count_requests_by_pair,
    with_request_column_names,
)
from linewise.operators.stops import (
    filter_platforms,
    get_stop_stations,
    with_stop_names,
)
from linewise.relational.combine import union_all
from linewise.runtime.scratch import materialize

MAX_DISPLAYED_LEGS = 5

# The hours of day that make up each peak. All other hours are off peak.
PEAK_HOURS = {"am_peak": (7, 8), "pm_peak": (17, 18)}
OFF_PEAK = "off_peak"


def find_fastest_routes(
    requests: DataFrame, nodes: DataFrame, router: Router, path: bool = True
) -> DataFrame:
    """Return each distinct request with its endpoint names, a ``status`` and its fastest route.

    The status is ``unknown_stop`` (an endpoint is not a node), ``no_path`` or ``ok``. Ties are broken by fewest
    ``hops``, then smallest ``path``. Each stop pair is routed once, however often it is requested.
    """
    routes = router.between(
        requests.select(*REQUEST_ENDPOINT_COLUMNS).toDF(*ENDPOINT_COLUMNS).distinct(),
        hops=True,
        path=path,
    )
    routes = with_request_column_names(
        routes.withColumnRenamed("weight", "total_sec")
    ).withColumn("is_known", F.lit(True))

    unique_requests = deduplicate_requests(requests)
    node_lookup = nodes.select("stop_id", "stop_name", F.lit(True))
    for endpoint in ENDPOINT_COLUMNS:
        unique_requests = unique_requests.join(
            node_lookup.toDF(
                f"{endpoint}_stop_id", f"{endpoint}_name", f"{endpoint}_is_node"
            ),
            f"{endpoint}_stop_id",
            "left",
        )
    unique_requests = unique_requests.withColumn(
        "is_known", F.col("origin_is_node") & F.col("destination_is_node")
    )

    status = (
        F.when(F.isnull("is_known"), "unknown_stop")
        .when(F.isnull("total_sec"), "no_path")
        .otherwise("ok")
    )
    return unique_requests.join(
        routes, [*REQUEST_ENDPOINT_COLUMNS, "is_known"], "left"
    ).select(
        *requests.columns,
        "origin_name",
        "destination_name",
        status.alias("status"),
        *(["path"] if path else []),
        "total_sec",
        (F.col("total_sec") / 60).alias("total_min"),
        "hops",
    )


def route_legs(
    requests: DataFrame, network: Network, max_legs: int = MAX_DISPLAYED_LEGS
) -> DataFrame:
    """Return directions for the first ``max_legs`` legs of each request's fastest route, one row per edge."""
    steps = _explode_route_steps(requests, network, max_legs)
    legs = with_request_column_names(
        with_stop_names(steps, network.nodes, from_name="src", to_name="dst")
    )
    return legs.join(
        deduplicate_requests(requests.select("request_id", *REQUEST_ENDPOINT_COLUMNS)),
        list(REQUEST_ENDPOINT_COLUMNS),
    ).select(
        "request_id",
        "step",
        F.col("src").alias("from_stop_id"),
        F.col("dst").alias("to_stop_id"),
        "from_name",
        "to_name",
        "mode",
        "weight",
    )


def build_directions(requests: DataFrame, network: Network) -> DataFrame:
    """Return each requested pair's full fastest route, merging consecutive edges with the same ``mode`` into stages."""
    route_window = Window.partitionBy(*ENDPOINT_COLUMNS).orderBy("step")
    is_stage_start = (F.col("step") == 1) | ~F.equal_null(
        "mode", F.lag("mode").over(route_window)
    )
    stages = (
        _explode_route_steps(requests, network)
        .withColumn("begins_stage", is_stage_start)
        .withColumn("stage", F.count_if("begins_stage").over(route_window).cast("int"))
        .groupBy(*ENDPOINT_COLUMNS, "stage", "mode")
        .agg(
            F.min_by("src", "step").alias("from_stop_id"),
            F.max_by("dst", "step").alias("to_stop_id"),
            F.count("*").alias("hops"),
            F.sum("weight").alias("total_sec"),
        )
    )
    return with_request_column_names(stages)


def compute_edge_load(requests: DataFrame, network: Network) -> DataFrame:
    """For every edge, count the requests and distinct origin-destination pairs whose fastest route uses it."""
    pairs = materialize(count_requests_by_pair(requests))
    routes = (
        Router.over(network.usable_edges)
        .between(pairs, path=True)
        .join(pairs, list(ENDPOINT_COLUMNS))
    )
    load = (
        routes.select("request_count", F.inline(path_edges(F.col("path"))))
        .groupBy(*EDGE_KEY)
        .agg(
            F.sum("request_count").alias("request_count"),
            F.count("*").alias("pair_count"),
        )
    )
    return (
        network.edges.select(*EDGE_KEY, "edge_type", "route_id")
        .join(load, list(EDGE_KEY), "left")
        .fillna(0)
    )


def compute_station_times(
    requests: DataFrame, stops: DataFrame, edges: DataFrame
) -> DataFrame:
    """For each requested pair of known stops, compute the minimum time between any platforms of their stations.

    Each station gets virtual entrance and exit nodes, connected to its platforms by zero-weight edges,
    so a single route search covers all platform combinations.
    """

    def make_node_id(node_type: str, column: str) -> Column:
        return F.concat(F.lit(f"{node_type}:"), column)

    platforms = get_stop_stations(filter_platforms(stops))
    zero_weight = F.lit(0).cast("long")
    edge_dfs = [
        edges.select(
            make_node_id("stop", "src"), make_node_id("stop", "dst"), "weight"
        ),
        platforms.select(
            make_node_id("entrance", "station_id"),
            make_node_id("stop", "stop_id"),
            zero_weight,
        ),
        platforms.select(
            make_node_id("stop", "stop_id"),
            make_node_id("exit", "station_id"),
            zero_weight,
        ),
    ]
    router = Router.over(union_all(df.toDF(*EDGE_KEY, "weight") for df in edge_dfs))

    pairs = with_request_column_names(count_requests_by_pair(requests))
    for endpoint, node_type in zip(ENDPOINT_COLUMNS, ("entrance", "exit"), strict=True):
        station_nodes = (
            get_stop_stations(stops)
            .select("stop_id", make_node_id(node_type, "station_id"))
            .toDF(f"{endpoint}_stop_id", endpoint)
        )
        pairs = pairs.join(station_nodes, f"{endpoint}_stop_id")
    pairs = materialize(pairs)
    times = router.between(
        pairs.select(*ENDPOINT_COLUMNS).distinct()
    ).withColumnRenamed("weight", "total_sec")
    return pairs.join(times, list(ENDPOINT_COLUMNS), "left").select(
        *REQUEST_ENDPOINT_COLUMNS, "total_sec", "request_count"
    )


def find_fewest_transfer_routes(requests: DataFrame, network: Network) -> DataFrame:
    """For each reachable requested pair, find the route with the fewest transfers and its extra time over the fastest."""
    edges = network.usable_edges.withColumn(
        "walks", (F.col("edge_type") == "transfer").cast("long")
    )
    router = Router.over(edges, costs=["walks", "weight"])
    pairs = get_known_node_pairs(requests, network.nodes)
    fastest = router.by("weight").between(pairs).withColumnRenamed("weight", "fastest")
    return with_request_column_names(
        router.between(pairs).join(fastest, list(ENDPOINT_COLUMNS))
    ).select(
        *REQUEST_ENDPOINT_COLUMNS,
        F.col("walks").cast("int").alias("transfer_count"),
        F.col("weight").alias("total_sec"),
        (F.col("weight") - F.col("fastest")).alias("extra_sec"),
    )


def compute_times_by_band(
    requests: DataFrame, segments: DataFrame, stops: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Compute the minimum travel time per requested node pair and time band, using only that band's rides."""
    start = F.col("start_time_sec")
    peak_bands = [
        F.when(hour_of_day(start).isin(*hours), band)
        for band, hours in PEAK_HOURS.items()
    ]
    segments_with_band = segments.withColumn(
        "band", F.when(start >= 0, F.coalesce(*peak_bands, F.lit(OFF_PEAK)))
    )
    network = build_network_from_rides(
        materialize(travel_edges(segments_with_band, scope=["band"])), stops, transfers
    )

    rides = network.rides.filter(F.col("band").isNotNull() & (F.col("weight") >= 0))
    rides = rides.join(network.walks, list(EDGE_KEY), "left_anti").withColumn(
        "layers", F.array("band")
    )
    route_queries = get_known_node_pairs(requests, network.nodes).withColumn(
        "layer", F.explode(F.lit([*PEAK_HOURS, OFF_PEAK]))
    )
    times = Router.over(union_all([rides, network.walks])).between(route_queries)
    return with_request_column_names(
        route_queries.join(times, [*ENDPOINT_COLUMNS, "layer"], "left")
    ).select(
        *REQUEST_ENDPOINT_COLUMNS,
        F.col("layer").alias("band"),
        F.col("weight").alias("total_sec"),
    )


def find_changed_journeys(
    requests: DataFrame, before: Network, after: Network
) -> DataFrame:
    """Find the requested pairs whose fastest time differs between two networks. A null time means no route."""
    layers = {"before": before, "after": after}
    pairs = materialize(count_requests_by_pair(requests))
    edges = union_all(
        layers[name].usable_edges.withColumn("layers", F.lit([name])) for name in layers
    )
    route_queries = union_all(
        _filter_pairs_to_nodes(pairs, layers[name].nodes).withColumn(
            "layer", F.lit(name)
        )
        for name in layers
    )
    times = Router.over(edges).between(materialize(route_queries))
    pivoted_times = (
        times.groupBy(*ENDPOINT_COLUMNS)
        .pivot("layer", list(layers))
        .min("weight")
        .toDF(*ENDPOINT_COLUMNS, "old_sec", "new_sec")
    )
    return with_request_column_names(
        pivoted_times.filter(~F.equal_null("old_sec", "new_sec")).join(
            pairs, list(ENDPOINT_COLUMNS)
        )
    )


def find_routes_by_predicted_time(
    requests: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """For each reachable requested pair, return the route minimizing ``predicted_sec``, plus the best-case scheduled time."""
    router = Router.over(edges, costs=["predicted_sec", "weight"])
    pairs = get_known_node_pairs(requests, nodes)
    best_case = (
        router.by("weight").between(pairs).withColumnRenamed("weight", "best_case_sec")
    )
    return with_request_column_names(
        router.between(pairs, path=True).join(best_case, list(ENDPOINT_COLUMNS))
    ).select(
        *REQUEST_ENDPOINT_COLUMNS,
        "best_case_sec",
        "path",
        "predicted_sec",
        F.col("weight").alias("path_scheduled_sec"),
    )


def get_known_node_pairs(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct requested pairs whose endpoints both exist in ``nodes``."""
    return materialize(
        _filter_pairs_to_nodes(
            requests.select(*REQUEST_ENDPOINT_COLUMNS)
            .toDF(*ENDPOINT_COLUMNS)
            .distinct(),
            nodes,
        )
    )


def _explode_route_steps(
    requests: DataFrame, network: Network, max_steps: int | None = None
) -> DataFrame:
    """Explode each requested pair's fastest route into edges, each with a 1-based ``step`` and a ``mode`` label."""
    edges = materialize(network.usable_edges)
    routes = Router.over(edges).between(count_requests_by_pair(requests), path=True)
    path = F.col("path") if max_steps is None else F.slice("path", 1, max_steps + 1)
    steps = routes.select(
        *ENDPOINT_COLUMNS, F.posexplode(path_edges(path)).alias("index", "edge")
    )
    ride_label = F.concat(F.lit("Take "), "route_id", F.lit(" line"))
    return (
        steps.select(*ENDPOINT_COLUMNS, (F.col("index") + 1).alias("step"), "edge.*")
        .join(edges, list(EDGE_KEY))
        .withColumn(
            "mode",
            F.when(F.col("edge_type") == "transfer", "Transfer/Walk").otherwise(
                ride_label
            ),
        )
    )


def _filter_pairs_to_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ENDPOINT_COLUMNS:
        pairs = pairs.join(
            nodes.select(F.col("stop_id").alias(endpoint)), endpoint, "left_semi"
        )
    return pairs
