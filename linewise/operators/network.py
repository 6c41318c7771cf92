"""The stop network: a directed graph of rides and walks, weighted in seconds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.stops import filter_platforms
from linewise.relational.combine import salted_join, union_all
from linewise.runtime.scratch import materialize

# Transfer time in seconds, used when the feed does not provide a positive value.
DEFAULT_TRANSFER_SEC = 180

EDGE_KEY = ("src", "dst")


@dataclass(frozen=True)
class Network:
    """A network's nodes, its fastest ``rides`` and the ``walks`` between its nodes."""

    nodes: DataFrame
    rides: DataFrame
    walks: DataFrame
    scope: tuple[str, ...] = ()

    @property
    def edges(self) -> DataFrame:
        """One edge per ordered pair of stops. A walk takes precedence over a ride, even a faster one."""
        join_keys = [*self.scope, *EDGE_KEY]
        rides = self.rides.join(self.walks, join_keys, "left_anti")
        merged = union_all(
            [
                rides.select(
                    *join_keys, "weight", F.lit("travel").alias("edge_type"), "route_id"
                ),
                self.walks.select(
                    *join_keys, "weight", F.lit("transfer").alias("edge_type")
                ),
            ]
        )
        return merged.withColumn(
            "is_usable", F.coalesce(F.col("weight") >= 0, F.lit(False))
        )

    @property
    def usable_edges(self) -> DataFrame:
        """The edges available for routing: those with a non-null, non-negative weight."""
        return self.edges.filter(F.col("weight") >= 0).drop("is_usable")

    def size(self) -> DataFrame:
        """Return a single row of network size and data quality metrics."""
        edges = materialize(self.edges)
        endpoints = edges.select(
            *self.scope, F.explode(F.array(*EDGE_KEY)).alias("stop_id")
        )
        metric_dfs = {
            "node_count": self.nodes,
            "unlisted_nodes": self.nodes.filter(~F.col("is_listed")),
            "isolated_nodes": self.nodes.join(
                endpoints, [*self.scope, "stop_id"], "left_anti"
            ),
            "edge_count": edges,
            "travel_count": edges.filter(F.col("edge_type") == "travel"),
            "transfer_count": edges.filter(F.col("edge_type") == "transfer"),
            "replaced_rides": self.rides.join(
                edges.filter(F.col("edge_type") == "transfer"), [*self.scope, *EDGE_KEY]
            ),
            "self_loops": edges.filter(F.col("src") == F.col("dst")),
            "unusable_edges": edges.filter(~F.col("is_usable")),
        }
        tagged = union_all(
            df.select(F.lit(name).alias("measure")) for name, df in metric_dfs.items()
        )
        return tagged.agg(
            *[F.count_if(F.col("measure") == name).alias(name) for name in metric_dfs]
        )


def build_network(
    segments: DataFrame,
    stops: DataFrame,
    transfers: DataFrame,
    scope: Sequence[str] = (),
) -> Network:
    """Build the network for a timetable. The segments are read only once, during this call."""
    return build_network_from_rides(
        materialize(travel_edges(segments, scope)), stops, transfers, scope
    )


def build_network_from_rides(
    rides: DataFrame, stops: DataFrame, transfers: DataFrame, scope: Sequence[str] = ()
) -> Network:
    """Build a network from travel edges, stops, and the transfers whose endpoints are both nodes."""
    nodes = network_nodes(stops, rides, scope)
    walks = mark_valid_transfers(transfer_edges(transfers, scope), nodes, scope).filter(
        "is_valid"
    )
    return Network(
        nodes, rides, walks.select(*scope, *EDGE_KEY, "weight"), tuple(scope)
    )


def travel_edges(segments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the minimum duration per ordered pair of adjacent stops, and the lowest ``route_id`` that achieves it."""
    # Numeric-only aggregates can use hash aggregation, so reduce the large segments table per route first.
    per_route = (
        segments.filter(F.col("from_stop_id").isNotNull())
        .groupBy(
            *scope,
            F.col("from_stop_id").alias("src"),
            F.col("to_stop_id").alias("dst"),
            "route_id",
        )
        .agg(F.min("duration_sec").alias("weight"), F.count("*").alias("segment_count"))
    )
    nulls_last = F.struct(
        F.isnull("weight"), "weight", F.isnull("route_id"), "route_id"
    )
    return (
        per_route.groupBy(*scope, *EDGE_KEY)
        .agg(
            F.min(nulls_last).alias("fastest"),
            F.sum("segment_count").alias("segment_count"),
        )
        .select(
            *scope, *EDGE_KEY, "fastest.weight", "fastest.route_id", "segment_count"
        )
    )


def network_nodes(
    stops: DataFrame, rides: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return all listed stops, served or not, plus stops that appear only in ``rides``, deduplicated by id."""
    details = F.struct("stop_name", "stop_lat", "stop_lon").alias("details")
    listed_stops = stops.filter(F.col("stop_id").isNotNull()).select(
        *scope, "stop_id", details
    )
    served_stops = rides.select(*scope, F.explode(F.array(*EDGE_KEY)).alias("stop_id"))
    return (
        union_all([listed_stops, served_stops])
        .groupBy(*scope, "stop_id")
        .agg(F.max("details").alias("details"))
        .select(
            *scope,
            "stop_id",
            "details.*",
            F.col("details").isNotNull().alias("is_listed"),
        )
    )


def transfer_edges(
    transfers: DataFrame,
    scope: Sequence[str] = (),
    default_sec: int = DEFAULT_TRANSFER_SEC,
) -> DataFrame:
    """Return the fastest listed walk for each ordered pair of distinct stops. Reverse edges are not added."""
    return (
        transfers.filter(F.col("from_stop_id") != F.col("to_stop_id"))
        .groupBy(
            *scope, F.col("from_stop_id").alias("src"), F.col("to_stop_id").alias("dst")
        )
        .agg(
            F.min(_walking_time(default_sec)).alias("weight"),
            F.count("*").alias("row_count"),
        )
    )


def mark_valid_transfers(
    walks: DataFrame, nodes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_valid``: whether both endpoints of a walk exist in ``nodes``."""
    flagged = walks
    for endpoint in EDGE_KEY:
        node_lookup = nodes.select(
            *scope,
            F.col("stop_id").alias(endpoint),
            F.lit(True).alias(f"{endpoint}_is_node"),
        )
        flagged = flagged.join(node_lookup, [*scope, endpoint], "left")
    is_valid = F.col("src_is_node").isNotNull() & F.col("dst_is_node").isNotNull()
    return flagged.select(*walks.columns, is_valid.alias("is_valid"))


def platform_transfer_edges(
    transfers: DataFrame, stops: DataFrame, default_sec: int = DEFAULT_TRANSFER_SEC
) -> DataFrame:
    """Derive platform-to-platform walks from the transfers, expanding each station to all its platforms.

    ``is_new`` flags the pairs that are not listed directly in ``transfers``.
    """
    listed_transfers = transfers.groupBy("from_stop_id", "to_stop_id").agg(
        F.min(_walking_time(default_sec)).alias("weight")
    )
    stop_or_parent_id = F.explode(
        F.array_distinct(F.array("stop_id", "parent_station"))
    )
    candidates = listed_transfers
    for join_key, endpoint in (("from_stop_id", "src"), ("to_stop_id", "dst")):
        platform_lookup = filter_platforms(stops).select(
            stop_or_parent_id.alias(join_key), F.col("stop_id").alias(endpoint)
        )
        candidates = salted_join(
            candidates, platform_lookup, [join_key], spread_by=endpoint
        )
    is_explicit = (F.col("from_stop_id") == F.col("src")) & (
        F.col("to_stop_id") == F.col("dst")
    )
    return (
        candidates.filter(F.col("src") != F.col("dst"))
        .groupBy(*EDGE_KEY)
        .agg(F.min("weight").alias("weight"), (~F.bool_or(is_explicit)).alias("is_new"))
    )


def _walking_time(default_sec: int) -> Column:
    transfer_time = F.col("min_transfer_time")
    return F.when(transfer_time > 0, transfer_time).otherwise(default_sec).cast("long")
