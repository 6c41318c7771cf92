"""Scheduled traffic metrics for stops and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.operators.stops import with_station, with_stop_names
from linewise.runtime.scratch import materialize

# 2**13 registers give a sketch a standard error of about 1.2%; small counts are nearly exact.
SKETCH_BITS = 13


def busiest_stations(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the stations with the most calls across their platforms, with distinct trip and route counts.

    Ranking needs only a count per stop. Distinct counts are computed only for the top stations.
    """
    calls = stop_times.select("stop_id", "trip_id").dropna()
    per_stop = materialize(with_station(calls.groupBy("stop_id").count(), stops))
    sort_order = [F.desc("call_count"), "station_id"]
    top_stations = (
        per_stop.groupBy("station_id")
        .agg(F.sum("count").alias("call_count"))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    top_stations = materialize(
        top_stations.withColumn(
            "station_rank", F.row_number().over(Window.orderBy(*sort_order))
        )
    )

    top_station_stops = per_stop.join(
        F.broadcast(top_stations), "station_id", "left_semi"
    )
    station_trips = (
        calls.join(top_station_stops, "stop_id")
        .select("station_id", "trip_id")
        .distinct()
    )
    trip_counts = station_trips.groupBy("station_id").agg(
        F.count("*").alias("trip_count")
    )
    routes = station_trips.join(trips, "trip_id", "left")
    route_counts = routes.groupBy("station_id").agg(
        F.count_distinct("route_id").alias("route_count")
    )
    station_counts = top_stations.join(trip_counts, "station_id").join(
        route_counts, "station_id"
    )
    return with_stop_names(station_counts, stops, station_name="station_id").select(
        "station_id",
        "station_rank",
        "station_name",
        "call_count",
        "trip_count",
        "route_count",
    )


def rollup_trip_counts(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute exact call counts and approximate distinct trip counts at stop, station and network level.

    The calls are scanned once to build a HyperLogLog sketch per stop; higher levels merge those sketches.
    """
    per_stop = (
        stop_times.filter(F.isnotnull("stop_id"))
        .groupBy("stop_id")
        .agg(
            F.count("*").alias("calls"),
            F.hll_sketch_agg(F.xxhash64("trip_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    rollup_keys = F.create_map(
        F.lit("stop"),
        "stop_id",
        F.lit("station"),
        "station_id",
        F.lit("all"),
        F.lit("all"),
    )
    return (
        with_station(per_stop, stops)
        .select(
            F.explode(rollup_keys).alias("place_kind", "place_id"), "calls", "sketch"
        )
        .groupBy("place_kind", "place_id")
        .agg(
            F.sum("calls").alias("call_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_trips"),
        )
    )
