"""Trip-level aggregations: time spans, distances, stopping patterns and peak concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.geo import haversine_distance_m
from linewise.operators.segments import (
    CALL_ORDER,
    with_trip_window_columns,
    with_service_seconds,
)
from linewise.operators.stops import get_stop_positions
from linewise.relational.ordering import along, lead, lag, row_number
from linewise.runtime.scratch import materialize


def compute_trip_spans(stop_times: DataFrame) -> DataFrame:
    """Compute each trip's first non-null departure (``start_sec``), last non-null arrival (``end_sec``) and ``run_sec``."""
    return with_service_seconds(stop_times).groupBy("trip_id").agg(*_span())


def trip_summaries(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Summarize each trip: call count, terminal stops, time span, dwell time and distance between stops with coordinates."""
    calls_with_positions = stop_times.join(get_stop_positions(stops), "stop_id", "left")
    calls = with_trip_window_columns(
        calls_with_positions, {"next_position": lead("position")}, sized_like=stop_times
    )
    return calls.groupBy("trip_id").agg(
        F.count("*").alias("call_count"),
        F.min_by("stop_id", F.struct(*CALL_ORDER)).alias("first_stop_id"),
        F.max_by("stop_id", F.struct(*CALL_ORDER)).alias("last_stop_id"),
        *_span(),
        F.zeroifnull(
            F.sum(F.col("departure_time_sec") - F.col("arrival_time_sec"))
        ).alias("dwell_sec"),
        F.zeroifnull(
            F.sum(haversine_distance_m(F.col("position"), F.col("next_position")))
        ).alias("distance_m"),
    )


def stopping_patterns(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each route's distinct stop sequences, ranked by trip count."""
    window_columns = {"number": row_number(), "previous": lag("stop_id")}
    calls = with_trip_window_columns(
        stop_times.filter(F.isnotnull("stop_id")), window_columns
    )
    patterns = (
        calls.filter(~F.equal_null("stop_id", "previous"))
        .groupBy("trip_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "stop_id")))[
                "stop_id"
            ].alias("stop_ids")
        )
    )
    pattern_counts = materialize(
        patterns.join(
            trips.select("trip_id", "route_id").dropna().distinct(), "trip_id"
        )
        .groupBy("route_id", "stop_ids")
        .agg(F.count("*").alias("trip_count"), F.min("trip_id").alias("first_trip_id"))
        .withColumn("rarity", -F.col("trip_count"))
    )
    ranked = along(
        pattern_counts,
        ["route_id"],
        ["rarity", "first_trip_id"],
        {"pattern_rank": row_number()},
    )
    return ranked.select(
        "route_id",
        F.col("pattern_rank").cast("int"),
        "stop_ids",
        "trip_count",
        "first_trip_id",
    )


def compute_peak_trips(trips: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per route and service, and the first second it occurs.

    Starts and ends are pre-aggregated, so the running sum covers at most one row per second even for
    the busiest route.
    """
    group_key = ["route_id", "service_id"]
    valid_spans = (
        trips.select("trip_id", *group_key)
        .dropna()
        .distinct()
        .join(spans.filter(F.col("run_sec") > 0), "trip_id")
    )
    per_second = (
        valid_spans.select(
            *group_key,
            F.posexplode(F.array("start_sec", "end_sec")).alias("side", "second"),
        )
        .groupBy(*group_key, "second")
        .agg(
            F.count_if(F.col("side") == 0).alias("starts"),
            F.count_if(F.col("side") == 1).alias("ends"),
        )
    )
    concurrent_trips = F.sum(F.col("starts") - F.col("ends")).over(
        Window.partitionBy(*group_key).orderBy("second")
    )
    return (
        per_second.withColumn("under_way", concurrent_trips)
        .groupBy(*group_key)
        .agg(
            F.sum("starts").alias("trip_count"),
            F.max("under_way").alias("peak_trips"),
            F.max_by("second", F.struct("under_way", -F.col("second"))).alias(
                "peak_start_sec"
            ),
        )
    )


def _span() -> list[Column]:
    start = F.min_by(
        "departure_time_sec",
        F.when(F.isnotnull("departure_time_sec"), F.struct(*CALL_ORDER)),
    )
    end = F.max_by(
        "arrival_time_sec",
        F.when(F.isnotnull("arrival_time_sec"), F.struct(*CALL_ORDER)),
    )
    return [
        start.alias("start_sec"),
        end.alias("end_sec"),
        (end - start).alias("run_sec"),
    ]
