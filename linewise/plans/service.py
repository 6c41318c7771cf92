"""Jobs that compute service metrics from a timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.operators import calendar, durations, station_traffic, trips, waiting
from linewise.plans.inputs import (
    read_calls,
    load_network,
    load_segments,
    load_service_dates,
)
from linewise.runtime.parallel import spread
from linewise.runtime.scratch import materialize
from linewise.sources.tables import read_table, read_tables

__all__ = [
    "approx_duration_quantiles",
    "approx_trips_per_stop",
    "busiest_stations",
    "daily_route_service",
    "peak_trips_in_service",
    "route_hourly_speeds",
    "segment_duration_stats",
    "service_dates",
    "stop_headways",
    "stopping_patterns",
    "transfer_waits",
    "trip_summaries",
]


def service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the weekly patterns and their exceptions into the dates on which each service runs."""
    return load_service_dates(spark, data_dir)


def daily_route_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scheduled trip count and total running time per route and date."""
    trips_df = read_table(spark, data_dir, "trips")
    return calendar.daily_route_service(
        trips_df, _load_trip_spans(spark, data_dir), load_service_dates(spark, data_dir)
    )


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trip's endpoints, running time, dwell time and distance."""
    return trips.trip_summaries(
        read_calls(spark, data_dir), read_table(spark, data_dir, "stops")
    )


def stopping_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each route's full-length, short-turn and skip-stop patterns, most frequent first."""
    return trips.stopping_patterns(
        read_calls(spark, data_dir), read_table(spark, data_dir, "trips")
    )


def peak_trips_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's peak number of concurrent trips, a lower bound on its fleet size."""
    return trips.compute_peak_trips(
        read_table(spark, data_dir, "trips"), _load_trip_spans(spark, data_dir)
    )


def segment_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment duration statistics per route and pair of adjacent stops."""
    histogram = durations.duration_histogram(load_segments(spark, data_dir))
    return durations.duration_statistics(histogram, ["route_id", *durations.STOP_PAIR])


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each route's segment durations."""
    return durations.duration_quantiles(load_segments(spark, data_dir))


def route_hourly_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average speed per route and hour, and the slowdown relative to the best-case times used in routing."""
    return durations.hourly_speeds(
        load_segments(spark, data_dir), read_table(spark, data_dir, "stops")
    )


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headways between departures and the expected wait time at each stop."""
    return waiting.compute_headways(load_segments(spark, data_dir))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait time for the next departure after each walking transfer."""
    segments = materialize(load_segments(spark, data_dir))
    return waiting.transfer_waits(
        segments, materialize(load_network(spark, data_dir, segments).walks)
    )


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 stations with the most scheduled calls."""
    return station_traffic.busiest_stations(
        *read_tables(spark, data_dir, "stop_times", "trips", "stops")
    )


def approx_trips_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trip count for each stop, each station and the whole network."""
    return station_traffic.rollup_trip_counts(
        *read_tables(spark, data_dir, "stop_times", "stops")
    )


def _load_trip_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.compute_trip_spans(spread(read_calls(spark, data_dir), "trip_id"))
