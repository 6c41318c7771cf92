"""Passenger wait times: headways at stops and waits after transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.relational.combine import salted_join, union_all
from linewise.relational.ordering import along, lead
from linewise.runtime.scratch import materialize

_STOP_SERVICE_KEY = ("stop_id", "service_id")


def compute_headways(segments: DataFrame) -> DataFrame:
    """Compute headways per stop and service, and the expected wait for a passenger arriving at random.

    Departures are pre-aggregated, so each window partition has at most one row per second, even for
    a stop that accounts for a large share of all calls.
    """
    departures = _select_stop_events(
        segments, "from_stop_id", "start_time_sec"
    ).distinct()
    departures = departures.groupBy(*_STOP_SERVICE_KEY, "second").agg(
        F.count("*").alias("trips")
    )
    gap = F.col("second") - F.lag("second").over(
        Window.partitionBy(*_STOP_SERVICE_KEY).orderBy("second")
    )
    simultaneous_gap = F.when(F.col("trips") > 1, 0)
    return (
        departures.withColumn("gap", gap)
        .groupBy(*_STOP_SERVICE_KEY)
        .agg(
            F.sum("trips").alias("departure_count"),
            F.min("second").alias("first_sec"),
            F.max("second").alias("last_sec"),
            F.min(F.least("gap", simultaneous_gap)).alias("min_gap_sec"),
            F.max(F.greatest("gap", simultaneous_gap)).alias("max_gap_sec"),
            F.try_divide(F.sum(F.pow("gap", 2)), 2 * F.sum("gap")).alias(
                "expected_wait_sec"
            ),
        )
    )


def transfer_waits(segments: DataFrame, walks: DataFrame) -> DataFrame:
    """Summarize the wait for the next departure after each arrival, per walking transfer and service."""
    arrivals = _select_stop_events(
        segments, "to_stop_id", "end_time_sec"
    ).withColumnRenamed("stop_id", "src")
    arrivals = materialize(arrivals.join(walks, "src", "left_semi").distinct())
    arrivals = salted_join(walks, arrivals, ["src"], spread_by="second")
    transfer_arrivals = arrivals.withColumns(
        {"stop_id": F.col("dst"), "second": F.col("second") + F.col("weight")}
    )
    departures = (
        _select_stop_events(segments, "from_stop_id", "start_time_sec")
        .join(walks.select(F.col("dst").alias("stop_id")), "stop_id", "left_semi")
        .select(*_STOP_SERVICE_KEY, "second", F.col("second").alias("departure"))
    )

    # As-of join: union both event types into one timeline, where transfer arrivals sort before departures on ties.
    timeline = along(
        materialize(union_all([transfer_arrivals.drop("trip_id"), departures])),
        _STOP_SERVICE_KEY,
        ["second", "departure"],
        {"next_departure": lead("departure", skip_nulls=True)},
    )
    wait = F.col("next_departure") - F.col("second")
    return (
        timeline.filter(F.isnull("departure"))
        .groupBy("src", F.col("stop_id").alias("dst"), "service_id")
        .agg(
            F.count("*").alias("arrival_count"),
            F.count(wait).alias("connected_count"),
            F.avg(wait).alias("mean_wait_sec"),
            F.max(wait).alias("max_wait_sec"),
        )
    )


def _select_stop_events(
    segments: DataFrame, stop_column: str, time_column: str
) -> DataFrame:
    return (
        segments.select(stop_column, "service_id", time_column, "trip_id")
        .toDF(*_STOP_SERVICE_KEY, "second", "trip_id")
        .dropna()
    )
