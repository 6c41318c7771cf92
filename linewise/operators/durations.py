"""Scheduled ride duration statistics: distributions, quantiles and hourly speeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.clock import hour_of_day
from linewise.operators.segments import filter_plausible_segments
from linewise.operators.stops import with_distance
from linewise.runtime.scratch import materialize

STOP_PAIR = ("from_stop_id", "to_stop_id")

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def duration_histogram(segments: DataFrame) -> DataFrame:
    """Count plausible segments by route, stop pair and duration, excluding rows with null keys."""
    group_cols = ["route_id", *STOP_PAIR, "duration_sec"]
    return (
        filter_plausible_segments(segments)
        .select(*group_cols)
        .dropna()
        .groupBy(*group_cols)
        .count()
    )


def duration_statistics(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact order statistics per group from a histogram with one row per group and duration.

    Plausible durations are whole seconds under an hour, so window partitions stay small regardless of segment count.
    """
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy("duration_sec")),
            "total": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("up_to") >= percent * F.col("total"), F.col("duration_sec")
            )
        )

    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("segment_count"),
        F.min("duration_sec").alias("min_sec"),
        percentile(50).alias("median_sec"),
        percentile(90).alias("p90_sec"),
        F.max("duration_sec").alias("max_sec"),
        (F.sum(F.col("duration_sec") * F.col("count")) / F.sum("count")).alias(
            "mean_sec"
        ),
    )


def duration_quantiles(
    segments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of all non-null durations per route, as ``p<percent>_sec`` columns."""
    estimates = F.percentile_approx(
        "duration_sec", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    quantiles = [
        estimates[index].alias(f"p{percent}_sec")
        for index, percent in enumerate(percentiles)
    ]
    durations = segments.select("route_id", "duration_sec").dropna()
    return durations.groupBy("route_id").agg(
        F.count("*").alias("segment_count"), *quantiles
    )


def hourly_speeds(segments: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute scheduled speed and ``slowdown`` (relative to each stop pair's fastest time) per route and hour."""
    start_time = F.col("start_time_sec")
    segment_count = F.col("segment_count")
    hourly_stats = materialize(
        filter_plausible_segments(segments)
        .filter(
            (start_time >= 0) & F.isnotnull("route_id") & F.isnotnull("from_stop_id")
        )
        .groupBy("route_id", hour_of_day(start_time).alias("hour_of_day"), *STOP_PAIR)
        .agg(
            F.count("*").alias("segment_count"),
            F.sum("duration_sec").alias("total_sec"),
            F.min("duration_sec").alias("least_sec"),
        )
    )
    pairs = with_distance(
        hourly_stats.groupBy(*STOP_PAIR).agg(F.min("least_sec").alias("best_sec")),
        stops,
        *STOP_PAIR,
    )
    known_distance_sec = F.sum(F.when(F.isnotnull("distance_m"), F.col("total_sec")))
    return (
        hourly_stats.join(pairs, list(STOP_PAIR))
        .groupBy("route_id", "hour_of_day")
        .agg(
            F.sum(segment_count).alias("segment_count"),
            (F.sum("total_sec") / F.sum(segment_count * F.col("best_sec"))).alias(
                "slowdown"
            ),
            (F.sum(segment_count * F.col("distance_m")) / known_distance_sec).alias(
                "speed_mps"
            ),
        )
    )
