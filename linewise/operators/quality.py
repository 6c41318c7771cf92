"""Data quality checks for timetable errors that would silently drop, duplicate or distort segments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.text import is_missing
from linewise.operators.segments import (
    CALL_ORDER,
    MAX_RIDE_SEC,
    with_trip_window_columns,
    has_plausible_duration,
    with_service_seconds,
)
from linewise.relational.combine import union_all
from linewise.relational.ordering import lead, lag, row_number
from linewise.runtime.scratch import materialize


def build_integrity_report(feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return checked and failed row counts for each referential integrity and key uniqueness rule.

    Calls are aggregated by key before joining, so a hub or a very large trip cannot skew the joins.
    """
    calls = feed["stop_times"]
    trips = feed["trips"]
    stops = feed["stops"]
    stop_ids = stops.select("stop_id")
    count = F.col("count")
    services = union_all(
        feed[name].select("service_id") for name in ("calendar", "calendar_dates")
    )

    per_call = calls.groupBy("trip_id", "stop_sequence").count()
    per_trip = per_call.groupBy("trip_id").agg(
        F.sum("count").alias("calls"), F.count("*").alias("sequences")
    )
    per_trip = per_trip.join(
        trips.groupBy("trip_id").agg(F.count("*").alias("trips")), "trip_id", "full"
    )
    call_rows = F.col("calls")
    trip_rows = F.col("trips")
    trip_rules = {
        "call_unknown_trip": (call_rows, F.when(trip_rows.isNull(), call_rows)),
        "call_repeated_key": (call_rows, call_rows - F.col("sequences")),
        "trip_without_calls": (trip_rows, F.when(call_rows.isNull(), trip_rows)),
        "trip_repeated_key": (trip_rows, trip_rows - 1),
    }

    def check_foreign_keys(
        rule: str, table: DataFrame, reference_keys: DataFrame, *columns: str
    ) -> DataFrame:
        key_counts = table.groupBy(*columns).count()
        is_orphan = F.lit(False)
        for column in columns:
            key_counts = _with_known_flag(key_counts, column, reference_keys)
            is_orphan |= F.col(column).isNotNull() & ~F.col(f"{column}_is_known")
        return _aggregate_rule_counts(
            key_counts, {rule: (count, F.when(is_orphan, count))}
        )

    return union_all(
        [
            _aggregate_rule_counts(per_trip, trip_rules),
            check_foreign_keys("call_unknown_stop", calls, stop_ids, "stop_id"),
            check_foreign_keys(
                "trip_unknown_route",
                trips,
                feed["routes"].select("route_id"),
                "route_id",
            ),
            check_foreign_keys("trip_unknown_service", trips, services, "service_id"),
            check_foreign_keys(
                "stop_unknown_parent", stops, stop_ids, "parent_station"
            ),
            check_foreign_keys(
                "transfer_unknown_stop",
                feed["transfers"],
                stop_ids,
                "from_stop_id",
                "to_stop_id",
            ),
        ]
    )


def with_rejection_reason(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Add ``reason``: the first validation rule each call fails, or null if it passes all of them."""
    lag_columns = {
        "previous_sequence": lag("stop_sequence"),
        "previous_departure": lag("departure_time_sec"),
    }
    # Order by every column so results are deterministic even for calls that differ only in unrelated columns.
    order = list(
        dict.fromkeys(
            [*CALL_ORDER, "arrival_time", "departure_time", *stop_times.columns]
        )
    )
    calls = with_trip_window_columns(stop_times, lag_columns, order=order)
    calls = _with_known_flag(
        _with_known_flag(calls, "trip_id", trips.select("trip_id")),
        "stop_id",
        stops.select("stop_id"),
    )
    arrival = F.col("arrival_time_sec")
    departure = F.col("departure_time_sec")
    reason = (
        F.when(~F.col("trip_id_is_known"), "unknown_trip")
        .when(~F.col("stop_id_is_known"), "unknown_stop")
        .when(F.col("stop_sequence") == F.col("previous_sequence"), "repeated_sequence")
        .when(
            is_unparseable_time("arrival_time") | is_unparseable_time("departure_time"),
            "unreadable_time",
        )
        .when(departure < arrival, "departs_before_arrival")
        .when(arrival < F.col("previous_departure"), "arrives_too_early")
    )
    return calls.select(*stop_times.columns, reason.alias("reason"))


def is_unparseable_time(time_column: str) -> Column:
    """Return whether a time column contains text that could not be parsed into seconds."""
    return ~is_missing(F.col(time_column)) & F.isnull(f"{time_column}_sec")


def build_outlier_report(segments: DataFrame) -> DataFrame:
    """Count each route's implausible segment durations by category, along with the trips affected."""
    duration = F.col("duration_sec")
    conditions = {
        "segment_count": F.lit(True),
        "null_count": duration.isNull(),
        "negative_count": duration < 0,
        "zero_count": duration == 0,
        "long_count": duration >= MAX_RIDE_SEC,
        "kept_count": has_plausible_duration(),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    per_trip = segments.groupBy("route_id", "trip_id").agg(*counts)
    affected_trips = F.count_if(F.col("kept_count") < F.col("segment_count")).alias(
        "affected_trips"
    )
    return per_trip.groupBy("route_id").agg(
        *[F.sum(name).alias(name) for name in conditions], affected_trips
    )


def interpolate_times(stop_times: DataFrame) -> DataFrame:
    """Return the untimed calls with ``estimated_sec`` linearly interpolated between the nearest timed calls.

    The estimate is null at either end of a trip or where the surrounding times decrease.
    """
    arrival = F.col("arrival_time_sec")
    departure = F.col("departure_time_sec")
    call_number = F.col("call_number")
    is_timed = arrival.isNotNull() | departure.isNotNull()

    # Few trips have missing times, and only their calls need sorting.
    trips_with_gaps = materialize(
        with_service_seconds(stop_times).filter(~is_timed).select("trip_id").distinct()
    )
    numbered_calls = with_trip_window_columns(
        stop_times.join(trips_with_gaps, "trip_id", "left_semi"),
        {"call_number": row_number()},
    )
    effective_arrival = F.coalesce(arrival, departure)
    effective_departure = F.coalesce(departure, arrival)
    anchor = F.struct(
        call_number,
        effective_arrival.alias("reached"),
        effective_departure.alias("left"),
    )
    calls_with_anchors = materialize(
        numbered_calls.select(
            "trip_id",
            call_number,
            *CALL_ORDER,
            F.when(is_timed, anchor).alias("anchor"),
        )
    )
    nearest_anchors = {
        "earlier": lag("anchor", skip_nulls=True),
        "later": lead("anchor", skip_nulls=True),
    }

    gap_sec = F.col("later.reached") - F.col("earlier.left")
    numerator = gap_sec * (call_number - F.col("earlier.call_number"))
    offset_sec = F.call_function(
        "div", numerator, F.col("later.call_number") - F.col("earlier.call_number")
    )
    return (
        with_trip_window_columns(
            calls_with_anchors, nearest_anchors, order=["call_number"]
        )
        .filter(~is_timed)
        .select(
            "trip_id",
            call_number.cast("int"),
            "stop_sequence",
            "stop_id",
            F.when(gap_sec >= 0, F.col("earlier.left") + offset_sec).alias(
                "estimated_sec"
            ),
        )
    )


def _with_known_flag(
    df: DataFrame, column: str, reference_keys: DataFrame
) -> DataFrame:
    """Add ``<column>_is_known``: whether the value exists in the single-column DataFrame ``reference_keys``."""
    flag = f"{column}_is_known"
    return df.join(
        reference_keys.toDF(column).distinct().withColumn(flag, F.lit(True)),
        column,
        "left",
    ).fillna({flag: False})


def _aggregate_rule_counts(
    df: DataFrame, rules: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Sum each rule's checked and failed rows into one row per rule."""
    totals = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.zeroifnull(F.sum(checked)).alias("checked_rows"),
            F.zeroifnull(F.sum(failed)).alias("failed_rows"),
        )
        for name, (checked, failed) in rules.items()
    ]
    return df.agg(F.array(*totals).alias("rules")).select(F.inline("rules"))
