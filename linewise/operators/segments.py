"""Build stop-to-stop trip segments from a timetable's calls (``stop_times`` rows)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.clock import parse_service_seconds
from linewise.relational.combine import union_all
from linewise.relational.ordering import OrderedColumn, along, lead

TIME_COLUMNS = ("arrival_time", "departure_time")

# Ties on the sequence number are broken by the other columns to keep results deterministic.
CALL_ORDER = ("stop_sequence", "arrival_time_sec", "departure_time_sec", "stop_id")

SEGMENT_COLUMNS = (
    "trip_id",
    "from_stop_id",
    "to_stop_id",
    "start_time_sec",
    "end_time_sec",
    "duration_sec",
    "route_id",
    "service_id",
    "direction_id",
)

# Exclusive bounds on the plausible duration of a scheduled ride between adjacent stops.
MIN_RIDE_SEC = 0
MAX_RIDE_SEC = 3_600


def with_service_seconds(stop_times: DataFrame) -> DataFrame:
    """Add ``arrival_time_sec`` and ``departure_time_sec`` if they are not already present."""
    columns_to_parse = [
        name for name in TIME_COLUMNS if f"{name}_sec" not in stop_times.columns
    ]
    return stop_times.select(
        "*",
        *[
            parse_service_seconds(name).alias(f"{name}_sec")
            for name in columns_to_parse
        ],
    )


def with_trip_window_columns(
    stop_times: DataFrame,
    columns: Mapping[str, OrderedColumn],
    scope: Sequence[str] = (),
    order: Sequence[str] = CALL_ORDER,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add service seconds and the window ``columns``, partitioned by trip. See ``ordering.along``."""
    return along(
        stop_times,
        [*scope, "trip_id"],
        order,
        columns,
        with_service_seconds,
        sized_like,
    )


def with_next_stop(
    stop_times: DataFrame,
    scope: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add the stop (``to_stop_id``) and arrival (``end_time_sec``) of the trip's next call."""
    next_call = {
        "to_stop_id": lead("stop_id"),
        "end_time_sec": lead("arrival_time_sec"),
    }
    return with_trip_window_columns(stop_times, next_call, scope, sized_like=sized_like)


def with_trip_attributes(
    df: DataFrame, trips: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add route, service and direction. The inner join drops rows of unknown trips and fans out on duplicate trips."""
    join_key = [*scope, "trip_id"]
    return df.join(
        trips.select(*join_key, "route_id", "service_id", "direction_id"), join_key
    )


def trip_segments(
    stop_times: DataFrame,
    trips: DataFrame,
    scope: Sequence[str] = (),
    all_small: bool = False,
) -> DataFrame:
    """Build one segment for each pair of consecutive calls in a trip.

    The duration runs from departure to the next arrival, so it excludes dwell time. Null, zero and negative
    durations are kept; ``filter_plausible_segments`` removes them. Set ``all_small`` if every trip is known
    to fit in one task. This skips a scan of both tables without changing the result.
    """
    required_columns = {*scope, "trip_id", *CALL_ORDER, *TIME_COLUMNS}
    calls = stop_times.select(
        *[name for name in stop_times.columns if name in required_columns]
    ).filter(F.isnotnull("trip_id"))
    # The join normally reuses the window's partitioning. Counting the rows in trips too sends a heavily
    # duplicated trip down the skew path, whose join has its own shuffle that adaptive execution can split.
    sizing_keys = union_all(df.select(*scope, "trip_id") for df in (calls, trips))
    segments = (
        with_next_stop(
            calls, scope, sized_like=sizing_keys.limit(0) if all_small else sizing_keys
        )
        .filter(F.col("to_stop_id").isNotNull())
        .select(
            *scope,
            "trip_id",
            F.col("stop_id").alias("from_stop_id"),
            "to_stop_id",
            F.col("departure_time_sec").alias("start_time_sec"),
            "end_time_sec",
            (F.col("end_time_sec") - F.col("departure_time_sec")).alias("duration_sec"),
        )
    )
    return with_trip_attributes(segments, trips, scope).select(*scope, *SEGMENT_COLUMNS)


def has_plausible_duration(
    min_sec: int = MIN_RIDE_SEC, max_sec: int = MAX_RIDE_SEC
) -> Column:
    """Return whether a segment's duration is strictly between the bounds, or null if the duration is null."""
    return (F.col("duration_sec") > min_sec) & (F.col("duration_sec") < max_sec)


def filter_plausible_segments(
    segments: DataFrame, min_sec: int = MIN_RIDE_SEC, max_sec: int = MAX_RIDE_SEC
) -> DataFrame:
    """Keep only segments with a plausible duration, for use in statistics and models."""
    return segments.filter(has_plausible_duration(min_sec, max_sec))


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns for a deterministic result."""
    return df.orderBy(*df.columns).limit(num_rows)
