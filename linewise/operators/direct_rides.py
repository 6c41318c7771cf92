"""Find journeys served by a single trip, with no transfers.

Each stop pair is looked up from its less frequently served stop. The calls (stop times) there become *probes*
that search their trip for a call at the busier stop, so the cost of a pair with a hub depends only on its other stop.
A probe at the destination searches backwards and one at the origin forwards. Multiplying sequence numbers and
times by a ``sign`` of 1 or -1 reduces both to the same search: find a call earlier in sequence and not later in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.requests import ENDPOINT_COLUMNS
from linewise.operators.segments import CALL_ORDER, with_service_seconds
from linewise.relational.combine import salted_join, union_all
from linewise.relational.ordering import along, large_groups, lag
from linewise.runtime.parallel import spread
from linewise.runtime.scratch import materialize, materialize_measured

# Trips with more calls than this are matched by sorting instead of joining each probe to every call at the busier stop.
LONG_TRIP_CALLS = 1_000

_VISIT_KEY = ["trip_id", "busy"]


def direct_rides(
    stop_times: DataFrame, pairs: DataFrame, long_trip_calls: int = LONG_TRIP_CALLS
) -> DataFrame:
    """Return the direct trip count and the fastest ride for each distinct pair of different stops.

    Ride duration is measured from a call's departure to a later call's arrival on the same trip, and is never negative.
    """
    pairs = pairs.filter(F.col("origin") != F.col("destination")).select(
        *ENDPOINT_COLUMNS
    )
    calls = materialize(
        with_service_seconds(spread(stop_times, "trip_id")).select(
            "trip_id", *CALL_ORDER
        )
    )
    oriented_pairs = materialize(_orient_pairs_by_frequency(pairs, calls))
    long_trips, long_trip_count = materialize_measured(
        large_groups(calls, ["trip_id"], long_trip_calls)
    )
    per_trip = _match_calls_by_join(
        oriented_pairs, calls.join(long_trips, "trip_id", "left_anti")
    )
    if long_trip_count:
        per_trip = per_trip.unionByName(
            _match_calls_by_sort(
                oriented_pairs,
                calls.join(long_trips, "trip_id", "left_semi").distinct(),
            )
        )

    per_pair = per_trip.groupBy(*ENDPOINT_COLUMNS).agg(
        F.count("*").alias("trips"), F.min(F.struct("seconds", "trip_id")).alias("best")
    )
    return pairs.join(per_pair, list(ENDPOINT_COLUMNS), "left").select(
        *ENDPOINT_COLUMNS,
        F.zeroifnull("trips").alias("trip_count"),
        F.col("best.seconds").alias("best_sec"),
        F.col("best.trip_id").alias("best_trip_id"),
    )


def _orient_pairs_by_frequency(pairs: DataFrame, calls: DataFrame) -> DataFrame:
    call_counts = calls.groupBy("stop_id").count()
    for endpoint in ENDPOINT_COLUMNS:
        pairs = pairs.join(call_counts.toDF(endpoint, f"{endpoint}_calls"), endpoint)
    is_backward = F.col("destination_calls") < F.col("origin_calls")
    origin, destination = map(F.col, ENDPOINT_COLUMNS)
    return pairs.select(
        *ENDPOINT_COLUMNS,
        F.when(is_backward, 1).otherwise(-1).cast("long").alias("sign"),
        F.when(is_backward, destination).otherwise(origin).alias("stop_id"),
        F.when(is_backward, origin).otherwise(destination).alias("busy"),
    )


def _build_probes(oriented_pairs: DataFrame, calls: DataFrame) -> DataFrame:
    sequence, time = _signed_sequence_and_time(is_probe=True)
    probe_calls = salted_join(
        oriented_pairs,
        calls.join(oriented_pairs, "stop_id", "left_semi"),
        ["stop_id"],
        spread_by="trip_id",
    )
    return probe_calls.select(
        *ENDPOINT_COLUMNS,
        *_VISIT_KEY,
        "sign",
        sequence.alias("sequence"),
        time.alias("time"),
    )


def _signed_sequence_and_time(is_probe: bool) -> tuple[Column, Column]:
    """Return a call's sequence number and the ride's departure or arrival time there, each multiplied by ``sign``."""
    is_destination = (F.col("sign") > 0) == is_probe
    time = F.when(is_destination, F.col("arrival_time_sec")).otherwise(
        F.col("departure_time_sec")
    )
    return F.col("sign") * F.col("stop_sequence"), F.col("sign") * time


def _match_calls_by_join(oriented_pairs: DataFrame, calls: DataFrame) -> DataFrame:
    sequence, time = _signed_sequence_and_time(is_probe=False)
    matches = _build_probes(oriented_pairs, calls).join(
        calls.withColumnRenamed("stop_id", "busy"), _VISIT_KEY
    )
    return _shortest_per_trip(
        matches.filter(sequence < F.col("sequence")), F.col("time") - time
    )


def _match_calls_by_sort(oriented_pairs: DataFrame, calls: DataFrame) -> DataFrame:
    """Sort-based equivalent of ``_match_calls_by_join``, for trips where a pairwise join could be too large.

    One number is less than another if and only if they share a binary prefix and only the second has the
    next bit set. Within each (bit, prefix) group, every call at the busier stop therefore precedes every probe
    in sequence, so each probe only needs the nearest such call that is not later in time (an as-of match).
    """
    offset = calls.agg(F.max(F.abs(F.col("stop_sequence").cast("long")))).first()[0]
    sequence, time = _signed_sequence_and_time(is_probe=False)
    candidates = (
        calls.withColumnRenamed("stop_id", "busy")
        .join(oriented_pairs.select("busy", "sign").distinct(), "busy")
        .select(
            *_VISIT_KEY,
            "sign",
            sequence.alias("sequence"),
            time.alias("time"),
            time.alias("partner_time"),
        )
    )
    upper_bits = F.call_function("shiftright", F.col("sequence") + offset, F.col("bit"))
    timeline = materialize(
        union_all(
            [
                candidates.withColumn("is_probe", F.lit(0)),
                _build_probes(oriented_pairs, calls).withColumn("is_probe", F.lit(1)),
            ]
        )
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(offset.bit_length()))))
        .filter(F.isnotnull("time") & (upper_bits % 2 == F.col("is_probe")))
        .withColumn("prefix", F.shiftright(upper_bits, 1))
    )
    lag_columns = {"nearest": lag("partner_time", skip_nulls=True)}
    matches = along(
        timeline,
        [*_VISIT_KEY, "sign", "bit", "prefix"],
        ["time", "is_probe"],
        lag_columns,
    )
    return _shortest_per_trip(
        matches.filter(F.col("is_probe") == 1), F.col("time") - F.col("nearest")
    )


def _shortest_per_trip(matches: DataFrame, duration: Column) -> DataFrame:
    return (
        matches.filter(duration >= 0)
        .groupBy(*_VISIT_KEY, *ENDPOINT_COLUMNS)
        .agg(F.min(duration).alias("seconds"))
    )
