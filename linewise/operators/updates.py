"""Apply upserts and deletes to individual calls and propagate the changes to derived tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.network import EDGE_KEY, travel_edges
from linewise.operators.segments import (
    CALL_ORDER,
    SEGMENT_COLUMNS,
    trip_segments,
    with_service_seconds,
    with_trip_attributes,
)
from linewise.relational.combine import (
    split_by_bitmap_filter,
    bitmap_semi_join,
    union_all,
)
from linewise.relational.ordering import along, lead
from linewise.runtime.scratch import materialize

CALL_KEY = ("trip_id", "stop_sequence")
CALL_VALUE_COLUMNS = ("stop_id", "arrival_time", "departure_time")

# Among updates to the same call, the one that sorts highest on these columns takes precedence.
PRECEDENCE_COLUMNS = ("issued_at", "update_id")

# What each segment contributes to ``copies_change``, by timetable version (before or after the updates).
_VERSION_SIGNS = {"before": -1, "after": 1}


def is_valid_update() -> Column:
    """Return whether an update has a complete call key and a supported change type. Never null."""
    is_known_change = F.coalesce(
        F.col("change_type").isin("upsert", "delete"), F.lit(False)
    )
    return is_known_change & F.isnotnull("trip_id") & F.isnotnull("stop_sequence")


def get_latest_call_states(updates: DataFrame) -> DataFrame:
    """Return the state of each updated call after its latest valid update."""
    return as_call_states(get_latest_updates(updates.filter(is_valid_update()))).drop(
        "update_count"
    )


def get_latest_updates(updates: DataFrame, *extra_keys: Column) -> DataFrame:
    """Group by call key and ``extra_keys``, and return each group's latest update and ``update_count``."""
    latest_update = F.max(
        F.struct(*PRECEDENCE_COLUMNS, "change_type", *CALL_VALUE_COLUMNS)
    )
    per_key = updates.groupBy(*CALL_KEY, *extra_keys).agg(
        latest_update.alias("winner"), F.count("*").alias("update_count")
    )
    return per_key.select(*CALL_KEY, "winner.*", "update_count")


def as_call_states(latest_updates: DataFrame) -> DataFrame:
    """Convert the latest valid updates to call states. Deleted calls have ``is_deleted`` set and null values."""
    is_deleted = F.col("change_type") == "delete"
    values = [
        F.when(~is_deleted, F.col(name)).alias(name) for name in CALL_VALUE_COLUMNS
    ]
    return latest_updates.select(
        *CALL_KEY,
        "update_id",
        "issued_at",
        is_deleted.alias("is_deleted"),
        *values,
        "update_count",
    )


def filter_newer_than_stored(
    latest_updates: DataFrame, stored_calls: DataFrame
) -> DataFrame:
    """Keep the updates that are newer than the last one, if any, applied to the stored call."""
    applied_updates = stored_calls.filter(F.isnotnull("update_id")).select(
        *CALL_KEY, F.struct(*PRECEDENCE_COLUMNS).alias("applied")
    )
    is_newer = F.isnull("applied") | (F.struct(*PRECEDENCE_COLUMNS) > F.col("applied"))
    return (
        latest_updates.join(applied_updates, list(CALL_KEY), "left")
        .filter(is_newer)
        .drop("applied")
    )


def apply_updates(stop_times: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the calls. Each update replaces or removes all rows with its key."""
    unchanged_calls = stop_times.join(latest_updates, list(CALL_KEY), "left_anti")
    return union_all(
        df.select(*CALL_KEY, *CALL_VALUE_COLUMNS)
        for df in (unchanged_calls, latest_updates.filter(~F.col("is_deleted")))
    )


def rebuild_updated_segments(
    stop_times: DataFrame, trips: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Rebuild all segments of the affected trips with the updates applied. Other trips are not shuffled."""
    updated_trip_ids = latest_updates.select("trip_id").distinct()
    return trip_segments(
        apply_updates(
            bitmap_semi_join(stop_times, updated_trip_ids, ["trip_id"]), latest_updates
        ),
        trips,
    )


def diff_segments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct segment whose row count changed, with the difference as ``copies_change``."""
    return _aggregate_net_changes(
        union_all(
            [before.withColumn("sign", F.lit(-1)), after.withColumn("sign", F.lit(1))]
        )
    )


def diff_segments_from_updates(
    stop_times: DataFrame, trips: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Compute the ``diff_segments`` result for the updates in one pass over the potentially affected trips.

    Old and new calls are sorted together to find each call's successor in both versions of its trip. Only the
    segments that differ are then joined to their trips and counted.
    """
    updated_trip_ids = latest_updates.select("trip_id")
    stored_calls = materialize(
        split_by_bitmap_filter(
            stop_times.select(*CALL_KEY, *CALL_VALUE_COLUMNS),
            updated_trip_ids,
            ["trip_id"],
        )[0]
    )
    trips = split_by_bitmap_filter(trips, updated_trip_ids, ["trip_id"])[0]
    old_calls = stored_calls.join(
        latest_updates.select(*CALL_KEY, F.lit(False).alias("in_after")).distinct(),
        list(CALL_KEY),
        "left",
    )
    new_calls = latest_updates.filter(~F.col("is_deleted")).select(
        *CALL_KEY, *CALL_VALUE_COLUMNS, F.lit(False).alias("in_before")
    )
    calls = (
        union_all([old_calls, new_calls])
        .fillna(True, ["in_before", "in_after"])
        .filter(F.isnotnull("trip_id"))
    )

    def with_arrivals(df: DataFrame) -> DataFrame:
        arrival = F.struct(
            F.col("stop_id").alias("to_stop_id"),
            F.col("arrival_time_sec").alias("end_time_sec"),
        )
        arrivals = {
            version: F.when(F.col(f"in_{version}"), arrival)
            for version in _VERSION_SIGNS
        }
        return with_service_seconds(df).withColumns(arrivals)

    successors = {
        f"next_{version}": lead(version, skip_nulls=True) for version in _VERSION_SIGNS
    }
    sizing_keys = union_all(
        df.select("trip_id") for df in (stored_calls, updated_trip_ids, trips)
    )
    calls = along(
        calls, ["trip_id"], CALL_ORDER, successors, with_arrivals, sizing_keys
    )
    return _aggregate_net_changes(with_trip_attributes(_diff_rides(calls), trips))


def get_affected_pairs(changes: DataFrame) -> DataFrame:
    """Return the distinct stop pairs (``src``, ``dst``) whose edges may be affected by the segment changes."""
    return (
        changes.select("from_stop_id", "to_stop_id").toDF(*EDGE_KEY).dropna().distinct()
    )


def recompute_edges(segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Recompute the travel edges for ``pairs`` from all their segments, since a minimum does not support retraction."""
    # Updates tend to affect the busy pairs, which hold most segments, so aggregate before joining.
    return travel_edges(segments).join(
        pairs.toDF(*EDGE_KEY), list(EDGE_KEY), "left_semi"
    )


def build_edges_before_and_after(
    stop_times: DataFrame, trips: DataFrame, latest_updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the travel edges before and after the updates, processing unaffected trips only once."""
    updated_trips = latest_updates.select(
        "trip_id", F.lit(["before"]).alias("versions")
    ).distinct()
    old_segments = trip_segments(stop_times, trips).join(
        updated_trips, "trip_id", "left"
    )
    old_segments = old_segments.withColumn(
        "version", F.explode(F.coalesce("versions", F.lit(["before", "after"])))
    )
    new_segments = rebuild_updated_segments(
        stop_times, trips, latest_updates
    ).withColumn("version", F.lit("after"))
    edges = materialize(
        travel_edges(union_all([old_segments, new_segments]), scope=["version"])
    )
    return edges.filter(F.col("version") == "before"), edges.filter(
        F.col("version") == "after"
    )


def _diff_rides(calls: DataFrame) -> DataFrame:
    """Return each call's outgoing segment per version, with that version's ``sign``, skipping unchanged segments."""
    segment_ends = {
        version: F.when(F.col(f"in_{version}"), F.col(f"next_{version}"))
        for version in _VERSION_SIGNS
    }
    signed_ends = [
        F.struct(segment_ends[version].alias("end"), F.lit(sign).alias("sign"))
        for version, sign in _VERSION_SIGNS.items()
    ]
    start_columns = F.col("stop_id").alias("from_stop_id"), F.col(
        "departure_time_sec"
    ).alias("start_time_sec")
    return (
        calls.filter(~segment_ends["before"].eqNullSafe(segment_ends["after"]))
        .select("trip_id", *start_columns, F.inline(F.array(*signed_ends)))
        .select("trip_id", "from_stop_id", "start_time_sec", "end.*", "sign")
        .filter(F.isnotnull("to_stop_id"))
        .withColumn("duration_sec", F.col("end_time_sec") - F.col("start_time_sec"))
    )


def _aggregate_net_changes(signed_segments: DataFrame) -> DataFrame:
    net_changes = signed_segments.groupBy(*SEGMENT_COLUMNS).agg(
        F.sum("sign").alias("copies_change")
    )
    return net_changes.filter(F.col("copies_change") != 0)
