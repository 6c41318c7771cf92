"""Jobs that incrementally apply timetable corrections to stored tables, rewriting only the affected data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import updates
from linewise.operators.network import EDGE_KEY, build_network_from_rides, travel_edges
from linewise.operators.routing import find_changed_journeys
from linewise.operators.updates import CALL_KEY, CALL_VALUE_COLUMNS
from linewise.plans.inputs import read_calls, read_requests, load_segments
from linewise.relational.combine import diff_tables, bitmap_semi_join
from linewise.runtime.scratch import materialize, materialize_measured
from linewise.sources.keyed_table import KeyedTable
from linewise.sources.store import Store
from linewise.sources.tables import read_table, read_tables

__all__ = [
    "journeys_changed_by_updates",
    "merge_stop_time_updates",
    "refresh_travel_edges",
    "refresh_trip_segments",
]


def merge_stop_time_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections into the keyed table ``stop_times`` and return its calls.

    The table is initialised from the feed if it does not exist. Invalid corrections are written to ``quarantine``.
    """
    store = Store.at(spark, output_dir)
    corrections = read_table(spark, data_dir, "stop_time_updates")
    calls = KeyedTable(store.section("stop_times"), CALL_KEY)
    if not calls.exists():
        metadata_defaults = {
            "issued_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
        calls.replace(
            read_table(spark, data_dir, "stop_times").withColumns(metadata_defaults)
        )
    store.write("quarantine", corrections.filter(~updates.is_valid_update()).distinct())
    upsert_corrections(calls, corrections)
    return (
        calls.read()
        .filter(~F.col("is_deleted"))
        .select(*CALL_KEY, *CALL_VALUE_COLUMNS, "update_id")
    )


def upsert_corrections(calls: KeyedTable, corrections: DataFrame) -> None:
    """Upsert the corrections that are newer than the stored rows.

    Deleted calls are kept as tombstones (``is_deleted``), so a late-arriving older correction cannot restore them.
    """
    stored_calls = calls.read()
    newer_states = updates.filter_newer_than_stored(
        updates.get_latest_call_states(corrections), stored_calls
    )
    newer_states, row_count = materialize_measured(
        stored_calls.limit(0).unionByName(newer_states, allowMissingColumns=True)
    )
    if row_count:
        calls.update(newer_states)


def refresh_trip_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the segments, replace those of corrected trips, and return the added and removed segments."""
    return _update_segments(
        _store_segments(data_dir, Store.at(spark, output_dir)), data_dir
    )


def refresh_travel_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the travel edges, upsert or delete those affected by the corrections, and return the diff."""
    before, after = _update_edges(data_dir, Store.at(spark, output_dir))
    return diff_tables(before, after, EDGE_KEY, ["weight", "route_id"])


def journeys_changed_by_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requested journeys that the corrections make faster, slower, routable or unroutable."""
    trips, stops, transfers = read_tables(
        spark, data_dir, "trips", "stops", "transfers"
    )
    edge_versions = updates.build_edges_before_and_after(
        read_calls(spark, data_dir), trips, _load_latest_call_states(spark, data_dir)
    )
    before, after = (
        build_network_from_rides(rides, stops, transfers) for rides in edge_versions
    )
    return find_changed_journeys(read_requests(spark, data_dir), before, after)


def _load_latest_call_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        updates.get_latest_call_states(read_table(spark, data_dir, "stop_time_updates"))
    )


def _store_segments(data_dir: str, store: Store) -> KeyedTable:
    segments = KeyedTable(store.section("trip_segments"), ("trip_id",))
    segments.replace(load_segments(store.spark, data_dir))
    return segments


def _update_segments(segments: KeyedTable, data_dir: str) -> DataFrame:
    """Replace the segments of the corrected trips and return the net changes."""
    spark = segments.folder.spark
    trips = read_table(spark, data_dir, "trips")
    latest_states = _load_latest_call_states(spark, data_dir)
    affected_trip_ids = latest_states.select("trip_id").distinct()
    before = bitmap_semi_join(segments.read(), affected_trip_ids, ["trip_id"])
    after = materialize(
        updates.rebuild_updated_segments(
            read_calls(spark, data_dir), trips, latest_states
        )
    )
    segments.update(after, cleared=affected_trip_ids)
    return updates.diff_segments(before, after)


def _update_edges(data_dir: str, store: Store) -> tuple[DataFrame, DataFrame]:
    """Write the travel edges, apply the corrections, and return the before and after snapshots."""
    segments = _store_segments(data_dir, store)
    edges = KeyedTable(store.section("travel_edges"), EDGE_KEY)
    edges.replace(travel_edges(segments.read()))
    before = edges.read()
    affected_pairs = materialize(
        updates.get_affected_pairs(_update_segments(segments, data_dir))
    )
    edges.update(
        updates.recompute_edges(segments.read(), affected_pairs), cleared=affected_pairs
    )
    return before, edges.read()
