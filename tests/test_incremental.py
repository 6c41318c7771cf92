"""Tests for incremental table updates that are replayed, out of order or interrupted."""

import pytest
from pyspark.sql import functions as F

from linewise.plans import feeds_sql, network_sql, updates, updates_sql
from linewise.plans.feed_store import FeedStore
from linewise.sources.keyed_table import KeyedTable
from linewise.sources.store import Store
from linewise.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.dirty_feed import make_dirty_tables
from tests.support.inputs import monday_timestamp, write_tables
from tests.support.plain_archives import get_reference_archive_jobs


def test_merging_late_and_replayed_updates_matches_single_merge(
    spark, dirty_dir, tmp_path
):
    tables = make_dirty_tables(seed=7)
    output = Store(spark, str(tmp_path / "output"))
    recent_updates = [
        update
        for update in tables["stop_time_updates"]
        if update[1] >= monday_timestamp(hours=2)
    ]
    updates.merge_stop_time_updates(
        spark,
        write_tables(tmp_path, {**tables, "stop_time_updates": recent_updates}),
        output.root,
    )
    for _ in range(2):
        merged = updates.merge_stop_time_updates(spark, dirty_dir, output.root)
        assert_matches_sql(merged, dirty_dir, updates_sql.MERGED_CALLS)
    assert (
        KeyedTable(
            output.section("stop_times"), ("trip_id", "stop_sequence")
        ).next_revision()
        == 3
    )

    invalid_updates = {
        row
        for row in tables["stop_time_updates"]
        if row[2] not in ("upsert", "delete") or None in row[3:5]
    }
    assert_same_rows(output.read("quarantine"), invalid_updates)


def test_incremental_refresh_matches_full_rebuild_after_rerun(
    spark, dirty_dir, tmp_path
):
    output = Store(spark, str(tmp_path))
    updates.refresh_trip_segments(spark, dirty_dir, output.root)
    updates.refresh_travel_edges(spark, dirty_dir, output.root)
    segments = KeyedTable(output.section("trip_segments"), ("trip_id",)).read()
    assert_matches_sql(
        segments, dirty_dir, updates_sql.with_merged_calls(feeds_sql.TRIP_SEGMENTS)
    )
    edges = KeyedTable(output.section("travel_edges"), ("src", "dst")).read()
    assert_matches_sql(
        edges, dirty_dir, updates_sql.with_merged_calls(network_sql.TRAVEL_EDGES)
    )


def test_feed_store_apply_is_atomic_idempotent_and_order_independent(
    spark, dirty_dir, tmp_path, monkeypatch
):
    feed_store = FeedStore(Store(spark, str(tmp_path)))
    archives = read_table(spark, dirty_dir, "feed_archives")
    feed_store.apply(archives.filter(F.col("archive_id").isin(1, 8)))
    rows_before = collect_rows(feed_store.contents())
    original_write = Store.write

    def interrupt_before_final_write(store, name, df):
        if store.root.endswith("sources"):
            raise InterruptedError
        return original_write(store, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "write", interrupt_before_final_write)
        feed_store.apply(archives)
    assert_same_rows(feed_store.contents(), rows_before)

    feed_store.apply(archives)
    written_paths = set(tmp_path.rglob("*"))
    feed_store.apply(archives)
    assert set(tmp_path.rglob("*")) == written_paths
    assert_same_rows(
        feed_store.contents(),
        get_reference_archive_jobs(dirty_dir).refresh_feed_store(),
    )
