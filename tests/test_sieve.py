"""Tests that small updates to a large table avoid a full shuffle, even when the updates cannot be broadcast."""

import re

import pytest

from linewise.operators import updates
from linewise.operators.segments import trip_segments
from linewise.plans.inputs import read_calls
from linewise.relational import combine
from linewise.runtime import limits
from linewise.runtime.scratch import materialize
from linewise.sources.keyed_table import KeyedTable
from linewise.sources.store import Store
from linewise.sources.tables import read_tables
from tests.support.compare import assert_same_rows, measure_max_shuffle_rows
from tests.support.inputs import override_spark_conf, override_limits


@pytest.fixture(autouse=True)
def without_broadcasts_by_size(spark):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_bitmap_filter_preserves_rows_even_when_saturated(spark, monkeypatch, words):
    monkeypatch.setattr(combine, "_SIEVE_WORDS", words)
    df = spark.range(1_000).selectExpr("nullif(id % 300, 0) AS key")
    keys_df = spark.range(60).selectExpr("nullif(id % 30 * 13, 0) AS key")
    candidates_df, unmatched_df = combine.split_by_bitmap_filter(df, keys_df, ["key"])
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert_same_rows(
        combine.bitmap_semi_join(df, keys_df, ["key"]),
        df.join(keys_df, "key", "left_semi"),
    )


def test_only_calls_of_updated_trips_are_shuffled(spark, capsys):
    call_exprs = [
        "string(id DIV 20)",
        "int(id % 20)",
        "string(id % 20)",
        "'08:00:00'",
        "'08:00:00'",
    ]
    calls = (
        spark.range(2_000)
        .selectExpr(*call_exprs)
        .toDF(*updates.CALL_KEY, *updates.CALL_VALUE_COLUMNS)
    )
    trips = spark.range(100).selectExpr(
        "string(id) trip_id", "'R' route_id", "'S' service_id", "0 direction_id"
    )
    latest_states = spark.createDataFrame(calls.take(1), calls.schema).selectExpr(
        "*", "true AS is_deleted"
    )
    segments = updates.rebuild_updated_segments(calls, trips, latest_states)
    assert measure_max_shuffle_rows(segments, capsys) <= 100 and segments.count() == 18


def test_edges_are_recomputed_without_shuffling_stored_segments(
    spark, tmp_path, capsys
):
    segment_exprs = [
        "id trip_id",
        "'A' from_stop_id",
        "'B' to_stop_id",
        "'R' route_id",
        "60 + id duration_sec",
    ]
    segments = KeyedTable(Store(spark, str(tmp_path)), ("trip_id",))
    segments.replace(spark.range(2_000).selectExpr(*segment_exprs))
    segments.update(
        spark.range(5, 6).selectExpr(*segment_exprs),
        cleared=spark.range(2).toDF("trip_id"),
    )
    edges = updates.recompute_edges(
        segments.read(), spark.createDataFrame([("A", "B")], "src string, dst string")
    )
    assert measure_max_shuffle_rows(edges, capsys) < 100
    assert_same_rows(edges, [("A", "B", 62, "R", 1_998)])


@pytest.fixture(scope="module")
def corrected_feed(spark, dirty_dir):
    trips, stop_time_updates = read_tables(
        spark, dirty_dir, "trips", "stop_time_updates"
    )
    return (
        read_calls(spark, dirty_dir),
        trips,
        materialize(updates.get_latest_call_states(stop_time_updates)),
    )


def test_segment_diff_uses_one_window_for_both_trip_versions(corrected_feed, capsys):
    updates.diff_segments_from_updates(*corrected_feed).explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Window", capsys.readouterr().out, re.MULTILINE)) == 1
    )


@pytest.mark.parametrize(
    ("words", "group_rows"),
    [(1 << 19, 1_000), (1, 8)],
    ids=["plain", "full sieve, long trips"],
)
def test_incremental_diff_matches_full_timetable_diff(
    spark, corrected_feed, monkeypatch, words, group_rows
):
    calls, trips, latest_states = corrected_feed
    before, after = (
        trip_segments(df, trips)
        for df in (calls, updates.apply_updates(calls, latest_states))
    )
    expected = materialize(updates.diff_segments(before, after))
    monkeypatch.setattr(combine, "_SIEVE_WORDS", words)
    with override_limits(spark, {limits.MAX_GROUP_ROWS: group_rows}):
        assert_same_rows(
            updates.diff_segments_from_updates(calls, trips, latest_states), expected
        )
    assert not expected.isEmpty()
