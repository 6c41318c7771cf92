"""Tests for ingesting a zipped feed into cleaned files and a store."""

import pytest

from linewise.operators.segments import trip_segments
from linewise.plans import feeds
from linewise.runtime import limits
from linewise.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.inputs import (
    override_spark_conf,
    override_limits,
    table,
    make_zip_bytes,
)


def test_stored_tables_are_cleaned_without_rematerializing(
    spark, tmp_path, monkeypatch
):
    calls = "t,A,1,08:00:00,08:00:00,x\r\nt,B,2,08:05:00,08:05:00,\r\n"
    members = {
        "stop_times.txt": "trip_id,stop_id,stop_sequence,arrival_time,departure_time,zone.id\r\n"
        + calls,
        "trips.txt": "trip_id,route_id\nt,r\n",
        "feed_info.txt": "feed_start_date\n20240226\n",
    }
    (tmp_path / "feed.zip").write_bytes(make_zip_bytes(members))
    materialized_columns = []
    original_materialize = feeds.materialize
    monkeypatch.setattr(
        feeds,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )
    report = feeds.ingest_feed(spark, str(tmp_path / "feed.zip"), str(tmp_path / "out"))
    assert materialized_columns == [["feed_start_date"]]
    actual_totals = report.filter("stage = 'clean' AND table_name != 'trips'").select(
        "column_name", "value_total"
    )
    expected_totals = {
        "trip_id": 2,
        "stop_id": 2,
        "stop_sequence": 3,
        "arrival_time": 16,
        "departure_time": 16,
        "zone.id": 1,
    }
    assert_same_rows(actual_totals, [*expected_totals.items(), ("feed_start_date", 10)])


@pytest.mark.parametrize(("trip_count", "files"), [(0, 1), (50, 4), (300, 10)])
def test_sort_partition_count_scales_with_input_size(
    spark, tmp_path, trip_count, files
):
    calls = [
        (f"t{trip}", stop, 1) for trip in range(trip_count) for stop in ("A", "B", None)
    ]
    calls += [(None, "A", 1), (None, "B", 2), *calls[:2]]
    trips = [(f"t{trip}", "R") for trip in range(trip_count)] + [
        ("t0", None),
        (None, "R"),
    ]
    feed = {
        "stop_times": table(spark, "stop_times", calls),
        "trips": table(spark, "trips", trips),
    }
    conf = {
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with override_spark_conf(spark, conf), override_limits(
        spark, {limits.MAX_GROUP_ROWS: 100}
    ):
        segments = feeds.build_store(feed, Store(spark, str(tmp_path)))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert len(segments.inputFiles()) == files
    assert_same_rows(segments, trip_segments(feed["stop_times"], feed["trips"]))
