"""Tests that skewed keys are split into bounded partitions without changing the results."""

import random

import pytest
from pyspark.sql import functions as F

from linewise.cli import BATCH_JOBS
from linewise.operators import direct_rides
from linewise.operators.requests import (
    count_requests_by_pair,
    with_request_column_names,
)
from linewise.plans import feeds_sql, journeys_sql, quality_sql, service_sql
from linewise.plans.inputs import read_calls, read_requests
from linewise.relational.combine import salted_join
from linewise.relational.ordering import RunningTotal, along, lead, lag, row_number
from linewise.runtime import limits
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.dirty_feed import make_dirty_tables
from tests.support.inputs import override_limits, write_tables


@pytest.fixture(scope="module")
def giant_trip_dir(tmp_path_factory):
    """Write the dirty feed with a third of its stop times reassigned to one trip, plus 100 copies of one row."""
    tables = make_dirty_tables(seed=3)
    calls = [
        call if n % 3 else ("t1", call[1], n // 9 - 20, *call[3:])
        for n, call in enumerate(tables["stop_times"])
    ]
    calls += [("t2", "HUB", 1, "08:00:00", "08:00:00")] * 100
    return write_tables(
        tmp_path_factory.mktemp("giant"), {**tables, "stop_times": calls}
    )


def test_range_partitioned_window_matches_unsplit_window(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaab"), n, rng.choice([None] * 9 + [n]), n % 3)
        for n in range(200)
    ]
    rows += [
        ("a", None, 1, 1),
        (None, 1, 1, 1),
        ("small", 1, None, 1),
        ("small", 2, 5, 1),
    ] + [("copies", 0, 7, 2)] * 50
    df = spark.createDataFrame(rows, "key string, step int, value int, size int")
    window_columns = {
        "next": lead("value"),
        "last": lag("value"),
        "next_known": lead("value", skip_nulls=True),
        "last_known": lag("value", skip_nulls=True),
        "number": row_number(),
        "filled": RunningTotal("size"),
    }
    unsplit_df = along(df, ["key"], ["step"], window_columns)
    with override_limits(spark, {limits.MAX_GROUP_ROWS: 20}):
        range_partitioned_df = along(df, ["key"], ["step"], window_columns)
    assert not unsplit_df.inputFiles()
    assert len(range_partitioned_df.inputFiles()) > 250 / 20
    assert_same_rows(range_partitioned_df, unsplit_df)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        ("build_trip_segments", feeds_sql.TRIP_SEGMENTS),
        ("interpolate_call_times", quality_sql.INTERPOLATED_TIMES),
        ("trip_summaries", service_sql.TRIP_SUMMARIES),
        ("transfer_waits", service_sql.TRANSFER_WAITS),
    ],
    ids=["segments", "interpolation", "summaries", "waits"],
)
def test_skewed_trip_is_split_without_changing_results(
    spark, giant_trip_dir, job, statement
):
    with override_limits(spark, {limits.MAX_GROUP_ROWS: 40}):
        assert_matches_sql(
            BATCH_JOBS[job](spark, giant_trip_dir), giant_trip_dir, statement
        )


def test_sort_based_direct_rides_match_sql_for_long_trips(spark, giant_trip_dir):
    pairs = count_requests_by_pair(read_requests(spark, giant_trip_dir))
    rides = direct_rides.direct_rides(
        read_calls(spark, giant_trip_dir), pairs, long_trip_calls=4
    )
    assert_matches_sql(
        with_request_column_names(rides), giant_trip_dir, journeys_sql.DIRECT_RIDE_TIMES
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left = spark.range(40).select(F.lit("hot").alias("key"), F.col("id").alias("a"))
    right = spark.range(60).select(F.lit("hot").alias("key"), F.col("id").alias("b"))
    with override_limits(spark, {limits.JOIN_SLICE_ROWS: 5}):
        joined = salted_join(left, right, ["key"], spread_by="b")
    assert_same_rows(joined, [("hot", a, b) for a in range(40) for b in range(60)])
    assert joined.select(F.spark_partition_id()).distinct().count() > 1
