"""Tests for aggregating rides into departure boards for earliest-arrival search. All rides are synthetic."""

import re

from linewise.functions.clock import SECONDS_PER_DAY
from linewise.operators.journeys.earliest_arrival import _build_departure_boards
from linewise.operators.network import travel_edges
from linewise.runtime.scratch import materialize


def rides(spark, destination, count):
    """Build rides that cycle through three departure times and have strictly increasing durations."""
    id_exprs = [
        "'A' from_stop_id",
        f"'{destination}' to_stop_id",
        "'R' route_id",
        "'S' service_id",
    ]
    return spark.range(count).selectExpr(
        *id_exprs,
        "id % 3 start_time_sec",
        "id % 3 + id end_time_sec",
        "id duration_sec",
    )


def build_departure_boards(spark, segments):
    layers = materialize(
        spark.range(1).selectExpr("'S' service_id", "array('2024-02-26') layers")
    )
    return _build_departure_boards(
        materialize(segments), travel_edges(segments), layers
    )


def test_unskewed_rides_are_shuffled_once(spark, capsys):
    build_departure_boards(spark, rides(spark, "B", 100)).explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )


def test_skewed_stop_pair_keeps_fastest_ride_per_departure_second(spark):
    boards = build_departure_boards(
        spark, rides(spark, "B", SECONDS_PER_DAY + 1).union(rides(spark, "C", 4))
    ).collect()
    times_by_dst = {
        board.dst: sorted(zip(board.leaves, board.arrives, strict=True))
        for board in boards
    }
    assert times_by_dst == {
        "B": [(0, 0), (1, 2), (2, 4)],
        "C": [(0, 0), (0, 3), (1, 2), (2, 4)],
    }
