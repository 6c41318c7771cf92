"""Tests on a six-stop feed with hand-calculated expected results."""

import pytest

from linewise.operators import cleaning, routing
from linewise.operators.graph.router import Router
from linewise.operators.network import build_network
from linewise.operators.segments import trip_segments
from tests.support.compare import assert_same_rows
from tests.support.inputs import table

STOPS = [
    ("A1", "Alder"),
    ("A2", "Birch"),
    ("A3", "Cedar"),
    ("B1", "Cedar East"),
    ("B2", "Dogwood"),
    ("Z", "Island"),
]
TRIPS = [
    ("t1", "R1", "WKD", 1),
    ("t2", "R2", "WKD", 1),
    ("t3", "R3", "SAT", None),
    ("t4", "R3", "SAT", 1),
    ("t5", "R1", "WKD", 0),
    ("t6", "R3", "SAT", 1),
    ("t7", "R1", "WKD", 1),
]
STOP_TIMES = [
    ("t1", "A3", 10, "08:05:00", "08:05:00"),
    ("t1", "A1", 1, "08:00:00", "08:00:00"),
    ("t1", "A2", 2, "08:02:30", "08:03:00"),
    ("t2", "A1", 1, "23:59:00", "23:59:00"),
    ("t2", "A2", 2, "24:01:00", "24:01:00"),
    ("t2", "A3", 3, "24:03:00", "24:03:00"),
    ("t3", "B1", 1, "09:00:00", "09:00:00"),
    ("t3", "B2", 2, "09:02:00", "09:02:00"),
    ("t3", "X", 3, "09:02:00", "09:02:00"),
    ("t4", "B1", 1, "10:00:00", "10:00:00"),
    ("t5", "A3", 1, "11:00:00", "11:00:00"),
    ("t5", "B1", 2, "11:01:00", "11:01:00"),
    ("t6", "B1", 1, "12:00:00", "12:00:00"),
    ("t6", "B2", 2, "13:00:00", "13:00:00"),
    ("t7", "A1", 1, "14:00:00", "14:00:00"),
    ("t7", "A2", 2, "14:02", None),
    ("unknown", "A1", 1, "15:00:00", "15:00:00"),
    ("unknown", "Z", 2, "15:30:00", "15:30:00"),
]
TRANSFERS = [
    ("A3", "B1", 2, 0),
    ("B1", "A3", 2, None),
    ("A2", "A2", 2, 300),
    ("B2", "Q", 2, 90),
    ("X", "B2", 2, 45),
]
ORIGIN_DESTINATION_PAIRS = [
    ("A1", "B2"),
    ("Z", "Z"),
    ("B2", "A1"),
    ("A1", "Q"),
    ("Q", "Q"),
]
REQUESTS = [
    (request_id, None, *od_pair)
    for request_id, od_pair in enumerate(ORIGIN_DESTINATION_PAIRS, start=1)
]


@pytest.fixture(scope="module")
def segments(spark):
    return trip_segments(
        table(spark, "stop_times", STOP_TIMES), table(spark, "trips", TRIPS)
    )


@pytest.fixture(scope="module")
def network(spark, segments):
    return build_network(
        segments, table(spark, "stops", STOPS), table(spark, "transfers", TRANSFERS)
    )


def test_segments_exclude_dwell_time_and_keep_anomalous_durations(segments):
    assert_same_rows(
        segments.select(segments.columns[:6]),
        [
            ("t1", "A1", "A2", 28800, 28950, 150),
            ("t1", "A2", "A3", 28980, 29100, 120),
            ("t2", "A1", "A2", 86340, 86460, 120),
            ("t2", "A2", "A3", 86460, 86580, 120),
            ("t3", "B1", "B2", 32400, 32520, 120),
            ("t3", "B2", "X", 32520, 32520, 0),
            ("t5", "A3", "B1", 39600, 39660, 60),
            ("t6", "B1", "B2", 43200, 46800, 3600),
            ("t7", "A1", "A2", 50400, None, None),
        ],
    )


def test_transfers_override_travel_edges_and_require_two_distinct_known_nodes(network):
    assert_same_rows(
        network.usable_edges,
        [
            ("A1", "A2", 120, "travel", "R2"),
            ("A2", "A3", 120, "travel", "R1"),
            ("A3", "B1", 180, "transfer", None),
            ("B1", "A3", 180, "transfer", None),
            ("B1", "B2", 120, "travel", "R3"),
            ("B2", "X", 0, "travel", "R3"),
            ("X", "B2", 45, "transfer", None),
        ],
    )


def test_routing_returns_ok_no_path_or_unknown_stop_status(spark, network):
    requests = table(spark, "journey_requests", REQUESTS * 2)
    routes = routing.find_fastest_routes(
        requests, network.nodes, Router.over(network.usable_edges)
    )
    assert_same_rows(
        routes.select(
            "request_id", "origin_name", "status", "path", "total_min", "hops"
        ),
        [
            (1, "Alder", "ok", ["A1", "A2", "A3", "B1", "B2"], 9.0, 4),
            (2, "Island", "ok", ["Z"], 0.0, 0),
            (3, "Dogwood", "no_path", None, None, None),
            (4, "Alder", "unknown_stop", None, None, None),
            (5, None, "unknown_stop", None, None, None),
        ],
    )


def test_exactly_ten_percent_missing_is_not_flagged_as_high(spark):
    rows = [("", None, float("nan")), ("NA", None, float("nan"))] + [(" ", 1, 1.0)] * 8
    df = spark.createDataFrame(rows, "`one.tenth` string, nulls int, nans double")
    profile = cleaning.missing_profile(
        {"full": df, "empty": df.select("nulls").limit(0)}
    )
    assert_same_rows(
        profile.select("table_name", "column_name", "missing_pct", "high_missing"),
        [
            ("full", "one.tenth", 10.0, False),
            ("full", "nulls", 20.0, True),
            ("full", "nans", 20.0, True),
            ("empty", "nulls", None, False),
        ],
    )


def test_date_columns_are_inferred_by_name_unless_specified(spark):
    df = spark.createDataFrame(
        [(20240229, "today", "20240301")],
        "End_DATE int, last_updated string, day string",
    )
    assert_same_rows(cleaning.standardize_dates(df), [("2024-02-29", None, "20240301")])
    assert_same_rows(
        cleaning.standardize_dates(df, ["day"]), [(20240229, "today", "2024-03-01")]
    )
