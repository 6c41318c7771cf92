"""Helpers that run a small network through the code paths for networks too large for a single task."""

from contextlib import contextmanager
from itertools import product
from unittest.mock import patch

from linewise.operators.graph import router
from linewise.operators.graph.cutting import cut_edges
from linewise.runtime import limits
from tests.support.inputs import (
    format_gtfs_time,
    override_limits,
    monday_timestamp,
    write_tables,
)

# trip_id -> (stops, departure hour, seconds between consecutive stops)
_TRIPS = {
    "early": ("ABCD", 7, 120),
    "slow": ("ABCDA", 12, 200),
    "branch": ("BEFD", 8, 60),
    "late": ("DFEB", 17, 90),
}


def write_loop_feed(folder):
    """Write a feed with two lines that diverge and rejoin, transfers, two updates and requests for all stop pairs."""
    stop_times = [
        (
            trip_id,
            stop,
            sequence,
            *[format_gtfs_time(3600 * hour + segment_sec * sequence)] * 2,
        )
        for trip_id, (stops, hour, segment_sec) in _TRIPS.items()
        for sequence, stop in enumerate(stops)
    ]
    tables = {
        "stop_times": stop_times,
        "trips": [
            (trip_id, stops[:2], "daily", 0)
            for trip_id, (stops, _, _) in _TRIPS.items()
        ],
        "stops": [
            (stop, stop, None, None, int(stop == "S"), "S" if stop in "CF" else None)
            for stop in "ABCDEFS"
        ],
        "transfers": [("A", "E", 2, 100), ("S", "S", 2, 30), ("F", "C", 2, 30)],
        "stop_time_updates": [
            (1, monday_timestamp(), "delete", "late", 1),
            (2, monday_timestamp(), "upsert", "early", 3, "D", "7:04:10"),
        ],
        "journey_requests": [
            (request_id, monday_timestamp(), *pair)
            for request_id, pair in enumerate(product("ABCDEF", repeat=2))
        ],
    }
    return write_tables(folder, tables)


@contextmanager
def force_small_cells(spark):
    """Limit cells to about half of each network's edges, and assert that every partitioned graph has through cells."""
    partitioned_graphs = []

    def bisect_graph(edges):
        with override_limits(spark, {limits.MAX_CELL_EDGES: edges.count() // 2 + 1}):
            partitioned_graphs.append(cut_edges(edges))
        return partitioned_graphs[-1]

    with patch.object(router, "cut_edges", bisect_graph):
        yield
    assert partitioned_graphs and all(
        graph.has_through_cells for graph in partitioned_graphs
    )
