"""Tests for the optimizations that keep earliest-arrival search cheap on large feeds. All timetables are synthetic."""

from itertools import groupby

import pyarrow as pa
import pytest
from linewise.operators.graph.in_cell import LINK, SEED, TARGET, iter_search_blocks
from linewise.operators.journeys import board_scan
from linewise.operators.journeys.bundles import bundle_segments, explode_bundles
from linewise.plans.inputs import load_segments
from tests.support.compare import assert_same_rows
from tests.support.inputs import format_gtfs_time, write_tables


def write_rides_feed(folder, rides, requests):
    """Write a feed with one trip per ``(service, src, dst, departure, arrival)`` ride. All services run on one Monday."""
    tables = {
        "stop_times": [
            (
                f"T{index}",
                stop,
                sequence,
                format_gtfs_time(time),
                format_gtfs_time(time),
            )
            for index, (_, src, dst, departure, arrival) in enumerate(rides)
            for sequence, (stop, time) in enumerate([(src, departure), (dst, arrival)])
        ],
        "trips": [(f"T{index}", "R", ride[0]) for index, ride in enumerate(rides)],
        "calendar_dates": [
            (service, "20240226", 1) for service in {ride[0] for ride in rides}
        ],
        "journey_requests": [
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
    }
    return write_tables(folder, tables)


def test_bundling_preserves_segments_and_reduces_row_count(spark, dirty_dir):
    segments_df = load_segments(spark, dirty_dir)
    restored_df = explode_bundles(bundle_segments(segments_df))
    assert_same_rows(
        restored_df,
        [tuple(row) for row in segments_df.select(restored_df.columns).collect()],
    )
    assert bundle_segments(segments_df).count() < segments_df.count()


@pytest.mark.parametrize("slots", [1, 1000])
def test_batched_service_days_use_only_their_own_trips(monkeypatch, slots):
    monkeypatch.setattr(board_scan, "_SLOTS_AT_ONCE", slots)
    links = [
        ("B", "C", None, [40, 900], [50, 910], ["mon", "tue", "sat", "sun"]),
        ("A", "B", None, [10], [20], ["mon", "tue"]),
        ("A", "B", None, [10], [950], ["sat"]),
        ("A", "B", 300, None, None, None),
    ]
    link_columns = ("src", "dst", "weight", "leaves", "arrives", "layers")
    null_row = dict.fromkeys([*link_columns, "layer", "search", "node", "arrival_sec"])
    rows = [
        {**null_row, "role": LINK, **dict(zip(link_columns, link, strict=True))}
        for link in links
    ]
    for day in ("mon", "tue", "sat", "sun", "holiday"):
        rows.append(
            {
                **null_row,
                "role": SEED,
                "layer": day,
                "search": "1",
                "node": "A",
                "arrival_sec": 0,
            }
        )
        rows.append(
            {**null_row, "role": TARGET, "layer": day, "search": "1", "node": "C"}
        )
    (block,) = iter_search_blocks(pa.Table.from_pylist(rows), layers_at_once=True)
    arrivals = [
        (label["layer"], label["arrival_sec"])
        for label in board_scan.scan_departure_boards(block).to_pylist()
    ]
    assert sorted(arrivals) == [("mon", 50), ("sat", 910), ("sun", 910), ("tue", 50)]
