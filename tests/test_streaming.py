"""Streaming recovery tests: each job fails after writing a batch but before Spark commits it, then restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linewise.operators.network import build_network
from linewise.operators.segments import trip_segments
from linewise.relational import ordering
from linewise.runtime import limits
from linewise.sources.store import Store
from linewise.streaming.archives import ArchiveLoader
from linewise.streaming.calls import SegmentUpdater, StopMonitor
from linewise.streaming.job import read_stream
from linewise.streaming.keyed_log import KeyedLog
from linewise.streaming.requests import DemandCounter, RouteRequestProcessor
from linewise.streaming.updates import CorrectionTracker
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.dirty_feed import make_dirty_tables
from tests.support.inputs import (
    make_arrow_table,
    override_limits,
    monday_timestamp,
    table,
)
from tests.support.plain_archives import get_reference_archive_jobs

INITIAL_STOP_TIMES = [
    ("t", "A", 1, "8:00:00", "8:00:00"),
    ("t", "C", 3, "8:05:00", ""),
    ("u", "A", 1),
    ("u", "B", 2),
]
LATE_STOP_TIMES = [
    ("t", "B", 2, "8:02:00", "8:03:00"),
    ("x", "A", 1, None, "tbd"),
    ("x", None, 2),
]
TRIPS = [("t", "R"), ("u", "R")]
STOPS = [("A", None, None, None, 0, "S"), ("B", None, None, None, 0, "S"), ("Z",)]


@pytest.fixture
def output(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Run a job on two batches, replaying the second after a failure, and return its result after each."""

    def run(job, table_name, first_batch, second_batch):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        stream = read_stream(spark, str(landing_dir), table_name)
        original_store_batch = job.store_batch
        pq.write_table(
            make_arrow_table(table_name, first_batch), landing_dir / "first.parquet"
        )
        initial_rows = collect_rows(job.catch_up(stream))

        def store_then_fail(batch, batch_id):
            original_store_batch(batch, batch_id)
            raise RuntimeError("stopped by the test")

        pq.write_table(
            make_arrow_table(table_name, second_batch), landing_dir / "second.parquet"
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(job, "store_batch", store_then_fail)
            job.catch_up(stream)
        return initial_rows, collect_rows(job.catch_up(stream))

    return run


def test_late_stop_time_splits_existing_segment(spark, output, follow):
    job = SegmentUpdater(output, table(spark, "trips", TRIPS))
    initial_rows, final_rows = follow(
        job, "stop_times", INITIAL_STOP_TIMES, LATE_STOP_TIMES
    )
    assert_same_rows(
        [(*row[:3], row[5]) for row in initial_rows],
        [("t", "A", "C", 300), ("u", "A", "B", None)],
    )
    expected = [("t", "A", "B", 120), ("t", "B", "C", 120), ("u", "A", "B", None)]
    assert_same_rows([(*row[:3], row[5]) for row in final_rows], expected)


@pytest.mark.parametrize(
    ("other_calls", "kind"), [(0, "snapshot"), (20_000, "changes")]
)
def test_rebuilds_segments_only_when_batch_is_large_fraction_of_stop_times(
    spark, output, follow, other_calls, kind
):
    trips = table(spark, "trips", [*TRIPS, ("v0", "R")])
    first_batch = [
        *INITIAL_STOP_TIMES,
        *[(f"v{i % 500}", f"stop {i}", i) for i in range(other_calls)],
    ]
    _, final_rows = follow(
        SegmentUpdater(output, trips), "stop_times", first_batch, LATE_STOP_TIMES
    )
    assert_same_rows(
        final_rows,
        trip_segments(table(spark, "stop_times", first_batch + LATE_STOP_TIMES), trips),
    )
    assert output.has(f"trip_segments/0000000001-{kind}")


@pytest.mark.parametrize(
    ("calls_per_batch", "listings", "is_large"),
    [(2, 2, False), (15, 1, True), (2, 30, True)],
)
def test_rebuild_scans_for_large_trips_only_when_group_limit_may_be_exceeded(
    spark, output, monkeypatch, calls_per_batch, listings, is_large
):
    scans = []
    original_large_groups = ordering.large_groups

    def large_groups_spy(df, *args):
        scans.append((df.count() > 0, original_large_groups(df, *args).count() > 0))
        return original_large_groups(df, *args)

    dirty_stop_times = [
        (None, "A", 1),
        ("u", None, 1),
        ("u", "B", 2, "", "tbd"),
        ("unlisted", "A", 1),
    ]
    stop_times = [
        *dirty_stop_times,
        *[("t", f"stop {i}", i) for i in range(calls_per_batch)],
    ]
    trips = table(spark, "trips", [("u", None), (None, "R"), *[("t", "R")] * listings])
    job = SegmentUpdater(output, trips)
    expected = collect_rows(
        trip_segments(table(spark, "stop_times", stop_times * 2), trips)
    )
    monkeypatch.setattr(ordering, "large_groups", large_groups_spy)
    with override_limits(spark, {limits.MAX_GROUP_ROWS: 20}):
        for batch_id in range(2):
            job.store_batch(
                job.transform(table(spark, "stop_times", stop_times)), batch_id
            )
    assert scans[-1] == (is_large, is_large)
    assert_same_rows(job.result(), expected)


def test_index_detects_key_exceeding_limit_across_batches(spark, output):
    log = KeyedLog(output, "key", buckets=2, fan_in=2)
    for batch_id, keys in enumerate([[1, 1, 2], [], [1, 1, *[None] * 9]]):
        log.append(spark.createDataFrame([(key,) for key in keys], "key int"), batch_id)
    assert log.may_exceed(2, 3) and not log.may_exceed(2, 6)
    output.write(
        "index/3",
        spark.createDataFrame([(1, 2, 0)], "key int, batch_id long, bucket long"),
        "bucket",
    )
    assert log.may_exceed(2, 6)


def test_small_late_batch_prunes_partitions_by_key(spark, output):
    log = KeyedLog(output, "key", buckets=4, fan_in=2)
    for batch_id, keys in enumerate(
        [range(40), range(40, 80), range(0), range(80, 120), range(40)]
    ):
        log.append_and_recall(
            spark.createDataFrame(
                [(key, batch_id) for key in keys], "key int, came int"
            ),
            batch_id,
        )
    _, history_df = log.append_and_recall(
        spark.createDataFrame([(7, 5)], "key int, came int"), 5
    )
    assert_same_rows(history_df, [(7, 0), (7, 4), (7, 5)])
    assert len(history_df.inputFiles()) == 3


def test_stop_activity_counts_each_stop_time_exactly_once(spark, output, follow):
    _, final_rows = follow(
        StopMonitor(output, table(spark, "stops", STOPS)),
        "stop_times",
        INITIAL_STOP_TIMES,
        LATE_STOP_TIMES,
    )
    assert_same_rows(
        final_rows,
        [
            ("A", True, 3, 1, 1, True, 28800, 28800),
            ("B", True, 2, 1, 0, True, 28980, 28980),
            ("C", False, 1, 1, 0, True, None, None),
        ],
    )


def test_late_upsert_does_not_restore_deleted_stop_time(output, follow):
    delete_event = (1, monday_timestamp(hours=5), "delete", "t", 1, "ignored")
    invalid_event = (2, monday_timestamp(), "UPSERT", "t", 1)
    first_batch = [
        delete_event,
        invalid_event,
        (3, monday_timestamp(), "upsert", "t", 2, "old"),
    ]
    second_batch = [
        delete_event,
        invalid_event,
        (4, monday_timestamp(), "upsert", "t", 1, "late"),
        (5, monday_timestamp(), "upsert", "t", 2, "new"),
    ]
    job = CorrectionTracker(output)
    _, final_rows = follow(job, "stop_time_updates", first_batch, second_batch)
    tombstone = ("t", 1, 1, monday_timestamp(hours=5), True, None, None, None, 2)
    assert_same_rows(
        final_rows,
        [tombstone, ("t", 2, 5, monday_timestamp(), False, "new", None, None, 2)],
    )
    assert_same_rows(job.quarantine.read().select("update_id"), [(2,)])


def test_each_request_is_processed_exactly_once(spark, output, follow):
    segments = trip_segments(
        table(spark, "stop_times", INITIAL_STOP_TIMES + LATE_STOP_TIMES),
        table(spark, "trips", TRIPS),
    )
    job = RouteRequestProcessor(
        output,
        build_network(
            segments, table(spark, "stops", STOPS), table(spark, "transfers", [])
        ),
    )
    requests = [(1, None, "A", "C"), (2, monday_timestamp(), "C", "A")]
    _, final_rows = follow(
        job,
        "journey_requests",
        requests * 2,
        [requests[0], (3, monday_timestamp(), "A", "a")],
    )
    unrouted_rows = [
        (2, monday_timestamp(), "no_path", None, None),
        (3, monday_timestamp(), "unknown_stop", None, None),
    ]
    expected = [(1, None, "ok", 240, 2), *unrouted_rows]
    assert_same_rows(final_rows, expected)


def test_demand_counts_distinct_requests_and_destinations_including_late_data(
    spark, output, follow
):
    first_batch = [
        (1, monday_timestamp(minutes=59), "A", "2"),
        (2, monday_timestamp(days=6), "Z", None),
        (3, None, "A", "Z"),
    ]
    second_batch = [
        first_batch[0],
        (4, monday_timestamp(), "B", "2"),
        (5, monday_timestamp(), "A", "1"),
        (6, monday_timestamp(), "unlisted", "Z"),
    ]
    _, final_rows = follow(
        DemandCounter(output, table(spark, "stops", STOPS)),
        "journey_requests",
        first_batch,
        second_batch,
    )
    assert_same_rows(
        final_rows,
        [("S", monday_timestamp(), 3, 2), ("Z", monday_timestamp(days=6), 1, 0)],
    )


def test_archives_load_exactly_once_and_late_older_archive_is_not_current(
    dirty_dir, output, follow
):
    archives = make_dirty_tables(seed=7)["feed_archives"]
    job = ArchiveLoader(output)
    reference = get_reference_archive_jobs(dirty_dir)
    _, final_rows = follow(job, "feed_archives", archives[1::2], archives[::2])
    assert_same_rows(final_rows, reference.feed_status())
    assert job.segments.read().count() == sum(
        len(archive.segments() or ()) for archive in reference.archives
    )
    expected_unreadable = [
        (archive.archive_id, archive.problem)
        for archive in reference.archives
        if archive.problem
    ]
    assert_same_rows(job.unreadable.read(), expected_unreadable)
