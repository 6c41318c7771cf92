"""Incremental trip segments and stop metrics from a stream of timetable calls (stop times)."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.text import is_missing
from linewise.operators.cleaning import is_high_missing
from linewise.operators.quality import is_unparseable_time
from linewise.operators.segments import CALL_ORDER, trip_segments, with_service_seconds
from linewise.relational.ordering import large_groups
from linewise.runtime import limits
from linewise.sources.keyed_table import KeyedTable
from linewise.sources.store import Store
from linewise.streaming.job import StreamJob
from linewise.streaming.keyed_log import KeyedLog

# Once a batch is this fraction of the call log, a full rebuild costs at most a constant multiple of the batch size.
_REBUILD_THRESHOLD = 0.25


class SegmentUpdater(StreamJob):
    """Incrementally maintains ``trip_segments`` to match a full rebuild, regardless of the order calls arrive in.

    A late-arriving call can belong anywhere in its trip, so calls are stored in a table rather than in per-trip
    state. Each batch recomputes segments only for the affected trips and reads only the historical
    partitions that contain them. A batch that makes up a large fraction of all calls writes a new
    snapshot instead, which avoids the lookups and saves readers from scanning superseded segments.
    """

    def __init__(self, output: Store, trips: DataFrame) -> None:
        super().__init__(output)
        self.trips = trips
        self.calls = KeyedLog(output.section("calls"), "trip_id")
        self.segments = KeyedTable(output.section("trip_segments"), ("trip_id",))

    def transform(self, stream: DataFrame) -> DataFrame:
        """Parse each call's times once, at ingestion."""
        return with_service_seconds(stream).select("trip_id", *CALL_ORDER)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append the calls to the log and replace the segments of the affected trips."""
        new_calls = self.calls.append(batch, batch_id)
        if self.calls.share_of(batch_id) >= _REBUILD_THRESHOLD:
            calls = self.calls.recall_all(new_calls, batch_id)
            all_small = not (
                self._has_much_repeated_trip
                or self.calls.may_exceed(batch_id, self._half_limit)
            )
            self.segments.replace(
                trip_segments(calls, self.trips, all_small=all_small), revision=batch_id
            )
        else:
            affected_trips, calls = self.calls.recall(new_calls, batch_id)
            self.segments.update(
                trip_segments(calls, self.trips),
                cleared=affected_trips,
                revision=batch_id,
            )

    def result(self) -> DataFrame:
        """Return the current segments."""
        return self.segments.read()

    @property
    def _half_limit(self) -> int:
        """Half the group row limit, since a trip's calls and its rows in ``trips`` both count toward its size."""
        return math.ceil(limits.MAX_GROUP_ROWS.of(self.output.spark) / 2)

    @cached_property
    def _has_much_repeated_trip(self) -> bool:
        """Whether ``trips`` has a heavily duplicated trip ID. Cached across batches because ``trips`` is static."""
        return not large_groups(self.trips, ["trip_id"], self._half_limit).isEmpty()


class StopMonitor(StreamJob):
    """Maintains ``stop_activity``: call count, invalid departure time counts, and first and last departure per stop."""

    output_mode = "update"

    def __init__(self, output: Store, stops: DataFrame) -> None:
        super().__init__(output)
        self.listed = stops.select("stop_id", F.lit(True).alias("is_listed"))
        self.activity = KeyedTable(output.section("stop_activity"), ("stop_id",))

    def transform(self, stream: DataFrame) -> DataFrame:
        """Compute running metrics with fixed-size state per stop and partial aggregation before the shuffle."""
        return (
            with_service_seconds(stream.filter(F.isnotnull("stop_id")))
            .groupBy("stop_id")
            .agg(
                F.count("*").alias("call_count"),
                F.count_if(is_missing(F.col("departure_time"))).alias("missing_count"),
                F.count_if(is_unparseable_time("departure_time")).alias(
                    "unreadable_count"
                ),
                F.min("departure_time_sec").alias("first_departure_sec"),
                F.max("departure_time_sec").alias("last_departure_sec"),
            )
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the stops whose metrics changed."""
        stop_metrics = batch.join(self.listed, "stop_id", "left").select(
            "stop_id",
            F.isnotnull("is_listed").alias("is_listed"),
            "call_count",
            "missing_count",
            "unreadable_count",
            is_high_missing("missing_count", "call_count").alias("high_missing"),
            "first_departure_sec",
            "last_departure_sec",
        )
        self.activity.update(stop_metrics, revision=batch_id)

    def result(self) -> DataFrame:
        """Return one row per stop seen so far."""
        return self.activity.read()
