"""A compact, array-based representation of segments that is cheap to store and re-read.

Segments arrive partitioned by trip, so partial aggregation by stop pair gets less effective as the partition count
grows. Bundling shuffles them by pair once, and later steps process one row per bundle instead of one per ride.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.clock import SECONDS_PER_DAY
from linewise.operators.network import EDGE_KEY
from linewise.runtime.parallel import get_task_count

TIME_ARRAY_COLUMNS = ("leaves", "arrives")

_ID_COLUMNS = [*EDGE_KEY, "route_id", "service_id"]
_BUNDLE_KEY = [*_ID_COLUMNS, "day"]
_SOURCE_COLUMNS = [
    "from_stop_id",
    "to_stop_id",
    "route_id",
    "service_id",
    "start_time_sec",
    "end_time_sec",
]

# Rebalancing coalesces small partitions but also splits large ones, which should only happen for a skewed stop pair.
_PARTITIONS_PER_TASK = 8


def bundle_segments(segments: DataFrame) -> DataFrame:
    """Group segments by stop pair, route, service and ``day``, collecting times into ``leaves`` and ``arrives`` arrays.

    ``day`` is the departure's offset in whole days. It is null for unusable segments, whose duration is unknown or
    negative. A group that spans Arrow batches is split into several rows. Already bundled input is returned unchanged.
    """
    if "leaves" in segments.columns:
        return segments

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bundles = (
                pa.table(batch)
                .group_by(_BUNDLE_KEY, use_threads=False)
                .aggregate([(name, "list") for name in TIME_ARRAY_COLUMNS])
            )
            yield from bundles.rename_columns(
                [*_BUNDLE_KEY, *TIME_ARRAY_COLUMNS]
            ).to_batches()

    departure, arrival = map(F.col, TIME_ARRAY_COLUMNS)
    rides = (
        segments.select(*_SOURCE_COLUMNS)
        .toDF(*_ID_COLUMNS, *TIME_ARRAY_COLUMNS)
        .hint(
            "rebalance",
            _PARTITIONS_PER_TASK * get_task_count(segments.sparkSession),
            *EDGE_KEY,
        )
        .sortWithinPartitions(F.hash(*EDGE_KEY))
        .withColumn(
            "day", F.when(departure <= arrival, F.floor(departure / SECONDS_PER_DAY))
        )
    )
    schema = rides.select(
        *_BUNDLE_KEY, *[F.array(name).alias(name) for name in TIME_ARRAY_COLUMNS]
    ).schema
    return rides.mapInArrow(aggregate_batches, schema.toNullable())


def explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode bundles into one row per segment, with its stops, route, service, times and duration."""
    segments = bundles.select(
        *_ID_COLUMNS, F.inline(F.arrays_zip(*TIME_ARRAY_COLUMNS))
    ).toDF(*_SOURCE_COLUMNS)
    return segments.withColumn(
        "duration_sec", F.col("end_time_sec") - F.col("start_time_sec")
    )
