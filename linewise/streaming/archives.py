"""Streaming ingestion of zipped feed archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.archive_feeds import (
    archive_segments,
    filter_complete_timetables,
    unpack_tables,
)
from linewise.sources.archives import list_archive_tables, unreadable_archives
from linewise.sources.keyed_table import KeyedTable
from linewise.sources.schemas import TIMETABLE_TABLES
from linewise.sources.store import Store
from linewise.streaming.job import BatchLog, StreamJob

_CURRENT_ARCHIVE_COLUMNS = ("published_at", "current_archive_id", "segment_count")


class ArchiveLoader(StreamJob):
    """Stores segments from readable archives, logs unreadable archives, and maintains one status row per feed.

    A feed's current archive is its latest readable one, so a late-arriving older archive only changes the status counts.
    """

    def __init__(self, output: Store) -> None:
        super().__init__(output)
        self.segments = BatchLog(output.section("trip_segments"))
        self.unreadable = BatchLog(output.section("unreadable_archives"))
        self.status = KeyedTable(output.section("feed_status"), ("feed_name",))

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Unpack the batch's archives once, store the results, and upsert the status of the affected feeds."""
        chunks = unpack_tables(batch, TIMETABLE_TABLES)
        segments = self.segments.append(archive_segments(chunks), batch_id)
        unreadable = self.unreadable.append(unreadable_archives(chunks), batch_id)

        segment_counts = segments.groupBy("archive_id").agg(
            F.count("*").alias("segment_count")
        )
        segment_counts = (
            filter_complete_timetables(list_archive_tables(chunks))
            .join(segment_counts, "archive_id", "left")
            .fillna(0)
        )
        is_readable = F.isnull("status")
        statuses = (
            batch.join(unreadable, "archive_id", "left")
            .join(segment_counts, "archive_id", "left")
            .select(
                "feed_name",
                F.lit(1).alias("archive_count"),
                (~is_readable).cast("int").alias("unreadable_count"),
                F.when(is_readable, F.col("archive_id")).alias("current_archive_id"),
                "published_at",
                "segment_count",
            )
        )
        if self.status.exists(before=batch_id):
            statuses = statuses.unionByName(
                self.status.read(before=batch_id).join(batch, "feed_name", "left_semi")
            )
        self.status.update(_merge_statuses(statuses), revision=batch_id)

    def result(self) -> DataFrame:
        """Return one status row per feed."""
        return self.status.read()


def _merge_statuses(statuses: DataFrame) -> DataFrame:
    """Aggregate status rows by feed. The result is independent of row order and batch boundaries."""
    latest_archive = F.max(
        F.when(F.isnotnull("current_archive_id"), F.struct(*_CURRENT_ARCHIVE_COLUMNS))
    )
    return statuses.groupBy("feed_name").agg(
        F.sum("archive_count").alias("archive_count"),
        F.sum("unreadable_count").alias("unreadable_count"),
        *[
            latest_archive[name].alias(name)
            for name in ("current_archive_id", "published_at", "segment_count")
        ],
    )
