"""Store for the latest tables of multiple feeds, updated incrementally from new archives."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.archive_feeds import (
    VERSION_ORDER,
    filter_complete_timetables,
    unpack_tables,
)
from linewise.operators.segments import trip_segments, with_service_seconds
from linewise.relational.combine import union_all
from linewise.runtime.parallel import run_concurrently
from linewise.runtime.scratch import materialize_measured
from linewise.sources.archives import list_archive_tables, extract_typed_table
from linewise.sources.keyed_table import KeyedTable
from linewise.sources.schemas import STORED_TABLES, TIMETABLE_TABLES
from linewise.sources.store import Store

_FEED_TABLE_KEY = ["feed_name", "table_name"]


@dataclass(frozen=True)
class FeedStore:
    """Stores each feed table from the latest archive that contains it, along with the derived trip segments.

    A run writes one revision of every table, then commits by updating the sources table. Readers see only
    committed revisions, so an interrupted run has no visible effect and the next run overwrites its partial output.
    """

    store: Store

    def apply(self, archives: DataFrame) -> None:
        """Upsert tables from archives in any order, ignoring versions already applied or older than those stored."""
        revision = self._sources.next_revision()
        chunks = unpack_tables(archives, STORED_TABLES)
        updates, count = materialize_measured(
            self._winning_offers(
                list_archive_tables(chunks).join(archives, "archive_id")
            )
        )
        if count == 0 and revision > 0:
            return

        def upsert_table(name: str) -> None:
            sources = updates.filter(F.col("table_name") == name).select(
                "archive_id", "feed_name"
            )
            df = extract_typed_table(
                chunks.join(sources, "archive_id", "left_semi"), name
            ).join(sources, "archive_id")
            self._table(name).update(
                with_service_seconds(df) if name == "stop_times" else df,
                sources,
                revision,
            )

        run_concurrently(self.store.spark, upsert_table, STORED_TABLES)
        changed_feeds = updates.filter(
            F.col("table_name").isin(*TIMETABLE_TABLES)
        ).select("feed_name")
        timetable_dfs = [
            self._table(name).read(before=revision + 1) for name in TIMETABLE_TABLES
        ]
        segments = trip_segments(
            *[df.join(changed_feeds, "feed_name", "left_semi") for df in timetable_dfs],
            ["feed_name"],
        )
        self._table("trip_segments").update(segments, changed_feeds, revision)
        self._sources.update(updates, revision=revision)

    def read(self, name: str) -> DataFrame:
        """Read a table for all feeds as of the latest committed revision."""
        return self._table(name).read(self._sources.next_revision())

    def contents(self) -> DataFrame:
        """Return one row per feed and table with its source archive, if any, and its ``row_count``."""
        sources = self._sources.read().select(*_FEED_TABLE_KEY, "archive_id")
        derived = filter_complete_timetables(sources, "feed_name").withColumn(
            "table_name", F.lit("trip_segments")
        )
        tables = run_concurrently(
            self.store.spark, self.read, [*STORED_TABLES, "trip_segments"]
        )
        rows = union_all(
            table.select("feed_name", F.lit(name).alias("table_name"))
            for name, table in tables.items()
        )
        counts = rows.groupBy(*_FEED_TABLE_KEY).agg(F.count("*").alias("row_count"))
        return (
            union_all([sources, derived])
            .join(counts, _FEED_TABLE_KEY, "left")
            .fillna({"row_count": 0})
        )

    def _winning_offers(self, candidates: DataFrame) -> DataFrame:
        latest_versions = candidates.groupBy(*_FEED_TABLE_KEY).agg(
            F.max(F.struct(*VERSION_ORDER)).alias("offered")
        )
        if self._sources.exists():
            stored_versions = self._sources.read().select(
                *_FEED_TABLE_KEY, F.struct(*VERSION_ORDER).alias("stored")
            )
            is_newer = F.isnull("stored") | (F.col("offered") > F.col("stored"))
            latest_versions = latest_versions.join(
                stored_versions, _FEED_TABLE_KEY, "left"
            ).filter(is_newer)
        return latest_versions.select(*_FEED_TABLE_KEY, "offered.*")

    @property
    def _sources(self) -> KeyedTable:
        return KeyedTable(self.store.section("sources"), tuple(_FEED_TABLE_KEY))

    def _table(self, name: str) -> KeyedTable:
        return KeyedTable(self.store.section(name), ("feed_name",))
