"""Jobs for the ``feed_archives`` table, where each row holds one zipped version of a small feed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import archive_cleaning, archive_feeds
from linewise.operators.archive_feeds import (
    ARCHIVE_KEY,
    archive_segments,
    timetable_versions,
    unpack_tables,
)
from linewise.operators.network import build_network, travel_edges
from linewise.operators.segments import trip_segments, with_service_seconds
from linewise.plans.feed_store import FeedStore
from linewise.relational.combine import union_all
from linewise.runtime.parallel import spread
from linewise.sources.archives import (
    list_archive_tables,
    extract_typed_table,
    unpack_archives,
    unreadable_archives,
)
from linewise.sources.named_files import write_named_files
from linewise.sources.schemas import STORED_TABLES, TIMETABLE_TABLES
from linewise.sources.store import Store
from linewise.sources.tables import read_table

__all__ = [
    "archive_members",
    "archive_missing_profile",
    "archive_stops",
    "clean_feed_archives",
    "clean_with_missing_words",
    "feed_version_changes",
    "load_feed_archives",
    "refresh_feed_store",
    "route_feed_archives",
]

# Common string representations of missing values in spreadsheets, databases and C libraries.
NULL_TOKENS = (
    *("#N/A", "#N/A N/A", "#NA", "<NA>", "N/A", "n/a", "NA"),
    *("NULL", "null", "None"),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

_COLUMN_KEY = ("archive_id", "member", "column_position", "column_name")

# For each table with time values, the column that is summed as its checksum.
_CHECKSUM_COLUMNS = {"stop_times": "arrival_time_sec", "trip_segments": "duration_sec"}


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive member with its size, header and row count, and report unreadable archives."""
    return archive_cleaning.list_members(
        unpack_archives(spread(_read_archives(spark, data_dir)))
    )


def archive_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stops from all archives into one typed table, handling differing schemas and CSV dialects."""
    stops = extract_typed_table(
        unpack_archives(spread(_read_archives(spark, data_dir)), ["stops"]), "stops"
    )
    return stops.select(
        "archive_id", "stop_id", "stop_name", "stop_lat", "stop_lon", "stop_desc"
    )


def archive_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values (empty or absent fields) per archive, table and column."""
    profile = archive_cleaning.profile_columns(
        unpack_archives(spread(_read_archives(spark, data_dir)))
    )
    return _select_missing_value_stats(profile.filter(F.col("status") == "table"))


def clean_feed_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_words: Collection[str] = (),
) -> DataFrame:
    """Write each archive's tables as CSV with ISO dates and return a per-table cleaning report.

    CSV files are written to ``cleaned/<archive_id>/``, missing percentages for sparse columns to ``high_missing``
    and the returned rows to ``report``. Empty members and unreadable archives are reported without failing the job.
    """
    return _clean_archives(
        _read_archives(spark, data_dir), Store.at(spark, output_dir), missing_words
    )[1]


def clean_with_missing_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_words: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Clean all archives, treating null tokens such as NA as missing, and report the impact on each column.

    ``NA`` can also be a valid ID, so check ``word_count`` before relying on the files. Writes the same outputs
    as ``clean_feed_archives``.
    """
    profile, _ = _clean_archives(
        _read_archives(spark, data_dir), Store.at(spark, output_dir), missing_words
    )
    missing_after = (F.col("missing_count") + F.col("dates_lost")).alias(
        "missing_after"
    )
    table_profiles = profile.filter(F.col("status") == "table")
    return table_profiles.select(
        *_COLUMN_KEY, "word_count", "missing_pct", "high_missing", missing_after
    )


def load_feed_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each archive's typed tables and trip segments, and return their row counts and checksums.

    Every row includes its ``archive_id``. Missing and corrupt archives are listed in ``unreadable_archives``.
    """
    store = Store.at(spark, output_dir)
    chunks = unpack_tables(_read_archives(spark, data_dir), STORED_TABLES)
    tables = {name: extract_typed_table(chunks, name) for name in STORED_TABLES}
    tables["stop_times"] = with_service_seconds(tables["stop_times"])
    available = list_archive_tables(chunks)
    derived = archive_feeds.filter_complete_timetables(available).withColumn(
        "table_name", F.lit("trip_segments")
    )
    stored = store.write_all(
        {
            **tables,
            "archive_tables": union_all([available, derived]),
            "unreadable_archives": unreadable_archives(chunks),
        }
    )
    segments = trip_segments(stored["stop_times"], stored["trips"], ARCHIVE_KEY)
    stored["trip_segments"] = store.write("trip_segments", segments)

    def select_checksum_inputs(name: str) -> DataFrame:
        checksum_cols = (
            [F.col(_CHECKSUM_COLUMNS[name]).alias("seconds")]
            if name in _CHECKSUM_COLUMNS
            else []
        )
        return stored[name].select(
            "archive_id", F.lit(name).alias("table_name"), *checksum_cols
        )

    table_stats = (
        union_all(map(select_checksum_inputs, [*tables, "trip_segments"]))
        .groupBy("archive_id", "table_name")
        .agg(F.count("*").alias("row_count"), F.sum("seconds").alias("total_sec"))
    )
    return (
        stored["archive_tables"]
        .join(table_stats, ["archive_id", "table_name"], "left")
        .fillna({"row_count": 0})
    )


def route_feed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a network per archive and summarise its all-pairs shortest paths by travel time."""
    archives = _read_archives(spark, data_dir)
    chunks = unpack_tables(archives, (*TIMETABLE_TABLES, "stops", "transfers"))
    stops = extract_typed_table(chunks, "stops")
    transfers = extract_typed_table(chunks, "transfers")
    network = build_network(archive_segments(chunks), stops, transfers, ARCHIVE_KEY)
    return archive_feeds.network_summaries(
        timetable_versions(archives, chunks), network
    )


def feed_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive feed versions, returning added edges, removed edges and travel time changes."""
    archives = _read_archives(spark, data_dir)
    chunks = unpack_tables(archives, TIMETABLE_TABLES)
    edges = travel_edges(archive_segments(chunks), ARCHIVE_KEY)
    return archive_feeds.version_changes(timetable_versions(archives, chunks), edges)


def refresh_feed_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Upsert the archives into the feed store and return a summary of its contents.

    The backlog is applied in arrival order in ``runs`` batches, so a failure loses only the batch in progress.
    """
    feed_store = FeedStore(Store.at(spark, output_dir))
    archives = _read_archives(spark, data_dir)
    for boundary in archives.approxQuantile(
        "archive_id", [run / runs for run in range(1, runs)], 0.01
    ):
        feed_store.apply(archives.filter(F.col("archive_id") <= int(boundary)))
        archives = archives.filter(F.col("archive_id") > int(boundary))
    feed_store.apply(archives)
    return feed_store.contents()


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_archives")


def _clean_archives(
    archives: DataFrame, output: Store, missing_words: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Write and profile the cleaned files in a single pass, returning the column profile and the stored report."""
    chunks = archive_cleaning.nullify_missing_words(
        unpack_archives(spread(archives)), missing_words
    )
    manifest = write_named_files(
        archive_cleaning.cleaned_text(chunks), output, "cleaned"
    )
    profile = archive_cleaning.merge_profiles(manifest)
    reports = {
        "high_missing": _select_missing_value_stats(profile.filter("high_missing")),
        "report": archive_cleaning.cleaning_report(profile),
    }
    return profile, output.write_all(reports)["report"]


def _select_missing_value_stats(profile: DataFrame) -> DataFrame:
    return profile.select(*_COLUMN_KEY, "missing_count", "missing_pct", "high_missing")
