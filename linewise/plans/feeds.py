"""Jobs that clean a single large feed and load it into the timetable store."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linewise.functions.dates import DATE_MARKER
from linewise.functions.text import col_by_name
from linewise.operators import cleaning
from linewise.operators.segments import preview, trip_segments, with_service_seconds
from linewise.plans.inputs import read_calls, load_segments
from linewise.relational.combine import create_small_dataframe, union_all
from linewise.runtime.parallel import run_concurrently, spread
from linewise.runtime.scratch import materialize
from linewise.runtime.session import scaled_shuffle_partitions
from linewise.sources.csv_feed import read_cleaned, read_feed, write_cleaned
from linewise.sources.schemas import STORED_TABLES, get_schema_ddl
from linewise.sources.store import MissingTableError, Store
from linewise.sources.tables import read_parquet_feed, with_declared_columns

__all__ = [
    "build_trip_segments",
    "clean_feed_tables",
    "high_missing_columns",
    "ingest_feed",
    "load_csv_feed",
    "segment_preview",
    "standardize_calendar_dates",
    "stop_time_seconds",
]

log = logging.getLogger(__name__)


def clean_feed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the feed, convert dates to ISO format and write each table as cleaned CSV."""
    return clean_feed(read_parquet_feed(spark, data_dir), Store.at(spark, output_dir))


def high_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's columns with more than 10% missing values, without writing any output."""
    profile = cleaning.missing_profile(read_parquet_feed(spark, data_dir))
    return cleaning.high_missing(profile).drop("high_missing")


def standardize_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date in the two calendar tables with its ISO value, which is null if parsing fails."""
    return cleaning.date_conversions(
        read_parquet_feed(spark, data_dir, ["calendar", "calendar_dates"]), "service_id"
    )


def stop_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop times with arrivals and departures in service-day seconds, which may exceed 24 hours."""
    return with_service_seconds(read_calls(spark, data_dir))


def build_trip_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the timetable store used for routing and training, and return its stop-to-stop segments."""
    return build_store(
        read_parquet_feed(spark, data_dir, STORED_TABLES), Store.at(spark, output_dir)
    )


def segment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five segments as a sanity check that the feed's stop times and trips are consistent."""
    return preview(load_segments(spark, data_dir))


def load_csv_feed(
    spark: SparkSession,
    feed_path: str,
    output_dir: str | None = None,
    missing_words: Collection[str] = (),
) -> DataFrame:
    """Load a directory or ZIP of CSV files with headers into typed tables, and return column statistics."""
    feed = read_feed(spark, feed_path, missing_words)
    if feed.keys().isdisjoint(STORED_TABLES):
        raise MissingTableError(
            f"The feed at {feed_path} has none of the tables {', '.join(STORED_TABLES)}"
        )
    return cleaning.column_statistics(
        store_tables(feed, Store.at(spark, output_dir), STORED_TABLES)
    ).drop("total")


def ingest_feed(
    spark: SparkSession,
    feed_path: str,
    output_dir: str | None = None,
    missing_words: Collection[str] = (),
) -> DataFrame:
    """Ingest a directory or ZIP of CSV files into ``cleaned`` files and a timetable ``store``, and profile both.

    Sparse columns are listed in ``high_missing``. Returns statistics for every written column, computed by
    reading the output back; ``value_total`` sums lengths for string columns and values for integer columns.
    """
    feed, output = read_feed(spark, feed_path, missing_words), Store.at(
        spark, output_dir
    )
    cleaned_store = output.section("cleaned")
    store = output.section("store")
    segments = build_store(feed, store)

    def load_parsed_table(name: str) -> DataFrame:
        table = store.read(name) if name in STORED_TABLES else materialize(feed[name])
        return table.select(*map(col_by_name, feed[name].columns))

    feed = run_concurrently(spark, load_parsed_table, feed)
    output.write("high_missing", clean_feed(feed, cleaned_store).filter("high_missing"))

    tables_by_stage = {
        "clean": read_cleaned(spark, feed, cleaned_store.root),
        "store": {name: store.read(name) for name in STORED_TABLES if name in feed}
        | {"trip_segments": segments},
    }
    return union_all(
        cleaning.column_statistics(
            {name: cleaning.missing_as_null(table) for name, table in tables.items()}
        ).select(
            F.lit(stage).alias("stage"),
            "table_name",
            "column_name",
            "row_count",
            F.col("null_count").alias("missing_count"),
            "distinct_count",
            F.coalesce("total_chars", "total").alias("value_total"),
        )
        for stage, tables in tables_by_stage.items()
    )


def clean_feed(feed: Mapping[str, DataFrame], output: Store) -> DataFrame:
    """Write the cleaned tables and return per-column missing-value statistics for the input and the written output.

    Input counts are collected with ``observe`` during the write, so the input is scanned only once.
    """
    observations = {name: Observation() for name in feed}
    observed = {
        name: table.observe(observations[name], *cleaning.missing_counts(table))
        for name, table in feed.items()
    }
    cleaned = {
        name: cleaning.standardize_dates(table) for name, table in observed.items()
    }
    write_cleaned(output.spark, cleaned, output.root)
    output_profile = cleaning.missing_profile(
        read_cleaned(output.spark, cleaned, output.root)
    )

    input_counts = [
        {
            **observations[name].get,
            "table_name": name,
            "column_name": column,
            "missing_count": count,
        }
        for name, table in feed.items()
        for column, count in zip(
            table.columns, observations[name].get["missing_count"], strict=True
        )
    ]
    join_keys = ["table_name", "column_name"]
    output_profile = output_profile.select(
        *join_keys, F.col("missing_count").alias("missing_after")
    )
    return (
        cleaning.with_missing_share(create_small_dataframe(output.spark, input_counts))
        .join(output_profile, join_keys)
        .withColumn("is_date", F.lower("column_name").contains(DATE_MARKER))
        .select(
            *join_keys,
            "row_count",
            "missing_pct",
            "high_missing",
            "is_date",
            "missing_after",
        )
    )


def store_tables(
    feed: Mapping[str, DataFrame], store: Store, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Overwrite and return the requested tables present in the feed, adding service-day seconds to ``stop_times``.

    Requested tables that are in the store but not in this feed are truncated, so jobs never mix data from two feeds.
    """
    tables = {name: feed[name] for name in table_names if name in feed}
    if "stop_times" in tables:
        tables["stop_times"] = with_service_seconds(
            spread(tables["stop_times"], "trip_id")
        )
    stale_tables = [
        name for name in table_names if name not in feed and store.has(name)
    ]
    store.write_all(
        {
            name: store.spark.createDataFrame([], get_schema_ddl(name))
            for name in stale_tables
        }
    )
    return store.write_all(tables)


def build_store(
    feed: Mapping[str, DataFrame], store: Store, tables: Sequence[str] = STORED_TABLES
) -> DataFrame:
    """Write the selected feed tables and the derived ``trip_segments``, and return the stored segments."""
    if not {"stop_times", "trips"} <= feed.keys():
        raise MissingTableError(
            "Segments need both stop_times and trips, and the feed lacks one of them"
        )
    sources = {**feed, **store_tables(feed, store, tables)}
    stop_times = sources["stop_times"]
    trips = with_declared_columns(sources["trips"], "trips")
    with scaled_shuffle_partitions(store.spark, stop_times.count()):
        segments = store.write("trip_segments", trip_segments(stop_times, trips))
    log.info(
        "Stored segments in %s, for example:\n%s",
        store.root,
        "\n".join(map(str, segments.take(5))),
    )
    return segments
