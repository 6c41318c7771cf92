"""Loaders for the input and derived tables shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.operators.calendar import service_dates
from linewise.operators.network import Network, build_network
from linewise.operators.segments import trip_segments
from linewise.sources.tables import read_table, read_tables

CALL_COLUMNS = ("trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time")


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip, stop, sequence and time columns of ``stop_times``."""
    return read_table(spark, data_dir, "stop_times").select(*CALL_COLUMNS)


def load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's trip segments without materializing them."""
    return trip_segments(
        read_calls(spark, data_dir), read_table(spark, data_dir, "trips")
    )


def load_network(
    spark: SparkSession, data_dir: str, segments: DataFrame | None = None
) -> Network:
    """Build the network from stops, transfers and ``segments``, which defaults to the feed's trip segments."""
    segments = load_segments(spark, data_dir) if segments is None else segments
    return build_network(segments, *read_tables(spark, data_dir, "stops", "transfers"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the journey request log."""
    return read_table(spark, data_dir, "journey_requests")


def load_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each of the feed's services runs."""
    return service_dates(*read_tables(spark, data_dir, "calendar", "calendar_dates"))
