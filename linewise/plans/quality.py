"""Data quality jobs that validate a feed before use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import quality
from linewise.plans.inputs import CALL_COLUMNS, read_calls, load_segments
from linewise.sources.schemas import FEED_TABLES
from linewise.sources.store import Store
from linewise.sources.tables import read_table, read_tables

__all__ = [
    "feed_integrity_report",
    "interpolate_call_times",
    "quarantine_bad_calls",
    "segment_outlier_report",
]


def feed_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned foreign keys and duplicate keys that would drop or duplicate segments and edges."""
    return quality.build_integrity_report(
        {name: read_table(spark, data_dir, name) for name in FEED_TABLES}
    )


def quarantine_bad_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each call to ``accepted_calls`` or ``quarantined_calls``, and return the latter with rejection reasons."""
    checked_calls = quality.with_rejection_reason(
        *read_tables(spark, data_dir, "stop_times", "trips", "stops")
    ).persist()
    try:
        store = Store.at(spark, output_dir)
        store.write(
            "accepted_calls", checked_calls.filter(F.isnull("reason")).drop("reason")
        )
        return store.write(
            "quarantined_calls", checked_calls.filter(F.isnotnull("reason"))
        ).select(*CALL_COLUMNS, "reason")
    finally:
        checked_calls.unpersist()


def segment_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outlier segments that are unsuitable for training, by route and reason."""
    return quality.build_outlier_report(load_segments(spark, data_dir))


def interpolate_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing call times from the surrounding timed calls."""
    return quality.interpolate_times(read_calls(spark, data_dir))
