"""SparkSession setup and configuration tuned for the library's jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from linewise.runtime import limits

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins skewed by a hub are worth splitting even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Timetables compress well, so even a few megabytes of Parquet benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.session.timeZone": "UTC",
    # The streaming jobs never evict IDs from their state, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative and streaming jobs repeat the same stages, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes planning five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The recommended settings affect only performance, never results."""
    builder = SparkSession.builder.appName("linewise").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark setting. Use only for settings that do not affect results."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def scaled_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily increase the shuffle partition count if it is too low to sort ``row_count`` rows."""
    key = "spark.sql.shuffle.partitions"
    min_partitions = math.ceil(row_count / limits.MAX_GROUP_ROWS.of(spark))
    return temporary_setting(spark, key, max(min_partitions, int(spark.conf.get(key))))
