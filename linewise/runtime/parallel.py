"""Parallelism helpers for workloads where data size is a poor estimate of compute cost."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_CONCURRENT_SMALL_JOBS = 64


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Run one independent Spark job per item in the caller's job group, up to ``max_workers`` at a time."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def get_small_job_concurrency(spark: SparkSession) -> int:
    """Return how many jobs with single-task stages saturate the cluster. Each spends about half its time planning."""
    return min(
        max(2 * spark.sparkContext.defaultParallelism, MAX_CONCURRENT_JOBS),
        MAX_CONCURRENT_SMALL_JOBS,
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage that AQE would otherwise coalesce by data size."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(configured_partitions or 1))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan only if it has fewer splits than the cluster has cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *keys)
    )
