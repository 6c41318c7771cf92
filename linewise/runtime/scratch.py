"""Intermediate tables stored in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
the optimizer accurate size statistics for choosing broadcast joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linewise.runtime import files

_scoped_table_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linewise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/linewise/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back. The table is deleted on scope or application exit."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    frame.write.option(files.SUCCESS_MARKER_CONF, "false").partitionBy(
        *partition_by
    ).parquet(path)
    if (scoped_paths := _scoped_table_paths.get()) is not None:
        scoped_paths.append(path)
    else:
        file_system, hadoop_path = files.resolve(spark, path)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_measured(
    frame: DataFrame, metric: Column | None = None, *partition_by: str
) -> tuple[DataFrame, Any]:
    """Materialize ``frame`` and return it with a metric observed during the write (the row count by default)."""
    observation = Observation()
    metric = F.count("*") if metric is None else metric
    table = materialize(
        frame.observe(observation, metric.alias("measure")), *partition_by
    )
    return table, observation.get["measure"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit, so long-running streams do not accumulate them."""
    scoped_paths: list[str] = []
    token = _scoped_table_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_table_paths.reset(token)
        for path in scoped_paths:
            file_system, hadoop_path = files.resolve(spark, path)
            file_system.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_df())
