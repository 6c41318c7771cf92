"""Helpers for joining a corpus to derived tables, which may be small or may grow with the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.columns import unique_column_name
from linewise.runtime.limits import Limit
from linewise.runtime.scratch import materialize_measured

# Maximum number of rows to broadcast. Assumes narrow, fixed-width rows.
MAX_BROADCAST_ROWS = Limit("spark.linewise.maxBroadcastRows", 250_000)


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the broadcast limit."""
    return (
        F.broadcast(table)
        if row_count <= MAX_BROADCAST_ROWS.of(table.sparkSession)
        else table
    )


def prepare_join_side(table: DataFrame) -> DataFrame:
    """Materialize and count a narrow table, and add a broadcast hint only if it is small enough."""
    return broadcast_if_small(*materialize_measured(table))


def with_lookup(
    df: DataFrame, name: str, key: Column, table: DataFrame, scatter: Column
) -> DataFrame:
    """Left join ``key`` to the ``key`` column of ``table``, adding the matched row (or null) as the struct ``name``.

    ``table`` has one narrow row per key, and its ``rows`` column holds that key's weight in ``df``. A table
    over the broadcast limit L is split. Hot keys, with over 1/L of the total weight, number fewer than L and
    are broadcast. The rest use a shuffle join, in which rows with a hot or null key are partitioned
    by the hash of ``scatter`` to avoid skew.
    """
    table, (row_count, total_weight) = materialize_measured(
        table, F.struct(F.count("*"), F.sum("rows"))
    )
    limit = MAX_BROADCAST_ROWS.of(df.sparkSession)
    if row_count <= limit:
        return df.join(
            F.broadcast(_as_struct(table, name)), key == F.col(name)["key"], "left"
        )

    is_hot = F.col("rows") > total_weight / limit
    df = df.join(
        F.broadcast(_as_struct(table.filter(is_hot), name)),
        key == F.col(name)["key"],
        "left",
    )
    cold_column = unique_column_name(df, "light")
    cold_key = F.col(cold_column)["key"]
    shuffle_key = F.when(
        F.col(name).isNull() & key.isNotNull(), F.xxhash64(key)
    ).otherwise(F.xxhash64(scatter))
    join_conditions = [shuffle_key == F.xxhash64(cold_key), key == cold_key]
    joined = df.join(
        _as_struct(table.filter(~is_hot), cold_column), join_conditions, "left"
    )
    return joined.withColumn(name, F.coalesce(name, cold_column)).drop(cold_column)


def _as_struct(table: DataFrame, name: str) -> DataFrame:
    return table.select(F.struct("*").alias(name))
