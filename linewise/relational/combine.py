"""DataFrame join, union and diff helpers that have no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.runtime import limits
from linewise.runtime.parallel import get_task_count

# Maximum size of the bitmap filter in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 1 << 19


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str | None = None
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid the Python tasks that a list would launch."""
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of each join key column."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_conditions, how
    ).drop(*right_key_aliases.values())


def with_lookup_hint(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a join's smaller side, or a shuffle hash hint if it exceeds the row limit.

    Both avoid sorting the larger side, and a broadcast also avoids shuffling it.
    """
    return table.hint(
        "broadcast"
        if row_count <= limits.MAX_GROUP_ROWS.of(table.sparkSession)
        else "shuffle_hash"
    )


def split_by_bitmap_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``lookup``, without shuffling ``rows``.

    Only a bitmap of the lookup key hashes is broadcast. The keys must have the same types in both tables.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(64 * _SIEVE_WORDS)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap = F.broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def bitmap_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an exact semi-join with a bitmap pre-filter.

    Few non-matching rows are shuffled, even if ``lookup`` cannot be broadcast.
    """
    return split_by_bitmap_filter(rows, lookup, keys)[0].join(
        lookup, list(keys), "left_semi"
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform an inner many-to-many join, salting skewed keys to distribute them across tasks.

    Adaptive query execution detects skew by input size, so it misses keys with few input rows but
    many output rows. Each key's right rows are hashed on ``spread_by`` into a number of salt buckets
    proportional to their row count, and the left rows are replicated to every bucket of their key.
    """
    spark, keys = left.sparkSession, list(keys)
    bucket_count = F.ceil(F.count("*") / limits.JOIN_SLICE_ROWS.of(spark))
    buckets_per_key = right.groupBy(*keys).agg(bucket_count.alias("_slices"))
    right = right.join(buckets_per_key, keys).withColumn(
        "_slice", F.pmod(F.xxhash64(spread_by), F.col("_slices"))
    )
    left = left.join(buckets_per_key, keys).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    )
    left, right = (
        side.drop("_slices").repartition(get_task_count(spark), *keys, "_slice")
        for side in (left, right)
    )
    return left.join(right, [*keys, "_slice"]).drop("_slice")


def diff_tables(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Compare two tables with unique keys.

    Return one row per ``added``, ``removed`` or ``changed`` key, with each value column as
    ``old_<name>`` and ``new_<name>``. Values are compared with null-safe equality.
    """
    old, new = F.col("_old"), F.col("_new")
    joined = before.select(*keys, F.struct(*value_columns).alias("_old")).join(
        after.select(*keys, F.struct(*value_columns).alias("_new")), list(keys), "full"
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_columns = [
        side[name].alias(f"{prefix}_{name}")
        for name in value_columns
        for prefix, side in (("old", old), ("new", new))
    ]
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys, change_type.alias("change_type"), *diff_columns
    )
