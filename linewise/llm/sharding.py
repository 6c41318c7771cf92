"""Size-bounded sharding using extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard contains the rows whose hashes share a prefix. Starting from the empty prefix, a bucket is split
on the next bit only if it exceeds the byte limit. As the corpus grows, shards may split, but rows never
move between existing shards. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.columns import write_and_reload, unique_column_name
from linewise.llm.joins import broadcast_if_small
from linewise.runtime.parallel import get_task_count
from linewise.runtime.scratch import materialize_measured

SHARD_BYTES = 32 << 20
HASH_BITS = 62
# Extra prefix bits in the first directory page, beyond what evenly filled shards would need.
SPARE_BITS = 2
# Prefix bits added by each subsequent page, for buckets that are still too large.
PAGE_BITS = 8

SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes", "oversized")


def with_shard(
    documents: DataFrame,
    max_bytes: int = SHARD_BYTES,
    keys: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Assign each row to a shard of at most ``max_bytes`` of UTF-8 ``text`` by hashing its ``keys``.

    Adds ``shard_id`` (in binary, a 1 followed by the hash prefix), ``shard_depth`` (prefix length in bits),
    ``shard_bytes`` and ``oversized``. A shard is oversized only if all its rows have the same hash: either
    a single text over the limit, or duplicate rows that together exceed it. Null texts count as zero bytes,
    and null keys hash like any other value. The shard directory is built from hashes and sizes only.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_hash = shard_hash(keys, seed)
    sizes = documents.select(
        row_hash.alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"),
    )
    entry_cols = []
    for depth, page in _build_shard_directory(sizes, max_bytes):
        entry_cols.append(entry_col := unique_column_name(documents, "entry"))
        page = page.select(F.struct("*").alias(entry_col))
        documents = documents.join(
            page, _hash_prefix(row_hash, depth) == F.col(entry_col)["slot"], "left"
        )
    return documents.withColumns(
        {name: F.coalesce(*entry_cols)[name] for name in SHARD_COLUMNS}
    ).drop(*entry_cols)


def repartition_by_shard(sharded: DataFrame) -> DataFrame:
    """Co-locate the rows of each shard. Shard IDs are nearly consecutive, so modulo partitioning is balanced."""
    num_partitions = get_task_count(sharded.sparkSession)
    partitioned = sharded.repartitionById(
        num_partitions, F.pmod("shard_id", F.lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("shard_id")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of ``with_shard`` to a new directory, one Parquet file per ``shard_id``, and read it back."""
    return write_and_reload(repartition_by_shard(sharded), path, "shard_id")


def shard_hash(keys: Sequence[str], seed: int) -> Column:
    """Return the ``HASH_BITS``-bit hash that determines a row's shard."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - HASH_BITS)


def _hash_prefix(row_hash: Column, depth: int) -> Column:
    return F.shiftright(row_hash, HASH_BITS - depth)


def _build_shard_directory(
    sizes: DataFrame, max_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Build pages that map each ``slot`` (a hash prefix at the page's depth) to a shard. One page usually suffices."""
    pending, total_bytes = materialize_measured(sizes, F.sum("bytes"))
    pages = []
    min_depth = 0
    depth = min(HASH_BITS, ((total_bytes or 0) // max_bytes).bit_length() + SPARE_BITS)
    while True:
        counts = F.struct(F.count("*"), F.count_if(F.col("shard_id").isNull()))
        page, (slot_count, unassigned_count) = materialize_measured(
            _build_directory_page(pending, min_depth, depth, max_bytes), counts
        )
        pages.append(
            (
                depth,
                broadcast_if_small(
                    page.filter(F.col("shard_id").isNotNull()), slot_count
                ),
            )
        )
        if not unassigned_count:
            return pages
        unassigned_slots = broadcast_if_small(
            page.filter(F.col("shard_id").isNull()), unassigned_count
        )
        pending = pending.join(
            unassigned_slots,
            _hash_prefix(F.col("hash"), depth) == F.col("slot"),
            "left_semi",
        )
        min_depth = depth + 1
        depth = min(HASH_BITS, depth + PAGE_BITS)


def _build_directory_page(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map slots to shards, sizing levels ``min_depth`` to ``depth`` at once. Slots still to be split get a null ID."""
    slot_stats = sizes.groupBy(_hash_prefix(F.col("hash"), depth).alias("slot")).agg(
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("least"),
        F.max("hash").alias("most"),
    )
    aggregates = {
        "bytes": F.sum("bytes"),
        "least": F.min("least"),
        "most": F.max("most"),
    }
    buckets = (
        slot_stats.withColumn(
            "level", F.explode(F.sequence(F.lit(min_depth), F.lit(depth)))
        )
        .groupBy("level", F.expr(f"shiftright(slot, {depth} - level)").alias("prefix"))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )

    def must_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy("level", F.shiftright("prefix", 1))
    parent_needs_split = (F.col("level") == 0) | must_split(
        *[expr.over(sibling_window) for expr in aggregates.values()]
    )
    needs_split = must_split(*map(F.col, aggregates))
    reachable = buckets.withColumn("is_reached", parent_needs_split).filter(
        "is_reached"
    )
    leaves = reachable.filter(~needs_split | (F.col("level") == depth))
    first_slot, next_slot = (
        F.expr(f"shiftleft(prefix + {offset}, {depth} - level)") for offset in (0, 1)
    )
    return leaves.select(
        F.explode(F.sequence(first_slot, next_slot - 1)).alias("slot"),
        F.when(~needs_split, F.expr("shiftleft(1L, level) + prefix")).alias("shard_id"),
        F.col("level").alias("shard_depth"),
        F.col("bytes").alias("shard_bytes"),
        (F.col("bytes") > max_bytes).alias("oversized"),
    )
