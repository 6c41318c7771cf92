"""Tests for extendible-hash sharding against a reference that splits buckets recursively."""

import pytest
from pyspark.sql import functions as F

from linewise.llm.joins import MAX_BROADCAST_ROWS
from linewise.llm.sharding import (
    HASH_BITS,
    SHARD_COLUMNS,
    shard_hash,
    with_shard,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.inputs import override_limits

ROWS = [
    *[(doc_id, generate_prose(doc_id, 1 + doc_id % 50, "de")) for doc_id in range(200)],
    *[(None, generate_prose(seed, 5)) for seed in range(100)],
    *[(7, "a repeated row")] * 60,
    *enumerate(EDGE_CASE_TEXTS, 1000),
]


def split(rows, max_bytes, depth=0, prefix=0):
    """Recursively split ``(hash, size)`` rows into shards and return ``(hash, *SHARD_COLUMNS)`` for each row."""
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len({row_hash for row_hash, _ in rows}) == 1:
        return [
            (row_hash, 2**depth + prefix, depth, total_bytes, total_bytes > max_bytes)
            for row_hash, _ in rows
        ]
    buckets = [
        [row for row in rows if row[0] >> (HASH_BITS - depth - 1) & 1 == bit]
        for bit in (0, 1)
    ]
    return [
        row
        for bit, bucket in enumerate(buckets)
        for row in split(bucket, max_bytes, depth + 1, 2 * prefix + bit)
    ]


@pytest.mark.parametrize(
    ("max_bytes", "broadcast_rows"), [(600, 2), (20_000, 1000), (10**9, 1000)]
)
def test_splits_only_oversized_buckets(spark, max_bytes, broadcast_rows):
    documents_df = table(spark, "documents", ROWS).withColumn(
        "hash", shard_hash(["doc_id", "text"], 0)
    )
    with override_limits(spark, {MAX_BROADCAST_ROWS: broadcast_rows}):
        rows = (
            with_shard(documents_df, max_bytes)
            .withColumn("size", F.zeroifnull(F.octet_length("text")))
            .collect()
        )
    assert len(rows) == len(ROWS)
    expected = split([(row.hash, row.size) for row in rows], max_bytes)
    assert_same_rows(
        [[row[name] for name in ("hash", *SHARD_COLUMNS)] for row in rows], expected
    )


def test_writes_one_file_per_shard_and_preserves_rows(spark, tmp_path):
    documents_df = with_clashing_columns(table(spark, "documents", ROWS[:300]))
    written_df = write_shards(with_shard(documents_df, 8_000), str(tmp_path / "shards"))
    assert_extra_columns_preserved(written_df, "shard_id")
    assert_same_rows(written_df.select("doc_id", "text"), ROWS[:300])
    bytes_per_file = (
        written_df.groupBy(F.input_file_name(), "shard_id")
        .agg(F.sum(F.octet_length("text")))
        .collect()
    )
    assert len(bytes_per_file) == len(list(tmp_path.glob("shards/shard_id=*"))) > 4
    assert max(row[2] for row in bytes_per_file) <= 8_000
