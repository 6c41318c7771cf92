"""Tests that lookup joins return the same rows above and below the broadcast limit."""

import pytest
from pyspark.sql import functions as F

from linewise.llm.joins import MAX_BROADCAST_ROWS, with_lookup
from tests.support.compare import assert_same_rows
from tests.support.inputs import override_spark_conf, override_limits

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def make_join_key(row_id):
    return (-1, None, row_id)[row_id % 3]


@pytest.mark.parametrize("limit", [5, 1000])
def test_hot_and_null_keys_do_not_skew_partitions(spark, limit):
    df = spark.createDataFrame(
        [(row_id, make_join_key(row_id)) for row_id in range(900)],
        "number int, wanted long",
    )
    lookup_df = (
        df.filter("wanted < 600")
        .groupBy(F.col("wanted").alias("key"))
        .agg(F.count("*").alias("rows"))
    )
    with override_limits(spark, {MAX_BROADCAST_ROWS: limit}), override_spark_conf(
        spark, SHUFFLE_JOIN_CONF
    ):
        joined_df = with_lookup(
            df, "entry", F.col("wanted"), lookup_df, scatter=F.col("number")
        )
        rows = joined_df.select(
            "number", "entry.rows", F.spark_partition_id()
        ).collect()
    expected = [
        (row_id, (300, None, 1 if row_id < 600 else None)[row_id % 3])
        for row_id in range(900)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert (
        max(sum(row[2] == partition_id for row in rows) for partition_id in range(4))
        < 300
    )
