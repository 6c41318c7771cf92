"""Operators for the journey request log, which may contain duplicate deliveries of a request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.runtime.scratch import materialize_measured

# Endpoint column names used by the request log and the graph operators, respectively.
REQUEST_ENDPOINT_COLUMNS = ("origin_stop_id", "destination_stop_id")
ENDPOINT_COLUMNS = ("origin", "destination")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a request, which are identical in every column."""
    return requests.distinct()


def count_requests_by_pair(requests: DataFrame) -> DataFrame:
    """Return the deduplicated ``request_count`` for each non-null ``origin`` and ``destination`` pair."""
    valid_requests = deduplicate_requests(
        requests.select("request_id", *REQUEST_ENDPOINT_COLUMNS).dropna()
    )
    return (
        valid_requests.groupBy(*REQUEST_ENDPOINT_COLUMNS)
        .count()
        .toDF(*ENDPOINT_COLUMNS, "request_count")
    )


def with_request_column_names(pairs: DataFrame) -> DataFrame:
    """Rename ``origin`` and ``destination`` back to the request log's column names."""
    return pairs.withColumnsRenamed(
        dict(zip(ENDPOINT_COLUMNS, REQUEST_ENDPOINT_COLUMNS, strict=True))
    )


def get_top_pairs(requests: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most requested pairs with ``pair_rank``, ``request_count`` and ``total_requests``.

    Deduplication already shuffles the whole log. Exact counts add only a smaller, partially aggregated
    shuffle, so a heavy-hitter sketch would lose accuracy for negligible savings.
    """
    pairs, total = materialize_measured(
        count_requests_by_pair(requests), F.sum("request_count")
    )
    sort_order = [F.desc("request_count"), *ENDPOINT_COLUMNS]
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("pair_rank")
    ranked = (
        pairs.orderBy(*sort_order)
        .limit(top_n)
        .select(rank, "*", F.lit(total).cast("long").alias("total_requests"))
    )
    return with_request_column_names(ranked)
