"""Train/test splitting and bounded sampling of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.columns import sanitize_utf8


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a document is in the held-out test fold, based on the CRC-32 of its ID as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


def sample_passages(
    documents: DataFrame, max_passages: int, max_chars: int, *group_cols: str
) -> DataFrame:
    """Sample up to ``max_passages`` (``slot``, ``passage``) rows per group, each up to ``max_chars`` code points.

    Each text is hashed to a slot, with a candidate passage taken at a hash-derived offset. Each slot keeps
    the candidate with the smallest hash. The sample therefore depends only on the texts, duplicates count
    once, and partial aggregation reduces each task's rows to the sample size before the shuffle.
    """
    text = F.col("text")
    text_hash = F.xxhash64("text")
    offset = F.pmod(
        F.xxhash64(text_hash), F.greatest(F.length(text) - max_chars + 1, F.lit(1))
    ).cast("int")
    candidates = documents.select(
        *group_cols, sanitize_utf8("text").alias("text")
    ).filter(text != "")
    candidates = candidates.select(
        *group_cols,
        text_hash.alias("draw"),
        F.substring(text, offset + 1, max_chars).alias("passage"),
    )
    slot = F.pmod("draw", F.lit(max_passages)).alias("slot")
    return candidates.groupBy(*group_cols, slot).agg(
        F.min_by("passage", "draw").alias("passage")
    )
