"""Candidate generation for LSH buckets that exceed one tile and still span multiple components.

Documents in most such buckets only share a common passage. Prefix filtering (Chaudhuri, Ganti and Kaushik,
2006) splits them without losing an edge: with shingles ordered by document frequency, two similar sets
must share a shingle in their prefixes (the rarest few of each). Documents connected by prefix shingles form
a candidate component (the ``family`` column), which is covered completely by tiles of block pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.arrays import group_indices, concat_ranges
from linewise.llm.duplicates.sketches import SimilarityConfig, shingle_sets
from linewise.llm.duplicates.tiles import block_count, assign_block
from linewise.llm.joins import with_lookup
from linewise.operators.graph.components import compute_component_labels
from linewise.runtime.scratch import materialize

_SHINGLE_COUNT_SCHEMA = "block long, doc_id long, shingle long, holders long"


def assign_large_bucket_tiles(
    members: DataFrame, num_blocks: int, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign ``members`` to tiles so that any two similar documents with different labels share a tile."""
    blocked_texts = materialize(
        texts.join(members, "doc_id", "left_semi").withColumn(
            "block", assign_block(F.lit(num_blocks))
        )
    )
    components = compute_component_labels(
        _prefix_filter_edges(blocked_texts, similarity)
    ).toDF("doc_id", "family")
    return _assign_component_tiles(materialize(members.join(components, "doc_id")))


def _prefix_filter_edges(
    blocked_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from each document to the lowest ``doc_id`` containing each shingle in its prefix.

    Counts are pre-aggregated by block, so even the most frequent shingle yields one row per block, not per document.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        hashes, sizes = shingle_sets(block["text"], similarity.shingle_words)
        shingles, first_indices, doc_counts = np.unique(
            hashes.view(np.int64), return_index=True, return_counts=True
        )
        first_docs = block.select(["block", "doc_id"]).take(
            group_indices(sizes)[first_indices]
        )
        return first_docs.append_column("shingle", [shingles]).append_column(
            "holders", [doc_counts]
        )

    def build_edges(block: pa.Table, shared: pa.Table) -> pa.Table:
        hashes, sizes = shingle_sets(block["text"], similarity.shingle_words)
        shared = shared.sort_by([("holders", "ascending"), ("shingle", "ascending")])
        # A shingle unique to one document ranks before all shared shingles and produces no edge.
        ranks = (
            pc.index_in(hashes.view(np.int64), shared["shingle"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        doc_indices = group_indices(sizes)
        ranks = ranks[np.lexsort((ranks, doc_indices))]
        prefix_sizes = (100 - similarity.percent) * sizes // 100 + 1
        is_edge = (concat_ranges(0, sizes) < prefix_sizes[doc_indices]) & (ranks >= 0)
        edges = pa.table(
            {
                "src": block["doc_id"].take(doc_indices[is_edge]),
                "dst": shared["doc_id"].take(ranks[is_edge]),
            }
        )
        return edges.group_by(["src", "dst"], use_threads=False).aggregate([])

    counts = materialize(
        blocked_texts.groupBy("block").applyInArrow(
            count_shingles, _SHINGLE_COUNT_SCHEMA
        )
    )
    totals = counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    shared = counts.select("block", "shingle").join(
        materialize(totals.filter("holders > 1")), "shingle"
    )
    return (
        blocked_texts.groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(build_edges, "src long, dst long")
    )


def _assign_component_tiles(members: DataFrame) -> DataFrame:
    """Split each candidate component into blocks and assign a tile to each block pair that needs comparing.

    The component's largest label gets the last blocks, which are not compared with each other. A huge group
    of near-duplicates with a few outliers therefore costs no more than one pass over the group.
    """
    spark = members.sparkSession
    sum_exprs = [F.sum("n_shingles").alias("n_shingles"), F.sum("rows").alias("rows")]
    label_sizes = (
        members.withColumn("rows", F.lit(1)).groupBy("family", "label").agg(*sum_exprs)
    )
    components = label_sizes.groupBy("family").agg(
        *sum_exprs, F.max(F.struct("n_shingles", "rows", "label")).alias("largest")
    )
    largest = F.col("largest")
    other_blocks = block_count(
        spark,
        F.col("n_shingles") - largest["n_shingles"],
        F.col("rows") - largest["rows"],
    )
    layouts = components.filter(F.col("rows") > largest["rows"]).select(
        F.col("family").alias("key"),
        "rows",
        largest["label"].alias("largest"),
        other_blocks.alias("other_blocks"),
        block_count(spark, largest["n_shingles"], largest["rows"]).alias("own_blocks"),
    )
    joined = with_lookup(
        members, "layout", F.col("family"), layouts, scatter=F.col("doc_id")
    )
    joined = joined.filter("layout is not null").select(
        "doc_id", "label", "family", "layout.*"
    )
    in_largest = F.col("label") == largest
    num_other = F.col("other_blocks")
    num_largest = F.col("own_blocks")
    block = F.when(in_largest, num_other + assign_block(num_largest)).otherwise(
        assign_block(num_other)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_largest, num_other).otherwise(num_other + num_largest) - 1
    )
    block_pairs = joined.withColumn("partner", F.explode(partner_blocks)).filter(
        F.col("partner") != block
    )
    tile = F.xxhash64("family", F.least(block, "partner"), F.greatest(block, "partner"))
    return block_pairs.select(tile.alias("tile"), "doc_id", "label")
