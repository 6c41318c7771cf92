"""Exact Jaccard verification. A tile is a size-bounded group of texts whose full shingle sets one task compares."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.arrays import group_indices
from linewise.llm.duplicates.sketches import SimilarityConfig, shingle_sets
from linewise.runtime.limits import Limit

# Target number of shingles per block of documents. A tile consists of one or two blocks.
BLOCK_SHINGLES = Limit("spark.linewise.maxBlockShingles", 100_000)
# Per-document overhead, in shingles, which limits the number of short documents in a block.
DOCUMENT_WEIGHT = 100


def block_count(spark: SparkSession, num_shingles: Column, num_docs: Column) -> Column:
    """Return the number of blocks to hash-partition a group of documents into."""
    return F.least(
        num_docs,
        F.ceil((num_shingles + DOCUMENT_WEIGHT * num_docs) / BLOCK_SHINGLES.of(spark)),
    )


def assign_block(num_blocks: Column) -> Column:
    """Return a document's block index, based on the hash of its ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def find_verified_edges(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting the similar documents within each ``tile`` of ``assignments``.

    Documents with the same ``label`` are already connected and are not compared. Only a spanning
    forest is returned, so a tile yields fewer edges than it has documents.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        hashes, sizes = shingle_sets(tile["text"], similarity.shingle_words)
        edges = np.array(
            list(
                find_spanning_edges(
                    hashes, sizes, tile["label"].to_numpy(), similarity.percent
                )
            ),
            np.int64,
        )
        sources, targets = tile["doc_id"].to_numpy()[edges.reshape(-1, 2).T]
        return pa.table({"src": sources, "dst": targets})

    return (
        assignments.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(verify_tile, "src long, dst long")
    )


def find_spanning_edges(
    hashes: np.ndarray, sizes: np.ndarray, labels: np.ndarray, threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges of the similarity graph, comparing each visited set with all unvisited sets."""
    _, shingles, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    doc_indices = group_indices(sizes)
    is_shared = counts[shingles] > 1
    unvisited = (sizes > 0) & (
        100 * np.bincount(doc_indices[is_shared], minlength=len(sizes))
        >= threshold_percent * sizes
    )
    shingles = shingles[is_shared]
    doc_indices = doc_indices[is_shared]
    offsets = np.searchsorted(doc_indices, np.arange(len(sizes) + 1))
    in_current = np.zeros(len(counts), bool)
    candidate_shingles, candidate_docs, frontier, reached = (
        shingles,
        doc_indices,
        [],
        np.flatnonzero(unvisited)[:1],
    )
    while True:
        if len(reached):
            newly_visited = np.flatnonzero(unvisited & np.isin(labels, labels[reached]))
            unvisited[newly_visited] = False
            frontier += newly_visited.tolist()
            is_candidate = unvisited[candidate_docs]
            candidate_shingles = candidate_shingles[is_candidate]
            candidate_docs = candidate_docs[is_candidate]
        if not unvisited.any():
            return
        if not frontier:
            reached = np.flatnonzero(unvisited)[:1]
            continue
        current = frontier.pop()
        current_shingles = shingles[offsets[current] : offsets[current + 1]]
        in_current[current_shingles] = True
        overlap = np.bincount(
            candidate_docs[in_current[candidate_shingles]], minlength=len(sizes)
        )
        in_current[current_shingles] = False
        reached = np.flatnonzero(
            100 * overlap >= threshold_percent * (sizes + sizes[current] - overlap)
        )
        yield from ((current, neighbor) for neighbor in reached)
