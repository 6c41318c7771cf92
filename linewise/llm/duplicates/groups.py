"""Near-duplicate detection and deduplication using locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are reduced to one representative.
2. Representatives whose sketches match in a band share an LSH bucket.
3. Each is verified in one tile of its largest bucket, together with that bucket's most central member. This
   shuffles each text once and connects nearly all duplicate groups, regardless of their size.
4. Buckets that still span multiple components are verified in full: as one tile, or by ``crowds`` if too large.

No step enumerates all pairs in a bucket, and no candidate is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.columns import unique_column_name
from linewise.llm.duplicates.crowds import assign_large_bucket_tiles
from linewise.llm.duplicates.sketches import SimilarityConfig, with_sketch
from linewise.llm.duplicates.tiles import block_count, assign_block, find_verified_edges
from linewise.llm.joins import prepare_join_side, with_lookup
from linewise.operators.graph.components import compute_component_labels
from linewise.runtime.scratch import (
    materialize,
    materialize_measured,
    materialize_with_cleanup,
)


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the lowest id in its connected
    component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Null texts and texts without words have no
    shingles and match nothing. Rows that share an id (counted in ``n_rows``) are treated as one document,
    using the text with the highest ``text_hash``. Rows with a null id are excluded.
    """
    valid_docs = documents.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return materialize_with_cleanup(
        documents.sparkSession, lambda: _compute_groups(valid_docs, similarity)
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group, that with the lowest ``doc_id``. All columns and all rows with a null id are retained."""
    groups = near_duplicate_groups(documents, similarity)
    lookup_col = unique_column_name(documents, "other")
    same_id = F.col("doc_id") == F.col(lookup_col)["doc_id"]

    def select_join_keys(df: DataFrame) -> DataFrame:
        return prepare_join_side(
            df.select(F.struct("doc_id", "text_hash").alias(lookup_col))
        )

    unique_docs = documents.join(
        select_join_keys(groups.filter("not kept or n_rows > 1")), same_id, "left_anti"
    )
    duplicate_ids = groups.filter("kept and n_rows > 1")
    if duplicate_ids.isEmpty():
        return unique_docs
    versions = documents.join(
        select_join_keys(duplicate_ids),
        same_id & (_text_hash() == F.col(lookup_col)["text_hash"]),
        "left_semi",
    )
    return unique_docs.union(versions.dropDuplicates(["doc_id"]))


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _compute_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    documents = documents.withColumn("text_hash", _text_hash())
    sketch = F.max_by(
        F.struct("text_hash", "n_shingles", "fingerprint", "buckets"), "text_hash"
    ).alias("sketch")
    sketches = (
        with_sketch(documents, similarity)
        .groupBy("doc_id")
        .agg(sketch, F.count("*").alias("n_rows"))
    )
    sketches, max_rows_per_id = materialize_measured(
        sketches.select("doc_id", "n_rows", "sketch.*"), F.max("n_rows")
    )
    first_doc = F.min_by(
        F.struct("doc_id", "text_hash", "n_shingles", "buckets"), "doc_id"
    ).alias("first")
    representatives = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(first_doc, F.count("*").alias("rows"))
    )
    representatives = materialize(
        representatives.select("fingerprint", "rows", "first.*")
    )

    members = materialize(_bucket_members(representatives))
    candidates = prepare_join_side(
        members.filter("is_home").select("doc_id", "text_hash")
    )
    texts = documents.join(candidates, ["doc_id", "text_hash"], "left_semi").select(
        "doc_id", "text"
    )
    texts = materialize(texts.distinct() if (max_rows_per_id or 0) > 1 else texts)

    edges = materialize(
        find_verified_edges(_assign_primary_tiles(members), texts, similarity)
    )
    edges = edges.union(
        find_verified_edges(
            _assign_remaining_tiles(members, edges, texts, similarity),
            texts,
            similarity,
        )
    )
    group_ids = representatives.join(
        _min_id_per_component(edges), "doc_id", "left"
    ).filter("rows > 1 or component_id < doc_id")
    group_ids = group_ids.select(
        F.col("fingerprint").alias("key"),
        "rows",
        F.coalesce("component_id", "doc_id").alias("id"),
    )
    component_id = F.coalesce("group.id", "doc_id")
    return with_lookup(
        sketches.drop("buckets"),
        "group",
        F.col("fingerprint"),
        group_ids,
        scatter=F.col("doc_id"),
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
        "n_rows",
        "text_hash",
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one document.

    Each row includes the document's primary tile (``home_tile``) and the total size of its buckets (``centrality``).
    """
    members = representatives.select(
        "doc_id", "text_hash", "n_shingles", F.explode("buckets").alias("bucket")
    )
    num_blocks = block_count(
        representatives.sparkSession, F.sum("n_shingles"), F.count("*")
    ).alias("blocks")
    bucket_sizes = (
        members.groupBy(F.col("bucket").alias("key"))
        .agg(F.count("*").alias("rows"), num_blocks)
        .filter("rows > 1")
    )
    members = with_lookup(
        members, "size", F.col("bucket"), bucket_sizes, scatter=F.col("doc_id")
    ).filter("size is not null")
    doc_window = Window.partitionBy("doc_id")
    primary_bucket = F.max(F.struct("size.rows", "bucket", "size.blocks")).over(
        doc_window
    )
    return members.select(
        "bucket",
        "doc_id",
        "text_hash",
        "n_shingles",
        "size.blocks",
        F.sum("size.rows").over(doc_window).alias("centrality"),
        (primary_bucket["bucket"] == F.col("bucket")).alias("is_home"),
        F.xxhash64(
            primary_bucket["bucket"], assign_block(primary_bucket["blocks"])
        ).alias("home_tile"),
    )


def _assign_primary_tiles(members: DataFrame) -> DataFrame:
    primary_tiles = members.filter("is_home").select(
        "bucket", F.col("home_tile").alias("tile"), "doc_id"
    )
    central_docs = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("doc_id")
    )
    central_doc_tiles = (
        primary_tiles.select("bucket", "tile").distinct().join(central_docs, "bucket")
    )
    return (
        primary_tiles.unionByName(central_doc_tiles)
        .select("tile", "doc_id", F.col("doc_id").alias("label"))
        .distinct()
    )


def _assign_remaining_tiles(
    members: DataFrame, edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign tiles for buckets whose members span both multiple components and multiple primary tiles."""
    labels = compute_component_labels(edges).toDF("doc_id", "label")
    members = materialize(
        members.join(labels, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
    )
    is_unresolved = (F.min("label") < F.max("label")) & (
        F.min("home_tile") < F.max("home_tile")
    )
    # Buckets with the same members get the same tile.
    buckets = members.groupBy(F.col("bucket").alias("key")).agg(
        F.count("*").alias("rows"),
        F.bit_xor(F.xxhash64("doc_id")).alias("tile"),
        is_unresolved.alias("is_open"),
    )
    pending = with_lookup(
        members,
        "open",
        F.col("bucket"),
        buckets.filter("is_open"),
        scatter=F.col("doc_id"),
    )
    pending = pending.filter("open is not null")
    assignments = (
        pending.filter("blocks = 1").select("open.tile", "doc_id", "label").distinct()
    )

    large_bucket_docs = (
        pending.filter("blocks > 1").select("doc_id", "label", "n_shingles").distinct()
    )
    large_bucket_docs, num_blocks = materialize_measured(
        large_bucket_docs,
        block_count(members.sparkSession, F.sum("n_shingles"), F.count("*")),
    )
    return (
        assignments.unionByName(
            assign_large_bucket_tiles(large_bucket_docs, num_blocks, texts, similarity)
        )
        if num_blocks
        else assignments
    )


def _min_id_per_component(edges: DataFrame) -> DataFrame:
    labels = materialize(compute_component_labels(edges))
    min_ids = labels.groupBy(F.col("label").alias("key")).agg(
        F.count("*").alias("rows"), F.min("node").alias("id")
    )
    joined = with_lookup(
        labels, "first", F.col("label"), min_ids, scatter=F.col("node")
    )
    return joined.select(
        F.col("node").alias("doc_id"), F.col("first.id").alias("component_id")
    )
