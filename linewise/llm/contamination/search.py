"""Exact phrase and proximity search for a DataFrame of query phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.arrays import group_offsets
from linewise.llm.contamination.index import DOC_METADATA_TERM, PositionalIndex
from linewise.llm.contamination.intersection import Phrases, Postings
from linewise.llm.joins import MAX_BROADCAST_ROWS, prepare_join_side
from linewise.runtime.limits import Limit
from linewise.runtime.scratch import materialize, materialize_measured

# Size limit for the phrases one task matches against a segment. Larger sets are split into blocks that run in parallel.
QUERY_BLOCK_BYTES = Limit("spark.linewise.maxQueryBlockBytes", 64 << 20)
_BYTES_PER_WORD = 24

# Postings for frequent terms are fetched only from segments where this many of a phrase's rarest words match by position.
PROBE_WORDS = 3

_SEGMENT_PHRASE_COLUMNS = ["segment", "block", "phrase_id", "terms", "offsets"]
_MATCH_SCHEMA = (
    "segment long, row int, doc_id long, phrase_id string, start long, end long"
)


def search(index: PositionalIndex, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all matches of each phrase, given as a ``phrase_id`` and its ``words`` (see ``tokenise_words``).

    A match is a minimal span of one document that contains the words in order, with at most ``slop``
    other words between them. Each result row has the document's ``segment``, ``row`` and ``doc_id``, the
    ``phrase_id`` as a string, and the word offsets ``start`` and ``end`` (exclusive). Phrases may share an
    id; duplicate rows count once, and a phrase with no words matches nothing.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    words = F.filter("words", lambda word: word != DOC_METADATA_TERM)
    queries_df = phrases.select(
        F.col("phrase_id").cast("string"), words.alias("words")
    ).filter(F.size("words") > 0)
    query_bytes = F.octet_length(
        F.concat_ws("", "phrase_id", "words")
    ) + _BYTES_PER_WORD * F.size("words").cast("long")
    numbered_df = queries_df.distinct().withColumn(
        "number", F.monotonically_increasing_id()
    )
    queries_df, total_bytes = materialize_measured(numbered_df, F.sum(query_bytes))
    num_blocks = 1 + (total_bytes or 0) // QUERY_BLOCK_BYTES.of(phrases.sparkSession)
    ranked_df = materialize(_order_terms_by_frequency(index, queries_df, num_blocks))

    # A phrase can only match in segments that contain its rarest term.
    rarest_term_df = ranked_df.withColumn("term", F.col("terms")[0])
    segment_phrases_df = (
        index.table.select("segment", "term")
        .join(rarest_term_df, "term")
        .select(_SEGMENT_PHRASE_COLUMNS)
    )

    def probe_segment(group: pa.Table) -> pa.Table:
        return _promising(group, slop)

    def match_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_segment_matches(pa.Table.from_batches(batches), slop)

    probe_input_df = _with_postings(
        segment_phrases_df,
        index.table.drop("doc_ids", "sizes"),
        ranked_df,
        F.slice("terms", 1, PROBE_WORDS),
    )
    candidates_df = materialize(
        probe_input_df.groupBy("segment", "block").applyInArrow(
            probe_segment, segment_phrases_df.schema.toNullable()
        )
    )
    match_input_df = _with_postings(
        candidates_df,
        index.table,
        candidates_df,
        F.array_append("terms", DOC_METADATA_TERM),
    )
    match_input_df = match_input_df.join(
        prepare_join_side(candidates_df.select("segment", "block").distinct()),
        ["segment", "block"],
        "semi",
    )
    return match_input_df.groupBy("segment", "block").applyInArrow(
        match_segment, _MATCH_SCHEMA
    )


def _order_terms_by_frequency(
    index: PositionalIndex, phrases: DataFrame, num_blocks: int
) -> DataFrame:
    """Sort each phrase's ``terms`` and ``offsets`` rarest first and assign a ``block``. Drop phrases with unindexed words."""
    exploded_words = F.posexplode("words").alias("offset", "term")
    words_df = phrases.select(
        "number", "phrase_id", F.size("words").alias("size"), exploded_words
    )
    postings_df = index.table.join(
        prepare_join_side(words_df.select("term").distinct()), "term", "semi"
    )
    term_counts_df = prepare_join_side(
        postings_df.groupBy("term").agg(F.sum("frequency").alias("total"))
    )
    return (
        words_df.join(term_counts_df, "term")
        .groupBy("number", "phrase_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("total", "offset", "term"))).alias(
                "ranked"
            )
        )
        .filter(F.size("ranked") == F.col("size"))
        .select(
            F.pmod(F.xxhash64("number"), F.lit(num_blocks)).alias("block"),
            "phrase_id",
            F.col("ranked.term").alias("terms"),
            F.col("ranked.offset").alias("offsets"),
        )
    )


def _with_postings(
    segment_phrases_df: DataFrame,
    postings_df: DataFrame,
    phrases: DataFrame,
    terms: Column,
) -> DataFrame:
    """Union ``segment_phrases_df`` with the posting lists for the ``terms`` of each block's ``phrases``.

    If the vocabulary is too large to broadcast, join on segment and term to avoid skew from frequent terms.
    """
    term = F.explode(terms).alias("term")
    vocabulary_df, vocabulary_size = materialize_measured(
        phrases.select("block", term).distinct()
    )
    if vocabulary_size <= MAX_BROADCAST_ROWS.of(segment_phrases_df.sparkSession):
        postings_df = postings_df.join(F.broadcast(vocabulary_df), "term")
    else:
        postings_df = postings_df.join(
            segment_phrases_df.select("segment", "block", term).distinct(),
            ["segment", "term"],
        )
    return segment_phrases_df.unionByName(postings_df, allowMissingColumns=True)


def _unpack_group(group: pa.Table) -> tuple[pa.Table, Phrases, Postings]:
    """Unpack a (segment, block) group into its phrase rows, plus ``Phrases`` and ``Postings`` with shared term ids."""
    phrase_rows = group.select(_SEGMENT_PHRASE_COLUMNS).filter(group["term"].is_null())
    posting_rows = group.select(["term", "frequency", "positions"]).filter(
        group["term"].is_valid()
    )
    terms = phrase_rows["terms"].combine_chunks()
    offsets = phrase_rows["offsets"].combine_chunks()
    term_ids = pc.index_in(
        terms.flatten(), posting_rows["term"].combine_chunks()
    ).fill_null(len(posting_rows))
    phrases = Phrases.of(
        terms.value_lengths().to_numpy(),
        term_ids.to_numpy(),
        offsets.flatten().to_numpy(),
    )
    positions = posting_rows["positions"].combine_chunks().flatten().to_numpy()
    return (
        phrase_rows,
        phrases,
        Postings(
            np.arange(len(posting_rows)),
            posting_rows["frequency"].to_numpy(),
            positions,
        ),
    )


def _promising(group: pa.Table, slop: int) -> pa.Table:
    phrase_rows, phrases, postings = _unpack_group(group)
    is_candidate = np.zeros(len(phrase_rows), bool)
    for phrase_idx, _ in postings.candidates(phrases, slop, PROBE_WORDS):
        is_candidate[phrase_idx] = True
    return phrase_rows.filter(is_candidate)


def _find_segment_matches(group: pa.Table, slop: int) -> Iterator[pa.RecordBatch]:
    phrase_rows, phrases, postings = _unpack_group(group)
    phrase_ids = phrase_rows["phrase_id"].combine_chunks()
    metadata_idx = group["term"].index(DOC_METADATA_TERM).as_py()
    doc_ids = group["doc_ids"][metadata_idx].values
    doc_offsets = group_offsets(group["sizes"][metadata_idx].values.to_numpy())
    for phrase_idx, starts, ends in postings.matches(phrases, slop):
        doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
        columns = {
            "segment": np.full(len(doc_idx), group["segment"][0].as_py()),
            "row": doc_idx.astype(np.int32),
            "doc_id": doc_ids.take(doc_idx),
            "phrase_id": phrase_ids.take(phrase_idx),
            "start": starts - doc_offsets[doc_idx],
            "end": ends - doc_offsets[doc_idx],
        }
        yield pa.record_batch(columns).filter(ends <= doc_offsets[doc_idx + 1])
