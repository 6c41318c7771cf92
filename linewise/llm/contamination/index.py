"""A positional inverted index stored as a Parquet table.

Each task indexes the data it reads in segments of a few megabytes. Building the index therefore
needs no shuffle, and even the most frequent term's posting list is bounded by the segment's word count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.arrays import to_list_array, group_offsets, batch_slices
from linewise.llm.columns import (
    BATCH_BYTES,
    byte_sizes,
    configure_arrow_batch_size,
    sanitize_utf8,
)
from linewise.llm.texts import ASCII_LOWER, Texts, byte_class
from linewise.runtime.scratch import materialize

# Sentinel term for the row holding a segment's document ids and word counts. Words are never empty, so it cannot collide.
DOC_METADATA_TERM = ""

_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_IS_WORD = byte_class(_WORD_CHARACTER.encode())
_SEPARATORS = bytes(value for value in range(256) if not _IS_WORD[value])
_SCHEMA = "segment long, term string, frequency int, positions array<int>, doc_ids array<long>, sizes array<int>"


def tokenise_words(text_col: str) -> Column:
    """Tokenise a column as the index does: lowercase A-Z and split on non-alphanumeric ASCII characters."""
    lowercased = F.translate(
        F.coalesce(sanitize_utf8(text_col), F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"{_WORD_CHARACTER}+"), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """An index of the ``frequency`` and ascending segment-relative word ``positions`` per ``segment`` and ``term``."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = BATCH_BYTES,
    ) -> PositionalIndex:
        """Index the ``text`` column, writing to the new directory ``path`` or, by default, to scratch space."""
        configure_arrow_batch_size(documents.sparkSession)
        input_df = documents.select(
            F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
        )
        index_df = input_df.mapInArrow(
            partial(_index_partition, segment_bytes), _SCHEMA
        )
        if path is None:
            return cls(materialize(index_df))
        index_df.write.parquet(path)
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load a previously built index from ``path``."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return each indexed row's ``doc_id`` and ``n_words``, uniquely keyed by ``segment`` and ``row``."""
        exploded_docs = F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias(
            "row", "entry"
        )
        entries_df = self.table.filter(F.col("term") == DOC_METADATA_TERM).select(
            "segment", exploded_docs
        )
        n_words = F.col("entry.sizes").cast("long").alias("n_words")
        return entries_df.select(
            "segment", "row", F.col("entry.doc_ids").alias("doc_id"), n_words
        )


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index a partition. One task emits a segment's postings and metadata, so they stay consistent on retry."""
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for chunk in batch_slices(byte_sizes(batch["text"]), segment_bytes):
            yield _index_segment(next(segment_ids), batch[chunk])


def _index_segment(segment_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts(batch["text"]).mapped(ASCII_LOWER)
    words = texts.runs(_IS_WORD)
    offsets = group_offsets(words.ends - words.starts).astype(np.int32)
    word_bytes = texts.buffer.translate(None, _SEPARATORS)
    tokens = pa.StringArray.from_buffers(
        len(words.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
    )
    terms = tokens.dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    frequencies = np.bincount(term_ids + 1, minlength=1)
    metadata_sizes = np.zeros_like(frequencies)
    metadata_sizes[0] = len(batch)
    columns = {
        "segment": np.full(len(frequencies), segment_id),
        "term": pa.concat_arrays([pa.array([DOC_METADATA_TERM]), terms.dictionary]),
        "frequency": frequencies.astype(np.int32),
        "positions": to_list_array(positions, frequencies),
        "doc_ids": to_list_array(batch["doc_id"], metadata_sizes),
        "sizes": to_list_array(words.counts.astype(np.int32), metadata_sizes),
    }
    return pa.record_batch(columns)
