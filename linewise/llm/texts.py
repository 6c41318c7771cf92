"""Vectorized word, line and n-gram operations on batches of texts, using NumPy arrays over UTF-8 bytes."""

from __future__ import annotations

import copy
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linewise.llm.arrays import (
    GOLDEN_RATIO_64,
    group_offsets,
    mix64,
    group_indices,
    concat_ranges,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
NOT_LINE_END = byte_class(rb"[^\n]")
STARTS_CHARACTER = byte_class(rb"[^\x80-\xBF]")
ASCII_LOWER = bytes(range(256)).lower()


@dataclass(frozen=True)
class Spans:
    """Byte ranges in text order. ``owners`` holds each span's text index, ``counts`` the number of spans per text."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values by text."""
        return np.bincount(self.owners, values, len(self.counts))

    def remaining(self) -> np.ndarray:
        """Return, for each span, the number of spans left in its text, including itself."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.starts)
        )


class Texts:
    """A text column packed into one buffer, with a newline after each text. Nulls are treated as empty."""

    def __init__(self, column: pa.Array) -> None:
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = group_offsets(self.sizes + 1)
        self.buffer = b"\n".join([*texts, b""])

    def mapped(self, table: bytes) -> Texts:
        """Return a copy with each byte mapped through a translation table."""
        result = copy.copy(self)
        result.buffer = self.buffer.translate(table)
        return result

    def translated(self, table: bytes | None = None) -> np.ndarray:
        """Return the buffer as a uint8 array, optionally mapped through a translation table."""
        return np.frombuffer(self.buffer.translate(table), np.uint8)

    def runs(self, class_table: bytes) -> Spans:
        """Find the maximal runs of bytes in a byte class. The class must not include the newline."""
        boundaries = np.flatnonzero(
            np.diff(self.translated(class_table).view(bool), prepend=False)
        )
        return self.spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Assign byte ranges to their texts. The ranges must be in ascending order."""
        counts = np.diff(np.searchsorted(starts, self.bounds))
        return Spans(starts, ends, group_indices(counts), counts)

    def characters_before(self) -> np.ndarray:
        """Return the number of code points before each byte offset in the buffer."""
        return group_offsets(self.translated(STARTS_CHARACTER))

    def byte_counts(self) -> np.ndarray:
        """Return a histogram of the 256 byte values for each text."""
        data = self.translated()
        counts = np.zeros((len(self.sizes), 256), np.int64)
        for row, (start, size) in enumerate(zip(self.bounds, self.sizes)):
            counts[row] = np.bincount(data[start : start + size], minlength=256)
        return counts

    def leading_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pack up to eight leading bytes of each range into an integer. The ranges must be non-empty."""
        uint64_view = np.ndarray(
            len(self.buffer), "<u8", self.buffer + bytes(8), strides=(1,)
        )
        return uint64_view[starts] << (64 - 8 * np.minimum(sizes, 8)).astype(np.uint64)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        chunk_counts = (spans.ends - spans.starts + 7) >> 3
        starts = np.repeat(spans.starts, chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining = np.repeat(spans.ends, chunk_counts) - starts
        chunk_hashes = mix64(
            self.leading_bytes(starts, remaining)
            ^ (remaining.astype(np.uint64) * GOLDEN_RATIO_64)
        )
        return np.diff(
            np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
        )


def extend_ngrams(hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Extend each n-gram's polynomial rolling hash by one word."""
    return hashes * GOLDEN_RATIO_64 + next_words


def ngram_hashes(
    word_hashes: np.ndarray, remaining_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram of ``ngram_size`` words starting at each word, truncated at the end of its text."""
    hashes = word_hashes
    for offset in range(1, ngram_size):
        hashes = np.where(
            remaining_words > offset,
            extend_ngrams(hashes, np.roll(word_hashes, -offset)),
            hashes,
        )
    return hashes
