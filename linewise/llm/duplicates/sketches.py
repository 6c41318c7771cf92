"""Shingling and similarity sketches (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).

Two sketches match in a coordinate with probability equal to the Jaccard similarity of their sets, and
the number of matches obeys Chernoff bounds as with independent MinHashes. However, t coordinates need
only O(n + t log t) hashes for a set of size n, and even very small sets fill every coordinate.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linewise.llm.arrays import to_list_array, group_offsets, mix64, group_indices
from linewise.llm.columns import Fields, TextFunction
from linewise.llm.texts import (
    ASCII_LOWER,
    NOT_SPACE,
    Texts,
    extend_ngrams,
    ngram_hashes,
)

EMPTY_BIN = np.iinfo(np.uint64).max
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    They are compared if their sketches match in any of ``bands`` bands of ``band_rows`` coordinates. With the
    defaults, the false negative rate is five in a million pairs at the threshold and one in ten billion at 85%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "percent must lie in 1..100, and the other settings must be positive"
            )


def with_sketch(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, and LSH ``buckets`` (one per band)."""
    output_types = {
        "n_shingles": "long",
        "fingerprint": "binary",
        "buckets": "array<long>",
    }
    return TextFunction(
        partial(_compute_sketch_fields, similarity), output_types, piece_bytes=2 << 20
    ).add_to(documents, "text")


def shingle_sets(column: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, and the count per text.

    A text with fewer than ``shingle_words`` words forms a single shingle, or none if it has no words.
    """
    texts = Texts(column).mapped(ASCII_LOWER)
    words = texts.runs(NOT_SPACE)
    remaining = words.remaining()
    is_start = remaining >= np.minimum(words.counts, shingle_words)[words.owners]
    hashes = ngram_hashes(texts.hashes(words), remaining, shingle_words)[is_start]
    doc_indices = words.owners[is_start]
    for start, end in pairwise(
        np.searchsorted(doc_indices, np.arange(len(column) + 1))
    ):
        hashes[start:end].sort()
    is_first = (hashes != np.roll(hashes, 1)) | (np.diff(doc_indices, prepend=-1) != 0)
    return hashes[is_first], np.bincount(doc_indices[is_first], minlength=len(column))


def fast_sketches(hashes: np.ndarray, sizes: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute one sketch of ``num_bins`` coordinates per set. Only empty sets yield ``EMPTY_BIN``.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from its
    earliest round. A set is skipped once all its bins are filled. After ``num_bins`` rounds, each
    further round assigns all elements to the next bin in turn, which fills any remaining empty bins.
    """
    sketches = np.full((len(sizes), num_bins), EMPTY_BIN)
    active_sets = np.flatnonzero(sizes)
    row_offsets = group_indices(sizes) * num_bins
    for round_index, salt in enumerate(mix64(np.arange(1, 2 * num_bins + 1))):
        if not len(active_sets):
            break
        salted = mix64(hashes + salt)
        bins = (
            ((salted >> _HALF) * np.uint64(num_bins) >> _HALF).view(np.int64)
            if round_index < num_bins
            else round_index - num_bins
        )
        np.minimum.at(
            sketches.reshape(-1),
            row_offsets + bins,
            np.uint64(round_index) << _HALF | salted & _LOW_HALF,
        )
        has_empty_bin = sketches[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, sizes[active_sets])
            hashes = hashes[is_active]
            row_offsets = row_offsets[is_active]
            active_sets = active_sets[has_empty_bin]
    return sketches


def _compute_sketch_fields(similarity: SimilarityConfig, column: pa.Array) -> Fields:
    hashes, sizes = shingle_sets(column, similarity.shingle_words)
    sketches = fast_sketches(hashes, sizes, similarity.bands * similarity.band_rows)[
        sizes > 0
    ]
    band_rows = (
        mix64(sketches)
        .reshape(-1, similarity.band_rows, similarity.bands)
        .swapaxes(0, 1)
    )
    buckets = reduce(extend_ngrams, band_rows, mix64(np.arange(similarity.bands)))
    fingerprints = [
        hashlib.sha256(hashes[start:end]).digest()[:16]
        for start, end in pairwise(group_offsets(sizes))
    ]
    return {
        "n_shingles": sizes,
        "fingerprint": pa.array(fingerprints),
        "buckets": to_list_array(
            buckets.ravel().view(np.int64), (sizes > 0) * similarity.bands
        ),
    }
