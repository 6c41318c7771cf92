"""Vectorised phrase matching against the posting lists of one segment."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from linewise.llm.arrays import (
    group_offsets,
    group_indices,
    concat_ranges,
    batch_slices,
)

# Number of candidate matches to evaluate per batch.
_CANDIDATE_BATCH_SIZE = 1 << 20
_TERM_SHIFT = 34
_POSITION_SENTINEL = 1 << 62


class Phrases(NamedTuple):
    """Phrases as ragged arrays: term ids in phrase order (``terms``), and word offsets sorted rarest first."""

    bounds: np.ndarray
    terms: np.ndarray
    rarest_first: np.ndarray

    @classmethod
    def of(
        cls, sizes: np.ndarray, term_ids: np.ndarray, offsets: np.ndarray
    ) -> Phrases:
        """Build from each phrase's term ids and word offsets, both sorted rarest first."""
        bounds = group_offsets(sizes)
        ordered_terms = np.empty(len(term_ids), np.int64)
        ordered_terms[bounds[group_indices(sizes)] + offsets] = term_ids
        return cls(bounds, ordered_terms, offsets.astype(np.int64))

    def size(self, phrase_idx: np.ndarray) -> np.ndarray:
        """Return the word count of each given phrase."""
        return self.bounds[phrase_idx + 1] - self.bounds[phrase_idx]

    def offset(self, phrase_idx: np.ndarray, rank: np.ndarray | int) -> np.ndarray:
        """Return the offset in each phrase of the word with the given frequency rank (0 is the rarest)."""
        return self.rarest_first[self.bounds[phrase_idx] + rank]

    def term(self, phrase_idx: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the term id at the given offset in each phrase."""
        return self.terms[self.bounds[phrase_idx] + offsets]


class Postings:
    """Posting lists packed into one sorted array, with the term id in the high bits and the position in the low bits."""

    def __init__(
        self,
        sorted_term_ids: np.ndarray,
        frequencies: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        keys = (
            np.repeat(sorted_term_ids.astype(np.int64) << _TERM_SHIFT, frequencies)
            + positions
        )
        self._keys = np.concatenate([[-_POSITION_SENTINEL], keys, [_POSITION_SENTINEL]])

    def candidates(
        self, phrases: Phrases, slop: int, max_words: int = _POSITION_SENTINEL
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield phrase indices and starts where the ``max_words`` rarest words are within ``slop`` of their expected positions.

        Candidate starts are the rarest word's positions minus its offset. Each subsequent word prunes the candidates.
        """
        all_phrase_idx = np.arange(len(phrases.bounds) - 1)
        anchors = phrases.offset(all_phrase_idx, 0)
        base_keys = phrases.term(all_phrase_idx, anchors) << _TERM_SHIFT
        posting_starts, posting_ends = np.searchsorted(
            self._keys, [base_keys, base_keys + (1 << _TERM_SHIFT)]
        )
        for batch in batch_slices(posting_ends - posting_starts, _CANDIDATE_BATCH_SIZE):
            sizes = posting_ends[batch] - posting_starts[batch]
            rank = 1
            phrase_idx = np.repeat(all_phrase_idx[batch], sizes)
            starts = (
                self._keys[concat_ranges(posting_starts[batch], sizes)]
                - base_keys[phrase_idx]
                - anchors[phrase_idx]
            )
            while len(phrase_idx):
                is_complete = np.minimum(phrases.size(phrase_idx), max_words) <= rank
                if is_complete.any():
                    yield phrase_idx[is_complete], starts[is_complete]
                    phrase_idx = phrase_idx[~is_complete]
                    starts = starts[~is_complete]
                offsets = phrases.offset(phrase_idx, rank)
                has_term = (
                    self._next(
                        phrases.term(phrase_idx, offsets), starts + offsets - slop
                    )
                    <= starts + offsets + slop
                )
                phrase_idx = phrase_idx[has_term]
                starts = starts[has_term]
                rank = rank + 1

    def matches(
        self, phrases: Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the phrase index, start and end of each minimal in-order match with at most ``slop`` extra words."""
        for phrase_idx, starts in self.candidates(phrases, slop):
            if slop:
                yield self._in_order(phrases, phrase_idx, starts, slop)
            else:
                yield phrase_idx, starts, starts + phrases.size(phrase_idx)

    def _in_order(
        self, phrases: Phrases, phrase_idx: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Expand each candidate from its rarest word to the nearest in-order words on each side, keeping minimal spans."""
        anchors = phrases.offset(phrase_idx, 0)
        sizes = phrases.size(phrase_idx)
        first_pos = starts + anchors
        last_pos = starts + anchors
        for step in range(1, sizes.max()):
            has_left = anchors >= step
            has_right = anchors + step < sizes
            first_pos[has_left] = self._previous(
                phrases.term(phrase_idx[has_left], anchors[has_left] - step),
                first_pos[has_left] - 1,
            )
            last_pos[has_right] = self._next(
                phrases.term(phrase_idx[has_right], anchors[has_right] + step),
                last_pos[has_right] + 1,
            )
        phrase_idx, first_pos, ends = np.unique(
            np.stack([phrase_idx, first_pos, last_pos + 1])[
                :, last_pos - first_pos < sizes + slop
            ],
            axis=1,
        )
        same_phrase_as_prev = np.diff(phrase_idx, prepend=-1) == 0
        is_non_minimal = same_phrase_as_prev & (first_pos == np.roll(first_pos, 1))
        is_non_minimal |= np.roll(same_phrase_as_prev, -1) & (ends == np.roll(ends, -1))
        return (
            phrase_idx[~is_non_minimal],
            first_pos[~is_non_minimal],
            ends[~is_non_minimal],
        )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range sentinel if there is none."""
        base_keys = term_ids << _TERM_SHIFT
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys,
            1 << 32,
        )

    def _previous(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base_keys = term_ids << _TERM_SHIFT
        return np.maximum(
            self._keys[np.searchsorted(self._keys, base_keys + positions, "right") - 1]
            - base_keys,
            -1 << 32,
        )
