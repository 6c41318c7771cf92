"""The suffix automaton of a reference text (Blumer et al., 1985), which accepts exactly its substrings."""

from __future__ import annotations

import numpy as np

# Pads the last block of a text. This byte never occurs in a reference and does not add to the phrase count.
PADDING = 0

# Parses that start at different offsets nearly always converge on a phrase boundary within this many bytes.
WARMUP_BYTES = 64


def build_automaton(reference: bytes) -> np.ndarray:
    """Build the transitions as (state, byte, next state) rows, under three per input byte. The start state is 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], suffix_link: int, depth: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, depths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    values = (
        value
        for state, edges in enumerate(transitions)
        for edge in edges.items()
        for value in (state, *edge)
    )
    return np.fromiter(values, np.int32).reshape(-1, 3)


def count_phrases(
    transitions: np.ndarray, blocks: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Count the phrases (longest matches in the reference) in each text. An unseen byte counts as one phrase.

    ``text_indices`` maps consecutive columns of ``blocks`` to their text. All columns are parsed in one vectorised
    pass, each from a start state estimated from the last bytes of the previous column. Columns with a wrong
    estimate are reparsed sequentially, so the count is exact for any block size and takes linear time.
    """
    parser = _Parser(transitions)
    is_continuation = np.diff(text_indices, prepend=-1) == 0
    initial_entries = np.full(len(text_indices), parser.start, np.int32)
    estimated_ends, _ = parser.side_by_side(initial_entries, blocks[-WARMUP_BYTES:])
    starts = np.where(is_continuation, np.roll(estimated_ends, 1), initial_entries)
    ends, phrase_counts = parser.side_by_side(starts, blocks)
    for column in np.flatnonzero(is_continuation & (starts != np.roll(ends, 1))):
        while (
            column < len(text_indices)
            and is_continuation[column]
            and starts[column] != ends[column - 1]
        ):
            starts[column] = ends[column - 1]
            ends[column], phrase_counts[column] = parser.alone(
                int(starts[column]), blocks[:, column]
            )
            column += 1
    return np.bincount(text_indices, phrase_counts)


class _Parser:
    """A dense transition table. Each entry packs the next state's row offset with a new-phrase flag in the low bit."""

    def __init__(self, transitions: np.ndarray) -> None:
        sources, byte_values, targets = transitions.T
        alphabet = byte_values[sources == 0]
        self._symbol_of = np.ones(256, np.int32)
        self._symbol_of[PADDING], self._symbol_of[alphabet] = 0, 2 + np.arange(
            len(alphabet)
        )
        width = len(alphabet) + 2
        no_match_state = int(targets.max(initial=0)) + 1

        restart_states = np.full(width, no_match_state, np.int32)
        restart_states[self._symbol_of[alphabet]] = targets[sources == 0]
        self._table = np.tile(
            2 * width * restart_states + (np.arange(width) > 0), no_match_state + 1
        )
        self._table[width * sources + self._symbol_of[byte_values]] = (
            2 * width * targets
        )
        self.start = 2 * width * no_match_state

    def side_by_side(
        self, entries: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse all columns at once, returning each one's final entry and the number of phrases that start in it."""
        phrase_counts = np.zeros_like(entries)
        for row in blocks:
            entries = self._table.take((entries >> 1) + self._symbol_of.take(row))
            phrase_counts += entries & 1
        return entries, phrase_counts

    def alone(self, entry: int, block: np.ndarray) -> tuple[int, int]:
        """Scalar version of ``side_by_side`` for a single column, where array operations would be slower."""
        table, phrase_count = memoryview(self._table), 0
        for symbol in self._symbol_of[block].tolist():
            entry = table[(entry >> 1) + symbol]
            phrase_count += entry & 1
        return entry, phrase_count
