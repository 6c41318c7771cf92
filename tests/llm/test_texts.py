"""Tests for the array helpers against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from linewise.llm.arrays import batch_slices
from linewise.llm.texts import NOT_SPACE, Texts
from tests.llm.corpus import split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("ab\0é😀 \n\t ", max_size=30), min_size=1, max_size=5
)


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(column):
    texts = Texts(pa.array(column, pa.string()))
    words = texts.runs(NOT_SPACE)
    expected = [word for text in column for word in split_on_whitespace(text)]
    assert [
        texts.buffer[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in column]
    hashes = texts.hashes(words).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_avoids_polynomial_hash_collision_on_thue_morse_words():
    first, second = "a", "b"
    for _ in range(12):
        first, second = first + second, second + first
    texts = Texts(pa.array([first, second]))
    assert len(set(texts.hashes(texts.runs(NOT_SPACE)))) == 2


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_batch_slices_cover_input_within_size_limit(sizes, limit):
    batches = [
        sizes[batch_slice] for batch_slice in batch_slices(np.array(sizes, int), limit)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch) <= limit or len(batch) == 1 for batch in batches)
