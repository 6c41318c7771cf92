"""Document-level text statistics, transformed to be approximately Gaussian.

Sizes are log-transformed, and proportions use the variance-stabilising arcsine square root transform.
All statistics are language-independent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from linewise.llm.arrays import count_occurrences
from linewise.llm.repetition import repeated_ngram_masks
from linewise.llm.texts import NOT_SPACE, Texts, byte_class

_BYTE_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "stops_and_commas": byte_class(rb"[.,;:]"),
    "exclamations": byte_class(rb"[!?]"),
    "symbols": byte_class(rb"[#*$%&|<>{}\[\]\\^~_=]"),
}
SHORT_WORD_BYTES = 3
REPEAT_WORDS = 4

STATISTICS = (
    "words",
    "brevity",
    "word_size",
    "short_words",
    "vocabulary_growth",
    "word_concentration",
    "repeated_words",
    *_BYTE_CLASSES,
)


def text_statistics(column: pa.Array) -> np.ndarray:
    """Return one row of finite ``STATISTICS`` per text. Nulls are treated as empty strings."""
    texts = Texts(column)
    words = texts.runs(NOT_SPACE)
    hashes = texts.hashes(words)
    sizes = words.ends - words.starts
    byte_counts = texts.byte_counts()
    frequencies = count_occurrences(hashes, words.owners)
    divisor = np.maximum(words.counts, 1)
    (is_repeated,) = repeated_ngram_masks(words, hashes, [REPEAT_WORDS])
    values = {
        "words": np.log1p(words.counts),
        "brevity": 1 / np.sqrt(words.counts + 1),
        "word_size": np.log1p(words.total(sizes) / divisor),
        "short_words": _arcsine_transform(
            words.total(sizes <= SHORT_WORD_BYTES) / divisor
        ),
        "vocabulary_growth": np.log(2 + words.total(1 / frequencies))
        / np.log(2 + words.counts),
        "word_concentration": _arcsine_transform(
            words.total(frequencies - 1) / divisor**2
        ),
        "repeated_words": _arcsine_transform(words.total(is_repeated) / divisor),
    }
    for name, byte_mask in _BYTE_CLASSES.items():
        values[name] = _arcsine_transform(
            byte_counts
            @ np.frombuffer(byte_mask, np.uint8)
            / np.maximum(texts.sizes, 1)
        )
    return np.column_stack([values[name] for name in STATISTICS])


def _arcsine_transform(proportions: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(proportions))
