"""Tokenisation and hashed features for the secret tagger: token shape, neighbouring tokens and file type."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

from linewise.llm.arrays import GOLDEN_RATIO_64
from linewise.llm.texts import Spans, Texts

# Each feature template hashes its values into a weight table with 2**TABLE_BITS slots.
TABLE_BITS = 15
NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 1, 2)
TEMPLATE_COUNT = 10 + len(NEIGHBOUR_OFFSETS)

# One bit flag per byte class. Whitespace has no flags, and every class except _MARK is part of a word.
_LOWER, _UPPER, _DIGIT, _JOINER, _BASE64, _NON_ASCII, _NON_HEX, _MARK = (
    1 << bit for bit in range(8)
)
_CLASS_PATTERNS = {
    _LOWER: rb"[a-z]",
    _UPPER: rb"[A-Z]",
    _DIGIT: rb"[0-9]",
    _JOINER: rb"[_-]",
    _BASE64: rb"[+/]",
    _NON_ASCII: rb"[\x80-\xFF]",
    _NON_HEX: rb"[g-zG-Z]",
    _MARK: rb"[^\s\w+/\x80-\xFF-]",
}
_CLASSES = bytes(
    sum(
        bit
        for bit, pattern in _CLASS_PATTERNS.items()
        if re.match(pattern, bytes([value]))
    )
    for value in range(256)
)
_SPACE, _WORD, _PUNCTUATION, _QUOTE = range(4)
_TOKEN_KINDS = bytes(
    (
        _QUOTE
        if value in b"\"'`"
        else _PUNCTUATION if classes & _MARK else _WORD if classes else _SPACE
    )
    for value, classes in enumerate(_CLASSES)
)
# Lowercase letters and map all digits to 0 before comparing words.
_NORMALISATION_TABLE = bytes.maketrans(b"123456789", b"000000000").lower()
_LENGTH_BUCKETS = np.searchsorted(
    [2, 4, 6, 8, 12, 16, 20, 28, 36, 48], np.arange(49), "right"
)


def tokenise(texts: Texts) -> Spans:
    """Split texts into runs of word bytes, quotation marks or other punctuation."""
    kinds = texts.translated(_TOKEN_KINDS)
    boundaries = np.flatnonzero(np.diff(kinds, prepend=np.uint8(_SPACE)) != 0)
    token_indices = np.flatnonzero(kinds[boundaries] != _SPACE)
    return texts.spans(boundaries[token_indices], boundaries[token_indices + 1])


def token_features(texts: Texts, tokens: Spans) -> Iterator[np.ndarray]:
    """Yield one array per feature template, holding each token's slot in that template's weight table."""
    classes = texts.translated(_CLASSES)
    starts = tokens.starts
    lengths = tokens.ends - tokens.starts
    class_mask = np.bitwise_or.reduceat(classes, starts).astype(np.int64)
    length_bucket = _LENGTH_BUCKETS[np.minimum(lengths, len(_LENGTH_BUCKETS) - 1)]
    # Random strings switch between lowercase, uppercase and digits far more often than words and names do.
    class_changes = (
        np.diff(classes & (_LOWER | _UPPER | _DIGIT), prepend=np.uint8(0)) != 0
    )
    class_changes[starts] = class_changes[tokens.ends] = False
    change_rate = 8 * np.add.reduceat(class_changes, starts, dtype=np.int32) // lengths
    shape = (class_mask & (_LOWER | _UPPER | _DIGIT | _MARK)) << 4 | length_bucket // 3

    normalised = texts.mapped(_NORMALISATION_TABLE)
    affix_length = np.minimum(lengths, 4)
    suffix = _slots(normalised.leading_bytes(tokens.ends - affix_length, affix_length))
    remaining = tokens.remaining()
    preceding = tokens.counts[tokens.owners] - remaining

    def get_neighbour(values: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(values, -offset) * (
            remaining > offset if offset > 0 else preceding >= -offset
        )

    raw_bytes = texts.translated()
    no_space_before = classes[starts - 1] != 0
    starts_line = raw_bytes[starts - 1] == 10
    ends_line = raw_bytes[tokens.ends] == 10
    spacing = (
        no_space_before
        + 2 * (classes[tokens.ends] != 0)
        + 4 * starts_line
        + 8 * ends_line
    )

    yield _slots(class_mask << 4 | length_bucket)
    yield _slots(change_rate << 4 | length_bucket)
    yield _slots(normalised.leading_bytes(starts, affix_length))
    yield suffix
    yield _slots(shape << 4 | spacing)
    yield _slots((shape << 12 | get_neighbour(shape, -1)) << 1 | no_space_before)
    yield _slots((shape << 12 | get_neighbour(shape, 1)) << 4 | spacing & 10)
    yield _slots(suffix << 4 | spacing)
    yield _slots(get_neighbour(suffix, -2) << TABLE_BITS | get_neighbour(suffix, -1))
    yield _slots(shape << 4 | _file_type_features(tokens, class_mask)[tokens.owners])
    for offset in NEIGHBOUR_OFFSETS:
        yield get_neighbour(suffix, offset)


def _file_type_features(tokens: Spans, class_mask: np.ndarray) -> np.ndarray:
    """Bucket the fractions of tokens with punctuation and digits to distinguish config, code and tables from prose."""
    fractions = [
        tokens.total(class_mask & bit != 0) / (tokens.counts + 8)
        for bit in (_MARK, _DIGIT)
    ]
    return np.digitize(fractions[0], [0.25, 0.45]) << 2 | np.digitize(
        fractions[1], [0.08, 0.25]
    )


def _slots(values: np.ndarray) -> np.ndarray:
    values = values.view(np.uint64)
    return (
        (values ^ values >> np.uint64(32)) * GOLDEN_RATIO_64
        >> np.uint64(64 - TABLE_BITS)
    ).view(np.int64)
