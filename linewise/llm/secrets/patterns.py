"""Regex-based secret detection."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# (kind, start, end), with code point offsets and an exclusive end.
Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretPattern:
    """A regex that captures a secret of at least ``min_chars`` characters. Matches are leftmost and non-overlapping."""

    kind: str
    expression: str
    min_chars: int


_KEYWORDS = "password|passwd|secret|token|api_?key"
PATTERNS = (
    SecretPattern(
        "assign", rf"""(?i)(?:{_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)


def pattern_spans(column: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    """Return the secret spans matched by ``PATTERNS`` in each text, prefiltering with Arrow's faster regex engine.

    With ``whole_matches``, each span covers the full regex match, such as both the keyword and value of an assignment.
    """
    group = 0 if whole_matches else 1
    spans: list[list[Span]] = [[] for _ in range(len(column))]
    for pattern in PATTERNS:
        has_match = pc.match_substring_regex(column, pattern.expression).fill_null(
            False
        )
        for row in np.flatnonzero(has_match):
            matches = re.finditer(pattern.expression, column[row].as_py(), re.ASCII)
            spans[row] += [
                (pattern.kind, *match.span(group))
                for match in matches
                if len(match[1]) >= pattern.min_chars
            ]
    return spans
