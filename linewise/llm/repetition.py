"""Repetition quality filters, based on the fraction of a text in duplicate n-grams and lines.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.arrays import group_offsets, count_occurrences
from linewise.llm.columns import Fields, TextFunction
from linewise.llm.texts import (
    NOT_LINE_END,
    NOT_SPACE,
    Spans,
    Texts,
    extend_ngrams,
    ngram_hashes,
)

SYMBOLS = b"#*$%&|<>"
BASE_NGRAM_WORDS = 5


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to pass the repetition filter. The maximums are percentages."""

    min_words: int = 10
    # Percentage of words in repeated 5-grams.
    max_repeat_words: int = 20
    # Percentage of word characters in lines that duplicate an earlier line.
    max_line_chars: int = 20
    # Percentage of word characters in repeated n-grams, keyed by n. Long prose repeats short n-grams by chance.
    max_ngram_chars: Mapping[int, int] = field(
        default_factory=lambda: {3: 50, 4: 30, 5: 20, 7: 18, 10: 15}
    )


def with_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and filter flags for each ``text``, without a shuffle.

    Words are split on ASCII whitespace, and character counts are the code points within words.
    An n-gram is repeated if it occurs at least twice in the text, and all its occurrences count. Adds:

    - ``n_words``, ``word_chars`` and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines`` and ``dup_line_chars``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in repeated 5-grams, and ``dup_<n>gram_chars`` for each n in the rules;
    - ``base_failed``: too few words or too many repeated words, and ``kept``: all rules pass.

    Null and empty texts get 0 for every metric, so they fail the minimum word count. Rows are evaluated independently.
    """
    lengths = sorted({BASE_NGRAM_WORDS, *rules.max_ngram_chars})
    if lengths[0] < 1:
        raise ValueError("An n-gram has at least one word")
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "dup_line_chars",
    ]
    output_types = dict.fromkeys([*metric_names, *map(ngram_column, lengths)], "long")
    with_metrics = TextFunction(
        partial(_measure_repetition, lengths), output_types
    ).add_to(documents, "text")

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_words * n_words
    )
    limits = {ngram_column(n): percent for n, percent in rules.max_ngram_chars.items()}
    limits["dup_line_chars"] = rules.max_line_chars
    limit_checks = [
        100 * F.col(name) <= percent * F.col("word_chars")
        for name, percent in limits.items()
    ]
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": reduce(and_, limit_checks, ~base_failed)}
    )


def ngram_column(length: int) -> str:
    """Return the name of the column that counts characters in repeated n-grams of this length."""
    return f"dup_{length}gram_chars"


def repeated_ngram_masks(
    words: Spans, word_hashes: np.ndarray, lengths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield a boolean mask of the words in repeated n-grams for each of ``lengths``, which must be ascending.

    The prefix of a repeated n-gram is also repeated, so only repeated n-grams have their rolling hashes extended.
    """
    remaining = words.remaining()
    starts = np.flatnonzero(remaining >= lengths[0])
    hashes = ngram_hashes(word_hashes, remaining, lengths[0])[starts]
    for length in range(lengths[0], lengths[-1] + 1):
        is_repeated = count_occurrences(hashes, words.owners[starts]) > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        if length in lengths:
            mask = np.zeros(len(word_hashes), bool)
            for offset in range(length):
                mask[starts + offset] = True
            yield mask
        has_next = remaining[starts] > length
        starts = starts[has_next]
        hashes = extend_ngrams(hashes[has_next], word_hashes[starts + length])


def _measure_repetition(lengths: Sequence[int], column: pa.Array) -> Fields:
    texts = Texts(column)
    words = texts.runs(NOT_SPACE)
    lines = texts.runs(NOT_LINE_END)
    char_offsets = texts.characters_before()
    word_chars = char_offsets[words.ends] - char_offsets[words.starts]
    line_chars = np.diff(
        group_offsets(word_chars)[
            np.searchsorted(words.starts, [lines.starts, lines.ends])
        ],
        axis=0,
    )[0]
    # Of k identical lines, k - 1 are duplicates, so weight each line by (k - 1) / k.
    duplicate_weights = 1 - 1 / count_occurrences(texts.hashes(lines), lines.owners)
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(word_chars),
        "n_symbols": texts.byte_counts()[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": lines.total(duplicate_weights * (line_chars > 0)),
        "dup_line_chars": lines.total(duplicate_weights * line_chars),
    }
    for length, mask in zip(
        lengths, repeated_ngram_masks(words, texts.hashes(words), lengths)
    ):
        metrics[ngram_column(length)] = words.total(word_chars * mask)
        if length == BASE_NGRAM_WORDS:
            metrics["n_repeat_words"] = words.total(mask)
    return {name: np.rint(values).astype(np.int64) for name, values in metrics.items()}
