"""Identify the language of a text by counting the phrases needed to parse it against each language's reference.

The phrase count, multiplied by the bits needed to encode a phrase, estimates the cross entropy (Ziv and Merhav,
"A Measure of Relative Entropy between Individual Sequences", 1993). That factor makes references
of different sizes comparable. The language with the lowest estimate is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.arrays import group_indices
from linewise.llm.columns import BATCH_BYTES, Fields, TextFunction
from linewise.llm.language.automaton import PADDING, build_automaton, count_phrases
from linewise.llm.sampling import sample_passages
from linewise.runtime.parallel import get_task_count
from linewise.runtime.scratch import materialize_measured, scratch_scope

UNDETERMINED = "und"

# Texts are split into blocks of this many bytes so that parsing can be vectorised across texts of any length.
BLOCK_BYTES = 256

_LETTER = r"\p{L}"
_BLANK_NON_LETTERS = bytes(
    value if value > 127 or chr(value).isalpha() else ord(" ") for value in range(256)
)
_OUTPUT_TYPES = {"lang_pred": "string", "score": "double", "bits_per_byte": "double"}

# Maps each language to the suffix automaton of its reference text and that text's size in bytes.
References = Mapping[str, tuple[np.ndarray, int]]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model with one suffix automaton per language."""

    references: References

    def with_language(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1 and its cross entropy ``bits_per_byte``.

        Uses the full ``text`` and no other column. Ties go to the first language in sorted order. The result is
        ``und``, with score 0 and null bits, if the text is null or has no letters, or if the model has no languages.
        """
        broadcast = documents.sparkSession.sparkContext.broadcast(
            dict(sorted(self.references.items()))
        )
        predictor = TextFunction(
            lambda column: _predict_language(broadcast.value, column),
            _OUTPUT_TYPES,
            piece_bytes=BATCH_BYTES,
        )
        return predictor.add_to(documents, "text")


def fit_language_model(
    labelled: DataFrame,
    max_passages: int = 300,
    passage_chars: int = 400,
    max_model_bytes: int = 256 << 20,
) -> LanguageModel:
    """Fit an automaton per non-null ``lang`` on up to ``max_passages`` passages of ``passage_chars`` characters.

    Duplicate texts count once, and texts with no letters are ignored. Raises ``ValueError`` if the automata
    exceed ``max_model_bytes`` in total, since they are all broadcast to every executor.
    """
    valid_df = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    sample = sample_passages(
        valid_df.select(F.col("lang").cast("string"), "text"),
        max_passages,
        passage_chars,
        "lang",
    )
    by_language = sample.repartition(
        get_task_count(labelled.sparkSession), "lang"
    ).groupBy("lang")
    automata = by_language.applyInArrow(
        _fit_language, "lang string, transitions binary, size long"
    )
    with scratch_scope(labelled.sparkSession):
        automata, model_bytes = materialize_measured(
            automata, F.sum(F.octet_length("transitions"))
        )
        if (model_bytes or 0) > max_model_bytes:
            raise ValueError(
                f"The automata take {model_bytes} bytes; sample fewer passages or raise max_model_bytes"
            )
        rows = automata.collect()
    return LanguageModel(
        {
            lang: (np.frombuffer(buffer, np.int32).reshape(-1, 3), size)
            for lang, buffer, size in rows
        }
    )


def normalise_texts(column: pa.Array) -> list[bytes]:
    """Lowercase the texts and surround each word with single spaces. ASCII non-letters are word separators."""
    texts = pc.utf8_lower(column.fill_null("")).cast(pa.large_binary()).to_pylist()
    return [
        _collapse_spaces(b" %b " % text.translate(_BLANK_NON_LETTERS)) for text in texts
    ]


def _collapse_spaces(text: bytes) -> bytes:
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return text


def _fit_language(sample: pa.Table) -> pa.Table:
    reference = b"".join(normalise_texts(sample.sort_by("slot")["passage"]))
    transitions = build_automaton(reference).tobytes()
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "transitions": [transitions],
            "size": [len(reference)],
        }
    )


def _predict_language(references: References, column: pa.Array) -> Fields:
    texts = normalise_texts(column)
    sizes = np.array([len(text) for text in texts])
    bits = (
        _code_lengths(references, texts, sizes)
        if references
        else np.zeros((1, len(texts)))
    )
    has_letter = (
        pc.match_substring_regex(column, _LETTER)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    has_prediction = has_letter & bool(references)
    best_index = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    # Noise in a code length difference grows roughly with the square root of the text size, so normalise by that.
    confidence = 1 / np.exp2((min_bits - bits) / np.sqrt(sizes)).sum(axis=0)
    return {
        "lang_pred": pa.array([*references, UNDETERMINED]).take(
            np.where(has_prediction, best_index, len(references))
        ),
        "score": np.where(has_prediction, confidence, 0.0),
        "bits_per_byte": pa.array(min_bits / sizes, mask=~has_prediction),
    }


def _code_lengths(
    references: References, texts: list[bytes], sizes: np.ndarray
) -> np.ndarray:
    """Return code lengths in bits per language and text. A phrase encodes a reference offset or one of 256 bytes."""
    block_counts = -(-sizes // BLOCK_BYTES)
    padded = b"".join(
        text.ljust(count * BLOCK_BYTES, bytes([PADDING]))
        for text, count in zip(texts, block_counts)
    )
    blocks = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T
    )
    text_indices = group_indices(block_counts)
    return np.stack(
        [
            count_phrases(transitions, blocks, text_indices) * np.log2(size + 256)
            for transitions, size in references.values()
        ]
    )
