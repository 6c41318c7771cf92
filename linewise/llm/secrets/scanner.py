"""Train the secret tagger, scan a corpus and mask the detected secrets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.columns import Fields, TextFunction
from linewise.llm.sampling import sample_passages
from linewise.llm.secrets.chain import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from linewise.llm.secrets.examples import Example, generate_synthetic_examples
from linewise.llm.secrets.features import TABLE_BITS, token_features, tokenise
from linewise.llm.secrets.patterns import PATTERNS, Span, pattern_spans
from linewise.llm.texts import Spans, Texts

CRF_KIND = "crf"
KINDS = (*(pattern.kind for pattern in PATTERNS), CRF_KIND)
MIN_TAGGED_CHARS = 6

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_OUTPUT_TYPES = {
    "secrets": "array<struct<kind: string, start: long, end: long>>",
    "n_tagged": "long",
}


def fit_secret_tagger(
    documents: DataFrame,
    max_passages: int = 1500,
    passage_chars: int = 200,
    num_examples: int = 4000,
    seed: int = 0,
) -> LinearChainCRF:
    """Train on ``num_examples`` texts made by inserting random secrets into up to ``max_passages`` corpus passages.

    The passages provide in-domain examples of ordinary text; an empty corpus still produces
    a tagger. Use ``fit_on_examples`` if you have hand-labelled texts.
    """
    sample = [
        passage
        for _, passage in sorted(
            sample_passages(documents, max_passages, passage_chars).collect()
        )
    ]
    return fit_on_examples(
        generate_synthetic_examples(sample, num_examples, seed), seed=seed
    )


def fit_on_examples(
    examples: Sequence[Example], epochs: int = 4, seed: int = 0
) -> LinearChainCRF:
    """Train on texts labelled with the code point ranges of their secrets. Regex matches also count as secrets."""
    column = pa.array([text for text, _ in examples], pa.string())
    texts = Texts(column)
    tokens = tokenise(texts)
    char_offsets = texts.characters_before()
    if not len(tokens.starts):
        raise ValueError("There are no tokens to train on")
    is_secret = np.zeros(char_offsets[-1] + 1, bool)
    for offset, (_, ranges), regex_spans in zip(
        char_offsets[texts.bounds], examples, pattern_spans(column)
    ):
        for start, end in (*ranges, *(span[1:] for span in regex_spans)):
            is_secret[offset + start : offset + end] = True
    token_starts = char_offsets[tokens.starts]
    is_tagged = is_secret[token_starts]
    tags = np.where(
        is_tagged,
        np.where(is_secret[token_starts - 1] & np.roll(is_tagged, 1), INSIDE, BEGIN),
        OUTSIDE,
    )
    return fit_crf(
        np.stack(list(token_features(texts, tokens))),
        tags,
        tokens.counts,
        1 << TABLE_BITS,
        epochs,
        seed,
    )


def with_secrets(
    documents: DataFrame, tagger: LinearChainCRF, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end``, in code points, of each secret in ``text``.

    Spans are sorted by start, then in ``KINDS`` order. All regex spans are included. The tagger runs on
    every token; ``n_tagged`` counts its spans of at least ``MIN_TAGGED_CHARS`` characters, and those not
    contained in a single regex span are included as ``crf``. Null and empty texts have no secrets. Rows
    are scanned independently, without a shuffle. An assignment's span covers only its value, which suits masking;
    with ``whole_matches``, it runs from the keyword to the end of the value.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(
        (tagger.weights, tagger.transitions)
    )
    scan_fn = TextFunction(
        lambda column: _scan(
            LinearChainCRF(*broadcast_params.value), column, whole_matches
        ),
        _OUTPUT_TYPES,
    )
    return scan_fn.add_to(documents, "text")


def mask_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace ``secrets`` spans in ``text`` with ``mask``, merging overlapping or adjacent spans. Nulls stay null."""
    mask_fn = TextFunction(
        lambda column, spans: _mask_spans(mask, column, spans), {"text": "string"}
    )
    return mask_fn.add_to(scanned, "text", F.col("secrets"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def tagged_spans(tagger: LinearChainCRF, column: pa.Array) -> list[list[Span]]:
    """Return the secret spans on the tagger's Viterbi path for each text."""
    texts = Texts(column)
    spans = [[] for _ in range(len(column))]
    tokens = tokenise(texts)
    if len(tokens.starts):
        tags = tagger.decode(
            tagger.tag_scores(token_features(texts, tokens)), tokens.counts
        )
        for row, start, end in _tagged_ranges(texts, tokens, tags):
            spans[row].append((CRF_KIND, start, end))
    return spans


def _tagged_ranges(texts: Texts, tokens: Spans, tags: np.ndarray) -> list[list[int]]:
    is_continuation = (
        (tags == INSIDE)
        & (np.roll(tags, 1) != OUTSIDE)
        & (np.diff(tokens.owners, prepend=-1) == 0)
    )
    first_tokens = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
    last_tokens = np.flatnonzero((tags != OUTSIDE) & ~np.roll(is_continuation, -1))
    if not len(first_tokens):
        return []
    rows = tokens.owners[first_tokens]
    char_offsets = texts.characters_before()
    starts, ends = (
        char_offsets[[tokens.starts[first_tokens], tokens.ends[last_tokens]]]
        - char_offsets[texts.bounds[rows]]
    )
    return np.column_stack([rows, starts, ends])[
        ends - starts >= MIN_TAGGED_CHARS
    ].tolist()


def _scan(tagger: LinearChainCRF, column: pa.Array, whole_matches: bool) -> Fields:
    crf_spans = tagged_spans(tagger, column)
    secrets = [
        _merge_spans(*row_spans)
        for row_spans in zip(pattern_spans(column, whole_matches), crf_spans)
    ]
    return {
        "secrets": pa.array(secrets, _SPANS_TYPE),
        "n_tagged": np.array([len(spans) for spans in crf_spans]),
    }


def _merge_spans(regex_spans: list[Span], crf_spans: list[Span]) -> list[Span]:
    merged, max_end = [], 0
    for span in sorted(
        regex_spans + crf_spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if span[0] != CRF_KIND or span[2] > max_end:
            merged.append(span)
            max_end = max(max_end, span[2])
    return merged


def _mask_spans(mask: str, column: pa.Array, spans: pa.Array) -> Fields:
    def mask_text(text: str | None, row_spans: list[dict] | None) -> str | None:
        parts, position = [], 0
        for span in row_spans or ():
            if span["start"] > position or not parts:
                parts += [text[position : span["start"]], mask]
            position = max(position, span["end"])
        return text and "".join([*parts, text[position:]])

    return {
        "text": pa.array(
            map(mask_text, column.to_pylist(), spans.to_pylist()), pa.string()
        )
    }
