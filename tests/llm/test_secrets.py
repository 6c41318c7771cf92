"""Tests for the secret scanner. All credentials are fake."""

from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from linewise.llm.jobs import scan_secrets
from linewise.llm.secrets.chain import INSIDE, OUTSIDE, LinearChainCRF, forward_backward
from linewise.llm.secrets.examples import generate_synthetic_examples
from linewise.llm.secrets.patterns import pattern_spans
from linewise.llm.secrets.scanner import (
    fit_secret_tagger,
    mask_secrets,
    tagged_spans,
    with_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_low_quality_text,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)

HEX = "0123456789abcdef" * 2


def score_tag_sequence(scores, transitions, tags):
    tag_pairs = pairwise([OUTSIDE, *tags, OUTSIDE])
    return scores[np.arange(len(tags)), tags].sum() + sum(
        transitions[pair] for pair in tag_pairs
    )


@pytest.mark.parametrize("seed", range(40))
def test_decode_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([5, 0, 1, 6])
    scores = rng.normal(0, 3, (12, 3)) + [seed % 8, 0, 0]
    transitions = rng.normal(0, 1.5, (3, 3))
    transitions[OUTSIDE, INSIDE] -= 30 * (seed % 2)
    best_paths = [
        max(
            product(range(3), repeat=len(sequence_scores)),
            key=lambda tags: score_tag_sequence(
                sequence_scores, transitions, list(tags)
            ),
        )
        for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1])
    ]
    decoded = LinearChainCRF(np.empty(0), transitions).decode(scores, lengths)
    assert decoded.tolist() == [tag for tags in best_paths for tag in tags]


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    tag_mass = np.zeros((4, 3))
    transition_mass = np.zeros((3, 3))
    for tags in map(list, product(range(3), repeat=4)):
        weight = np.exp(score_tag_sequence(scores, transitions, tags))
        tag_mass[np.arange(4), tags] += weight
        np.add.at(transition_mass, ([OUTSIDE, *tags], [*tags, OUTSIDE]), weight)
    tags, transition_counts = forward_backward(
        np.vstack([scores, [0, -np.inf, -np.inf]])[:, None], transitions
    )
    assert tags[:4, 0] == pytest.approx(tag_mass / tag_mass[0].sum())
    assert transition_counts == pytest.approx(transition_mass / tag_mass[0].sum())


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 PassWord\"  = 'abc.de'", [("assign", 16, 22)]),
        ("apikey:short token=token :abcdefg", []),
        ("toKen=abcdefg token\t=abcdefg", []),
        ("xAKIA" + "B" * 16 + " AKIA" + "B" * 15, [("access", 1, 21)]),
        (f"secret={HEX} g{HEX[:23]}g", [("assign", 7, 39), ("hex", 7, 39)]),
    ],
)
def test_patterns_match_expected_spans(text, expected):
    assert pattern_spans(pa.array([text, None])) == [expected, []]


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        generate_prose(seed, 60, lang) for seed, lang in enumerate(["en", "fr"] * 200)
    ]
    return fit_secret_tagger(
        make_documents_df(
            spark, [*texts, generate_low_quality_text(0), generate_low_quality_text(1)]
        )
    )


def test_tagger_precision_and_recall_on_held_out_secrets(tagger):
    examples = generate_synthetic_examples(
        [generate_prose(1000 + n, 40) for n in range(500)], 500, seed=99
    )
    predicted_spans = tagged_spans(tagger, pa.array([text for text, _ in examples]))
    predicted = {
        (row, offset)
        for row, spans in enumerate(predicted_spans)
        for _, start, end in spans
        for offset in range(start, end)
    }
    expected = {
        (row, offset)
        for row, (_, ranges) in enumerate(examples)
        for bounds in ranges
        for offset in range(*bounds)
    }
    assert len(predicted & expected) > 0.95 * len(expected) and len(
        predicted & expected
    ) > 0.95 * len(predicted)


def test_detects_and_masks_both_pattern_and_tagger_spans(spark, tagger):
    token = "Zk3Qv9Lm2Xp7Rt5Wy8Bn4Cd6Fh1Js0Ga"
    password = "q7Hx2LmP9vRt"
    secret_text = f"Été\nAuthorization: Bearer {token}\ntoken = {HEX} or postgres://app:{password}@db.example.com/x"
    clean_text = f"{generate_prose(1)} commit 4f2a9c1d on 2024-02-26, card 4000123412341234, from 192.0.2.17"
    scanned_df = with_secrets(
        with_clashing_columns(
            make_documents_df(
                spark, [secret_text, secret_text, clean_text, *EDGE_CASE_TEXTS]
            )
        ),
        tagger,
    )
    assert_extra_columns_preserved(scanned_df, "secrets")
    rows = sorted(
        mask_secrets(scanned_df, "*").select("doc_id", "secrets", "text").collect()
    )
    assert [
        (span.kind, secret_text[span.start : span.end]) for span in rows[0].secrets
    ] == [
        ("crf", token),
        ("assign", HEX),
        ("hex", HEX),
        ("crf", password),
    ]
    masked_text = (
        "Été\nAuthorization: Bearer *\ntoken = * or postgres://app:*@db.example.com/x"
    )
    assert rows[0].text == rows[1].text == masked_text
    assert [(row.secrets, row.text) for row in rows[2:]] == [
        ([], text) for text in [clean_text, *EDGE_CASE_TEXTS]
    ]


def test_scan_reports_assignment_spans_starting_at_keyword(spark, tmp_path):
    cases = {
        "😀 PassWord\"  = 'abc.de'": (1, 0, 0, "assign:2:22"),
        f"secret={HEX}": (1, 0, 1, "assign:0:39,hex:7:39"),
        f"{HEX}api_key: AKIA{'B' * 16}": (
            1,
            1,
            1,
            "hex:0:33,assign:32:61,access:41:61",
        ),
        "password = short": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    make_documents_df(spark, list(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(scan_secrets(spark, str(tmp_path)).collect())
    for row, (*counts, spans) in zip(rows, cases.values(), strict=True):
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == sha256(spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("crf")
            )
            == spans
        )
