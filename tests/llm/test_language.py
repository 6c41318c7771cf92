"""Tests for cross-parsing against a substring-search reference, and language identification on held-out texts."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linewise.llm.language.automaton import build_automaton, count_phrases
from linewise.llm.language.identifier import BLOCK_BYTES, fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_prose,
    table,
    with_clashing_columns,
)

LANGUAGES = list(SYLLABLES)


def count_greedy_phrases(reference, text):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


def assert_parsed_greedily(reference, texts, block_size):
    chunks = [
        (row, text[offset : offset + block_size])
        for row, text in enumerate(texts)
        for offset in range(0, len(text) or 1, block_size)
    ]
    blocks = np.array(
        [list(chunk.encode().ljust(block_size, b"\0")) for _, chunk in chunks], np.uint8
    ).T
    counts = count_phrases(
        build_automaton(reference.encode()),
        blocks,
        np.array([row for row, _ in chunks]),
    )
    assert counts.tolist() == [count_greedy_phrases(reference, text) for text in texts]


@given(
    reference=st.text("abc", min_size=1, max_size=40),
    texts=st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
    block_size=st.integers(1, 30),
)
def test_phrases_are_longest_matches_at_any_block_size(reference, texts, block_size):
    assert_parsed_greedily(reference, texts, block_size)


def test_phrases_span_blocks_in_periodic_text_and_long_matches():
    reference = generate_prose(1, 400) + " wwwwwww"
    assert_parsed_greedily(
        reference,
        ["w" * 30_000, reference[5:1500], generate_prose(2, 3000), reference * 3],
        BLOCK_BYTES,
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Imbalanced training data: English has 30x the distinct texts of other languages; a third of rows repeat one text."""
    rows = [
        (0, generate_prose(seed, 90, lang), lang)
        for lang in LANGUAGES
        for seed in range(150 if lang == "en" else 5)
    ]
    return table(
        spark,
        "documents",
        [
            *rows,
            *rows[-1:] * 80,
            (0, "no label", None),
            (0, None, "xx"),
            (0, "123", "yy"),
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        (doc_id, generate_prose(1000 + doc_id, 8 + doc_id, lang), lang)
        for doc_id, lang in enumerate(LANGUAGES * 50)
    ]
    held_out_df = table(spark, "documents", rows)
    assert set(model.references) == set(LANGUAGES)
    assert (
        model.with_language(held_out_df)
        .filter("lang = lang_pred and score between 0.25 and 1")
        .count()
        >= 198
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 2000, "en") + generate_prose(2, 9000, "ru"),
    ]
    predictions_df = model.with_language(
        with_clashing_columns(make_documents_df(spark, texts))
    )
    assert_extra_columns_preserved(predictions_df, "score")
    rows = sorted(predictions_df.select("doc_id", "lang_pred", "score").collect())
    assert [row[1:] for row in rows[:4]] == [("und", 0)] * 4
    assert all(row.lang_pred in LANGUAGES for row in rows[4:])
    assert [row.lang_pred for row in rows[-2:]] == ["en", "ru"]


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(labelled):
    first = fit_language_model(labelled, 8, 50).references
    second = fit_language_model(labelled.distinct().repartition(7), 8, 50).references
    assert all(np.array_equal(first[lang][0], second[lang][0]) for lang in LANGUAGES)
    assert first["en"][1] <= 8 * 52


def test_raises_when_model_exceeds_size_limit(labelled):
    with pytest.raises(ValueError, match="max_model_bytes"):
        fit_language_model(labelled, max_model_bytes=1000)


def test_empty_model_predicts_undetermined(spark):
    assert (
        fit_language_model(make_documents_df(spark, []))
        .with_language(make_documents_df(spark, ["text"]))
        .first()
        .lang_pred
        == "und"
    )
