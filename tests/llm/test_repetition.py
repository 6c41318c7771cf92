"""Tests for repetition metrics against brute-force n-gram counting."""

from collections import Counter
from random import Random

import pytest

from linewise.llm.repetition import RepetitionRules, ngram_column, with_repetition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_low_quality_text,
    make_documents_df,
    generate_prose,
    split_on_whitespace,
    with_clashing_columns,
)


def get_covered_words(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }
    return [words[position] for position in positions]


def reference_metrics(text, lengths):
    words = split_on_whitespace(text)
    duplicate_lines = Counter(
        line for line in (text or "").split("\n") if split_on_whitespace(line)
    )
    duplicate_lines -= Counter(duplicate_lines.keys())
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": duplicate_lines.total(),
        "dup_line_chars": len(
            "".join(split_on_whitespace(" ".join(duplicate_lines.elements())))
        ),
        "n_repeat_words": len(get_covered_words(words, 5)),
        **{
            ngram_column(length): len("".join(get_covered_words(words, length)))
            for length in lengths
        },
    }


@pytest.mark.parametrize("lengths", [(3, 4, 5, 7, 10), (1, 2), (12,)])
def test_metrics_match_brute_force_counts(spark, lengths):
    rng = Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "é ", "a\n", "#b\r\n", " "], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *map(generate_low_quality_text, range(3)),
    ]
    rules = RepetitionRules(max_ngram_chars=dict.fromkeys(lengths, 20))
    for row in (
        with_repetition(make_documents_df(spark, texts), rules).drop("text").collect()
    ):
        expected = reference_metrics(texts[row.doc_id], lengths)
        assert {name: row[name] for name in expected} == expected


def test_sets_base_failed_and_kept_flags(spark):
    long_words = " ".join(word * 9 for word in "abcde")
    cases = {
        generate_prose(1): (False, True),
        EDGE_CASE_TEXTS[-1]: (False, True),
        None: (True, False),
        "nine words are one word too few to keep": (True, False),
        generate_low_quality_text(1): (True, False),
        f"{long_words} {generate_prose(2, 40)} {long_words}": (False, False),
        "\n".join(f"{generate_prose(n, 2)}\nContinuereading" for n in range(9)): (
            False,
            False,
        ),
    }
    rows = with_repetition(make_documents_df(spark, cases)).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == cases


def test_handles_clashing_columns_and_invalid_utf8(spark):
    # The invalid UTF-8 text is synthetic test data.
    invalid_utf8_df = spark.range(1).selectExpr("cast(X'61FF20C3' as string) as text")
    metrics_df = with_repetition(with_clashing_columns(invalid_utf8_df))
    assert_extra_columns_preserved(metrics_df.drop("text"), "n_words", "kept")
    assert tuple(metrics_df.select("n_words", "word_chars").first()) == (2, 3)
