"""Tests for near-duplicate grouping against an all-pairs comparison, and for theoretical sketch properties."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewise.llm.arrays import mix64
from linewise.llm.duplicates.crowds import assign_large_bucket_tiles
from linewise.llm.duplicates.groups import drop_near_duplicates, near_duplicate_groups
from linewise.llm.duplicates.sketches import EMPTY_BIN, SimilarityConfig, fast_sketches
from linewise.llm.duplicates.tiles import BLOCK_SHINGLES
from linewise.llm.joins import MAX_BROADCAST_ROWS
from linewise.runtime import limits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_prose,
    split_on_whitespace,
    table,
    with_clashing_columns,
    generate_words,
)
from tests.support.compare import assert_same_rows
from tests.support.inputs import override_limits


def apply_random_edits(words, seed, num_edits):
    rng, edited = Random(seed), list(words)
    for pos in rng.sample(range(len(edited)), num_edits):
        edited[pos] = f"edit{seed}x{pos}"
    return " ".join(edited)


def make_texts_with_shared_passage(count):
    return [
        " ".join(generate_words(0, 70) + generate_words(100 + i, 14 + i % 20))
        for i in range(count)
    ]


def make_edge_case_texts():
    """Build duplicates, pairs on both sides of the threshold, a chain, large borderline clusters and shared-passage texts."""
    base = generate_words(1, 100)
    chain = generate_words(2, 400)
    shared_passage_texts = make_texts_with_shared_passage(120)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        *[generate_prose(3)] * 150,
        generate_prose(3).upper().replace(" ", " \t"),
        *["Few words", "few  WORDS", "few words more", "É", "é"],
        *[
            " ".join(generate_words(seed, size))
            for seed, prefix_size in ((4, 79), (5, 78))
            for size in (104, prefix_size)
        ],
        *[" ".join(chain[start : start + 100]) for start in range(0, 300, 12)],
        *[apply_random_edits(base, seed, 1 + seed % 4) for seed in range(160)],
        *shared_passage_texts,
        *[
            apply_random_edits(text.split(), 1, 2)
            for text in shared_passage_texts[::10]
        ],
        EDGE_CASE_TEXTS[-1][:-90_000],
    ]


def reference_duplicate_groups(texts):
    def get_shingles(words):
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets, labels = [
        get_shingles(split_on_whitespace(ascii_lower(text))) for text in texts
    ], list(range(len(texts)))
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap >= 75 * (len(first) + len(second) - overlap)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {BLOCK_SHINGLES: 3000, MAX_BROADCAST_ROWS: 10, limits.MAX_GROUP_ROWS: 100}],
    ids=["whole buckets", "crowds"],
)
def test_groups_match_all_pairs_comparison(spark, settings):
    texts = make_edge_case_texts()
    Random(0).shuffle(texts)
    with override_limits(spark, settings):
        groups = near_duplicate_groups(make_documents_df(spark, texts))
    assert_same_rows(
        groups.select("doc_id", "n_shingles", "component_id", "kept"),
        reference_duplicate_groups(texts),
    )


def test_large_bucket_prunes_documents_that_only_share_a_passage(spark):
    texts = [
        " ".join(generate_words(0, 70) + generate_words(100 + i, 30))
        for i in range(200)
    ]
    documents = make_documents_df(
        spark, [*texts, apply_random_edits(texts[7].split(), 1, 2)]
    ).select("doc_id", "text")
    bucket = documents.select(
        "doc_id",
        F.col("doc_id").alias("label"),
        F.lit(96).cast("long").alias("n_shingles"),
    )
    assert sorted(
        row.doc_id
        for row in assign_large_bucket_tiles(
            bucket, 5, documents, SimilarityConfig()
        ).collect()
    ) == [7, 200]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text, other = generate_prose(1), generate_prose(2)
    rows = [
        (5, text),
        *[(3, f"{text} more")] * 2,
        (8, other),
        (8, other.upper()),
        (None, text),
        (1, None),
        (2, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(table(spark, "documents", rows))
    )
    assert_extra_columns_preserved(deduplicated)
    assert_same_rows(deduplicated.select("doc_id"), [(None,), (1,), (2,), (3,), (8,)])


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_sketches_are_dense_unbiased_and_within_minhash_variance(size):
    num_pairs, num_bins = 200, 128
    elements = mix64(np.arange(num_pairs * size)).reshape(num_pairs, size)
    full_sketches = fast_sketches(elements.ravel(), np.full(num_pairs, size), num_bins)
    subset_sketches = fast_sketches(
        elements[:, size // 4 :].ravel(), np.full(num_pairs, size - size // 4), num_bins
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert not (full_sketches == EMPTY_BIN).any()
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.std() < 1.1 * np.sqrt(0.75 * 0.25 / num_bins)


def test_union_sketch_equals_elementwise_min_of_subset_sketches():
    elements = mix64(np.arange(300))
    subset_sketches = fast_sketches(elements, np.array([1, 0, 9, 290]), 64)
    assert (subset_sketches[0] != EMPTY_BIN).all() and (
        subset_sketches[1] == EMPTY_BIN
    ).all()
    assert np.array_equal(
        subset_sketches.min(axis=0), fast_sketches(elements, np.array([300]), 64)[0]
    )
