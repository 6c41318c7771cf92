"""Tests for budget allocation against iterative redistribution, and selection against a sequential epoch scan."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from linewise.llm.joins import MAX_BROADCAST_ROWS
from linewise.llm.mixing.budgets import Level, allocate_leaf_budgets
from linewise.llm.mixing.selection import MixtureConfig, mix_documents
from linewise.runtime import limits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support.inputs import override_limits

WEIGHTS = {"web": 3, "books": 1, "en": 2, "de": 1, "books/de": 4, "fr": 0}
MIXTURE_LEVELS = (
    Level(
        "domain",
        "source",
        WEIGHTS,
        groups={"a": "web", "b": "web", "c": "books", "d": "books"},
    ),
    Level("language", "lang", WEIGHTS),
    Level("source", "source"),
)


def compute_budgets(spark, token_counts, levels, total_tokens, max_epochs=1):
    leaves_df = spark.createDataFrame(
        list(token_counts.items()), "path array<string>, tokens long"
    )
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(
            leaves_df, levels, total_tokens, max_epochs
        ).collect()
    }


def reference_budgets(capacities, budget, path=()):
    if path in capacities:
        return {path: min(budget, capacities[path])}
    child_capacity = Counter()
    allocated = defaultdict(Fraction)
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacity[leaf[: len(path) + 1]] += capacity
    while budget and (
        unsaturated := [
            child
            for child in child_capacity
            if allocated[child] < child_capacity[child]
        ]
    ):
        weights = {
            child: WEIGHTS.get("/".join(child), WEIGHTS.get(child[-1], 1))
            for child in unsaturated
        }
        rate = Fraction(budget, sum(weights.values()))
        increments = {
            child: min(rate * weights[child], child_capacity[child] - allocated[child])
            for child in unsaturated
        }
        for child, increment in increments.items():
            allocated[child], budget = allocated[child] + increment, budget - increment
    return {
        leaf: share
        for child in child_capacity
        for leaf, share in reference_budgets(
            capacities, allocated[child], child
        ).items()
    }


def test_shortfall_is_redistributed_to_siblings_first(spark):
    levels = [Level("domain", "source"), Level("source", "source")]
    token_counts = {("x", "dry"): 10, ("x", "wet"): 100, ("y", "wet"): 1000}
    assert list(
        map(compute_budgets(spark, token_counts, levels, 200).get, token_counts)
    ) == [10, 90, 100]
    assert list(
        map(compute_budgets(spark, token_counts, levels, 400).get, token_counts)
    ) == [10, 100, 290]


@pytest.mark.parametrize("share", [0.1, 0.9, 3])
def test_budgets_match_iterative_redistribution(spark, share):
    rng = Random(3)
    paths = product(["web", "books", "other"], ["en", "de", "fr"], "abc")
    token_counts = {path: int(10 ** rng.uniform(0, 12)) for path in paths}
    capacities = {
        path: 2 * count for path, count in token_counts.items() if path[1] != "fr"
    }
    total_tokens = int(share * sum(capacities.values()))
    budgets = compute_budgets(
        spark, token_counts, MIXTURE_LEVELS, total_tokens, max_epochs=2
    )
    expected = reference_budgets(capacities, total_tokens)
    assert budgets.keys() == expected.keys()
    assert all(
        abs(budgets[path] - expected[path]) < 1.01 and budgets[path] <= capacities[path]
        for path in expected
    )
    assert sum(budgets.values()) == min(total_tokens, sum(capacities.values()))


@pytest.fixture(scope="module")
def documents(spark):
    """Skewed data with about a third of rows in one leaf, plus duplicates, empty texts and null languages and sources."""
    rng = Random(1)
    languages = ["en", "en", "de", "fr", None]
    sources = "a" * 40 + "bbccddz"
    rows = [
        (
            n,
            generate_prose(n, rng.randint(1, 60)),
            rng.choice(languages),
            rng.choice(sources),
        )
        for n in range(1500)
    ]
    rows += [*rows[:40], *[(None, text, "en", None) for text in EDGE_CASE_TEXTS[:-1]]]
    return with_clashing_columns(table(spark, "documents", rows))


@pytest.fixture(scope="module")
def every_epoch(documents):
    """All eligible rows for all three epochs, selected with a budget that exceeds the total capacity."""
    return mix_documents(
        documents, MixtureConfig(MIXTURE_LEVELS, total_tokens=10**9, max_epochs=3)
    ).collect()


@pytest.mark.parametrize(
    "settings",
    [{}, {limits.MAX_GROUP_ROWS: 2, MAX_BROADCAST_ROWS: 4}],
    ids=["small", "large"],
)
def test_each_leaf_fills_its_budget_in_epoch_order(
    spark, documents, every_epoch, settings
):
    with override_limits(spark, settings):
        mixed_df = mix_documents(
            documents.repartition(7),
            MixtureConfig(MIXTURE_LEVELS, total_tokens=50_000, max_epochs=3),
        )
    assert_extra_columns_preserved(mixed_df, "epoch")
    rows = mixed_df.collect()
    budgets = {tuple(row.mix_path): row.leaf_budget for row in rows}
    selected_tokens = Counter()
    expected = Counter()
    for row in sorted(every_epoch, key=lambda row: (row.epoch, row.draw)):
        leaf = tuple(row.mix_path)
        if selected_tokens[leaf] < budgets[leaf] or (row.epoch, row.draw) in expected:
            selected_tokens[leaf] += row.n_tokens
            expected[row.epoch, row.draw] += 1
    assert Counter((row.epoch, row.draw) for row in rows) == expected
    assert sum(budgets.values()) == 50_000 and {row.epoch for row in rows} == {0, 1, 2}


def test_every_epoch_includes_all_nonempty_documents_with_positive_weight(
    documents, every_epoch
):
    eligible_count = documents.filter(
        r"lang is distinct from 'fr' and text rlike '\\S'"
    ).count()
    assert Counter(row.epoch for row in every_epoch) == dict.fromkeys(
        range(3), eligible_count
    )
    assert len({row.draw for row in every_epoch}) == 3 * len(
        {(row.doc_id, row.text) for row in every_epoch}
    )


def test_supports_custom_seed_and_token_count(documents):
    configs = [
        MixtureConfig(MIXTURE_LEVELS, total_tokens=200, seed=seed) for seed in (1, 2)
    ]
    mixed_dfs = [
        mix_documents(documents.distinct(), config, tokens=F.lit(1))
        for config in configs
    ]
    first, second = ([row.text for row in mixed_df.collect()] for mixed_df in mixed_dfs)
    assert len(first) == len(second) == 200 and set(first) != set(second)
