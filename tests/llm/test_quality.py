"""Tests for the quality classifier against the closed-form posterior and on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from linewise.llm.quality.discriminant import fit_quality_model
from linewise.llm.quality.statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    make_documents_df,
    generate_prose,
    table,
    with_clashing_columns,
)

LABELS = [int(doc_id % 4 > 0) for doc_id in range(240)]
TEXTS = [
    (generate_prose if label else generate_low_quality_text)(
        doc_id, 30 + 7 * (doc_id % 40)
    )
    for doc_id, label in enumerate(LABELS)
]


def score_texts(spark, model, texts):
    return np.array(
        [
            score
            for _, score in sorted(
                make_documents_df(spark, texts)
                .select("doc_id", model.score())
                .collect()
            )
        ]
    )


def test_classifies_held_out_documents(spark):
    model = fit_quality_model(
        make_documents_df(spark, TEXTS), table(spark, "labels", enumerate(LABELS[:160]))
    )
    assert (
        np.mean((score_texts(spark, model, TEXTS[160:]) >= 0.3) == LABELS[160:]) >= 0.97
    )
    edge_case_scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert (
        np.all((0 <= edge_case_scores) & (edge_case_scores <= 1))
        and edge_case_scores[0] == edge_case_scores[1]
    )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    texts = [generate_prose(seed, 20 + seed) for seed in range(90)]
    labels = np.arange(90) % 3 // 2
    ignored_labels = [(0, None), (1, 7), (None, 1), (999, 1), (2, int(labels[2]))]
    documents_df = with_clashing_columns(make_documents_df(spark, texts)).repartition(5)
    model = fit_quality_model(
        documents_df,
        table(spark, "labels", [*enumerate(labels.tolist()), *ignored_labels]),
        0.25,
        0.5,
    )

    features = text_statistics(pa.array(texts))
    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled_covariance = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in features_by_class
    ) / len(features)
    densities = []
    for samples in features_by_class:
        covariance = (
            0.75 * np.cov(samples.T, bias=True)
            + 0.25 * pooled_covariance
            + np.diag(np.maximum(features.var(0), 1e-3))
        ) / 2
        centred = features - samples.mean(axis=0)
        squared_distance = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-squared_distance / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert score_texts(spark, model, texts) == pytest.approx(
        densities[1] / sum(densities)
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(0, 0), (0, 1)], 0.5)],
)
def test_uninformative_labels_produce_constant_score(spark, labels, expected):
    model = fit_quality_model(
        make_documents_df(spark, TEXTS[:3]), table(spark, "labels", labels)
    )
    assert score_texts(spark, model, [*TEXTS[:3], None]) == pytest.approx(
        [expected] * 4
    )
