"""Regularised quadratic discriminant analysis (Friedman, 1989) for classifying documents as good or bad.

Spark aggregates the moments of all labelled documents, so only two small matrices are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.arrays import to_list_array
from linewise.llm.columns import Fields, TextFunction
from linewise.llm.quality.statistics import STATISTICS, text_statistics

BAD, GOOD = 0, 1
_FEATURE_DIM = len(STATISTICS) + 1
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: mean, inverse Cholesky factor of the covariance, and log-density constant."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Build a Gaussian, factoring the covariance once so that scoring is a single matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), -float(np.log(np.diag(factor)).sum()))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of a good document, plus one Gaussian per class if both had training examples."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...] = ()

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that each full text is good. Nulls are scored as empty strings."""

        def score_batch(column: pa.Array) -> Fields:
            return {"score": self.probability(text_statistics(column))}

        return TextFunction(score_batch, {"score": "double"})(text_col)["score"]

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of statistics."""
        log_odds = np.full(len(statistics), self.prior_log_odds)
        if self.classes:
            log_odds += self.classes[GOOD].log_density(statistics) - self.classes[
                BAD
            ].log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.3,
    shrinkage: float = 0.2,
) -> QualityModel:
    """Fit the model on every document whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, then by ``shrinkage``
    towards the diagonal of the overall variances. Other label values are ignored, labels are deduplicated,
    and a document with both labels contributes to both classes. If either class has no examples,
    every score is the smoothed fraction of good labels, or 0.5 when there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    valid_labels = (
        labels.filter(F.col("quality").isin(BAD, GOOD))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    # Extract features before the join to avoid shuffling the text.
    extractor = TextFunction(_to_feature_vectors, {"point": "array<double>"})
    features = (
        extractor.add_to(documents.select("doc_id", "text"), "text")
        .drop("text")
        .join(valid_labels, "doc_id")
    )
    product_sums = F.array(
        *[
            F.sum(F.col("value") * F.col("point")[column])
            for column in range(_FEATURE_DIM)
        ]
    )
    # With a plain explode, Spark would infer a filter and recompute the statistics to evaluate it.
    exploded = features.select(
        "quality", "point", F.posexplode_outer("point").alias("row", "value")
    )
    moments = np.zeros((2, _FEATURE_DIM, _FEATURE_DIM))
    for label, row, totals in (
        exploded.groupBy("quality", "row").agg(product_sums).collect()
    ):
        moments[label, row] = totals
    return fit_from_moments(moments, pooling, shrinkage)


def fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from each class's sum of ``outer(x, x)``, where x is 1 followed by the statistics."""
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[GOOD] + 1) / (counts[BAD] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    _, overall = _mean_and_covariance(moments.sum(axis=0))
    target = np.diag(np.maximum(np.diag(overall), _MIN_VARIANCE))
    shrunk = [
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled) + shrinkage * target
        for cov in covariances
    ]
    return QualityModel(prior_log_odds, tuple(map(Gaussian.of, means, shrunk)))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _to_feature_vectors(column: pa.Array) -> Fields:
    features = np.column_stack([np.ones(len(column)), text_statistics(column)])
    return {
        "point": to_list_array(features.ravel(), np.full(len(column), _FEATURE_DIM))
    }
