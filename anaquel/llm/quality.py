"""A text quality classifier trained with positive-unlabeled (PU) learning.

Trusted texts are the positives, and unlabeled text is a mixture of positives and negatives. The
negative risk is therefore the unlabeled risk minus the class prior times the risk on positives. Its
true value is non-negative, and enforcing that prevents overfitting: Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator" (2017). The class prior comes from best bin estimation,
as in Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.llm.arrays import to_binary_array, get_bytes_and_offsets
from anaquel.llm.learning import Adam, sigmoid, softplus
from anaquel.llm.quality_features import N_FEATURES, extract_text_features
from anaquel.llm.tasks import Columns, annotate, collect_training_sample
from anaquel.operators.joins import semi_join

_N_STEPS = 300
_N_FOLDS = 3
_WEIGHT_DECAY = 0.03

# Probability that the confidence bound on the class prior does not hold.
_SIGNIFICANCE_LEVEL = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over :func:`extract_text_features`, with the class prior used to fit it."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, texts: pa.Array) -> np.ndarray:
        features = extract_text_features(texts)
        return sigmoid(
            (features * self.weights).sum(axis=1) + self.bias
        ) * features.any(axis=1)


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train with documents whose doc_id is in ``trusted`` as positives and all docs as unlabeled.

    Each set is sampled to the ``max_examples`` ids with the lowest hash. ``prior`` is the fraction
    of all documents that are high quality, and is estimated if omitted. Texts without words are
    excluded. If either set is empty, the model scores every text that has words as 0.5.
    """
    docs = docs.select("doc_id", "text")
    trusted_ids = semi_join(docs.select("doc_id"), trusted, "doc_id")
    sampled_ids = docs.sparkSession.createDataFrame(
        collect_training_sample(trusted_ids, ["doc_id"], max_examples)
    )
    positive = _sample_features(
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi"), max_examples
    )
    unlabeled = _sample_features(docs, max_examples)
    if not len(positive) or not len(unlabeled):
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    return fit(positive, unlabeled, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a score column with the probability that each text is high quality.

    Scores depend only on the text, so duplicates score the same. Null texts and texts without words
    score 0. Texts are never truncated, duplicate rows are kept, and empty input produces empty output.
    """
    return annotate(docs, lambda texts: {"score": model.score(texts)}, "score double")


def fit(
    positive: np.ndarray, unlabeled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Minimize the non-negative PU risk on the positive and unlabeled feature matrices."""
    feature_means = unlabeled.mean(axis=0)
    positive, unlabeled = (
        np.insert(x - feature_means, 0, 1, axis=1) for x in (positive, unlabeled)
    )
    if prior is None:
        prior = estimate_prior(positive, unlabeled)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positive @ weights
        unlabeled_logits = unlabeled @ weights
        negative_risk_grad = _weighted_mean(
            sigmoid(unlabeled_logits), unlabeled
        ) - prior * _weighted_mean(sigmoid(positive_logits), positive)
        if softplus(unlabeled_logits).mean() < prior * softplus(positive_logits).mean():
            return -negative_risk_grad
        return negative_risk_grad - prior * _weighted_mean(
            sigmoid(-positive_logits), positive
        )

    bias, *weights = _descend(gradient, positive).astype(float)
    return QualityModel(np.array(weights), float(bias - feature_means @ weights), prior)


def estimate_prior(positive: np.ndarray, unlabeled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabeled sample.

    A classifier trained to separate the two samples produces out-of-fold scores. Only positives
    score above a high threshold, so the ratio of the samples' tail fractions estimates the prior.
    The threshold is chosen to minimize the upper confidence bound of that ratio.
    """
    if min(len(positive), len(unlabeled)) < _N_FOLDS:
        return 0.5
    positive_scores, unlabeled_scores = [], []
    for fold in range(_N_FOLDS):
        held_out = slice(fold, None, _N_FOLDS)
        weights = _fit_logistic_regression(
            np.delete(positive, held_out, 0), np.delete(unlabeled, held_out, 0)
        )
        positive_scores.append(positive[held_out] @ weights)
        unlabeled_scores.append(unlabeled[held_out] @ weights)
    positive_scores, unlabeled_scores = np.sort(
        np.concatenate(positive_scores)
    ), np.sort(np.concatenate(unlabeled_scores))
    positive_tail, unlabeled_tail = (
        1 - np.searchsorted(s, positive_scores) / len(s)
        for s in (positive_scores, unlabeled_scores)
    )
    margin = sum(
        (np.log(4 / _SIGNIFICANCE_LEVEL) / (2 * len(sample))) ** 0.5
        for sample in (positive_scores, unlabeled_scores)
    )
    best_idx = ((unlabeled_tail + margin) / positive_tail).argmin()
    return float(
        np.clip(unlabeled_tail[best_idx] / positive_tail[best_idx], 0.01, 0.99)
    )


def _fit_logistic_regression(positive: np.ndarray, unlabeled: np.ndarray) -> np.ndarray:
    """Fit a standard logistic regression, treating the unlabeled sample as negative."""

    def gradient(w: np.ndarray) -> np.ndarray:
        return _weighted_mean(sigmoid(unlabeled @ w), unlabeled) - _weighted_mean(
            sigmoid(-(positive @ w)), positive
        )

    return _descend(gradient, positive)


def _descend(gradient, positive: np.ndarray) -> np.ndarray:
    """Run full-batch gradient descent. Weight decay skips the bias and is stronger on small samples."""
    weights = np.zeros(positive.shape[1], np.float32)
    decay = np.insert(
        np.full(len(weights) - 1, _WEIGHT_DECAY * len(positive) ** -0.5, np.float32),
        0,
        0,
    )
    optimizer = Adam([weights], rate=0.2)
    for step in range(_N_STEPS):
        optimizer.step([gradient(weights) + decay * weights], scale=1 - step / _N_STEPS)
    return weights


def _weighted_mean(row_weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return row_weights @ rows / len(rows)


def _sample_features(docs: DataFrame, limit: int) -> np.ndarray:
    def encode_features(texts: pa.Array) -> Columns:
        offsets = np.arange(len(texts) + 1) * N_FEATURES
        return {
            "features": to_binary_array(extract_text_features(texts).ravel(), offsets)
        }

    def with_features(df: DataFrame) -> DataFrame:
        return annotate(df, encode_features, "features binary").drop("text")

    sample = collect_training_sample(docs, ["doc_id"], limit, with_features)
    features = get_bytes_and_offsets(sample["features"].combine_chunks())[0].view(
        np.float32
    )
    features = features.reshape(-1, N_FEATURES)
    return features[features.any(axis=1)]
