import zlib
from random import Random

import numpy as np
import pytest
from anaquel.llm.quality import fit, score_quality, train_quality_model
from tests.llm.support import make_documents_df, generate_text, write_corpus
from tests.support import make_df, read_table, collect_sorted_tuples


def spam(text: str) -> str:
    """Return a synthetic spam version of the text."""
    return "$$$ ".join(text.upper().split())


@pytest.mark.parametrize("good_share", [0.2, 0.5, 0.85])
def test_learns_class_prior_and_decision_boundary_without_negative_labels(good_share):
    rng = np.random.default_rng(23)

    def sample_features(is_positive: np.ndarray) -> np.ndarray:
        return rng.normal(
            is_positive[:, None] * 0.5, 0.2, (len(is_positive), 6)
        ).astype(np.float32)

    model = fit(
        sample_features(np.ones(600)), sample_features(rng.random(3000) < good_share)
    )
    assert model.prior == pytest.approx(good_share, abs=0.04)
    is_positive = rng.random(2000) < 0.5
    assert (
        (sample_features(is_positive) @ model.weights + model.bias > 0) == is_positive
    ).mean() > 0.97


def test_scores_depend_only_on_full_text(spark):
    rng = Random(24)
    rows = [
        (n, (spam if n % 3 == 0 else str)(generate_text(rng, 60))) for n in range(600)
    ]
    trusted_df = make_df(
        spark, "doc_id long", [(None,), (1,), *((n,) for n in range(1, 900, 3))]
    )
    model = train_quality_model(
        make_documents_df(spark, rows), trusted_df, max_examples=150
    )
    clean_text = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        clean_text,
        spam(clean_text),
        f"{clean_text} {spam(long_text)}",
        clean_text,
        None,
        "",
        "...",
    ]
    scored_df = score_quality(make_documents_df(spark, enumerate(texts)), model)
    scores = [score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")]
    clean, short_spam, long_spam, duplicate, *no_words = scores
    assert (
        clean == duplicate > 0.7
        and max(short_spam, long_spam) < 0.3
        and no_words == [0, 0, 0]
    )


@pytest.mark.parametrize("lean, is_negative", [(-0.5, False), (3.0, True)])
def test_non_negative_pu_risk_gradient_matches_finite_differences(
    monkeypatch, lean, is_negative
):
    rng = np.random.default_rng(5)
    prior = 0.8
    gradients = []
    positive = rng.normal(2, 1, (50, 2))
    unlabeled = rng.normal(0, 1, (70, 2))
    weights = np.array([0.1, lean, lean])

    def record_gradient(gradient_fn, _) -> np.ndarray:
        gradients.append(gradient_fn(weights))
        return weights

    def logistic_loss(params: np.ndarray, features: np.ndarray, label: int) -> float:
        margins = params[0] + (features - unlabeled.mean(axis=0)) @ params[1:]
        return np.log1p(np.exp(-label * margins)).mean()

    def objective(params: np.ndarray) -> float:
        negative_class_risk = logistic_loss(
            params, unlabeled, -1
        ) - prior * logistic_loss(params, positive, -1)
        assert (negative_class_risk < 0) == is_negative
        return (
            -negative_class_risk
            if is_negative
            else negative_class_risk + prior * logistic_loss(params, positive, 1)
        )

    monkeypatch.setattr("anaquel.llm.quality._descend", record_gradient)
    fit(positive, unlabeled, prior)
    differences = [
        objective(weights + step) - objective(weights - step)
        for step in 1e-5 * np.eye(3)
    ]
    assert gradients[0] == pytest.approx(np.array(differences) / 2e-5, abs=1e-5)
