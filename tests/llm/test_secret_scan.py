"""Tests for secret detection and redaction. All credentials in this module are fake."""

import re
from base64 import b64encode
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from anaquel.llm.char_cnn import CharCnn
from anaquel.llm.secret_examples import generate_synthetic_findings
from anaquel.llm.secret_scan import redact_secrets, scan_secrets, train_secret_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_dicts, collect_sorted_tuples

HIGH_ENTROPY_TOKEN = "q7Zk2LmX9vRt4BnW8cYd3HsP6jFg1AeU"


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_synthetic_findings(spark))


def find_secrets(model, text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in model.spans(pa.array([text]))[0]
    ]


def test_gradients_match_finite_differences():
    network = CharCnn()
    examples = [("key = ", "aB3dE9x", "\n"), ("", "añ", "z")]
    rng = np.random.default_rng(8)
    network.parameters = [p + rng.normal(0, 0.01, p.shape) for p in network.parameters]
    gradients = network.forward(examples)[1](np.ones(2))
    for parameter, gradient in zip(network.parameters, gradients, strict=True):
        baseline = network.logits(examples).sum()
        step = rng.normal(0, 1e-8, parameter.shape)
        parameter += step
        delta = network.logits(examples).sum() - baseline
        assert delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_recall_precision_and_calibration_on_holdout_set(spark, model):
    holdout = collect_dicts(generate_synthetic_findings(spark, 2000, seed=1))
    probabilities = model.probabilities(
        [(f["before"], f["candidate"], f["after"]) for f in holdout]
    )
    is_secret = np.array([finding["is_secret"] for finding in holdout])
    is_flagged = probabilities >= model.threshold
    assert is_flagged[is_secret].mean() >= 0.98 and is_secret[is_flagged].mean() >= 0.93
    assert abs(probabilities.mean() - is_secret.mean()) < 0.02
    assert ((probabilities - is_secret) ** 2).mean() < 0.03


def test_opaque_strings_are_classified_by_context(model):
    assert find_secrets(model, f"Authorization: Bearer {HIGH_ENTROPY_TOKEN}\n") == [
        ("opaque", HIGH_ENTROPY_TOKEN)
    ]
    assert (
        find_secrets(
            model, f"Quote the request id {HIGH_ENTROPY_TOKEN} when you write."
        )
        == []
    )
    assert find_secrets(model, "mysql://root:x9Kq2mVb7Lp@db.example.com/") == [
        ("url", "x9Kq2mVb7Lp")
    ]
    assert (
        find_secrets(model, "Call getDefaultSessionFactory in /build/release/v2024.")
        == []
    )


def test_long_candidate_is_scored_without_truncation(model):
    padding = "x" * 50_000
    examples = [
        ("Authorization: Bearer ", padding + suffix, "")
        for suffix in ("", 8 * HIGH_ENTROPY_TOKEN)
    ]
    without_secret, with_secret = model.probabilities(examples)
    assert without_secret < model.threshold <= with_secret


def test_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="both secret and harmless"):
        train_secret_model(generate_synthetic_findings(spark, 50).filter("is_secret"))


def test_redaction_removes_all_secrets_and_preserves_other_content(spark, model):
    secret_text = (
        f'😀 token = "{"ab12" * 8}" and Authorization: Bearer {HIGH_ENTROPY_TOKEN}'
    )
    rows = [(None, secret_text), (None, secret_text), *enumerate(EDGE_CASE_TEXTS)]
    docs_df = make_documents_df(spark, rows)
    redacted_df = redact_secrets(docs_df, model)
    expected_text = '😀 token = "<REDACTED>" and Authorization: Bearer <REDACTED>'
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == [
        (None, expected_text),
        (None, expected_text),
        *rows[2:],
    ]
    assert scan_secrets(redacted_df, model).filter("size(secrets) > 0").isEmpty()


def test_passwords_and_private_keys_are_fully_redacted(spark, model):
    rng = Random(10)
    lines = [b64encode(rng.randbytes(n)).decode() for n in [48] * 25 + [5]]
    key = "\n".join(
        ["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"]
    )
    cases = [
        ('DB_PASSWORD="{}"', "Xk9#mQ2$vL8pZ"),
        ('password = "{}"', "Tr0ub4dor&3xyzzy!99"),
        ("passwd: {}, then log in", "Tr0ub4dor&3xyzzy!99"),
        ("'secret': '{}'", r"correct horse\'s staple"),
        ("Here it is:\n{}\nThanks", key),
        ('{{"pem": "{}"}}', key.replace("\n", r"\n")),
        ("{}\nand so on", key[:500]),
    ]
    docs_df = make_documents_df(
        spark, enumerate(template.format(secret) for template, secret in cases)
    )
    expected = [
        (n, template.format("<REDACTED>")) for n, (template, _) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(redact_secrets(docs_df, model), "doc_id", "text")
        == expected
    )


def test_end_to_end_recall_in_unseen_contexts(model):
    rng, n_exact_matches = Random(11), 0
    templates = ["smtp.pwd='{}'", '"dbPassword": "{}",', "'pass' => '{}',"]
    templates += ["--password={} -v", 'SECRET="{}"']
    alphabet = HIGH_ENTROPY_TOKEN * 2 + "!#$%&*+-/:<=>?@[]^_|~"
    for template in templates * 60:
        secret = "".join(rng.choices(alphabet, k=rng.randint(12, 24)))
        text = f"{generate_text(rng, 6)}\n{template.format(secret)}\n{generate_text(rng, 6)}"
        n_exact_matches += secret in [span for _, span in find_secrets(model, text)]
    assert n_exact_matches >= 0.95 * 300
