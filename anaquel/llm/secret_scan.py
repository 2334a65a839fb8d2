"""Detects credentials: regex rules find candidates, and a character CNN scores each in context."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.llm.arrays import lengths_to_offsets
from anaquel.llm.char_cnn import CharCnn, Example
from anaquel.llm.learning import Adam, sigmoid
from anaquel.llm.secret_examples import generate_synthetic_findings
from anaquel.llm.secret_rules import (
    HIGH_CONFIDENCE_RULES,
    MIXED_CHARS_PATTERN,
    CANDIDATE_RULES,
    PRIVATE_KEY_RULE,
    WHOLE_VALUE_RULES,
    Rule,
)
from anaquel.llm.tasks import (
    Columns,
    annotate,
    share,
    temp_column_name,
    collect_training_sample,
    whole_text,
)

PLACEHOLDER = "<REDACTED>"

_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 12

# Longer candidates are scored in chunks of at most this length, and the highest score is used.
_CHUNK_LENGTH = 256

_EXAMPLE_COLUMNS = ("before", "candidate", "after")
_SECRETS_SCHEMA = """secrets array<
    struct<start long, end long, kind string, probability double, match_start long>>"""


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    probability: float
    match_start: int


@dataclass(frozen=True)
class SecretModel:
    """A character CNN with its Platt scaling parameters and decision threshold."""

    network: CharCnn
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        return sigmoid(
            self.slope * _predict_logits(self.network, examples) + self.intercept
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then by rule order."""
        candidates = _candidates(texts)
        spans_by_row = [[] for _ in range(len(texts))]
        probabilities = self.probabilities(
            [_match_to_example(rule, match) for _, rule, match, _ in candidates]
        )
        for (row, rule, match, is_high_confidence), probability in zip(
            candidates, probabilities
        ):
            if is_high_confidence or probability >= self.threshold:
                start, end = match.span(rule.group)
                spans_by_row[row].append(
                    Span(start, end, rule.kind, round(probability, 4), match.start())
                )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def train_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_findings: int = 20_000,
    n_steps: int = 400,
) -> SecretModel:
    """Train a model on at most ``max_findings`` rows of (before, candidate, after, is_secret).

    Every fourth distinct candidate is held out. The holdout set is used to calibrate the logits
    with Platt scaling and to lower the threshold from 0.5 until recall reaches ``min_recall``.
    Unlabeled rows are ignored. Raises ValueError if either class has too few examples.
    """
    labeled = findings.dropna(subset="is_secret").select(
        *map(whole_text, _EXAMPLE_COLUMNS), "is_secret"
    )
    sample = collect_training_sample(labeled, ["candidate"], max_findings).to_pydict()
    examples = list(zip(*map(sample.get, _EXAMPLE_COLUMNS)))
    labels = np.array(sample["is_secret"], bool)
    held_out_candidates = set(list(dict.fromkeys(sample["candidate"]))[::4])
    held_out = np.array(
        [candidate in held_out_candidates for candidate in sample["candidate"]], bool
    )
    if len(set(zip(labels, held_out))) < 4:
        raise ValueError("training needs more findings, both secret and harmless ones")

    train_data = [
        (chunk, labels[i])
        for i in np.flatnonzero(~held_out)
        for chunk in _chunk_example(examples[i])
    ]
    network = CharCnn()
    network.fit(
        [chunk for chunk, _ in train_data],
        np.array([label for _, label in train_data]),
        n_steps,
    )

    logits = _predict_logits(network, [examples[i] for i in np.flatnonzero(held_out)])
    slope, intercept = _fit_platt_scaling(logits, labels[held_out])
    secret_scores = np.sort(sigmoid(slope * logits + intercept)[labels[held_out]])
    max_false_negatives = max(int((len(secret_scores) + 1) * (1 - min_recall)) - 1, 0)
    return SecretModel(
        network, slope, intercept, min([0.5, *secret_scores[max_false_negatives:]])
    )


def bootstrap_findings(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Build a training set from synthetic findings and corpus secrets, without manual review.

    Corpus secrets teach the network the contexts specific to this corpus. About ``max_documents``
    are sampled by doc_id hash, and the first value assigned to a name like ``token`` is taken from each.
    """
    spark = docs.sparkSession
    rule = HIGH_CONFIDENCE_RULES[0]

    def extract_first_matches(texts: pa.Array) -> Columns:
        examples = [(None,) * len(_EXAMPLE_COLUMNS)] * len(texts)
        for row, match in reversed(list(rule.find(texts))):
            examples[row] = _chunk_example(_match_to_example(rule, match))[0]
        return dict(zip(_EXAMPLE_COLUMNS, zip(*examples)))

    def extract_findings(df: DataFrame) -> DataFrame:
        findings = annotate(
            df,
            extract_first_matches,
            ", ".join(f"{column} string" for column in _EXAMPLE_COLUMNS),
        )
        return findings.dropna(subset="candidate").drop("text")

    sample = collect_training_sample(
        docs.select("doc_id", "text"), ["doc_id"], max_documents, extract_findings
    )
    labeled = spark.createDataFrame(sample).select(
        *_EXAMPLE_COLUMNS, F.lit(True).alias("is_secret")
    )
    return generate_synthetic_findings(spark).unionByName(labeled)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace a secrets column listing the secrets in each text, without a shuffle.

    Each secret has a start and exclusive end in code points, a kind and the model's probability.
    High-confidence matches are always reported, even when kinds overlap, as are full values that
    start with such a match and entire private key blocks. Other candidates must reach the model's
    threshold. Texts are never truncated, and null or empty texts have no secrets. Duplicate rows
    are kept, and empty input produces empty output.

    match_start is the start of the full regex match. For an assignment, it points to the key name.
    """
    broadcast_model = share(docs.sparkSession, model)
    return annotate(
        docs,
        lambda texts: {"secrets": broadcast_model.value.spans(texts)},
        _SECRETS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in the text column with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved, even for empty input. Null and secret-free texts are unchanged.
    """
    broadcast_model = share(docs.sparkSession, model)
    temp_col = temp_column_name(docs, "redacted")

    def redact(texts: pa.Array) -> Columns:
        texts_with_spans = zip(texts, broadcast_model.value.spans(texts))
        return {
            temp_col: [
                _redact_spans(t.as_py(), s, placeholder) if s else None
                for t, s in texts_with_spans
            ]
        }

    redacted = annotate(docs, redact, f"{temp_col} string")
    return redacted.withColumn("text", F.coalesce(temp_col, "text")).drop(temp_col)


def _candidates(texts: pa.Array) -> list[tuple[int, Rule, re.Match, bool]]:
    """Return each candidate's row, rule and match, and whether it bypasses the model threshold."""
    candidates, masks_by_row = [], {}
    for rule in (
        *HIGH_CONFIDENCE_RULES,
        PRIVATE_KEY_RULE,
        *CANDIDATE_RULES,
        *WHOLE_VALUE_RULES,
    ):
        for row, match in rule.find(texts):
            if row not in masks_by_row:
                masks_by_row[row] = np.zeros((2, len(match.string)), bool)
            covered, high_confidence_mask = masks_by_row[row][
                :, slice(*match.span(rule.group))
            ]
            is_high_confidence = rule in (
                *HIGH_CONFIDENCE_RULES,
                PRIVATE_KEY_RULE,
            ) or bool(high_confidence_mask[0])
            is_new = rule in HIGH_CONFIDENCE_RULES or not (
                covered.any() if rule in CANDIDATE_RULES else covered.all()
            )
            if is_new and (
                is_high_confidence or MIXED_CHARS_PATTERN.search(match[rule.group])
            ):
                candidates.append((row, rule, match, is_high_confidence))
                covered[:] = True
                high_confidence_mask |= is_high_confidence
    return candidates


def _match_to_example(rule: Rule, match: re.Match) -> Example:
    text, (start, end) = match.string, match.span(rule.group)
    before = text[max(start - _CONTEXT_BEFORE, 0) : start]
    return before, text[start:end], text[end : end + _CONTEXT_AFTER]


def _chunk_example(example: Example) -> list[Example]:
    before, candidate, after = example
    last_start = max(len(candidate) - _CHUNK_LENGTH, 0)
    return [
        (
            before[-_CONTEXT_BEFORE:],
            candidate[start : start + _CHUNK_LENGTH],
            after[:_CONTEXT_AFTER],
        )
        for start in [*range(0, last_start, _CHUNK_LENGTH), last_start]
    ]


def _predict_logits(network: CharCnn, examples: Sequence[Example]) -> np.ndarray:
    chunks_by_example = list(map(_chunk_example, examples))
    logits = network.logits([chunk for chunks in chunks_by_example for chunk in chunks])
    return np.maximum.reduceat(
        logits, lengths_to_offsets(list(map(len, chunks_by_example)))[:-1]
    )


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to smoothed targets, as in Platt (1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.array([1.0, 0.0])
    optimizer = Adam([coefficients], rate=0.05)
    for scale in np.linspace(1, 0, 200):
        optimizer.step([(sigmoid(inputs @ coefficients) - targets) @ inputs], scale)
    return float(coefficients[0]), float(coefficients[1])


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    unredacted_parts, position = [], 0
    for span in spans:
        if span.start >= position:
            unredacted_parts.append(text[position : span.start])
        position = max(position, span.end)
    return placeholder.join([*unredacted_parts, text[position:]])
