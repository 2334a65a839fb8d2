import math
import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from anaquel.llm.language import NgramHasher, identify_language, train_language_model
from tests.llm.support import SYLLABLES, make_documents_df, generate_text, write_corpus
from tests.support import make_df, read_table, collect_sorted_tuples

TRAINING_SAMPLES = [
    (language, generate_text(Random(10), 300, language)) for language in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_SAMPLES, (None, "never learned"), ("en", None)]
    return train_language_model(
        make_df(spark, "lang string, text string", rows), NgramHasher(bits=20)
    )


def ngrams(text: str) -> Counter:
    padded = f"  {text}  "
    all_ngrams = (
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    return Counter(ngram for ngram in all_ngrams if ngram.strip())


def test_posterior_matches_naive_bayes(model):
    counts = {language: ngrams(text) for language, text in TRAINING_SAMPLES}
    vocabulary = sum(counts.values(), Counter())
    weights = {}
    known_ngrams = [ngram for ngram in ngrams("er").elements() if ngram in vocabulary]
    for language, ngram_counts in counts.items():
        total = ngram_counts.total() + 0.1 * len(vocabulary)
        log_likelihood = sum(
            math.log((ngram_counts[ngram] + 0.1) / total) for ngram in known_ngrams
        )
        weights[language] = (2 if language == "en" else 1) * math.exp(
            log_likelihood / 3
        )
    predicted = model.predict(pa.array(["ER, 12"]))
    assert predicted["lang_pred"].to_pylist() == [max(weights, key=weights.get)]
    posterior = max(weights.values()) / sum(weights.values())
    assert predicted["score"][0] == pytest.approx(
        posterior * len(known_ngrams) / ngrams("er").total()
    )


def test_long_text_is_scored_in_full_and_independently_of_batch(model):
    rng = Random(11)
    texts = [
        "th",
        generate_text(rng, 40_000, "de") + " " + generate_text(rng, 120_000, "fr"),
        "eau",
    ]
    batch_predictions = model.predict(pa.array(texts))
    assert batch_predictions["lang_pred"].to_pylist() == ["en", "fr", "fr"]
    assert batch_predictions["score"].tolist() == [
        model.predict(pa.array([t]))["score"][0] for t in texts
    ]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 😀"),
        (4, "中文没有空格"),
        (5, "ungkeit"),
        (5, "ungkeit"),
    ]
    predictions = collect_sorted_tuples(
        identify_language(make_documents_df(spark, rows), model), "lang_pred", "score"
    )
    assert [language for language, _ in predictions] == [
        "de",
        "de",
        "en",
        "und",
        "und",
        "und",
    ]
    assert [round(score) for _, score in predictions] == [1, 1, 0, 0, 0, 0]


def test_language_ties_are_broken_alphabetically(spark):
    training_df = make_df(
        spark, "lang string, text string", [("b", "same"), ("a", "same")]
    )
    predicted = train_language_model(training_df).predict(pa.array(["same"]))
    assert (predicted["lang_pred"].to_pylist(), predicted["score"].tolist()) == (
        ["a"],
        [0.5],
    )
