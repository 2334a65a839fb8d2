"""Tests for the tokenization and task helpers shared by all operators."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from anaquel.llm import tasks, tokens
from anaquel.llm.tokens import TokenEncoder
from anaquel.llm.words import tokenize_ascii, tokenize_unicode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    plain_ids,
    generate_text,
    get_tokenizer_path,
)
from tests.support import collect_sorted_tuples

EDGE_CASE_TEXT_STRATEGY = st.text("ab1 's\n\t.é×\xa0\x85 　中\0", max_size=20)


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder()


def split(values: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [part.tolist() for part in np.split(values, offsets[1:-1])]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(encoder, texts):
    assert split(*encoder.encode(pa.array(texts), 7)) == [
        [*plain_ids(t), 7] for t in texts
    ]


def test_special_token_is_encoded_as_single_id(encoder):
    texts = [
        "a <|endoftext|> b",
        "",
        "plain",
        "x  <|endoftext|><|endoftext|>\n",
        "<|endoftext",
    ]
    assert plain_ids(texts[0]) == [64, 220, 50256, 275]
    assert split(*encoder.encode(pa.array(texts))) == list(map(plain_ids, texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_each_tokenizer_encodes_correctly_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 5000)
    encoder = TokenEncoder(get_tokenizer_path(name))
    rng = Random(1)
    for _ in range(4):
        texts = [generate_text(rng, 300, "de"), *filter(None, EDGE_CASE_TEXTS)]
        assert split(*encoder.encode(pa.array(texts))) == [
            plain_ids(t, name) for t in texts
        ]


def test_words_and_hashes_map_one_to_one():
    texts = [
        generate_text(Random(2), 30_000),
        "Ab aB,ab_É é",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    words = tokenize_ascii(pa.array(texts))
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_unicode_tokenizer_ignores_case_and_punctuation():
    words = tokenize_unicode(pa.array(["«ÉTÉ»—Да，ok\xa0ok", "été да ok ok"]))
    first, second = split(words.hashes, words.offsets)
    assert first == second and len(first) == 4


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    malformed_df = spark.sql(
        "SELECT CAST(x'61ff62' AS string) AS text, 1 AS `a.b`, 2 AS seen"
    )
    annotated_df = tasks.annotate(
        malformed_df, lambda texts: {"seen": texts}, "seen string"
    )
    assert annotated_df.columns == malformed_df.columns
    assert collect_sorted_tuples(annotated_df, "seen") == [("a�b",)]


def test_filter_on_computed_column_evaluates_udf_once(spark, capsys):
    docs_df = spark.range(3).select(F.col("id").cast("string").alias("text"))
    tasks.annotate(docs_df, lambda texts: {"seen": texts}, "seen string").filter(
        "seen > '0'"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    docs_df = spark.range(0, 30, 1, 1).selectExpr("repeat('x', 1000000) AS text")
    sizes_df = tasks.map_batches(
        docs_df, lambda batches: ({"n": [b.nbytes]} for b in batches), "n long"
    )
    assert sizes_df.agg(F.max("n")).first()[0] < tasks.BATCH_BYTES + 1_100_000


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        tasks.collect_training_sample(spark.range(0, 5000, 1, n), ["id"], 50)
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_rejects_oversized_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_SHARED_BYTES", 100)
    with pytest.raises(ValueError, match="too many"):
        tasks.share(spark, bytes(200))
