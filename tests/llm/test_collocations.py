import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from anaquel.llm.collocations import find_collocations
from anaquel.llm.frequent_phrases import (
    BLOCK_BYTES,
    PhraseMiner,
    find_frequent_phrases,
    compute_local_supports,
)
from tests.llm.support import EDGE_CASE_TEXTS, connect_to_corpus, write_corpus
from tests.support import to_multiset, make_df, collect_sorted_tuples

COUNTS_SCHEMA = "lang string, phrase string, count long"


def make_corpus() -> list[tuple]:
    """Generate (doc_id, text, lang) rows with many phrase counts above and below ten."""
    rng = Random(1)
    words = "a A b c É é 表 😀 \uffee x\xa0y \0 it's".split(" ")
    separators = [*" " * 20, "  ", "\t", *".,;:!?\n\v\f\r", " . "]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 200))
        )
        for _ in range(200)
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "en", "", "und", None]))
        for doc_id, text in enumerate(texts)
    ]
    edge_cases = [
        (None, text, "xx") for text in [*EDGE_CASE_TEXTS, "New York", "la " * 30_000]
    ]
    return [*rows, *edge_cases * 10, (0, "too few words", "yy"), (0, "...", "zz")]


def reference_phrase_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return counts


@pytest.mark.parametrize(
    "min_count, max_words, n_shards, block_bytes",
    [(10, 3, 3, BLOCK_BYTES), (10, 3, 4, 500), (2, 5, 40, 5_000), (600, 2, 1, 5_000)],
)
def test_phrase_counts_match_brute_force(
    spark, min_count, max_words, n_shards, block_bytes
):
    docs = make_df(
        spark, "doc_id long, text string, lang string", make_corpus()
    ).repartition(3)
    docs = docs.withColumns(
        {name: F.lit(1) for name in ("block", "shard", "phrase", "count")}
    )
    counts = find_frequent_phrases(docs, min_count, max_words, n_shards, block_bytes)
    expected = reference_phrase_counts(make_corpus(), max_words)
    assert to_multiset(counts) == to_multiset(
        (*key, n) for key, n in expected.items() if n >= min_count
    )


def test_candidates_are_frequent_in_at_least_one_shard():
    assert compute_local_supports({0: 60, 1: 30, 2: 10}, 10) == {0: 6, 1: 3, 2: 1}
    miner = PhraseMiner(
        compute_local_supports({0: 1, 1: 1, 2: 1}, 10), max_words=1, n_buckets=1
    )
    texts = [b"even " * 3 + b"local " * 4, b"even " * 3 + b"local rare", b"even " * 3]
    blocks = pa.Table.from_pylist(
        [
            {
                "lang": "en",
                "seed": 1,
                "block": i,
                "shard": i,
                "text": zstandard.compress(text),
            }
            for i, text in enumerate(texts)
        ]
    )
    hashed = pa.concat_tables(map(pa.table, miner.hashed(blocks.to_batches())))
    candidate_counts = miner.tallied(blocks[1:2], pa.table(miner.mined(hashed))[1:2])
    assert zstandard.decompress(*candidate_counts["phrases"]).splitlines() == [
        b"",
        b"local",
    ]
    assert np.frombuffer(
        zstandard.decompress(*candidate_counts["counts"]), np.int32
    ).tolist() == [5, 1]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n = 3 * 10**15 + 1
    counts = {
        "": 3 * n,
        "x": n,
        "y": n + 2,
        "z": n,
        "x y": n + 2,
        "y z": n + 1,
        "x y z": n,
    }
    ranked = find_collocations(
        make_df(spark, COUNTS_SCHEMA, [("en", *row) for row in counts.items()])
    )
    assert collect_sorted_tuples(ranked) == [
        ("en", 1, "x y z", n, n, n + 1, 3 * n, 999_999)
    ]


def test_drops_phrases_at_least_half_subsumed_and_returns_top_n_in_order(spark):
    counts = {"": 999, "a": 40, "b": 42, "c": 42, "a b": 20, "b c": 21, "a b c": 10}
    counts |= {"\uffee": 20, "😀": 20, "😀 😀": 10, "\uffee \uffee": 10}
    counts_df = make_df(spark, COUNTS_SCHEMA, [("en", *row) for row in counts.items()])
    expected = [(1, "b c"), (2, "\uffee \uffee"), (3, "😀 😀"), (4, "a b c")]
    assert (
        collect_sorted_tuples(find_collocations(counts_df), "rank", "phrase")
        == expected
    )
    assert (
        collect_sorted_tuples(find_collocations(counts_df, n_best=2), "rank", "phrase")
        == expected[:2]
    )
