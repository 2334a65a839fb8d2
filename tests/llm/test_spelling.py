from collections import Counter
from itertools import combinations, permutations
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from anaquel.llm import spelling
from anaquel.llm.frequency_trie import FrequencyTries
from anaquel.llm.spelling import (
    MAX_TRIE_WORDS,
    group_variants,
    extract_words,
    count_words,
)
from anaquel.llm.words import to_code_points
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import to_multiset, make_df, collect_sorted_tuples

COUNTS_SCHEMA = "word string, n long"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        left != right
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        w: min(neighbors[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbors[w]
    }
    corrections = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


@pytest.mark.parametrize("max_trie_words", [MAX_TRIE_WORDS, 6])
def test_variants_match_brute_force(spark, max_trie_words):
    rng = Random(1)
    # The letters a, m and y map to the same character group.
    words = (
        "".join(rng.choices("aaambyé😀", k=rng.randint(1, 7))) for _ in range(1_200)
    )
    counts = {word: rng.choice([3, 3, 5, 6, 12, 30, 100]) for word in words}
    counts |= {"z" * 5_000: 3, "z" * 5_001: 6, "z" * 2_500 + "y" + "z" * 2_500: 12}
    expected = reference_variants(counts)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    variants_df = group_variants(
        make_df(spark, COUNTS_SCHEMA, list(counts.items())), 2, max_trie_words
    )
    assert to_multiset(variants_df) == to_multiset(expected)


def test_trie_finds_all_pairs_with_few_candidates():
    rng = Random(2)
    words = ["".join(rng.choices("abcdefghijkl", k=6)) for _ in range(500)]
    words = sorted({*words, *(word[:2] + "k" + word[3:] for word in words)})
    tries = FrequencyTries(np.zeros(len(words)), *to_code_points(pa.array(words), ""))
    queries = np.arange(len(words))
    all_pairs = list(combinations(range(len(words)), 2))
    actual_pairs = np.sort(np.hstack(list(tries.near_pairs(queries)))[:2], axis=0)
    assert sorted(zip(*actual_pairs)) == [
        (a, b) for a, b in all_pairs if is_one_edit_apart(words[a], words[b])
    ]
    assert (
        sum(len(batch) for batch, _ in tries.candidates(queries)) < len(all_pairs) / 50
    )


def test_anagrams_with_common_prefix_are_split_into_small_tries(spark):
    words = [("s" * 30 + "".join(letters), 3) for letters in permutations("abcdefg")]
    entries_df = spelling._build_trie_entries(
        make_df(spark, COUNTS_SCHEMA, words), max_trie_words=200
    )
    sizes = Counter(collect_sorted_tuples(entries_df, "trie"))
    assert max(sizes.values()) <= 200
    assert sizes.total() <= 12 * len(words)


def test_handles_ties_nulls_and_duplicate_words(spark):
    rows = [
        ("casas", 2),
        ("casas", 1),
        ("cosas", 6),
        ("casaz", 6),
        ("casás", 6),
        ("acsas", 50),
    ]
    invalid_rows = [(None, 9), ("", 9), ("casa", None), ("casar", 0)]
    counts_df = make_df(spark, COUNTS_SCHEMA, rows + invalid_rows).selectExpr(
        "*", "1 AS form", "2 AS trie"
    )
    assert collect_sorted_tuples(group_variants(counts_df)) == [
        ("acsas", None, "acsas", 50, 0, None),
        ("casas", "casaz", "casaz", 3, 3, 6),
        ("casaz", None, "casaz", 6, 1, None),
        ("casás", None, "casás", 6, 1, None),
        ("cosas", None, "cosas", 6, 1, None),
    ]
    with pytest.raises(ValueError, match="circle"):
        group_variants(counts_df, min_ratio=1)


def test_word_counts_include_full_texts_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "ÄRGER ärger a×b÷c Sillas9sillas ĀSILLASĀ mesa"]
    docs_df = make_documents_df(
        spark, [(None, text) for text in texts] * 3 + [(1, "seldom")]
    )
    assert collect_sorted_tuples(count_words(extract_words(docs_df))) == [
        ("a×b÷c", 3),
        ("endoftext", 3),
        ("sillas", 9),
        ("z" * 3000, 3),
        ("Ärger", 3),
        ("ärger", 3),
    ]


def test_empty_corpus_produces_no_variants(spark):
    assert group_variants(
        count_words(extract_words(make_documents_df(spark, [])))
    ).isEmpty()
