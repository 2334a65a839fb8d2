"""Test phrase search and ranking against a brute-force search over all families."""

from collections import Counter
from math import log
from random import Random

import pytest

from anaquel.operators import ranking
from anaquel.operators import search as trie
from anaquel.plans import search
from anaquel.store import Store
from tests.support import table, collect_sorted_tuples, write_tables

# Words containing a digit are not stemmed, and "de" is a stop word.
STOP = "de"


def write_search_tables(
    tmp_path, names: list[list[str]], queries: list[list[str]]
) -> str:
    families = [
        {"family_id": n, "family_name": " ".join(name)} for n, name in enumerate(names)
    ]
    requests = [{"description": " ".join(words)} for words in queries]
    return write_tables(
        tmp_path / "data", item_family=families, request_rows=[*requests, {}]
    )


def test_phrases_and_spans_match_sliding_window_search(spark, tmp_path):
    rng = Random(1)
    words = ["a1", "a1", "b1", "c1", STOP]
    names = [rng.choices(words, k=rng.randint(0, 12)) for _ in range(60)] + [
        ["a1"] * 300
    ]
    queries = [rng.choices(words, k=rng.randint(1, 4)) for _ in range(80)]
    expected = set()
    for query in queries:
        term_offsets = [(n, word) for n, word in enumerate(query) if word != STOP]
        term_offsets = [(n - term_offsets[0][0], word) for n, word in term_offsets]
        terms, text = {word for _, word in term_offsets}, " ".join(query)
        for family_id, name in enumerate(names):
            if terms and terms <= set(name):
                word_by_pos, indices = dict(enumerate(name, start=1)), range(len(name))
                starts = [
                    p
                    for p in word_by_pos
                    if all(word_by_pos.get(p + n) == w for n, w in term_offsets)
                ]
                span = next(
                    n
                    for n in word_by_pos
                    if any(terms <= set(name[p : p + n]) for p in indices)
                )
                expected.add(
                    (text, family_id, len(starts), min(starts, default=None), span)
                )
    result_df = search.family_phrase_search(
        spark, write_search_tables(tmp_path, names, queries)
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_long_name_is_not_duplicated_per_matching_query(spark, tmp_path, monkeypatch):
    words = [f"w{n}" for n in range(400)]
    char_counts = []
    original_pin_measured = trie.pin_measured

    def spy_pin_measured(df, *metrics):
        result = original_pin_measured(df, *metrics)
        char_counts.append(len(str(collect_sorted_tuples(result[0]))))
        return result

    monkeypatch.setattr(trie, "pin_measured", spy_pin_measured)
    queries = [[words[n], words[n + step]] for n in range(300) for step in (1, 2)]
    result_df = search.family_phrase_search(
        spark, write_search_tables(tmp_path, [words], queries)
    )
    assert (
        collect_sorted_tuples(result_df, "n_phrases", "min_span")
        == [(0, 3)] * 300 + [(1, 2)] * 300
    )
    assert sum(char_counts) < 200 * len(queries)


def test_postings_are_reused_until_families_change(
    spark, tmp_path, out_dir, monkeypatch
):
    queries = [["silla con madera"], ["la silla madera"]]
    search.inverted_index(
        spark,
        write_search_tables(tmp_path, [["0007 SILLAS DE MADERA"]], queries),
        out_dir,
    )
    with monkeypatch.context() as patch:
        patch.delattr(search, "inverted_index")
        assert collect_sorted_tuples(search.family_phrase_search(spark, out_dir)) == [
            ("la silla madera", 0, 0, None, 3),
            ("silla con madera", 0, 1, 2, 3),
        ]
    renamed_df = table(
        spark, "item_family", [{"family_id": 9, "family_name": "MADERAS"}]
    )
    Store(spark, out_dir).publish({"item_family": renamed_df})
    assert collect_sorted_tuples(
        search.family_ranked_search(spark, out_dir), "family_id"
    ) == [(9,), (9,)]


def test_top_k_prunes_candidates_and_matches_exhaustive_scoring(
    spark, tmp_path, monkeypatch
):
    rng = Random(2)
    original_scored = ranking._scored
    scored_counts = []
    words = [f"w{n}" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    names = [rng.choices(words, weights, k=rng.randint(0, 5)) for _ in range(1500)]
    queries = [
        rng.choices(words, weights, k=rng.randint(1, 4)) + ["x9"] for _ in range(300)
    ]
    doc_freq = Counter(w for name in names for w in set(name))
    avg_length = sum(map(len, names)) / 1500

    def compute_bm25(terms: set[str], name: list[str]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(name) / avg_length)
        idf = {
            w: log(1 + (1500 - doc_freq[w] + 0.5) / (doc_freq[w] + 0.5)) for w in terms
        }
        return sum(
            idf[w] * 2.2 * name.count(w) / (name.count(w) + length_norm) for w in terms
        )

    expected, n_matching = [], 0
    for text in sorted({" ".join(query) for query in queries}):
        terms = set(text.split())
        scores = {
            n: compute_bm25(terms, name)
            for n, name in enumerate(names)
            if terms & set(name)
        }
        top_ids = sorted(scores, key=lambda n: (-round(scores[n], 6), n))[:3]
        expected += [
            (text, rank, n, pytest.approx(scores[n]))
            for rank, n in enumerate(top_ids, start=1)
        ]
        n_matching += len(scores)

    def spy_scored(*tables):
        scored_counts.append(original_scored(*tables).count())
        return original_scored(*tables)

    monkeypatch.setattr(ranking, "_scored", spy_scored)
    result_df = search.family_ranked_search(
        spark, write_search_tables(tmp_path, names, queries), k=3
    )
    assert collect_sorted_tuples(result_df) == expected
    assert scored_counts[0] < n_matching / 5
