"""Test the trigram similarity join against a brute-force pairwise comparison."""

import re
import unicodedata
from collections import Counter
from random import Random

import pytest

from anaquel.hierarchy import LEVELS
from anaquel.operators import similarity
from anaquel.plans.names import suggest_parents
from tests.support import to_multiset, make_df, read_table, collect_sorted_tuples

NGRAM_SETS_SCHEMA = "id long, grams array<string>"


def reference_trigrams(name: str | None) -> set[str]:
    ascii_name = (
        unicodedata.normalize("NFKD", name or "").encode("ascii", "ignore").decode()
    )
    normalized = " ".join(re.sub(r"[^\w\s]", "", ascii_name).split()).upper()
    return {normalized[n : n + 3] for n in range(len(normalized) - 2)}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


@pytest.mark.parametrize("tables", ["data_dir", "messy_dir", "empty_dir"])
def test_suggest_parents_matches_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = []
    for level in LEVELS:
        name_col = level.columns["name"]
        names_by_id = {
            row[level.key]: row[name_col] for row in read_table(input_dir, level.table)
        }
        trigrams_by_id = {
            member_id: reference_trigrams(name)
            for member_id, name in names_by_id.items()
        }
        name_counts = Counter(
            row[name_col] for row in read_table(input_dir, "catalog_rows")
        )
        for name, n_rows in name_counts.items():
            if name is not None and name not in names_by_id.values():
                trigrams = reference_trigrams(name)
                matches = {
                    m: score
                    for m in names_by_id
                    if (score := jaccard(trigrams, trigrams_by_id[m])) >= 0.6
                }
                best_id = min(
                    matches,
                    key=lambda member_id: (-matches[member_id], member_id),
                    default=None,
                )
                best_match = best_id, names_by_id.get(best_id), matches.get(best_id)
                expected.append((level.table, name, n_rows, len(matches), *best_match))
    assert to_multiset(suggest_parents(spark, input_dir)) == to_multiset(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1])
def test_similarity_threshold_is_inclusive(spark, threshold):
    rng = Random(1)
    gram_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(0, 10))) for _ in range(150)
    ]
    sets_df = make_df(
        spark,
        NGRAM_SETS_SCHEMA,
        [(n, sorted(grams)) for n, grams in enumerate(gram_sets)],
    )
    scores = [
        (i, j, jaccard(a, b))
        for i, a in enumerate(gram_sets)
        for j, b in enumerate(gram_sets)
    ]
    expected = [pair for pair in scores if pair[2] >= threshold]
    assert any(score == threshold for *_, score in expected)
    assert (
        collect_sorted_tuples(similarity.find_similar_sets(sets_df, sets_df, threshold))
        == expected
    )


def test_prefix_filter_excludes_grams_shared_by_all_sets(spark):
    unique_grams_expr = "transform(sequence(1, 5), n -> concat(id, '.', n))"
    sets_df = spark.range(2000).selectExpr(
        "id", f"concat(split('a b c d e', ' '), {unique_grams_expr}) AS grams"
    )
    gram_counts_df = (
        sets_df.selectExpr("explode(grams) AS gram").groupBy("gram").count()
    )
    assert (
        similarity.explode_prefix_grams(sets_df, gram_counts_df, 0.6)
        .filter("length(gram) = 1")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="above 0"):
        similarity.find_similar_sets(sets_df, sets_df, 0)
