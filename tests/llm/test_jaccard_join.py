import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from anaquel.llm import jaccard_join, lsh_forest
from anaquel.llm.jaccard_join import (
    BLOCK_BYTES,
    find_similar_pairs,
    find_similarity_classes,
)
from anaquel.llm.lsh_forest import LshForest
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_tuples


def make_corpus() -> list[str | None]:
    """Build a corpus of near-duplicates, an edit chain, boilerplate, long texts and edge cases."""
    rng = Random(15)
    page = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    footer = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, page, rng.randrange(4)) for _ in range(90)] + chain
    texts += [f"{generate_text(rng, rng.randrange(40))} {footer}" for _ in range(30)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        long_text[:70_000] + generate_text(rng, 10_000),
        page.upper(),
    ]
    texts += [None, "", "...", "...", "?", "Two words", "two, WORDS", "two words more"]
    rng.shuffle(texts)
    return texts


def reference_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    words = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    similarities = {}
    for a, b in combinations(range(len(texts)), 2):
        are_equal = (texts[a] or "") == (texts[b] or "")
        similarities[a, b] = are_equal or len(shingles[a] & shingles[b]) / max(
            len(shingles[a] | shingles[b]), 1
        )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_clusters(
    texts: list[str | None], similar_pairs: dict
) -> list[tuple[int, int, int]]:
    cluster_ids = list(range(len(texts)))
    for a, b in similar_pairs:
        low, high = sorted((cluster_ids[a], cluster_ids[b]))
        cluster_ids = [
            low if cluster_id == high else cluster_id for cluster_id in cluster_ids
        ]
    return [
        (n, cluster_id, sum(n in pair for pair in similar_pairs))
        for n, cluster_id in enumerate(cluster_ids)
    ]


@pytest.fixture(scope="module")
def linked():
    texts = make_corpus()
    return texts, reference_similar_pairs(texts)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 8000])
def test_clusters_and_edge_counts_match_brute_force(spark, linked, block_bytes):
    texts, similar_pairs = linked
    clusters_df = find_similarity_classes(
        make_documents_df(spark, enumerate(texts)), block_bytes=block_bytes
    )
    assert collect_sorted_tuples(clusters_df) == reference_clusters(
        texts, similar_pairs
    )


def test_cliques_preserve_edges_to_other_cliques_and_non_members(spark):
    rng = Random(18)
    page = generate_text(rng, 200)
    variant = apply_random_edits(rng, page, 3)
    texts = [
        apply_random_edits(rng, page, rng.choice([0, 1, 1, 2, 2, 3, 5]))
        for _ in range(120)
    ]
    texts += [apply_random_edits(rng, variant, rng.randrange(3)) for _ in range(110)]
    texts += rng.sample(texts, 20)
    rng.shuffle(texts)
    rows = [*enumerate(texts), *enumerate(texts[:10])]
    clusters_df = find_similarity_classes(
        make_documents_df(spark, rows), block_bytes=30_000
    )
    assert collect_sorted_tuples(clusters_df) == reference_clusters(
        texts, reference_similar_pairs(texts)
    )


def test_near_duplicates_of_one_template_skip_pairwise_comparison(spark, monkeypatch):
    candidate_counts = []
    original_search = jaccard_join._search

    def search_spy(docs_df, assignments_df, *args):
        candidate_counts.append(assignments_df.count())
        return original_search(docs_df, assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    monkeypatch.delattr(jaccard_join, "_thin_out")
    page = generate_text(Random(19), 100)
    docs_df = make_documents_df(spark, [(n, f"{page} number {n}") for n in range(3000)])
    assert collect_sorted_tuples(find_similarity_classes(docs_df)) == [
        (n, 0, 2999) for n in range(3000)
    ]
    assert candidate_counts == [0]


def test_pruning_oversized_subtrees_preserves_all_pairs(spark, linked, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CROWD", 4)
    texts, similar_pairs = linked
    clusters_df = find_similarity_classes(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(clusters_df) == reference_clusters(
        texts, similar_pairs
    )


def test_shared_footer_does_not_inflate_block_assignments(spark, monkeypatch):
    assignment_counts = []
    original_search = jaccard_join._search

    def search_spy(docs_df, assignments_df, *args):
        assignment_counts.extend(assignments_df.selectExpr("sum(size(blocks))").first())
        return original_search(docs_df, assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    rng = Random(21)
    footer = generate_text(rng, 100)
    pages = [f"{generate_text(rng, 40)} {footer}" for _ in range(4000)]
    docs_df = make_documents_df(
        spark, enumerate(pages + [f"{page} again" for page in pages[:500]])
    )
    assert collect_sorted_tuples(find_similarity_classes(docs_df)) == [
        (n, n % 4000, n % 4000 < 500) for n in range(4500)
    ]
    assert assignment_counts[0] < 4500


def test_pruning_preserves_pairs_of_boilerplate_only_texts(spark, monkeypatch):
    joined_counts = []
    original_lookup = jaccard_join.lookup

    def lookup_spy(df, lookup_df, *args):
        joined_df = original_lookup(df, lookup_df, *args)
        if "count" in lookup_df.columns:
            joined_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(jaccard_join, "lookup", lookup_spy)
    monkeypatch.setattr(jaccard_join, "_CROWD", 4)
    rng = Random(22)
    footer = generate_text(rng, 100)
    texts = [f"{generate_text(rng, 40)} {footer}" for _ in range(150)]
    texts += [footer, footer.split(" ", 3)[3], f"{texts[0]} again"]
    clusters_df = find_similarity_classes(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(clusters_df) == reference_clusters(
        texts, reference_similar_pairs(texts)
    )
    assert 0 < joined_counts[0] < 2 * len(texts)


def test_clique_members_are_pairwise_similar():
    rng = Random(20)
    page = generate_text(rng, 104)
    words = page.split()
    texts = [apply_random_edits(rng, page, n % 4) for n in range(60)]
    texts += [" ".join(part) for n in range(1, 15) for part in (words[n:], words[:-n])]
    texts += [f"{page} {generate_text(rng, n)}" for n in range(1, 20)]
    key, in_clique = LshForest().clique(pa.array(texts))
    assert 50 < in_clique.sum() < len(texts)
    assert set(combinations(np.flatnonzero(in_clique).tolist(), 2)) <= set(
        reference_similar_pairs(texts)
    )
    assert key == LshForest().clique(pa.array([page]))[0]


def test_each_similar_pair_is_returned_once(spark, linked):
    texts, similar_pairs = linked
    filled_texts = [text or "" for text in texts]
    text_ids = [filled_texts.index(text) for text in filled_texts]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), block_bytes=8000
    )
    assert collect_sorted_tuples(members_df) == list(enumerate(text_ids))
    assert collect_sorted_tuples(pairs_df) == [
        (*pair, s) for pair, s in similar_pairs.items() if set(pair) <= set(text_ids)
    ]


def test_duplicate_doc_ids_are_counted_once(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A B C"),
        (2, "a, b, c"),
        (None, "a b c"),
        (3, "d"),
    ]
    assert collect_sorted_tuples(
        find_similarity_classes(make_documents_df(spark, rows))
    ) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]


def test_collision_rate_at_threshold_matches_theory():
    rng, forest = Random(16), LshForest()
    longer = [generate_text(rng, 54) for _ in range(1000)]
    shorter = [text.rsplit(" ", 10)[0] for text in longer]
    longer_roots, shorter_roots = (
        np.array(forest.roots(pa.array(t)).to_pylist()) for t in (longer, shorter)
    )
    assert (longer_roots == shorter_roots).mean() == pytest.approx(
        0.8**forest.shortest_prefix, abs=0.01
    )
    assert (longer_roots == shorter_roots).any(axis=1).all()


def test_prefix_shortening_stops_at_target_recall(monkeypatch):
    depths, original_ascend = [], lsh_forest._ascend

    def ascend_spy(labels):
        for depth, collisions in original_ascend(labels):
            depths.append(depth)
            yield depth, collisions

    def get_final_depth(texts: list[str]) -> int:
        LshForest().links(pa.array(texts), np.triu(np.ones((len(texts),) * 2, bool), 1))
        return depths[-1]

    monkeypatch.setattr(lsh_forest, "_ascend", ascend_spy)
    rng = Random(17)
    page = generate_text(rng, 200)
    assert get_final_depth([f"{page} {n}" for n in range(40)]) == 8
    assert get_final_depth([apply_random_edits(rng, page, 2) for _ in range(40)]) < 7
    assert (
        get_final_depth([generate_text(rng, 200) for _ in range(40)])
        == LshForest().shortest_prefix
        == 5
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="recall"):
        LshForest(threshold=0.2, n_trees=4)
