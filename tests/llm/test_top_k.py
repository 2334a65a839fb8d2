from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from anaquel.llm import top_k
from anaquel.llm.top_k import top_k_search
from tests.llm.support import write_corpus
from tests.support import make_df, collect_sorted_tuples


def make_vectors_df(spark, rows):
    rows = make_df(spark, "vec_id long, vector array<long>", rows)
    return rows.selectExpr("*", "0 AS row", "0 AS cutoff", "0 AS score")


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        hits += [
            (query_id, rank, i, score)
            for rank, (score, i) in enumerate(top_hits, start=1)
        ]
    return hits


@pytest.mark.parametrize(
    "lowest, highest, n_lists, k",
    [(-1, 1, 2, 7), (-9000, 9000, 3, 1), (-(10**8), 10**8, 9, 200)],
)
def test_search_across_blocks_matches_brute_force(spark, lowest, highest, n_lists, k):
    rng = Random(14)
    rows = [
        (n, [rng.randint(lowest, highest) for _ in range(6)]) for n in range(-20, 100)
    ]
    rows += [(n, rows[0][1]) for n in range(100, 160)] + [(160, [0] * 6)]
    queries = rows[::12]
    hits_df = top_k_search(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), k, n_lists, 6, 25
    )
    assert collect_sorted_tuples(hits_df) == brute_force_top_k(queries, rows, k)


@pytest.mark.parametrize("spread, most_passes", [(0, 0.3), (8, 0.5), (1000, 1.2)])
def test_threshold_prunes_dot_products_on_clustered_vectors(
    monkeypatch, spread, most_passes
):
    product_counts = []

    def count_products(method):
        def wrapper(*args):
            scores = method(*args)
            product_counts.append(scores.size)
            return scores

        return wrapper

    for name in ("read", "means"):
        monkeypatch.setattr(
            top_k._PartialScoreList,
            name,
            count_products(getattr(top_k._PartialScoreList, name)),
        )
    rng = np.random.default_rng(3)
    ids = np.arange(4000)
    k = 5
    centroids = rng.integers(-40, 41, (16, 32))
    points = centroids[rng.integers(16, size=4000)]
    points += rng.integers(-spread, spread + 1, points.shape)
    candidates = pa.record_batch({"vec_id": ids, "vector": points.tolist()})
    block = top_k._SearchBlock(ids[::20], points[::20], candidates, n_lists=2)
    (heads,) = block.heads(k)
    assert len(heads["score"]) == 200 * k
    (hits,) = block.above_cutoff(
        heads["score"][k - 1 :: k], heads["vec_id"][k - 1 :: k], k
    )

    scores = np.where(ids[::20, None] == ids, -np.inf, points[::20] @ points.T)
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    assert hits["vec_id"].tolist() == expected_ids.ravel().tolist()
    assert (
        hits["score"].tolist()
        == np.take_along_axis(scores, expected_ids, axis=1).ravel().tolist()
    )
    assert sum(product_counts) < most_passes * 2 * scores.size


@pytest.mark.parametrize("rows, hits", [([], []), ([(2, [])], [(1, 1, 2, 0)])])
def test_no_candidates_return_no_hits_and_empty_vector_scores_zero(spark, rows, hits):
    assert (
        collect_sorted_tuples(
            top_k_search(
                make_vectors_df(spark, [(1, [3])]), make_vectors_df(spark, rows), k=1
            )
        )
        == hits
    )


def test_handles_duplicates_nulls_dimension_mismatches_and_overflow(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [5]),
        (2, [9, 9]),
        (3, []),
        (4, None),
        (5, [1, None]),
    ]
    rows += [(None, [7, 7]), (6, [2**62, 2**62]), (7, [-(2**62), -(2**62), 1])]
    hits_df = top_k_search(
        make_vectors_df(spark, rows[:2]), make_vectors_df(spark, rows), k=4
    )
    assert collect_sorted_tuples(hits_df) == [
        (1, 1, 6, 2**63 - 1),
        (1, 2, 2, 5),
        (1, 3, 3, 0),
        (1, 4, 7, -(2**63)),
    ]
