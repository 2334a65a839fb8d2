import zlib
from bisect import bisect_left, insort
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from anaquel.llm import avl
from anaquel.llm.sharding import assign_shards, best_fit_decreasing, fit_to_count
from tests.llm.support import EDGE_CASE_TEXTS, write_corpus
from tests.support import make_df, collect_sorted_tuples

SIZES = st.lists(st.integers(0, 25), max_size=60)


def build_histogram(sizes: list[int]) -> np.ndarray:
    return np.array(sorted(Counter(sizes).items(), reverse=True), int).reshape(-1, 2)


def test_avl_tree_stays_ordered_and_balanced():
    rng, tree, keys = Random(12), None, []
    for key in [*range(1000), *rng.sample(range(1000, 9000), 1000)]:
        tree = avl.insert(tree, key)
        insort(keys, key)
        if key % 3 == 0:
            bound = rng.randrange(9000)
            ceiling_key, tree = avl.pop_ceiling(tree, bound)
            assert ceiling_key == (
                keys.pop(bisect_left(keys, bound)) if keys[-1] >= bound else None
            )
    assert tree.height <= 1.45 * np.log2(len(keys) + 2)


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 30))
def test_histogram_packing_matches_per_group_best_fit(sizes, capacity):
    free_capacities, expected = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free_capacity, shard)
            for shard, free_capacity in enumerate(free_capacities)
            if free_capacity >= size
        ]
        free_capacity, shard = min(candidates, default=(capacity, len(free_capacities)))
        free_capacities[shard : shard + 1] = [free_capacity - size]
        expected.append(shard)
    packing = best_fit_decreasing(build_histogram(sizes), capacity)
    lengths = np.diff(packing.first_ranks, append=len(sizes))
    assert (packing.shards.repeat(lengths).tolist(), packing.n_shards) == (
        expected,
        len(free_capacities),
    )


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 8))
def test_requested_shard_count_is_never_exceeded(sizes, n_shards):
    assert fit_to_count(build_histogram(sizes), n_shards).n_shards <= n_shards


@pytest.mark.parametrize("n_groups", [16, 17, 100, 1000])
def test_equal_sized_groups_are_balanced_across_shards(n_groups):
    packing = fit_to_count(build_histogram([100] * n_groups), 16)
    loads = np.bincount(
        packing.shards, np.diff(packing.first_ranks, append=n_groups), 16
    )
    assert loads.max() - loads.min() <= 1


def test_groups_are_not_split_across_fixed_capacity_shards(spark):
    rows = [
        ("a", 4),
        ("a", 3),
        ("b", 6),
        ("c", 2),
        ("c", 2),
        (None, 3),
        (None, None),
        ("big", 25),
    ]
    input_df = make_df(spark, "rank string, place long", rows).selectExpr(
        "*", "0 AS shard", "1 AS row"
    )
    assert collect_sorted_tuples(
        assign_shards(input_df, "rank", "place", capacity=10), "shard", "slot", "rank"
    ) == [
        (0, 0, "big"),
        *((1, slot, group) for slot, group in enumerate(["a", "a", None, None])),
        *((2, slot, group) for slot, group in enumerate("bcc")),
    ]
    with pytest.raises(ValueError, match="either"):
        assign_shards(input_df, "rank", "place")
