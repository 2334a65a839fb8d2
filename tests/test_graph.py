from collections import Counter
from random import Random

import pytest

from anaquel.operators.graph import (
    connected_components,
    find_roots,
    compute_subtree_totals,
)
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Build a graph with a deep chain, cycles and skew, as a node-to-parent mapping.

    The cycles vary in length and have incoming paths. One node is the parent of a third of all nodes.
    """
    rng = Random(3)
    ids = iter(rng.sample(range(10_000), 1_000))
    parent_map = {}
    for length, is_cycle in [
        (300, False),
        (1, False),
        (1, True),
        (2, True),
        (16, True),
        (37, True),
    ]:
        nodes = [next(ids) for _ in range(length)]
        parent_map |= dict(zip(nodes, [*nodes[1:], nodes[0] if is_cycle else None]))
    hot_node = list(parent_map)[-1]
    for node in ids:
        parent_map[node] = rng.choice(
            [hot_node, hot_node, list(parent_map)[-1], rng.choice(list(parent_map))]
        )
    return parent_map


def path_from(node, parents) -> list:
    path = {}
    while node is not None and node not in path:
        path[node], node = True, parents[node]
    return list(path)


def test_find_roots_matches_sequential_traversal(spark, parents):
    edges = [(node, parent) for node, parent in parents.items() if parent is not None]
    paths = [path_from(node, parents) for node, _ in edges]
    expected = [
        (
            (path[0], path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (path[0], None, None)
        )
        for path in paths
    ]
    assert to_multiset(
        find_roots(make_df(spark, "node long, target long", edges))
    ) == to_multiset(expected)


def test_subtree_totals_count_each_node_once_per_ancestor(spark, parents):
    totals = Counter()
    for node in parents:
        for ancestor in path_from(node, parents):
            totals[ancestor] += node
    nodes_df = make_df(
        spark, "node long, parent long, w long", [(n, p, n) for n, p in parents.items()]
    )
    assert to_multiset(compute_subtree_totals(nodes_df, ["w"])) == to_multiset(
        totals.items()
    )


def test_connected_components_match_naive_set_merging(spark, parents):
    edges = [(node, parent) for node, parent in parents.items() if parent is not None]
    component = {node: {node} for node in parents}
    for a, b in edges:
        merged = component[a] | component[b]
        component |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(nodes)) for node, nodes in component.items() if node != min(nodes)
    ]
    result_df = connected_components(
        make_df(spark, "a long, b long", edges + edges[:50])
    )
    assert to_multiset(result_df) == to_multiset(expected)
