"""An immutable AVL tree of distinct keys, with the two operations needed for best-fit bin packing.

A tree is None or a :class:`Node`. Operations run in O(log n) time and return a new tree.
"""

from __future__ import annotations

from typing import Any, NamedTuple


class Node(NamedTuple):
    left: Node | None
    key: Any
    right: Node | None
    height: int


def insert(tree: Node | None, key) -> Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, insert(tree.right, key))


def pop_ceiling(tree: Node | None, lower_bound) -> tuple[Any, Node | None]:
    """Return the smallest key >= ``lower_bound`` (or None) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < lower_bound:
        ceiling, right = pop_ceiling(tree.right, lower_bound)
        return ceiling, _rebalance(tree.left, tree.key, right)
    ceiling, left = pop_ceiling(tree.left, lower_bound)
    if ceiling is not None:
        return ceiling, _rebalance(left, tree.key, tree.right)
    successor, right = pop_ceiling(tree.right, lower_bound)
    return tree.key, left if successor is None else _rebalance(left, successor, right)


def _height(tree: Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: Node | None, key, right: Node | None) -> Node:
    return Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: Node | None, key, right: Node | None) -> Node:
    """Build a balanced node, rotating if needed. Subtree heights must differ by at most two."""
    if _height(left) > _height(right) + 1:
        outer, pivot_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot_key, outer),
        )
    return _make_node(left, key, right)
