"""A MinHash LSH forest, based on Bawa et al., "LSH Forest: Self-Tuning Indexes" (2005).

Each tree labels a text with ``depth`` min-hashes of its shingles. Sorted labels form a prefix trie,
and two texts of Jaccard similarity s share a node at depth d with probability s**d. A search starts
at the leaves and shortens the prefix until it reaches the target recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from anaquel.llm.arrays import (
    distinct_counts,
    mix64,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    run_sums,
)
from anaquel.llm.words import tokenize_unicode

_HASHES_PER_BATCH = 1 << 17
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class LshForest:
    """Finds pairs of texts (links) that meet a Jaccard similarity threshold, at a target recall."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    n_trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.chance(self.threshold, 1) < self.recall:
            raise ValueError(f"no prefix is short enough to reach the recall of {self}")

    def chance(self, similarity, depth: int):
        """Return the probability that two texts share a node at this depth in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.n_trees

    @property
    def shortest_prefix(self) -> int:
        """The greatest depth that meets the target recall for pairs exactly at the threshold."""
        depths = range(1, self.depth + 1)
        return max(d for d in depths if self.chance(self.threshold, d) >= self.recall)

    def roots(self, texts: pa.Array) -> pa.Array:
        """Return the key of the highest node a search can reach, for each text and tree.

        Texts with no key in common are never compared. A text without words has no keys.
        """
        shingles, offsets = tokenize_unicode(texts).shingles(self.shingle_words)
        labels = self._labels(shingles, np.unique(offsets)[:-1], self.shortest_prefix)
        keys = mix64(np.arange(self.n_trees, dtype=np.uint64))[:, None]
        for level in labels:
            keys = mix64(keys ^ level)
        n_keys = (np.diff(offsets) > 0) * self.n_trees
        return pa.ListArray.from_arrays(
            lengths_to_offsets(n_keys), keys.T.ravel().view(np.int64)
        )

    def links(self, texts: pa.Array, pair_mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row indices (a, b) and exact similarity of the links within ``pair_mask``.

        Every text must contain at least one word. To estimate recall, a link found with probability
        p is weighted as 1/p links. One link at the threshold is always assumed, so an empty result
        never stops the search early.
        """
        shingles, offsets = tokenize_unicode(texts).shingles(self.shingle_words)
        shingle_sets = _ShingleSets(shingles, offsets)
        unchecked = pair_mask.copy()
        similarities = np.zeros(pair_mask.shape)
        for depth, shares_node in _ascend(
            self._labels(shingles, offsets[:-1], self.depth)
        ):
            candidates = shares_node & unchecked
            unchecked &= ~candidates
            for row in np.flatnonzero(candidates.any(axis=1)):
                other_rows = np.flatnonzero(candidates[row])
                similarities[row, other_rows] = shingle_sets.jaccard(row, other_rows)
            is_linked = similarities >= self.threshold
            probabilities = self.chance(
                np.append(similarities[is_linked], self.threshold), depth
            )
            if (
                depth == self.shortest_prefix
                or 1 / (1 / probabilities).mean() >= self.recall
            ):
                break
        return *np.nonzero(is_linked), similarities[is_linked]

    def clique(self, texts: pa.Array) -> tuple[int, np.ndarray]:
        """Return an odd hash key of the majority shingle set and a clique membership mask.

        Every text must contain at least one word. If two texts lack r and r' of the c majority
        shingles and add a and a' others, their similarity is at least (c - r - r') / (c + a + a').
        A text is a member if it uses at most half the margin allowed by the threshold. All members
        with the same key are therefore linked, even if they were evaluated in different batches.
        """
        shingles, offsets = tokenize_unicode(texts).shingles(self.shingle_words)
        vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
        cells, _ = distinct_counts(run_indices(offsets) << 32 | shingle_ids)
        rows = cells >> 32
        shingle_ids = cells & _LOW_32_BITS_MASK
        is_majority = 2 * np.bincount(shingle_ids) > len(texts)
        n_missing = is_majority.sum() - np.bincount(rows, is_majority[shingle_ids])
        n_added = np.bincount(rows, ~is_majority[shingle_ids])
        is_member = (
            2 * (n_missing + self.threshold * n_added)
            <= (1 - self.threshold) * is_majority.sum()
        )
        return (
            int(np.bitwise_xor.reduce(vocabulary[is_majority].view(np.int64))) | 1,
            is_member,
        )

    def _labels(
        self, shingles: np.ndarray, starts: np.ndarray, depth: int
    ) -> np.ndarray:
        """Compute min-hashes by level, tree and text, with one odd multiplier per hash function."""
        values = shingles.astype(np.uint32) | np.uint32(1)
        multipliers = (
            mix64(np.arange(1, depth * self.n_trees + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        batch_size = _HASHES_PER_BATCH // (len(values) + 1) + 1
        min_hashes = [
            np.minimum.reduceat(
                multipliers[i : i + batch_size, None] * values, starts, axis=1
            )
            for i in range(0, len(multipliers), batch_size)
        ]
        return np.concatenate(min_hashes).reshape(depth, self.n_trees, len(starts))


def _ascend(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each depth, from the leaves up, with a mask of the text pairs sharing a node there."""
    order = np.lexsort(labels[::-1])
    tries = np.take_along_axis(labels, order[None], axis=2)
    common_prefix = np.logical_and.accumulate(tries[:, :, 1:] == tries[:, :, :-1]).sum(
        axis=0
    )
    nodes = np.zeros(order.shape, np.min_scalar_type(order.shape[1]))
    for depth in range(len(labels), 0, -1):
        np.put_along_axis(
            nodes, order[:, 1:], (common_prefix < depth).cumsum(axis=1), axis=1
        )
        yield depth, (nodes[:, :, None] == nodes[:, None, :]).any(axis=0)


class _ShingleSets:
    """Per-text shingle sets, stored as deviations (symmetric difference) from the majority set.

    Two sets differ where exactly one of them deviates. Near-duplicates have few deviations, and
    those unique to one text only need to be counted, so each comparison reads few shingles.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        n_texts = len(offsets) - 1
        shingle_ids = np.unique(shingles, return_inverse=True)[1]
        cells, _ = distinct_counts(run_indices(offsets) << 32 | shingle_ids)
        self._sizes = np.bincount(cells >> 32)
        doc_freqs = np.bincount(cells & _LOW_32_BITS_MASK)
        majority_cells = np.arange(n_texts)[:, None] << 32 | np.flatnonzero(
            2 * doc_freqs > n_texts
        )
        cells = np.setxor1d(cells, majority_cells.ravel(), assume_unique=True)
        self._n_deviations = np.bincount(cells >> 32, minlength=n_texts)
        cells = cells[
            np.minimum(doc_freqs, n_texts - doc_freqs)[cells & _LOW_32_BITS_MASK] > 1
        ]
        self._offsets = np.searchsorted(cells >> 32, np.arange(n_texts + 1))
        self._deviations = cells & _LOW_32_BITS_MASK
        self._flags = np.zeros(len(doc_freqs), bool)

    def jaccard(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        row_deviations = self._deviations[self._offsets[row] : self._offsets[row + 1]]
        lengths = self._offsets[other_rows + 1] - self._offsets[other_rows]
        self._flags[row_deviations] = True
        in_both = self._flags[
            self._deviations[concat_ranges(self._offsets[other_rows], lengths)]
        ]
        self._flags[row_deviations] = False
        n_shared = run_sums(in_both, lengths_to_offsets(lengths))
        n_different = (
            self._n_deviations[row] + self._n_deviations[other_rows] - 2 * n_shared
        )
        total_size = self._sizes[row] + self._sizes[other_rows]
        return (total_size - n_different) / (total_size + n_different)
