"""Letter-frequency tries for finding pairs of words at edit distance 1.

Letters are bucketed into groups, and level g of a trie branches on a word's count of letters in
group g. A single edit adds at most one letter and removes at most one. A search may therefore take
at most one branch whose count is one above the query's (+1), and one whose count is one below (-1).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from anaquel.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
)

N_LETTER_GROUPS = 12

# The next allowed count delta, indexed by the number of mismatches so far. Only one word of a pair
# sees the +1 first, so requiring that order avoids duplicate pairs.
_ALLOWED_LENGTH_DELTAS = np.array([1, -1, 0], np.int32)

_STEPS_PER_BATCH = 1 << 15
_LETTERS_PER_BATCH = 1 << 18


class FrequencyTries:
    """One trie per distinct value of ``trie_ids``, over words given as code points and offsets."""

    def __init__(self, trie_ids: np.ndarray, letters: np.ndarray, offsets: np.ndarray):
        n_words = len(trie_ids)
        self._letters = letters
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        flat_idx = (letters % N_LETTER_GROUPS).astype(np.int64) * n_words + run_indices(
            offsets
        )
        counts = np.bincount(flat_idx, minlength=N_LETTER_GROUPS * n_words)
        self._counts = counts.astype(np.int32).reshape(N_LETTER_GROUPS, n_words)
        self._roots = np.unique(trie_ids, return_inverse=True)[1]
        order = np.lexsort([*self._counts[::-1], self._roots])

        # Each level stores the offset of each node's children and the label of each child.
        # The children of a leaf are its words.
        self._levels = []
        is_node_start = np.diff(self._roots[order], prepend=-1) != 0
        nodes = np.flatnonzero(is_node_start)
        for group_counts in self._counts[:, order]:
            is_node_start |= np.diff(group_counts, prepend=-1) != 0
            children = np.flatnonzero(is_node_start)
            child_offsets = np.searchsorted(children, np.append(nodes, n_words))
            self._levels.append((child_offsets, group_counts[children]))
            nodes = children
        self._levels.append((np.append(nodes, n_words), order))

    def near_pairs(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays whose columns are (query, word at edit distance 1, common prefix length).

        Every word in a query's trie must be the same length as the query or one letter longer. An
        equal-length pair is yielded once, provided that both words are queries.
        """
        for words, candidates in self.candidates(queries):
            for batch in bounded_slices(self._lengths[words], _LETTERS_PER_BATCH):
                yield self._verified(words[batch], candidates[batch])

    def candidates(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield queries and the leaf words they reach, using a batched depth-first search."""
        stack = [(0, queries, self._roots[queries], np.zeros(len(queries), np.int8))]
        while stack:
            depth, words, nodes, n_mismatches = stack.pop()
            child_offsets, labels = self._levels[depth]
            starts = child_offsets[nodes]
            n_children = child_offsets[nodes + 1] - starts
            if len(words) > 1 and n_children.sum() > _STEPS_PER_BATCH:
                halves = slice(len(words) // 2), slice(len(words) // 2, None)
                stack += [
                    (depth, words[half], nodes[half], n_mismatches[half])
                    for half in halves
                ]
                continue
            children = concat_ranges(starts, n_children)
            words, n_mismatches = np.repeat(words, n_children), np.repeat(
                n_mismatches, n_children
            )
            if depth == N_LETTER_GROUPS:
                dedup_mask = (n_mismatches > 0) | (words < labels[children])
                yield words[dedup_mask], labels[children[dedup_mask]]
                continue
            delta = labels[children] - self._counts[depth][words]
            valid_idx = np.flatnonzero(
                (delta == 0) | (delta == _ALLOWED_LENGTH_DELTAS[n_mismatches])
            )
            n_mismatches = n_mismatches[valid_idx] + (delta[valid_idx] != 0)
            stack.append(
                (depth + 1, words[valid_idx], children[valid_idx], n_mismatches)
            )

    def _verified(self, words: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Keep the pairs with exactly one edit between their common prefix and common suffix."""
        lengths = self._lengths[words]
        n_inserted = self._lengths[candidates] - lengths
        starts = lengths_to_offsets(lengths)[:-1]
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        query_letters = self._letters[concat_ranges(self._starts[words], lengths)]
        left_aligned = self._letters[concat_ranges(self._starts[candidates], lengths)]
        right_aligned = self._letters[
            concat_ranges(self._starts[candidates] + n_inserted, lengths)
        ]
        first_diff = np.minimum.reduceat(
            np.where(query_letters != left_aligned, positions, len(positions)), starts
        )
        last_diff = np.maximum.reduceat(
            np.where(query_letters != right_aligned, positions, -1), starts
        )
        is_one_edit_apart = np.where(
            n_inserted > 0, last_diff < first_diff, last_diff == first_diff
        )
        return np.array([words, candidates, np.minimum(first_diff, lengths)])[
            :, is_one_edit_apart
        ]
