"""SimHash fingerprints of sliding windows, and an exact Hamming search over fingerprints.

Fingerprints follow Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
The index follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from anaquel.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges

# Bit counts use one-byte counters, packed eight per 64-bit word, which limits the window size.
MAX_WINDOW = 255
_BYTE_LSB_MASK = 0x0101010101010101

_N_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_PAIRS_PER_BATCH = 1 << 18
_MAX_LISTINGS = 1 << 18


class BitVotes:
    """Per-bit prefix sums over a sequence of 64-bit hashes."""

    def __init__(self, hashes: np.ndarray):
        self._totals = np.zeros((8, len(hashes) + 1), np.uint64)
        for bit, prefix_sums in enumerate(self._totals):
            np.cumsum(
                hashes >> np.uint64(bit) & np.uint64(_BYTE_LSB_MASK),
                out=prefix_sums[1:],
            )

    def fingerprints(self, size: int, starts: np.ndarray | None = None) -> np.ndarray:
        """Return the bitwise majority of each window of ``size`` hashes, or of those at ``starts``."""
        if starts is None:
            starts = np.arange(self._totals.shape[1] - size)
        # Prefix sums overflow into adjacent bytes, but their differences are still correct. The
        # bias makes a byte reach 128 exactly when its count is a majority.
        bias = np.uint64((127 - size // 2) * _BYTE_LSB_MASK)
        msb_mask = np.uint64(_BYTE_LSB_MASK << 7)
        fingerprints = np.zeros(len(starts), np.uint64)
        for prefix_sums in self._totals:
            counts = prefix_sums[size:][starts] - prefix_sums[starts]
            counts += bias
            counts &= msb_mask
            fingerprints >>= np.uint64(1)
            fingerprints |= counts
        return fingerprints


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    A matching pair differs by at most radius // 4 bits in at least one of its four 16-bit blocks.
    Each block has a table that indexes a fingerprint under every value within that distance. If
    that would create too many entries, each fingerprint is indexed once per block and the
    neighbouring values are probed at query time instead.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = np.arange(_BLOCK_VALUES).astype(np.uint16)
        flip_masks = flip_masks[np.bitwise_count(flip_masks) <= radius // _N_BLOCKS]
        self._probes = flip_masks[:1]
        if len(fingerprints) * len(flip_masks) > _MAX_LISTINGS:
            flip_masks, self._probes = self._probes, flip_masks
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = keys.argsort(kind="stable") // len(flip_masks)
            postings = postings.astype(np.min_scalar_type(len(fingerprints)))
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (query, stored) indices. A pair may appear once per block."""
        batch_size = _PAIRS_PER_BATCH // len(self._probes)
        for start in range(0, len(queries), batch_size):
            for query_idx, stored_idx in self._pairs(
                queries[start : start + batch_size]
            ):
                yield start + query_idx, stored_idx

    def _pairs(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block, (occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            probes = (block[:, None] ^ self._probes).ravel()
            hits = np.flatnonzero(occupied.take(probes))
            keys = probes[hits].astype(np.intp)
            hits = hits // len(self._probes)
            starts = offsets[keys]
            counts = offsets[keys + 1] - starts
            for batch in bounded_slices(counts, _PAIRS_PER_BATCH):
                query_idx = np.repeat(hits[batch], counts[batch])
                stored_idx = postings[concat_ranges(starts[batch], counts[batch])]
                is_match = (
                    np.bitwise_count(queries[query_idx] ^ self._prints.take(stored_idx))
                    <= self._radius
                )
                yield query_idx[is_match], stored_idx[is_match]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T
