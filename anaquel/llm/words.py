"""Converts texts to arrays of code points, word hashes and word shingle hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from anaquel.llm.arrays import (
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to 0.
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()
)

# Spaces, punctuation, symbols and control characters outside the ASCII and accented Latin blocks.
_OTHER_SEPARATORS = r"[^\x00-\x7F\xC0-\x{2BF}\pL\pM\pN]"

_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_HASH_BASE = 0x9E3779B97F4A7C15
_WORDS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class HashedWords:
    """A batch of tokenized texts: each word's 64-bit hash and byte length, plus per-text offsets."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, size: int) -> np.ndarray:
        """Hash the window of ``size`` words at each position, truncated at the end of its text."""
        n_remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.hashes)
        )
        combined = self.hashes.copy()
        for shift in range(1, size):
            combined *= np.uint64(_HASH_BASE)
            combined[:-shift] += self.hashes[shift:] * (n_remaining[:-shift] > shift)
        return mix64(combined)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and per-text offsets of all ``size``-word shingles.

        A text with at least one word but fewer than ``size`` yields a single shingle.
        """
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return self.windows(size)[
            concat_ranges(self.offsets[:-1], counts)
        ], lengths_to_offsets(counts)


def tokenize_ascii(texts: pa.Array) -> HashedWords:
    """Split texts on non-alphanumeric ASCII characters, lowercasing only A-Z."""
    data, offsets = get_bytes_and_offsets(_append_suffix(texts, " "))
    data = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return HashedWords(
        hash_spans(data, starts, ends), ends - starts, np.searchsorted(starts, offsets)
    )


def tokenize_unicode(texts: pa.Array) -> HashedWords:
    """Split texts into lowercase words made of letters, marks and digits in any script."""
    texts = pc.utf8_lower(texts)
    data, _ = get_bytes_and_offsets(texts)
    # The separator regex is slow, so skip it for ASCII and accented Latin (UTF-8 lead bytes C3-CA).
    if ((data == 0xC2) | (data > 0xCA)).any():
        texts = pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
    return tokenize_ascii(texts)


def tokenize_segmented(texts: pa.Array) -> HashedWords:
    """Like :func:`tokenize_unicode`, but treat each character of an unspaced script as a word."""
    # All these scripts use at least three UTF-8 bytes per character.
    if (get_bytes_and_offsets(texts)[0] >= 0xE0).any():
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    return tokenize_unicode(texts)


def to_code_points(texts: pa.Array, suffix: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and per-text offsets after appending ``suffix`` to each text."""
    suffixed = _append_suffix(texts, suffix)
    utf32_bytes = (
        get_bytes_and_offsets(suffixed)[0].tobytes().decode().encode("utf-32-le")
    )
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(suffixed).to_numpy()
    )


def _append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, *(pa.scalar(s, texts.type) for s in (suffix, ""))
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes of byte spans from prefix sums. Spans must be in ascending order."""
    hashes = np.empty(len(starts), np.uint64)
    powers = np.empty(0, np.uint64)
    for first_idx in range(0, len(starts), _WORDS_PER_BATCH):
        batch = slice(first_idx, first_idx + _WORDS_PER_BATCH)
        rel_starts = starts[batch] - starts[first_idx]
        rel_ends = ends[batch] - starts[first_idx]
        n_bytes = int(rel_ends[-1])
        if n_bytes > len(powers):
            powers = np.cumprod(np.full(n_bytes, _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(n_bytes + 1, np.uint64)
        np.cumsum(
            data[starts[first_idx] :][:n_bytes] * powers[:n_bytes], out=prefix_sums[1:]
        )
        # Scale every span to the same power of the base, then cancel it with one modular inverse.
        aligned = (prefix_sums[rel_ends] - prefix_sums[rel_starts]) * powers[
            n_bytes - 1 - rel_starts
        ]
        hashes[batch] = aligned * np.uint64(pow(_HASH_BASE, -n_bytes, 1 << 64))
    return mix64(hashes)
