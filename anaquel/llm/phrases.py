"""Counts the distinct phrases (word n-grams) in a block of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from anaquel.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from anaquel.llm.words import hash_spans

# Breaks end a phrase; spaces only separate words within one.
_BREAKS, _SPACES = b".,;:!?\n\v\f\r", b" \t"

_BREAK, _SPACE, _LETTER = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if b in _BREAKS else _SPACE if b in _SPACES else _LETTER for b in range(256)
)


class Phrases:
    """Distinct n-grams of up to ``max_words`` words, ASCII-lowercased, in deterministic order.

    Phrases are deduplicated by their words. ``hashes`` are stable across texts for a given ``seed``.
    The first entry is the empty phrase, whose count is the total number of words.
    """

    def __init__(self, text: bytes, seed: int, max_words: int):
        byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
        boundaries = np.flatnonzero(
            np.diff(byte_classes == _LETTER, prepend=False, append=False)
        )
        words_and_separators = to_binary_array(
            np.frombuffer(text.lower(), np.uint8), np.append(0, boundaries)
        )
        encoded = words_and_separators.take(
            np.arange(1, len(boundaries), 2)
        ).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        vocab_bytes, vocab_offsets = get_bytes_and_offsets(self._vocabulary)
        word_hashes = hash_spans(vocab_bytes, vocab_offsets[:-1], vocab_offsets[1:])
        clause_ids = np.searchsorted(
            np.flatnonzero(byte_classes == _BREAK), boundaries[::2]
        )
        clause_ids = np.append(clause_ids, -1).astype(np.int32)
        del byte_classes, boundaries, words_and_separators

        # Each pass extends the n-gram at every position by the next word in the same clause.
        positions = np.arange(len(self._words), dtype=np.int32)
        ids = np.zeros_like(positions)
        hashes = np.array([seed]).view(np.uint64)
        ngrams_by_size = [
            (hashes, np.int32([len(positions)]), np.int32([0]), np.int16([0]))
        ]
        for size in range(1, max_words + 1):
            same_clause = clause_ids[positions + size - 1] == clause_ids[positions]
            positions = positions[same_clause]
            ids = ids[same_clause].astype(np.int64)
            encoded = pa.array(
                ids << 32 | self._words[positions + size - 1]
            ).dictionary_encode()
            ids = encoded.indices.to_numpy()
            pairs = encoded.dictionary.to_numpy()
            hashes = mix64(hashes[pairs >> 32] + word_hashes[pairs & 0xFFFFFFFF])
            starts = np.empty(len(pairs), np.int32)
            starts[ids] = positions
            counts = np.bincount(ids).astype(np.int32)
            ngrams_by_size.append(
                (hashes, counts, starts, np.full(len(pairs), size, np.int16))
            )
        self.hashes, self.counts, self._starts, self._sizes = map(
            np.concatenate, zip(*ngrams_by_size)
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the selected phrases as UTF-8 bytes, with words joined by a single space."""
        sizes = self._sizes[indices]
        words = self._vocabulary.take(
            self._words[concat_ranges(self._starts[indices], sizes)]
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), words), b" "
        )
