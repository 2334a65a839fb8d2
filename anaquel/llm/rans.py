"""A static, interleaved range asymmetric numeral system (rANS) coder.

Based on Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Symbols are split into blocks that share only a frequency table. Within a block they are assigned
round-robin to ``LANES`` 64-bit states, which emit 32-bit words into a single stream. A checkpoint
stores all states and the stream position, so the ranges between checkpoints can be decoded in
parallel. Each NumPy step advances every lane of every block.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from anaquel.llm.arrays import lengths_to_offsets

PRECISION = 20
LANES = 32
STEPS_PER_CHECKPOINT = 512
CHECKPOINTS_PER_BLOCK = 4

_STEPS_PER_BLOCK = STEPS_PER_CHECKPOINT * CHECKPOINTS_PER_BLOCK
BLOCK_SYMBOLS = _STEPS_PER_BLOCK * LANES

_TOTAL_FREQUENCY = 1 << PRECISION
_STATE_LOWER_BOUND = 1 << 31
_CHECKPOINT_DTYPE = np.dtype([("position", "<u4"), ("states", "<u8", LANES)])


class Block(NamedTuple):
    """Up to ``BLOCK_SYMBOLS`` encoded symbols, with a CRC-32 of their little-endian uint32 values."""

    n_symbols: int
    checksum: int
    checkpoints: bytes
    words: bytes


def build_frequency_table(symbols: np.ndarray) -> np.ndarray:
    """Normalize symbol counts to sum to ``2**PRECISION``, giving each observed symbol at least 1."""
    counts = np.bincount(symbols)
    free_slots = _TOTAL_FREQUENCY - np.count_nonzero(counts)
    if free_slots < 0:
        raise ValueError(f"a table holds at most {_TOTAL_FREQUENCY} distinct symbols")
    frequencies = counts * free_slots // len(symbols) + (counts > 0)
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies.astype("<u4")


def encode(symbols: np.ndarray, frequencies: np.ndarray) -> list[Block]:
    """Encode symbols as independent blocks. Every symbol must have a nonzero frequency."""
    n_blocks = -(-len(symbols) // BLOCK_SYMBOLS)
    # Pad the last block with a symbol of probability 1, which leaves the state unchanged.
    widths = np.append(frequencies, _TOTAL_FREQUENCY).astype(np.uint64)
    starts = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(np.uint64)
    padded = np.full(n_blocks * BLOCK_SYMBOLS, len(frequencies), "<u4")
    padded[: len(symbols)] = symbols
    symbol_grid = padded.reshape(n_blocks, _STEPS_PER_BLOCK, LANES)

    words = np.empty(symbol_grid.shape, "<u4")
    emitted = np.empty(symbol_grid.shape, bool)
    checkpoints = np.zeros((n_blocks, CHECKPOINTS_PER_BLOCK), _CHECKPOINT_DTYPE)
    states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
    for step in reversed(range(_STEPS_PER_BLOCK)):
        symbol = symbol_grid[:, step].astype(np.intp)
        width = widths[symbol]
        needs_renorm = states >= width << np.uint64(63 - PRECISION)
        words[:, step], emitted[:, step] = states, needs_renorm
        states >>= needs_renorm * np.uint64(32)
        states += (
            states // width * (np.uint64(_TOTAL_FREQUENCY) - width) + starts[symbol]
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            checkpoints["states"][:, step // STEPS_PER_CHECKPOINT] = states
    n_words = emitted.reshape(n_blocks, CHECKPOINTS_PER_BLOCK, -1).sum(axis=2)
    checkpoints["position"] = n_words.cumsum(axis=1) - n_words

    symbols_by_block = np.split(
        padded[: len(symbols)], np.arange(1, n_blocks) * BLOCK_SYMBOLS
    )
    return [
        Block(
            len(block_symbols),
            zlib.crc32(block_symbols),
            checkpoints[i].tobytes(),
            words[i][emitted[i]].tobytes(),
        )
        for i, block_symbols in enumerate(symbols_by_block)
    ]


def decode(blocks: Sequence[Block], frequencies: np.ndarray) -> np.ndarray:
    """Decode any blocks that share a frequency table. Raises ValueError if the data is corrupt."""
    if frequencies.sum() != _TOTAL_FREQUENCY:
        raise ValueError("damaged frequency table")
    widths = frequencies.astype(np.uint64)
    starts = lengths_to_offsets(frequencies).astype(np.uint64)
    alphabet = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
    slot_to_symbol = np.repeat(alphabet, frequencies)

    words = np.frombuffer(b"".join(block.words for block in blocks) + bytes(4), "<u4")
    checkpoints = np.frombuffer(
        b"".join(block.checkpoints for block in blocks), _CHECKPOINT_DTYPE
    )
    block_starts = lengths_to_offsets([len(block.words) // 4 for block in blocks])[:-1]
    positions = checkpoints["position"] + np.repeat(block_starts, CHECKPOINTS_PER_BLOCK)
    states = checkpoints["states"].flatten()
    symbol_grid = np.empty((len(checkpoints), STEPS_PER_CHECKPOINT, LANES), "<u4")
    for step in range(STEPS_PER_CHECKPOINT):
        slot = states & np.uint64(_TOTAL_FREQUENCY - 1)
        symbol = slot_to_symbol[slot.view(np.int64)].astype(np.intp)
        symbol_grid[:, step] = symbol.reshape(-1, LANES)
        states = (
            widths[symbol] * (states >> np.uint64(PRECISION)) + slot - starts[symbol]
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        n_read = np.bincount(renorm_lanes // LANES, minlength=len(positions))
        positions += n_read
        word_indices = np.repeat(positions - n_read.cumsum(), n_read) + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states[renorm_lanes] << np.uint64(32) | words.take(
            word_indices, mode="clip"
        )

    decoded = [
        padded[: b.n_symbols]
        for b, padded in zip(blocks, symbol_grid.reshape(len(blocks), -1))
    ]
    if any(
        zlib.crc32(block_symbols) != block.checksum
        for block, block_symbols in zip(blocks, decoded)
    ):
        raise ValueError("a block does not match its checksum")
    return np.concatenate(decoded)
