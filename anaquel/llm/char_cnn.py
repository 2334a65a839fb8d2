"""A character-level CNN that classifies a candidate string given its left and right context.

Characters pass through an embedding, a convolution and a ReLU. The activations are max- and
mean-pooled over each of the three segments, then fed to a hidden layer and a single output logit.
Examples are concatenated rather than padded, so they may have any length.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from anaquel.llm.learning import Adam, sigmoid
from anaquel.llm.words import to_code_points

# (left context, candidate, right context)
Example = tuple[str, str, str]

_WIDTH = 5
_N_DIMENSIONS = 12
_N_FILTERS = 32
_N_HIDDEN = 24

# ASCII plus one out-of-vocabulary symbol for all other characters.
_N_SYMBOLS = 129

# Embeddings are initialized with these classes, which are slow to learn from a small training set.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.hexdigits,
)

_BATCH_SIZE = 32


class CharCnn:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def init_layer(n_in: int, n_out: int) -> list[np.ndarray]:
            return [rng.normal(0, n_in**-0.5, (n_in, n_out)), np.zeros(n_out)]

        embedding = rng.normal(0, 0.3, (_N_SYMBOLS, _N_DIMENSIONS))
        for dimension, char_class in enumerate(_CHAR_CLASSES):
            embedding[:, dimension] = [
                chr(symbol) in char_class for symbol in range(_N_SYMBOLS)
            ]
        parameters = [
            embedding,
            *init_layer(_WIDTH * _N_DIMENSIONS, _N_FILTERS),
            *init_layer(3 * 2 * _N_FILTERS, _N_HIDDEN),
            *init_layer(_N_HIDDEN, 1),
        ]
        self.parameters = [parameter.astype(np.float32) for parameter in parameters]

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        batches = (
            examples[i : i + _BATCH_SIZE] for i in range(0, len(examples), _BATCH_SIZE)
        )
        return np.concatenate([[], *(self.forward(batch)[0] for batch in batches)])

    def fit(
        self,
        examples: Sequence[Example],
        labels: np.ndarray,
        n_steps: int,
        seed: int = 0,
    ):
        """Minimize the logistic loss over ``n_steps`` random batches."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(self.parameters, rate=0.01)
        for step in range(n_steps):
            batch_indices = rng.integers(len(examples), size=_BATCH_SIZE)
            logits, backward = self.forward([examples[i] for i in batch_indices])
            gradients = backward(
                (sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
            )
            optimizer.step(gradients, scale=1 - step / n_steps)

    def forward(self, examples: Sequence[Example]) -> tuple[np.ndarray, Callable]:
        """Return the logits and a function that backpropagates their gradient to the parameters."""
        embedding, filters, filter_bias, dense, dense_bias, output, output_bias = (
            self.parameters
        )
        # One window ends at each character. NUL separators stop it from spanning two segments.
        segments = pa.array([segment for example in examples for segment in example])
        code_points, offsets = to_code_points(segments, "\0" * (_WIDTH - 1))
        symbols = np.pad(code_points.clip(max=_N_SYMBOLS - 1), (_WIDTH - 1, 0))
        windows = sliding_window_view(symbols, _WIDTH)
        inputs = embedding.take(windows, axis=0).reshape(len(code_points), -1)
        conv_out = np.maximum(inputs @ filters + filter_bias, 0)

        starts, lengths = offsets[:-1], np.diff(offsets)
        inv_lengths = (1 / lengths[:, None]).astype(conv_out.dtype)
        maxima = np.maximum.reduceat(conv_out, starts)
        means = np.add.reduceat(conv_out, starts) * inv_lengths
        pooled = np.hstack([maxima, means]).reshape(len(examples), -1)
        hidden = np.tanh(pooled @ dense + dense_bias)

        def backward(d_logits: np.ndarray) -> list[np.ndarray]:
            d_output = d_logits[:, None]
            d_hidden = d_output @ output.T * (1 - hidden**2)
            d_maxima, d_means = np.hsplit(
                (d_hidden @ dense.T).reshape(len(segments), -1), 2
            )
            is_max = conv_out == maxima.repeat(lengths, axis=0)
            d_maxima = d_maxima / np.add.reduceat(is_max, starts, dtype=conv_out.dtype)
            d_conv = is_max * d_maxima.repeat(lengths, 0) + (
                d_means * inv_lengths
            ).repeat(lengths, 0)
            d_conv *= conv_out > 0
            d_inputs = (d_conv @ filters.T).reshape(-1, _N_DIMENSIONS)
            symbol_ids = windows.ravel().astype(np.intp)
            gradients = [
                np.column_stack(
                    [np.bincount(symbol_ids, d, _N_SYMBOLS) for d in d_inputs.T]
                )
            ]
            for x, d_y in ((inputs, d_conv), (pooled, d_hidden), (hidden, d_output)):
                gradients += [x.T @ d_y, d_y.sum(axis=0)]
            return gradients

        return (hidden @ output + output_bias)[:, 0], backward
