"""Extracts a compact, dense vector of language-agnostic style features from text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from anaquel.llm.arrays import distinct_counts, run_indices
from anaquel.llm.words import to_code_points, tokenize_unicode

# Character classes: these groups, then lowercase or caseless letters, capitals, digits and the rest.
_PUNCTUATION = (
    " \t\xa0",
    "\n\r",
    ".?…。",
    ",;:，、",
    "!",
    "'\"()[]-‘’“”«»–—",
    "|/\\<>{}=_",
)
_LETTER, _CAPITAL, _DIGIT, _SYMBOL, _N_KINDS = range(
    len(_PUNCTUATION), len(_PUNCTUATION) + 5
)

_N_WORD_LENGTHS = 16
_N_WORD_BUCKETS = 64
_REPEAT_SIZES = (1, 2, 5)

# Vocabulary features are much noisier than style features, so they are down-weighted.
_VOCABULARY_WEIGHT = 0.25

N_FEATURES = _N_KINDS**2 + _N_WORD_LENGTHS + _N_WORD_BUCKETS + len(_REPEAT_SIZES) + 2


def _classify_char(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LETTER
    default_class = _DIGIT if character.isdigit() else _SYMBOL
    return next(
        (i for i, members in enumerate(_PUNCTUATION) if character in members),
        default_class,
    )


# Lookups are clipped to the last entry, the first kana, so all higher code points count as letters.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(0x3042)], np.uint8
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, all zeros for a text without words.

    Features are the square roots of the relative frequencies of character class bigrams, word
    lengths, word hash buckets, consecutive duplicate words and repeated word n-grams.
    """
    code_points, offsets = to_code_points(texts, "\n")
    char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
    class_bigrams = np.roll(char_classes, 1) * np.uint8(_N_KINDS) + char_classes
    words = tokenize_unicode(texts)
    lengths = np.minimum(words.lengths, _N_WORD_LENGTHS) - 1
    buckets = (words.hashes % np.uint64(_N_WORD_BUCKETS)).astype(np.intp)
    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    frequencies = [
        _shares(class_bigrams, offsets, _N_KINDS**2),
        _shares(lengths, words.offsets, _N_WORD_LENGTHS),
        _shares(buckets, words.offsets, _N_WORD_BUCKETS) * _VOCABULARY_WEIGHT**2,
        _shares(repeats_previous, words.offsets, 2),
        *(
            _repetition_ratio(words.windows(size), words.offsets)
            for size in _REPEAT_SIZES
        ),
    ]
    return np.sqrt(
        np.column_stack(frequencies) * (words.counts > 0)[:, None], dtype=np.float32
    )


def _shares(values: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + values
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
        -1, n_bins
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _repetition_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    distinct_keys, _ = distinct_counts(
        run_indices(offsets) << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    return (
        sizes - np.bincount(distinct_keys >> 40, minlength=len(sizes))
    ) / np.maximum(sizes, 1)
