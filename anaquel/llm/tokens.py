"""Tokenize text with a ``tokenizers`` vocabulary file, caching the ids of each distinct word."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from anaquel.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    run_index_at,
    concat_ranges,
)
from anaquel.llm.tasks import SLICE_BYTES, text_slices

# Target bytes of text per call to :meth:`TokenEncoder.encode`.
ENCODE_BYTES = 8 << 20

_MAX_REMEMBERED_BYTES = 8 << 20
_WORDS_PER_STRING = 128
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# NUL and its representation in a byte-level vocabulary.
_SEPARATOR, _SEPARATOR_TOKEN = "\0", "Ā"

# Byte classes. All non-ASCII whitespace starts with one of the four _MAYBE_SPACE lead bytes.
_SPACE, _SYMBOL, _ALPHANUMERIC, _OTHER, _MAYBE_SPACE = range(5)


def _classify_byte(byte: int) -> int:
    if byte > 127:
        return _MAYBE_SPACE if byte in (0xC2, 0xE1, 0xE2, 0xE3) else _OTHER
    return _ALPHANUMERIC if chr(byte).isalnum() else _SYMBOL if byte > 32 else _SPACE


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class TokenEncoder:
    """Caching encoder that matches ``tokenizers`` output on full texts, adding no special tokens.

    Byte-level BPE never merges across pre-tokenization boundaries, so texts are split there and
    only uncached pieces are sent to the tokenizer. A text containing a literal special token is
    encoded unsplit, so the literal maps to that token's id. With any other kind of vocabulary, all
    texts are encoded unsplit. The default vocabulary is loaded from the directory set in the
    ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._special = [token.content for token in added_tokens.values()]
        self._merger = None
        if _is_gpt2_compatible(json.loads(self._tokenizer.to_str())):
            self._merger = Tokenizer(self._tokenizer.model)
            self._merger.pre_tokenizer = ByteLevel(
                add_prefix_space=False, use_regex=False
            )
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, ending each text with ``end_id`` if set."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = (
            self._encode_pieces(texts) if self._merger else self._encode_whole(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(
        self, texts: pa.Array, tokenizer: Tokenizer | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        encode = (tokenizer or self._tokenizer).encode_batch_fast
        ids, lengths = [np.empty(0, self.dtype)], []
        # Use small slices: tokenizer output takes about 50 times as much memory as the input text.
        for row_slice in text_slices(texts, limit=SLICE_BYTES // 4):
            id_lists = [
                encoding.ids
                for encoding in encode(
                    texts[row_slice].to_pylist(), add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), self.dtype))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode single words using only BPE merges. Joining many into one string is 3x as fast."""
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_STRING), len(words))
        joined_words = pc.binary_join(
            pa.ListArray.from_arrays(bounds, words), _SEPARATOR
        )
        ids, offsets = self._encode_whole(joined_words, self._merger)
        separator_id = self._merger.token_to_id(_SEPARATOR_TOKEN)
        ends = np.flatnonzero(np.insert(ids, offsets[1:], separator_id) == separator_id)
        return ids[ids != separator_id], np.append(0, ends - np.arange(len(ends)))

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        split_points = _find_safe_split_points(data, offsets)
        for token in self._special:
            if (
                has_special_token := np.asarray(
                    pc.match_substring_regex(texts, re.escape(token))
                )
            ).any():
                row_indices = run_index_at(offsets[:-1], split_points)
                split_points = np.union1d(
                    split_points[~has_special_token[row_indices]], offsets
                )
        cache_indices = self._remember(to_binary_array(data, split_points))
        piece_offsets = np.searchsorted(split_points, offsets)
        ids, counts = [np.empty(0, self.dtype)], []
        for row_slice in text_slices(texts):
            bounds = piece_offsets[row_slice.start : row_slice.stop + 1]
            batch_indices = cache_indices[bounds[0] : bounds[-1]]
            starts, lengths = self._spans.take(batch_indices, axis=0).T
            ids.append(self._ids[concat_ranges(starts, lengths)])
            counts.extend(np.diff(lengths_to_offsets(lengths)[bounds - bounds[0]]))
        return np.concatenate(ids), lengths_to_offsets(counts)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any new pieces."""
        if self._pieces.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._pieces)
        dict_encoded = (
            pa.chunked_array([self._pieces, pieces])
            .dictionary_encode()
            .combine_chunks()
        )
        new_pieces = dict_encoded.dictionary[n_cached:].cast(pa.string())
        is_word = pc.match_substring_regex(new_pieces, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        spans = np.empty((len(new_pieces), 2), np.int32)
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_whole),
        ):
            ids, offsets = encode(new_pieces.filter(mask))
            spans[mask] = np.column_stack(
                [len(self._ids) + offsets[:-1], np.diff(offsets)]
            )
            self._ids = np.concatenate([self._ids, ids])
        self._pieces, self._spans = dict_encoded.dictionary, np.concatenate(
            [self._spans, spans]
        )
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._spans = np.empty(0, self.dtype), np.empty((0, 2), np.int32)


def _is_gpt2_compatible(config: dict) -> bool:
    """Return whether the tokenizer uses GPT-2 pre-tokenization and plain BPE that never merges NUL."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not any([pre_tokenizer["add_prefix_space"], config["normalizer"]])
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in config["added_tokens"])
        and [token for token in model["vocab"] if _SEPARATOR_TOKEN in token]
        == [_SEPARATOR_TOKEN]
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the GPT-2 pre-tokenizer splits regardless of context.

    These occur at text boundaries, between an ASCII alphanumeric and a following non-alphanumeric
    ASCII character, and before a space that is followed by a visible character.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_visible = np.append(
        (byte_classes != _SPACE) & (byte_classes != _MAYBE_SPACE), False
    )
    is_visible[offsets] = False
    is_split_point = np.append((data == ord(" ")) & is_visible[1:], False)
    is_split_point[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
        byte_classes[1:] <= _SYMBOL
    )
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
