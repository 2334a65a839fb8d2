"""Computes exact counts of all frequent phrases with the two-pass SON algorithm.

A phrase that meets the minimum support in the corpus must meet the proportional local support in at
least one shard (Savasere, Omiecinski and Navathe, "An Efficient Algorithm for Mining Association
Rules in Large Databases", 1995). The first pass therefore mines each shard at its local support,
and the second counts the union of those candidates across all shards.

A support of ten can only be split across a few shards, or every phrase would be locally frequent.
Each shard therefore spans many text blocks and is mined by many tasks, one per bucket of phrase
hashes. The candidate set grows with the corpus and is never broadcast: each block instead receives
a bitmap with one bit per hash it emitted. The second pass aggregates by phrase text, so a hash
collision only adds a false-positive candidate.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.llm.arrays import (
    to_binary_array,
    distinct_counts,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from anaquel.llm.phrases import Phrases
from anaquel.llm.tasks import Columns, map_batches, map_groups, n_partitions, whole_text
from anaquel.scratch import pin_table

BLOCK_BYTES = 4 << 20

# Each bucket is sized to hold the phrases from this many bytes of text.
_BUCKET_BYTES = 24 << 20

_BLOCKS_SCHEMA = "lang string, size long, text binary"
_HASHES_SCHEMA = "block long, shard int, bucket int, hashes binary, counts binary"
_CANDIDATE_FLAGS_SCHEMA = "block long, bucket int, is_candidate binary"
_PHRASE_COUNTS_SCHEMA = "lang string, bucket int, phrases binary, counts binary"


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    n_shards: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (lang, phrase, count) for phrases with at least ``min_count`` occurrences in a language.

    Texts are lowercased (A-Z only), split into segments on ``.,;:!?`` and line breaks, and then
    tokenized on spaces and tabs. A phrase is up to ``max_words`` consecutive words of a segment,
    joined by spaces; overlapping occurrences are all counted. The count of the empty phrase is the
    language's total word count.

    A null lang becomes 'und', and a null or empty text has no words. Duplicate rows are counted
    each time, other columns are ignored, and empty input gives an empty result. A text larger than
    ``block_bytes`` is not split across blocks.
    """
    if min(min_count, max_words, n_shards) < 1:
        raise ValueError("min_count, max_words and n_shards must be positive")
    blocks = pin_table(_build_text_blocks(docs, n_shards, block_bytes))
    shard_sizes = dict(blocks.groupBy("shard").agg(F.sum("size")).collect())
    n_buckets = max(sum(shard_sizes.values()) // _BUCKET_BYTES, n_partitions(docs))
    miner = PhraseMiner(
        compute_local_supports(shard_sizes, min_count), max_words, n_buckets
    )

    phrase_hashes = map_batches(blocks, miner.hashed, _HASHES_SCHEMA)
    candidate_flags = map_groups(
        phrase_hashes, ["bucket"], miner.mined, _CANDIDATE_FLAGS_SCHEMA
    )
    partial_counts = map_groups(
        blocks, ["block"], miner.tallied, _PHRASE_COUNTS_SCHEMA, beside=candidate_flags
    )
    schema = "lang string, phrase string, count long"
    return map_groups(
        partial_counts, ["lang", "bucket"], lambda t: _totals(t, min_count), schema
    )


def compute_local_supports(
    shard_sizes: Mapping[int, int], min_count: int
) -> dict[int, int]:
    """Return each shard's local support threshold, proportional to its size.

    A phrase that is below the threshold in every shard is below ``min_count`` overall.
    """
    return {
        shard: -(-min_count * size // sum(shard_sizes.values()))
        for shard, size in shard_sizes.items()
    }


@dataclass(frozen=True)
class PhraseMiner:
    """Per-task logic for the two SON passes."""

    supports: Mapping[int, int]
    max_words: int
    n_buckets: int

    def hashed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield 32-bit phrase hashes per block and bucket, with counts capped at local support."""
        for block in (block for batch in batches for block in batch.to_pylist()):
            yield self._hashed_block(block)

    def mined(self, bucket: pa.Table) -> Columns:
        """Return per-block bitmaps flagging the bucket's hashes that are frequent in any shard."""
        hash_bytes, offsets = get_bytes_and_offsets(bucket["hashes"].combine_chunks())
        hashes, offsets = hash_bytes.view(np.uint32), offsets // 4
        counts = get_bytes_and_offsets(bucket["counts"].combine_chunks())[0].view(
            self._count_type
        )
        shards = np.repeat(bucket["shard"].to_numpy(), np.diff(offsets))
        candidates = []
        for shard, support in self.supports.items():
            occurrences = np.repeat(hashes[shards == shard], counts[shards == shard])
            distinct_hashes, n_occurrences = distinct_counts(occurrences)
            candidates.append(distinct_hashes[n_occurrences >= support])
        is_candidate = np.asarray(
            pc.is_in(pa.array(hashes), pa.array(np.concatenate(candidates)))
        )
        bitmaps = [
            np.packbits(is_candidate[start:end]).tobytes()
            for start, end in pairwise(offsets)
        ]
        return {
            "block": bucket["block"],
            "bucket": bucket["bucket"],
            "is_candidate": bitmaps,
        }

    def tallied(self, blocks: pa.Table, candidate_flags: pa.Table) -> Columns:
        """Return the text and exact counts of one block's candidate phrases, grouped by bucket."""
        (block,) = blocks.to_pylist()
        phrases, order, buckets, offsets = self._dealt(block)
        bitmaps = candidate_flags.sort_by("bucket")["is_candidate"].to_pylist()
        partial_counts = {"lang": [], "bucket": [], "phrases": [], "counts": []}
        for bucket, (start, end), bitmap in zip(
            buckets, pairwise(offsets), bitmaps, strict=True
        ):
            is_candidate = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=end - start
            )
            if len(candidate_idx := order[start:end][is_candidate.view(bool)]):
                lines = pc.binary_join_element_wise(
                    phrases.spelled(candidate_idx), b"", b"\n"
                )
                partial_counts["lang"].append(block["lang"])
                partial_counts["bucket"].append(bucket)
                partial_counts["phrases"].append(
                    zstandard.compress(get_bytes_and_offsets(lines)[0])
                )
                partial_counts["counts"].append(
                    zstandard.compress(phrases.counts[candidate_idx])
                )
        return partial_counts

    def _hashed_block(self, block: dict) -> Columns:
        phrases, order, buckets, offsets = self._dealt(block)
        counts = np.minimum(phrases.counts, self.supports[block["shard"]])
        return {
            "block": np.full(len(buckets), block["block"]),
            "shard": np.full(len(buckets), block["shard"]),
            "bucket": buckets,
            "hashes": to_binary_array(phrases.hashes.astype(np.uint32)[order], offsets),
            "counts": to_binary_array(counts.astype(self._count_type)[order], offsets),
        }

    def _dealt(self, block: dict) -> tuple[Phrases, np.ndarray, list[int], np.ndarray]:
        """Bucket a block's phrases by hash; return (phrases, order, non-empty buckets, offsets)."""
        phrases = Phrases(
            zstandard.decompress(block["text"]), block["seed"], self.max_words
        )
        buckets = (phrases.hashes >> np.uint64(32)) * np.uint64(
            self.n_buckets
        ) >> np.uint64(32)
        buckets = buckets.astype(np.min_scalar_type(self.n_buckets))
        bucket_ids, sizes = distinct_counts(buckets)
        return (
            phrases,
            buckets.argsort(kind="stable"),
            bucket_ids.tolist(),
            lengths_to_offsets(sizes),
        )

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.supports.values()))


def _build_text_blocks(docs: DataFrame, n_shards: int, block_bytes: int) -> DataFrame:
    """Pack each partition's texts into newline-delimited, single-language blocks and assign shards."""

    def compress_block(lang: str, text: bytearray) -> Columns:
        return {"lang": [lang], "size": [len(text)], "text": [zstandard.compress(text)]}

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_lang, buffer = None, bytearray()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if buffer and (
                    lang != current_lang or len(buffer) + len(text) > block_bytes
                ):
                    yield compress_block(current_lang, buffer)
                    buffer = bytearray()
                current_lang = lang
                buffer += text + b"\n"
        if buffer:
            yield compress_block(current_lang, buffer)

    lang = F.when(F.isnull("lang"), "und").otherwise(whole_text("lang")).alias("lang")
    texts = docs.select(lang, whole_text().cast("binary").alias("text"))
    return map_batches(
        texts.sortWithinPartitions("lang"), pack_blocks, _BLOCKS_SCHEMA
    ).selectExpr(
        "*",
        "xxhash64(lang) AS seed",
        "monotonically_increasing_id() AS block",
        f"int((shiftright(block, 33) + block % {1 << 33}) % {n_shards}) AS shard",
    )


def _totals(partial_counts: pa.Table, min_count: int) -> Columns:
    """Sum per-block candidate counts for one language and bucket, and filter by ``min_count``."""
    lines, counts = (
        b"".join(map(zstandard.decompress, partial_counts[name].to_pylist()))
        for name in ("phrases", "counts")
    )
    encoded = (
        pc.split_pattern(pa.array([lines]), b"\n").flatten()[:-1].dictionary_encode()
    )
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        totals,
        encoded.indices.to_numpy(),
        np.frombuffer(counts, np.int32).astype(np.int64),
    )
    frequent_idx = np.flatnonzero(totals >= min_count)
    return {
        "lang": pa.repeat(partial_counts["lang"][0], len(frequent_idx)),
        "phrase": encoded.dictionary.take(frequent_idx).cast(pa.string()),
        "count": totals[frequent_idx],
    }
