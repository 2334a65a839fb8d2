"""Detects benchmark items in documents using sliding-window SimHash and exact verification.

Each item is fingerprinted with the largest predefined window size that fits it, so a few sizes
cover all items. Windows of half that size catch truncated or extended copies. Document windows of
the same sizes are looked up in a multi-index of the fingerprints. Each hit aligns an item with a
passage, and is verified by comparing their weighted shingles. A verbatim copy has Hamming distance
0 and is never missed. An item shorter than a shingle is treated as a single shingle, whose hash is
its fingerprint.

A hit cannot pass verification if too few benchmark shingles occur near its window, so such windows
are pruned before the lookup. This does not affect the results, and keeps the cost of scanning clean
text from growing with the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.llm.arrays import (
    bounded_slices,
    find,
    mix64,
    run_index_at,
    run_indices,
    concat_ranges,
)
from anaquel.llm.simhash import MAX_WINDOW, HammingIndex, BitVotes
from anaquel.llm.tasks import (
    Columns,
    annotate,
    share,
    temp_column_name,
    text_digest,
    whole_text,
)
from anaquel.llm.words import HashedWords, tokenize_segmented
from anaquel.operators.joins import lookup
from anaquel.operators.rows import union_by_name
from anaquel.scratch import pin, pin_measured, pin_table

_MATCH_DTYPE = np.dtype(
    [("row", int), ("item", int), ("missing", float), ("start", int), ("end", int)]
)
_LEAKS_SCHEMA = (
    "leaks array<struct<item_id long, start long, end long, similarity double>>"
)

# Window sizes grow geometrically by a factor of 1.25.
_WINDOW_SIZES = np.unique(np.minimum(1.25 ** np.arange(26), MAX_WINDOW).astype(int))

# Smaller windows give too many false positives, so use them only if the threshold requires it.
_SMALL_WINDOW = 9

_SHORT_WORD_BYTES = 4
_SHINGLES_PER_BATCH = 1 << 19
_MAX_FILTER_BITS = 24


@dataclass(frozen=True)
class OverlapCriteria:
    """Criteria for matching a passage to a benchmark item.

    A window's fingerprint must be within Hamming distance ``radius`` of one of the item's. The
    aligned passage, extended by ``slack`` words on each side, must contain at least ``threshold``
    of the item's total shingle weight. An item's windows overlap by half and start at most
    ``stride`` words apart; a stride of 1 indexes every window.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    slack: int = 8
    stride: int = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
    index_bytes: int = 12 << 20,
) -> DataFrame:
    """Add or replace a ``leaks`` column listing the benchmark items found in each document.

    Each leak has an item_id, the passage's start and end as zero-based word offsets, and its
    similarity. Each item is listed once, ordered by item_id; ties in similarity go to the first
    passage. Matching ignores case and punctuation. Shingles are weighted by their IDF over the
    benchmark, so a preamble shared between items does not cause false matches. Every verbatim copy
    of an item with at least one word is found, regardless of length; in scripts without spaces,
    each character is a word. Null texts and texts without words never match, in either input.
    Duplicate items count once, duplicate documents are preserved, and there are no leaks if either
    input is empty.

    The benchmark's (item_id, text) rows are broadcast in partitions of about ``index_bytes`` of
    text. With a single partition, the corpus is scanned once without a shuffle. Each additional
    partition takes another scan, and its matches are joined back to the corpus.
    """
    partitions = _PartitionedBenchmark(benchmark, criteria, index_bytes)

    def annotate_leaks(rows: DataFrame, part: int) -> DataFrame:
        index = share(docs.sparkSession, partitions.index(part))
        return annotate(
            rows, lambda texts: {"leaks": index.value.leaks(texts)}, _LEAKS_SCHEMA
        )

    if partitions.n_parts == 1:
        return annotate_leaks(docs, 0)
    digest_col = temp_column_name(docs, "digest")
    extra_col = temp_column_name(docs, "more")
    leak_cols = text_digest().alias(digest_col), F.explode("leaks").alias("leak")
    extra_leaks = union_by_name(
        pin_table(annotate_leaks(docs, n).select(*leak_cols))
        for n in range(1, partitions.n_parts)
    )
    extra_leaks = extra_leaks.groupBy(digest_col).agg(
        F.collect_set("leak").alias(extra_col)
    )
    joined = lookup(
        annotate_leaks(docs, 0).withColumn(digest_col, text_digest()),
        extra_leaks,
        digest_col,
    )
    leaks = F.sort_array(F.coalesce(F.concat("leaks", extra_col), "leaks"))
    return joined.withColumn("leaks", leaks).drop(digest_col, extra_col)


class BenchmarkIndex:
    """An index of benchmark item fingerprints, with shingle weights normalized per item."""

    def __init__(
        self,
        item_ids: pa.Array,
        texts: pa.Array,
        criteria: OverlapCriteria,
        weight_fn: Callable[[np.ndarray], np.ndarray],
    ):
        self._item_ids, self._overlap = item_ids, criteria
        words = tokenize_segmented(texts)
        self._lengths = words.counts
        shingles, offsets = words.shingles(criteria.shingle_words)
        items = run_indices(offsets)
        self._keys, unique_idx = np.unique(
            _salt_with_item(shingles, items), return_index=True
        )
        weights = weight_fn(shingles[unique_idx])
        self._shares = (
            weights / np.bincount(items[unique_idx], weights)[items[unique_idx]]
        )
        self._known = _ShingleLookup(shingles)
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, items[unique_idx], self._shares)

        self._short, self._windows = [], []
        for size in np.intersect1d(
            words.counts, np.arange(1, criteria.shingle_words + 1)
        ).tolist():
            short_items = np.flatnonzero(words.counts == size)
            fingerprints = words.windows(size)[words.offsets[short_items]]
            self._short.append((size, HammingIndex(fingerprints, 0), short_items))

        # Exclude each item's last word, since its SimHash vote can depend on the word after it.
        votes = _compute_simhash_votes(words)
        n_votes = (words.counts - 1) * (words.counts > criteria.shingle_words)
        partial_sizes = np.minimum(
            np.maximum(n_votes // 2, _SMALL_WINDOW), criteria.threshold * n_votes
        )
        sizes = np.append(_WINDOW_SIZES, 0)[
            run_index_at(_WINDOW_SIZES, np.array([n_votes, partial_sizes]))
        ]
        for size in np.unique(sizes[sizes > 0]).tolist():
            stride = max(min(criteria.stride, size // 2), 1)
            last_starts = n_votes - size
            n_windows = (1 - -last_starts // stride) * (sizes == size).any(axis=0)
            items = np.repeat(np.arange(len(texts)), n_windows)
            window_starts = np.minimum(
                stride * concat_ranges(np.zeros_like(n_windows), n_windows),
                last_starts[items],
            )
            fingerprints = votes.fingerprints(
                size, words.offsets[items] + window_starts
            )
            min_shingles = max(int(criteria.threshold / max_weights[items].max()), 1)
            reach = int(words.counts[items].max()) + criteria.slack
            index = HammingIndex(fingerprints, criteria.radius)
            self._windows.append(
                (size, index, items, window_starts, min_shingles, reach)
            )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, each with its best passage (the first on ties)."""
        words = tokenize_segmented(texts)
        shingles = words.windows(self._overlap.shingle_words)
        candidates = self._candidates(words, self._known.places(shingles))
        batches = bounded_slices(self._lengths[candidates[1]], _SHINGLES_PER_BATCH)
        matches = [
            self._verified(words, shingles, *candidates[:, batch]) for batch in batches
        ]
        matches = np.sort(
            np.concatenate(
                [np.zeros(0, _MATCH_DTYPE), *matches, *self._short_copies(words)]
            )
        )
        best = matches[
            np.unique(matches["row"] << 32 | matches["item"], return_index=True)[1]
        ]
        fields = {
            "start": best["start"],
            "end": best["end"],
            "similarity": 1 - best["missing"],
        }
        leaks = pa.record_batch(
            {"item_id": self._item_ids.take(best["item"]), **fields}
        )
        offsets = np.searchsorted(best["row"], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, leaks.to_struct_array())

    def _short_copies(self, words: HashedWords) -> Iterator[np.ndarray]:
        """Yield exact matches of the items that consist of a single shingle."""
        for size, index, items in self._short:
            for positions, entry_idx in index.search(words.windows(size)):
                rows = run_index_at(words.offsets, positions)
                starts = positions - words.offsets[rows]
                columns = [
                    rows,
                    items[entry_idx],
                    np.zeros(len(positions)),
                    starts,
                    starts + size,
                ]
                yield np.rec.fromarrays(columns, dtype=_MATCH_DTYPE)

    def _candidates(
        self, words: HashedWords, shingle_positions: np.ndarray
    ) -> np.ndarray:
        """Return distinct candidates as array columns of (text row, item, aligned start word)."""
        votes = _compute_simhash_votes(words)
        candidates = [np.zeros((3, 0), int)]
        for size, index, items, window_starts, min_shingles, reach in self._windows:
            query_positions = _surrounded(
                shingle_positions, min_shingles, reach, len(words.hashes) - size + 1
            )
            for query_idx, window_idx in index.search(
                votes.fingerprints(size, query_positions)
            ):
                positions = query_positions[query_idx]
                rows = run_index_at(words.offsets, positions)
                starts = positions - words.offsets[rows] - window_starts[window_idx]
                in_bounds = positions + size <= words.offsets[rows + 1]
                candidates.append(
                    np.array([rows, items[window_idx], starts])[:, in_bounds]
                )
        return np.unique(np.hstack(candidates), axis=1)

    def _verified(
        self, words: HashedWords, shingles: np.ndarray, rows, items, starts
    ) -> np.ndarray:
        """Return candidates that meet the threshold, trimmed to the span of their shared shingles."""
        criteria = self._overlap
        size = self._overlap.shingle_words
        passage_starts = np.maximum(starts - criteria.slack, 0)
        passage_ends = np.minimum(
            starts + self._lengths[items] + criteria.slack, words.counts[rows]
        )
        counts = np.maximum(passage_ends - passage_starts - size + 1, 0)
        passages = np.repeat(np.arange(len(rows)), counts)
        positions = concat_ranges(passage_starts, counts)
        passage_shingles = shingles[words.offsets[rows][passages] + positions]
        key_idx = find(self._keys, _salt_with_item(passage_shingles, items[passages]))
        shared_idx = np.flatnonzero(key_idx >= 0)
        unique_idx = np.unique(
            passages[shared_idx] << 32 | key_idx[shared_idx], return_index=True
        )[1]
        shared_idx = np.sort(shared_idx[unique_idx])
        passages = passages[shared_idx]
        positions = positions[shared_idx]

        similarity = np.bincount(
            passages, self._shares[key_idx[shared_idx]], len(rows)
        ).round(9)
        match_idx = np.flatnonzero(
            (similarity >= criteria.threshold) & (similarity > 0)
        )
        first = passages.searchsorted(match_idx)
        last = passages.searchsorted(match_idx, "right") - 1
        columns = [rows[match_idx], items[match_idx], 1 - similarity[match_idx]]
        return np.rec.fromarrays(
            [*columns, positions[first], positions[last] + size], dtype=_MATCH_DTYPE
        )


class _ShingleLookup:
    """A set of shingles with a bitmap prefilter on their low bits that rejects most non-members."""

    def __init__(self, shingles: np.ndarray):
        self._shingles = np.sort(shingles)
        self._occupied = np.zeros(
            1 << min(len(shingles).bit_length() + 4, _MAX_FILTER_BITS), bool
        )
        self._occupied[self._slots(shingles)] = True

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of the given shingles that are in the set, in ascending order."""
        candidate_idx = np.flatnonzero(self._occupied[self._slots(shingles)])
        return candidate_idx[find(self._shingles, shingles[candidate_idx]) >= 0]

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._occupied) - 1)


class _PartitionedBenchmark:
    """A benchmark of any size, hash-partitioned so it can be indexed one partition at a time."""

    def __init__(
        self, benchmark: DataFrame, criteria: OverlapCriteria, index_bytes: int
    ):
        def compute_shingles(texts: pa.Array) -> Columns:
            shingles, offsets = tokenize_segmented(texts).shingles(
                criteria.shingle_words
            )
            return {
                "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            }

        distinct_items = benchmark.select(
            F.col("item_id").cast("long"), whole_text()
        ).distinct()
        items, self._n_items, total_bytes = pin_measured(
            distinct_items, "count(*)", "sum(octet_length(text))"
        )
        self._overlap = criteria
        self.n_parts = (total_bytes or 0) // index_bytes + 1
        self._items = items.withColumn(
            "part", F.pmod(F.xxhash64("text"), F.lit(self.n_parts))
        )
        self._shared_shingles = pin(
            annotate(self._items, compute_shingles, "shingles array<long>")
            .selectExpr("part", "explode(array_distinct(shingles)) AS shingle")
            .groupBy("shingle")
            .agg(F.count("*").alias("n_items"), F.collect_set("part").alias("parts"))
            .filter("n_items > 1")
        )

    def index(self, part: int) -> BenchmarkIndex:
        items = (
            self._items.filter(F.col("part") == part)
            .drop("part")
            .toArrow()
            .sort_by("item_id")
        )
        shared_shingles = self._shared_shingles.filter(
            F.array_contains("parts", part)
        ).drop("parts")
        keys, counts = (
            column.to_numpy() for column in shared_shingles.toArrow().sort_by("shingle")
        )

        def compute_idf(shingles: np.ndarray) -> np.ndarray:
            doc_freq = np.append(counts, 1)[find(keys, shingles.view(np.int64))]
            return np.log(1 + self._n_items / doc_freq)

        return BenchmarkIndex(
            *(column.combine_chunks() for column in items), self._overlap, compute_idf
        )


def _compute_simhash_votes(words: HashedWords) -> BitVotes:
    """Compute SimHash votes from word hashes, replacing each short word with the bigram it starts.

    Short words are the most frequent in any language. As unigrams, they would make all fingerprints
    more alike and bring unrelated windows within the search radius.
    """
    return BitVotes(
        np.where(words.lengths <= _SHORT_WORD_BYTES, words.windows(2), words.hashes)
    )


def _surrounded(
    positions: np.ndarray, min_count: int, reach: int, end: int
) -> np.ndarray:
    """Return the indices below ``end`` with at least ``min_count`` positions within ``reach``.

    ``positions`` must be sorted in ascending order.
    """
    starts = np.maximum(positions[min_count - 1 :] - reach, 0)
    ends = np.minimum(positions[: len(starts)] + reach + 1, end)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return concat_ranges(starts, np.maximum(ends - starts, 0))


def _salt_with_item(shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
    return shingles ^ mix64(items.astype(np.uint64))
