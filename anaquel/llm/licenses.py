"""Finds licence names and notices through a positional index of their rarest words.

Only a template's highest-IDF words are indexed, just enough that every valid match must contain at
least one. When a text contains one, its postings give a candidate start position for each template.
The remaining words are then checked at their relative positions, and key phrases are verified last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from anaquel.llm.arrays import distinct_counts, find, run_index_at, concat_ranges
from anaquel.llm.license_templates import TEMPLATES, LicenseTemplate
from anaquel.llm.tasks import Columns, annotate, share
from anaquel.llm.words import HashedWords, tokenize_ascii

_MATCH_DTYPE = np.dtype(
    [("row", int), ("start", int), ("template", int), ("end", int), ("score", float)]
)

_SCAN_SCHEMA = """n_words long,
    matches array<struct<label string, template int, start long, end long, score double>>"""

_FILTER_MASK = np.uint64(0xFFFF)
_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class _Pattern:
    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[np.ndarray]
    slack: int
    min_score: float

    def rare_places(self) -> np.ndarray:
        """Return the positions of just enough rarest words to exceed weight ``1 - min_score``."""
        rarest_first = np.argsort(-self.weights, kind="stable")
        cum_weights = self.weights[rarest_first].cumsum()
        return rarest_first[
            : np.searchsorted(cum_weights, 1 - self.min_score, side="right") + 1
        ]

    def matches(
        self, words: HashedWords, rows: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the template's matches among the candidate (row, start) positions."""
        positions = starts[:, None] + np.arange(
            -self.slack, len(self.words) + self.slack
        )
        in_bounds = (positions >= 0) & (positions < words.counts[rows, None])
        passages = (
            words.hashes.take(positions + words.offsets[rows, None], mode="clip")
            * in_bounds
        )
        shifted = sliding_window_view(passages, len(self.words), axis=1)
        scores = 1 - (~(shifted == self.words).any(axis=1) * self.weights).sum(axis=1)
        is_match = scores >= self.min_score
        for phrase in self.key_phrases:
            windows = sliding_window_view(passages, len(phrase), axis=1)
            is_match &= (windows == phrase).all(axis=2).any(axis=1)
        candidates = np.zeros(len(rows), _MATCH_DTYPE)
        candidates["row"], candidates["start"], candidates["score"] = (
            rows,
            starts.clip(0),
            scores,
        )
        candidates["end"] = np.minimum(starts + len(self.words), words.counts[rows])
        return candidates[is_match]

    def one_per_passage(self, matches: np.ndarray) -> np.ndarray:
        """Deduplicate matches whose starts overlap within the slack, keeping the first top score."""
        has_gap = np.diff(matches["start"], prepend=0) > 2 * self.slack
        passage_ids = np.cumsum(has_gap | (np.diff(matches["row"], prepend=0) > 0))
        best_first = np.lexsort([-matches["score"], passage_ids])
        return matches[best_first[np.unique(passage_ids, return_index=True)[1]]]


class LicenseIndex:
    """Inverted index from rare words to (template, position) postings.

    A notice matches if words totalling at least ``min_score`` of its IDF weight occur within
    ``slack`` words of their expected positions. IDF is computed over the templates, so each text's
    result is independent of other texts.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_score: float = 0.8,
        slack: int = 4,
    ):
        self._labels = pa.array([template.label for template in templates])
        self._cited = {
            template_id: np.array(
                [other.label in template.cites for other in templates]
            )
            for template_id, template in enumerate(templates)
            if template.cites
        }
        template_words = [_hash_words(template.text) for template in templates]
        vocabulary, doc_freqs = distinct_counts(
            np.concatenate(list(map(np.unique, template_words)))
        )
        idf = np.log(1 + len(templates) / doc_freqs)
        self._patterns, postings = [], []
        for template_id, (template, words) in enumerate(zip(templates, template_words)):
            weights = idf[find(vocabulary, words)]
            phrases = list(map(_hash_words, template.key_phrases))
            tolerance = (slack, min_score) if phrases else (0, 1.0)
            pattern = _Pattern(words, weights / weights.sum(), phrases, *tolerance)
            postings += [
                (words[pos], template_id, pos) for pos in pattern.rare_places()
            ]
            self._patterns.append(pattern)
        self._words, self._templates, self._places = map(
            np.array, zip(*sorted(postings))
        )
        self._maybe_rare = np.zeros(_FILTER_MASK + 1, bool)
        self._maybe_rare[self._words & _FILTER_MASK] = True

    def scan(self, texts: pa.Array) -> Columns:
        words = tokenize_ascii(texts)
        matches = np.sort(
            np.concatenate([np.zeros(0, _MATCH_DTYPE), *self._matches(words)])
        )
        matches = matches[~self._are_citations(matches, words)]
        fields = {name: matches[name] for name in ("template", "start", "end", "score")}
        match_batch = pa.record_batch(
            {"label": self._labels.take(matches["template"]), **fields}
        )
        offsets = np.searchsorted(matches["row"], np.arange(len(texts) + 1))
        return {
            "n_words": words.counts,
            "matches": pa.ListArray.from_arrays(offsets, match_batch.to_struct_array()),
        }

    def _matches(self, words: HashedWords) -> Iterator[np.ndarray]:
        hits = np.flatnonzero(self._maybe_rare[words.hashes & _FILTER_MASK])
        left, right = (
            self._words.searchsorted(words.hashes[hits], s) for s in ("left", "right")
        )
        postings, hits = concat_ranges(left, right - left), np.repeat(
            hits, right - left
        )
        rows = run_index_at(words.offsets, hits)
        candidates = np.column_stack(
            [rows, hits - words.offsets[rows] - self._places[postings]]
        )
        for template_id in np.unique(self._templates[postings]):
            pattern = self._patterns[template_id]
            starts = np.unique(
                candidates[self._templates[postings] == template_id], axis=0
            )
            batches = np.array_split(
                starts, len(starts) * len(pattern.words) // _CELLS_PER_BATCH + 1
            )
            matches = np.concatenate(
                [pattern.matches(words, *batch.T) for batch in batches]
            )
            matches["template"] = template_id
            yield pattern.one_per_passage(matches)

    def _are_citations(self, matches: np.ndarray, words: HashedWords) -> np.ndarray:
        """Flag the sorted matches that start inside a passage that only cites their licence."""
        starts, ends = (
            words.offsets[matches["row"]] + matches[field] for field in ("start", "end")
        )
        is_citation = np.zeros(len(matches), bool)
        for template_id, is_cited in self._cited.items():
            is_citing = matches["template"] == template_id
            n_started, n_ended = (
                bounds[is_citing].searchsorted(starts, "right")
                for bounds in (starts, ends)
            )
            is_citation |= is_cited[matches["template"]] & (n_started > n_ended)
        return is_citation


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Add or replace the n_words and matches columns, without a shuffle.

    Each match has a label, a template index, zero-based start and end word offsets, and the
    fraction of the template's weight that matched. Matches are ordered by start, then template, and
    may overlap. Texts are tokenized with :func:`tokenize_ascii`; a null or empty text has no words.
    Texts are never truncated, duplicate rows are preserved, and empty input produces empty output.
    Licence names cited within another licence's own text are excluded.
    """
    broadcast_index = share(docs.sparkSession, index or LicenseIndex())
    return annotate(docs, lambda texts: broadcast_index.value.scan(texts), _SCAN_SCHEMA)


def _hash_words(text: str) -> np.ndarray:
    return tokenize_ascii(pa.array([text])).hashes
