"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.llm.arrays import distinct_counts
from anaquel.llm.tasks import (
    MAX_SHARED_BYTES,
    SLICE_BYTES,
    Columns,
    annotate,
    map_batches,
    share,
    text_slices,
    whole_text,
)
from anaquel.llm.words import to_code_points

UNDETERMINED = "und"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercase character n-grams of length 1 to ``order`` into ``2**bits`` buckets."""

    order: int = 3
    bits: int = 17

    def counts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of the sparse text-by-bucket matrix as (row, bucket, count), sorted by row.

        Digits and ASCII punctuation carry no language signal and are treated as spaces.
        """
        code_points, offsets = to_code_points(pc.utf8_lower(texts), " " * self.order)
        dtype = np.min_scalar_type(len(texts) << self.bits)
        row_keys = np.arange(len(texts), dtype=dtype) << self.bits
        overlap = self.order - 1
        code_points = np.concatenate(
            [np.full(overlap, _SPACE, code_points.dtype), code_points]
        )
        for start in range(0, offsets[-1], SLICE_BYTES):
            chars = code_points[start : start + SLICE_BYTES + overlap]
            is_blank = (chars < 128) & (chars - np.uint32(ord("a")) >= 26)
            chars = np.where(is_blank, np.uint32(_SPACE), chars)
            rows = np.repeat(
                row_keys, np.diff(offsets.clip(start, start + SLICE_BYTES))
            )
            hashes, all_blank, keys = np.uint32(0), True, []
            for shift in range(overlap, -1, -1):
                hashes = (
                    hashes ^ hashes >> 15 ^ chars[shift:][: len(rows)]
                ) * _HASH_MULTIPLIER
                all_blank = all_blank & is_blank[shift:][: len(rows)]
                keys.append((rows | hashes >> (32 - self.bits))[~all_blank])
            cells, counts = distinct_counts(np.concatenate(keys))
            yield cells >> self.bits, cells & ((1 << self.bits) - 1), counts


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by bucket and language. Buckets unseen in training are all 0."""

    ngrams: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        n_total, n_known = np.zeros((2, len(texts)))
        for rows, buckets, counts in self.ngrams.counts(texts):
            terms = self.log_probabilities.take(buckets, axis=0) * counts[:, None]
            unique_rows, row_starts = np.unique(rows, return_index=True)
            log_likelihoods[unique_rows] += np.add.reduceat(terms, row_starts)
            n_total[unique_rows] += np.add.reduceat(counts, row_starts)
            n_known[unique_rows] += np.add.reduceat(
                counts * (terms[:, 0] != 0), row_starts
            )
        # Each n-gram order covers the whole text, so an unscaled sum would overstate the evidence.
        logits = self.log_priors + log_likelihoods / self.ngrams.order
        posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([UNDETERMINED, *self.languages])
        return {
            "lang_pred": labels.take((logits.argmax(axis=1) + 1) * has_letter),
            "score": posterior * n_known / np.maximum(n_total, 1) * has_letter,
        }


def train_language_model(
    labelled: DataFrame, ngrams: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the n-gram counts of all rows with a non-null ``lang``, including duplicates.

    Each task emits only its totals, so the data shuffled and collected is bounded by languages
    times buckets. If there are no labelled rows, the model has no languages.
    """
    labelled = labelled.select(F.col("lang").cast("string"), whole_text()).dropna(
        subset="lang"
    )
    n_buckets = 1 << ngrams.bits
    max_languages = MAX_SHARED_BYTES // (8 * n_buckets)
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"at most {max_languages} languages fit a model of {n_buckets} buckets"
        )
    languages = tuple(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(n_buckets * len(languages), np.int64)
        for batch in batches:
            labels = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            ).to_numpy()
            for text_slice in text_slices(batch["text"]):
                for rows, buckets, counts in ngrams.counts(batch["text"][text_slice]):
                    np.add.at(
                        totals,
                        buckets * len(languages) + labels[text_slice][rows],
                        counts,
                    )
        cells = np.flatnonzero(totals)
        yield {"cell": cells, "n": totals[cells]}

    summed = (
        map_batches(labelled, count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((n_buckets, len(languages)))
    counts.flat[summed[0].to_numpy()] = summed[1].to_numpy()
    is_known = counts.any(axis=1)
    smoothed = counts[is_known] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[is_known] = np.log(smoothed / smoothed.sum(axis=0))
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(ngrams, languages, np.log(priors), log_probabilities)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the lang_pred and score columns, based only on each row's text.

    score is the posterior of lang_pred times the fraction of the text's n-grams seen in training,
    so an unknown script scores low. Ties are broken alphabetically. The result is ``und`` with score
    0 if the text is null or has no letters, or if the model has no languages. Texts are never
    truncated, duplicate rows are preserved, and empty input produces empty output.
    """
    broadcast_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return annotate(docs, lambda texts: broadcast_model.value.predict(texts), schema)
