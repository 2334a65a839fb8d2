"""Group rare spelling variants in a corpus under frequent words at edit distance 1.

Words of length L and L + 1 share a frequency-vector trie. An oversized trie is partitioned by edit
position: an edit in the first half requires identical second halves, and vice versa. Splitting
repeats until every trie is small, so common stems and large sets of anagrams cannot cause task
skew, and each pair belongs to exactly one trie.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.llm.frequency_trie import FrequencyTries
from anaquel.llm.tasks import Columns, map_groups, n_partitions, whole_text
from anaquel.llm.words import to_code_points
from anaquel.operators.graph import find_roots
from anaquel.operators.joins import lookup
from anaquel.operators.rows import union_by_name
from anaquel.scratch import pin_measured, pin_table

MAX_TRIE_WORDS = 8192

_WORDS_PER_BATCH = 20_000

# A trie covers pairs whose shorter word has this length and whose first mismatch is in [first, last].
_TRIE_KEY_EXPR = (
    "xxhash64(length, first, last, left(word, first), right(word, length - last - 1))"
)
_SPLIT_RANGE_EXPR = """stack(2, first, shiftright(first + last, 1), shiftright(first + last, 1) + 1, last)
    AS (first, last)"""


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return one (doc_id, word) row per maximal run of A-Z, a-z and U+00C0 to U+00FF.

    Only A-Z is lowercased, and texts are not truncated. Null and empty texts produce no rows.
    Input rows are not deduplicated.
    """
    pattern = F.lit(rf"[A-Za-z\xC0-\xFF]{{{max(min_length, 1)},}}+")
    # With a plain explode, Spark would first filter out texts with no match, running the regex twice.
    matches = F.explode_outer(F.regexp_extract_all(whole_text(), pattern, 0)).alias(
        "word"
    )
    # translate is slow, so only use it where lower could also change non-ASCII letters.
    lowercased = F.when(F.octet_length("word") == F.length("word"), F.lower("word"))
    lowercased = lowercased.otherwise(
        F.translate("word", ascii_uppercase, ascii_lowercase)
    )
    return (
        docs.select("doc_id", matches)
        .dropna(subset="word")
        .withColumn("word", lowercased)
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return (word, n) counts for non-null words that meet ``min_length`` and ``min_count``."""
    # A filter before the count would be pushed down and evaluate the word expression twice.
    n = F.count_if(F.length("word") >= min_length).alias("n")
    return occurrences.groupBy("word").agg(n).filter(F.col("n") >= max(min_count, 1))


def group_variants(
    counts: DataFrame, min_ratio: float = 2, max_trie_words: int = MAX_TRIE_WORDS
) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for each word in the (word, n) ``counts``.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    ``n_near`` is the number of neighbours. ``form`` is the most frequent neighbour, with ties
    broken by code point order, and ``form_n`` is its count. Both are null unless
    ``form_n >= min_ratio * n``. ``root`` is the end of the chain of ``form`` links, or the word
    itself if it has no form.

    Counts for duplicate words are summed. Null words, empty words and rows without a positive n
    are dropped. Words may have any length, other columns are ignored, and empty input produces an
    empty result.
    """
    if min_ratio <= 1:
        raise ValueError(f"forms could run in a circle with a ratio of {min_ratio}")
    valid_counts = counts.select(whole_text("word"), F.col("n").cast("long")).filter(
        "word > '' AND n > 0"
    )
    words, n_words = pin_measured(
        valid_counts.groupBy("word").agg(F.sum("n").alias("n")),
        "count(*)",
        using=pin_table,
    )
    n_buckets = max(n_words // _WORDS_PER_BATCH, 2 * n_partitions(words))
    entries = _build_trie_entries(words, max_trie_words).withColumn(
        "lot", F.pmod("trie", F.lit(n_buckets))
    )
    schema = "word string, n_near long, best string, best_n long"
    partial_stats = map_groups(entries, ["lot"], _summarize_neighbours, schema)
    neighbour_stats = (
        union_by_name([words, partial_stats])
        .groupBy("word")
        .agg(
            F.expr("max(n) AS n"),
            F.expr("coalesce(sum(n_near), 0) AS n_near"),
            F.expr("min(IF(best IS NULL, NULL, struct(-best_n, best))).best AS best"),
            F.expr("max(best_n) AS best_n"),
        )
    )
    has_form = F.col("best_n") >= F.col("n") * min_ratio
    form_cols = {
        "form": F.when(has_form, F.col("best")),
        "form_n": F.when(has_form, F.col("best_n")),
    }
    words_with_forms = pin_table(
        neighbour_stats.withColumns(form_cols).drop("best", "best_n")
    )
    edges = words_with_forms.filter("form IS NOT NULL").selectExpr(
        "word AS node", "form AS target"
    )
    roots = find_roots(edges).selectExpr("node AS word", "end")
    return words_with_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(end, word) AS root", "n", "n_near", "form_n"
    )


def _build_trie_entries(words: DataFrame, max_trie_words: int) -> DataFrame:
    """Return one row per (word, trie) assignment, splitting oversized tries."""
    entries = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS length"
    )
    entries = entries.selectExpr("*", "0 AS first", "length AS last")
    finalized = []
    while True:
        entries = entries.withColumn("trie", F.expr(_TRIE_KEY_EXPR))
        # A trie that covers a single edit position is already bounded by the alphabet size.
        trie_sizes = entries.filter("first < last").groupBy("trie").count()
        oversized = trie_sizes.filter(F.col("count") > max_trie_words).select("trie")
        oversized, n_oversized = pin_measured(oversized, "count(*)", using=pin_table)
        if not n_oversized:
            return union_by_name([*finalized, entries])
        finalized.append(lookup(entries, oversized, "trie", "left_anti"))
        entries = pin_table(
            lookup(entries, oversized, "trie", "left_semi").drop("trie")
        )
        entries = entries.selectExpr("word", "n", "length", _SPLIT_RANGE_EXPR)


def _summarize_neighbours(entries: pa.Table) -> Columns:
    """Return each entry's neighbour count and most frequent neighbour within its trie.

    Entries without neighbours are omitted. Pairs are aggregated incrementally and not retained.
    """
    entries = entries.sort_by([("n", "descending"), ("word", "ascending")])
    words = entries["word"].combine_chunks()
    n_entries = len(entries)
    trie_keys, length, first, last, n = (
        entries[name].to_numpy() for name in ("trie", "length", "first", "last", "n")
    )
    queries = np.flatnonzero(pc.utf8_length(words).to_numpy() == length)
    queries = queries[trie_keys[queries].argsort()]
    n_neighbours = np.zeros(n_entries, np.int64)
    best_idx = np.full(n_entries, n_entries)
    for left, right, edit_pos in FrequencyTries(
        trie_keys, *to_code_points(words, "")
    ).near_pairs(queries):
        pairs = np.array([left, right])[
            :, (first[left] <= edit_pos) & (edit_pos <= last[left])
        ]
        np.add.at(n_neighbours, pairs.ravel(), 1)
        np.minimum.at(best_idx, pairs.ravel(), pairs[::-1].ravel())
    matched_idx = np.flatnonzero(n_neighbours)
    return {
        "word": words.take(matched_idx),
        "n_near": n_neighbours[matched_idx],
        "best": words.take(best_idx[matched_idx]),
        "best_n": n[best_idx[matched_idx]],
    }
