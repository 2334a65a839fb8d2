"""Collocation extraction: finds each language's phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anaquel.llm.tasks import n_partitions
from anaquel.operators.joins import lookup
from anaquel.operators.rows import union_by_name
from anaquel.scratch import pin_table

_PHRASE_KEY = ["lang", "phrase"]

_SPLIT_POINTS_EXPR = "explode(sequence(1, regexp_count(phrase, ' '))) AS k"
_PREFIX_EXPR = "substring_index(phrase, ' ', k)"
_SUFFIX_EXPR = f"substring(phrase, length({_PREFIX_EXPR}) + 2)"
_SUBPHRASES_EXPR = """array(
    substring(phrase, instr(phrase, ' ') + 1),
    substring_index(phrase, ' ', regexp_count(phrase, ' ')))"""

# Exact for counts below 10**16.
_SCORE_EXPR = "(CAST(a AS decimal(38)) * a * 1000000) DIV (CAST(l AS decimal(38)) * r)"

# Number of partial top-N lists that one task merges.
_FAN_IN = 256


def find_collocations(
    counts: DataFrame, n_best: int = 2000, subsumption_percent: int = 50
) -> DataFrame:
    """Return the top ``n_best`` multi-word phrases for each language.

    ``counts`` is the output of ``find_frequent_phrases``; if it has no multi-word phrases, the
    result is empty. The output columns are lang, rank, phrase, a, l, r, n and score, where a is the
    phrase count and n is the language's total word count.

    Each split into a prefix and a suffix, with counts l and r, scores
    floor(1000000 * a * a / (l * r)). The lowest-scoring split is used, with ties going to the
    first. A phrase is dropped if a longer frequent phrase accounts for at least
    ``subsumption_percent`` of its occurrences. Ranks start at 1 and are ordered by score
    descending, then a descending, then the phrase's UTF-8 bytes.
    """
    counts = pin_table(counts.select(*_PHRASE_KEY, "count"))
    splits = _drop_subsumed_phrases(counts, subsumption_percent).selectExpr(
        "*", _SPLIT_POINTS_EXPR
    )
    for name, part_expr in (("l", _PREFIX_EXPR), ("r", _SUFFIX_EXPR)):
        part_counts = counts.toDF("lang", "part", name)
        splits = lookup(
            splits.withColumn("part", F.expr(part_expr)), part_counts, ["lang", "part"]
        ).drop("part")
    sort_key = f"({_SCORE_EXPR}) * {1 << 31} + k"
    min_split_aggs = [
        F.expr(f"min_by({name}, weakness) AS {name}") for name in ("l", "r")
    ]
    scored = (
        splits.withColumn("weakness", F.expr(sort_key))
        .groupBy(*_PHRASE_KEY, "a")
        .agg(*min_split_aggs)
    )
    top_phrases = _top_n_per_language(
        scored.withColumn("score", F.expr(_SCORE_EXPR)), n_best
    )
    word_totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    return lookup(top_phrases, word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(counts: DataFrame, subsumption_percent: int) -> DataFrame:
    """Return (lang, phrase, a) for the multi-word phrases that no longer phrase subsumes.

    Only one-word extensions are checked, since longer ones cannot be more frequent.
    """
    phrases = counts.filter("contains(phrase, ' ')").withColumnRenamed("count", "a")
    subphrases = phrases.selectExpr(
        "lang", f"explode({_SUBPHRASES_EXPR}) AS phrase", "a AS around"
    )
    return (
        union_by_name([phrases, subphrases.filter("contains(phrase, ' ')")])
        .groupBy(*_PHRASE_KEY)
        .agg(F.max("a").alias("a"), F.max("around").alias("around"))
        .filter(f"around IS NULL OR 100 * around < {subsumption_percent:d} * a")
        .drop("around")
    )


def _top_n_per_language(scored: DataFrame, n_best: int) -> DataFrame:
    """Take the top N per salted bucket, then merge in rounds to handle skew across languages."""
    n_buckets = n_partitions(scored)
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        rank = F.row_number().over(
            window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank.cast("long")).filter(
            F.col("rank") <= n_best
        )
        if n_buckets == 1:
            return scored
        n_buckets = -(-n_buckets // _FAN_IN)
