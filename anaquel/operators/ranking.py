"""Exact top-k BM25 ranking of families per query, without scoring most matches.

This is MaxScore pruning (Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995)
for a batch of queries. A query's lexemes are ordered rarest first, and a family only needs to be
retrieved through the first one it contains. The rest of its score is bounded by the maximum weights
of the more common lexemes, so postings that cannot reach the k-th best score are skipped. The
remaining work depends only on that suffix, or *tail*, and is shared by queries with the same tail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anaquel.functions.spanish import distinct_lexemes
from anaquel.operators.joins import semi_join, lookup
from anaquel.operators.rows import force_repartition
from anaquel.operators.search import distinct_searches
from anaquel.scratch import pin_measured, pin_table

# Scores equal to this many decimals are ties, so pruning bounds need a wider tolerance.
_SCORE_DECIMALS = 6
_SCORE_TOLERANCE = 2 * 10.0**-_SCORE_DECIMALS


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` for term frequency saturation and ``b`` for length normalization."""

    k1: float = 1.2
    b: float = 0.75

    def weight(self, n_documents: int, mean_length: float) -> Column:
        """Compute a posting's score contribution from its positions, n_families and length."""
        doc_freq = F.col("n_families")
        term_freq = F.size("positions")
        idf = F.log(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = self.k1 * (1 - self.b + self.b * F.col("length") / mean_length)
        return idf * (self.k1 + 1) * term_freq / (term_freq + length_norm)


def search_ranked(
    searches: DataFrame,
    text: str,
    postings: DataFrame,
    n_documents: int,
    k: int = 10,
    model: Bm25 = Bm25(),
) -> DataFrame:
    """Return the top ``k`` matches per distinct ``text``: rank_no (from 1), family_id and score.

    ``postings`` must include n_families, and ``n_documents`` counts all families, even empty ones.
    Families that share a lexeme with the text are ranked by score to six decimals, then lowest id.
    """
    queries = pin_table(
        distinct_searches(searches, text).withColumn("terms", distinct_lexemes(text))
    )
    terms = queries.selectExpr("no", "explode(terms) AS lexeme")
    lengths = postings.groupBy("family_id").agg(
        F.expr("sum(size(positions)) AS length")
    )
    lengths, total_length = pin_measured(lengths, "sum(length)", using=pin_table)
    weight = model.weight(
        n_documents, total_length / n_documents if total_length else 1.0
    ).alias("weight")
    weighted = lookup(semi_join(postings, terms, "lexeme"), lengths, "family_id")
    weighted = pin_table(weighted.select("lexeme", "family_id", weight))

    # Each lexeme has few distinct weights: one per (document length, term frequency) pair.
    levels = pin_table(weighted.groupBy("lexeme", "weight").count())
    query_tails = pin_table(_prune_tails(terms, levels, k))
    tails = query_tails.groupBy("tail", "lexeme").agg(F.min("needed").alias("needed"))
    tails = pin_table(tails.withColumn("tail_no", F.monotonically_increasing_id()))
    top_per_tail = _top_k_per_key(
        _scored(tails, levels, weighted), "tail_no", k
    ).groupBy("tail_no")
    top_per_tail = top_per_tail.agg(
        F.expr("collect_list(struct(family_id, score)) AS winners")
    )

    # A family's full score comes from the longest tail that starts with one of its lexemes.
    candidates = lookup(
        query_tails,
        tails.join(top_per_tail, "tail_no").select("tail", "winners"),
        "tail",
        "inner",
    )
    candidates = candidates.selectExpr("no", "inline(winners)").repartition("no")
    ranked = _top_k_per_key(
        candidates.groupBy("no", "family_id").agg(F.max("score").alias("score")),
        "no",
        k,
    )
    return ranked.join(queries, "no").select(text, "rank_no", "family_id", "score")


def _prune_tails(terms: DataFrame, levels: DataFrame, k: int) -> DataFrame:
    """Return the query tails that can reach the top k, with the minimum lexeme weight ``needed``.

    The k-th highest weight of any single query lexeme is a lower bound on the k-th best score.
    """
    cumulative_count = (
        "sum(count) OVER (PARTITION BY lexeme ORDER BY weight DESC) AS n_as_heavy"
    )
    bounds = (
        levels.selectExpr("*", cumulative_count)
        .groupBy("lexeme")
        .agg(
            F.expr("sum(count) AS n_families"),
            F.expr("max(weight) AS ceiling"),
            F.expr(f"max(IF(n_as_heavy >= {k:d}, weight, 0)) AS assured"),
        )
    )
    query_window = Window.partitionBy("no").orderBy(F.desc("n_families"), "lexeme")
    preceding_window = query_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = query_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_remaining_score = F.coalesce(
        F.sum("ceiling").over(preceding_window), F.lit(0.0)
    )
    tails = lookup(terms, bounds, "lexeme", "inner").withColumns(
        {
            "needed": F.max("assured").over(full_window)
            - max_remaining_score
            - _SCORE_TOLERANCE,
            "tail": F.collect_list("lexeme").over(query_window),
        }
    )
    return tails.filter("needed <= ceiling").select("no", "lexeme", "tail", "needed")


def _scored(tails: DataFrame, levels: DataFrame, weighted: DataFrame) -> DataFrame:
    """Score each tail against the families where its rarest lexeme meets the weight threshold."""
    eligible_levels = tails.join(levels, "lexeme").filter("weight >= needed")
    candidates = force_repartition(eligible_levels, "tail_no").join(
        weighted, ["lexeme", "weight"]
    )
    weights = F.expr(
        "map_from_entries(collect_list(struct(lexeme, weight))) AS weights"
    )
    score = "aggregate(tail, 0D, (total, each) -> total + coalesce(weights[each], 0)) AS score"
    with_weights = lookup(
        candidates, weighted.groupBy("family_id").agg(weights), "family_id"
    )
    return with_weights.selectExpr("tail_no", "family_id", score)


def _top_k_per_key(scored: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring rows per key.

    Spark applies the limit within each task first, so even a hot key shuffles few rows.
    """
    rank_window = Window.partitionBy(key).orderBy(
        F.round("score", _SCORE_DECIMALS).desc(), "family_id"
    )
    return scored.withColumn("rank_no", F.row_number().over(rank_window)).filter(
        F.col("rank_no") <= k
    )
