"""Proposes new families by clustering items that match no family prefix.

An item name describes the product ("SILLA PLEGABLE DE ROBLE") and its variant ("45 cm AZUL").
Variant words are learned from classified items: they rarely appear in the name of the item's own
family. Unmatched items with the same remaining (core) words form a cluster, and a small cluster is
merged into a much larger one if they differ by a single word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anaquel.functions.spanish import distinct_lexemes, token_lexemes
from anaquel.functions.text import spaced_tokens, split_tokens
from anaquel.hierarchy import SENTINEL_ID
from anaquel.operators.classification import classify
from anaquel.operators.joins import anti_join, lookup
from anaquel.operators.rows import first_per_key
from anaquel.scratch import pin_table

# Clusters merge only if they share this many words and the target is this many times as large.
_MIN_SHARED_WORDS = 2
_MIN_SIZE_RATIO = 2


def build_family_proposals(items: DataFrame, families: DataFrame) -> DataFrame:
    """Return one row per unmatched item with its cluster's proposal_id, proposed_name and n_items.

    All three are null if the name has no core words. same_name_family_id is an existing family
    with exactly those words, which suggests a mistyped code rather than a new family.
    """
    tokenized_items = pin_table(
        classify(items, families).select(
            "item_id",
            "item_name",
            F.expr(
                "IF(match_status IN ('matched', 'ambiguous'), family_id, NULL) AS family_id"
            ),
            distinct_lexemes("item_name").alias("words"),
        )
    )
    family_cores = families.filter(f"family_id <> {SENTINEL_ID}")
    family_cores = pin_table(
        family_cores.select(
            "family_id", F.sort_array(distinct_lexemes("family_name")).alias("core")
        )
    )
    unmatched = tokenized_items.filter("family_id IS NULL")
    item_cores = pin_table(
        _extract_core_words(
            unmatched, _find_variant_words(tokenized_items, family_cores)
        )
    )

    members = lookup(item_cores, _find_cluster_merges(item_cores), "core").selectExpr(
        "item_id", "coalesce(larger, core) AS core", "larger IS NOT NULL AS joined"
    )
    representatives = first_per_key(
        members, "core", ["joined", "item_id"], F.expr("count(*) AS n_items")
    )
    same_name_families = family_cores.groupBy("core").agg(
        F.min("family_id").alias("same_name_family_id")
    )
    proposals = (
        representatives.join(unmatched, "item_id")
        .withColumn("proposed_name", _proposed_name_expr())
        .selectExpr("core", "item_id AS proposal_id", "proposed_name", "n_items")
        .join(same_name_families, "core", "left")
    )
    assigned = lookup(members, proposals, "core").drop("core", "joined")
    return unmatched.select("item_id", "item_name").join(assigned, "item_id", "left")


def _find_variant_words(
    tokenized_items: DataFrame, family_cores: DataFrame
) -> DataFrame:
    occurrences = lookup(
        tokenized_items, family_cores, "family_id", "inner"
    ).selectExpr("explode(words) AS word", "core")
    family_name_share = F.expr("avg(int(array_contains(core, word))) AS share")
    return occurrences.groupBy("word").agg(family_name_share).filter("share < 0.5")


def _extract_core_words(items: DataFrame, variant_words: DataFrame) -> DataFrame:
    """Return each item's sorted core words, excluding variant words and words with digits."""
    words = items.selectExpr("item_id", "explode(words) AS word")
    core_words = lookup(
        words.filter(~F.col("word").rlike(r"\d")), variant_words, "word", "left_anti"
    )
    return core_words.groupBy("item_id").agg(
        F.expr("sort_array(collect_list(word)) AS core")
    )


def _find_cluster_merges(item_cores: DataFrame) -> DataFrame:
    """Return (core, larger) for each cluster to merge into a target that is not itself merged.

    A core's fingerprint is the XOR of its word hashes. One more XOR removes a word from the
    fingerprint, so clusters that differ by one word can be found with an equi-join.
    """
    clusters = (
        item_cores.groupBy("core")
        .agg(F.expr("struct(count(*) AS n, core) AS cluster"))
        .withColumn(
            "print",
            F.expr("aggregate(core, 0L, (total, word) -> total ^ xxhash64(word))"),
        )
    )
    deletion_keys = clusters.filter(f"size(core) > {_MIN_SHARED_WORDS}").selectExpr(
        "cluster AS longer",
        "explode(transform(core, word -> print ^ xxhash64(word))) AS print",
    )
    merges = (
        lookup(deletion_keys, clusters.drop("core"), "print", "inner")
        .selectExpr(
            "least(longer, cluster) AS small", "greatest(longer, cluster) AS large"
        )
        .filter(f"large.n >= {_MIN_SIZE_RATIO} * small.n")
        .groupBy(F.col("small.core").alias("core"))
        .agg(F.expr("max(large).core AS larger"))
    )
    return anti_join(merges, merges.selectExpr("core AS larger"), "larger")


def _proposed_name_expr() -> Column:
    """Return the representative item's name up to its last core word, without variant words."""
    name_tokens = F.zip_with(
        split_tokens(spaced_tokens("item_name")),
        token_lexemes("item_name"),
        lambda token, lexeme: F.when(lexeme.isNull(), F.concat(token, F.lit("~"))).when(
            F.array_contains("core", lexeme), token
        ),
    )
    # Stop words are marked with "~" above so that trailing ones can be identified and dropped.
    return F.upper(
        F.regexp_replace(F.concat_ws(" ", name_tokens), r"( [^ ~]++~)++$|~", "")
    )
