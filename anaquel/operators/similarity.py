"""An exact Jaccard similarity join on trigram sets, used to suggest parents for misspelt names.

With all grams ordered rarest first, two similar sets must share a gram in their prefixes, so only
prefix grams are used as join keys: the prefix, length and position filters of Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008). A 128-bit parity sketch then
prunes nearly all false positives inside the join, before any pair is shuffled. None of the filters
produces false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anaquel.functions.text import normalize_text
from anaquel.hierarchy import LEVELS
from anaquel.operators.joins import anti_join, lookup
from anaquel.operators.rows import force_repartition, first_per_key
from anaquel.scratch import pin_table
from anaquel.session import run_concurrently

# The filters use a slightly lower threshold, so that rounding cannot make them too strict.
_ROUNDING_FACTOR = 1 - 1e-9


def trigrams(name: Column | str) -> Column:
    """Return the sorted, distinct character trigrams of the normalized, upper-cased name."""
    grams = F.regexp_extract_all(F.upper(normalize_text(name)), F.lit("(?=(...))"), 1)
    return F.sort_array(F.array_distinct(grams))


def find_similar_sets(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    blocking_keys: Sequence[str] = (),
) -> DataFrame:
    """Return left_id, right_id and similarity for all pairs of sets at or above ``threshold``.

    Both sides have a unique ``id`` and an array of distinct ``grams``, and are read several times.
    Only rows with equal ``blocking_keys`` are compared. Empty sets never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    pairs = find_candidate_pairs(
        left, right, threshold * _ROUNDING_FACTOR, blocking_keys
    ).distinct()
    for side, rows in (("left", left), ("right", right)):
        sets = rows.selectExpr(f"id AS {side}_id", f"grams AS {side}_grams")
        pairs = lookup(pairs, sets, f"{side}_id")
    overlaps = pairs.withColumn(
        "n_shared", F.size(F.array_intersect("left_grams", "right_grams"))
    )
    similarity = (
        "n_shared / (size(left_grams) + size(right_grams) - n_shared) AS similarity"
    )
    scored = overlaps.selectExpr("left_id", "right_id", similarity)
    return scored.filter(F.col("similarity") >= threshold)


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    blocking_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the (left_id, right_id) pairs that pass all filters, once per matching prefix gram."""
    join_keys = [*blocking_keys, "gram"]
    gram_counts = pin_table(
        right.select(*blocking_keys, F.explode("grams").alias("gram"))
        .groupBy(join_keys)
        .count()
    )
    left_prefixes, right_prefixes = run_concurrently(
        left.sparkSession,
        lambda sets: pin_table(explode_prefix_grams(sets, gram_counts, threshold)),
        [left, right],
    )
    min_overlap = (F.col("one.size") + F.col("other.size")) * (
        threshold / (1 + threshold)
    )
    n_remaining = F.expr("least(one.size - one.place, other.size - other.place)")
    hamming_distance = (
        "bit_count(one.low ^ other.low) + bit_count(one.high ^ other.high)"
    )
    max_overlap = F.least(
        n_remaining, F.expr(f"(one.size + other.size - ({hamming_distance})) / 2")
    )
    candidates = (
        force_repartition(left_prefixes, "id")
        .alias("one")
        .join(right_prefixes.alias("other"), join_keys)
    )
    return candidates.filter(max_overlap >= min_overlap).selectExpr(
        "one.id AS left_id", "other.id AS right_id"
    )


def explode_prefix_grams(
    sets: DataFrame, gram_counts: DataFrame, threshold: float
) -> DataFrame:
    """Explode each set's prefix: enough of its rarest grams that any similar set must share one."""
    *blocking_keys, _, _ = gram_counts.columns
    grams = sets.select("id", *blocking_keys, F.explode("grams").alias("gram"))
    bitmask = "shiftleft(1L, hash(gram) & 63)"
    ordered = (
        lookup(grams, gram_counts, [*blocking_keys, "gram"])
        .groupBy("id", *blocking_keys)
        .agg(
            F.expr("sort_array(collect_list(struct(count, gram))).gram AS grams"),
            F.expr("int(count(*)) AS size"),
            F.expr(f"bit_xor(IF(hash(gram) < 0, {bitmask}, 0)) AS low"),
            F.expr(f"bit_xor(IF(hash(gram) < 0, 0, {bitmask})) AS high"),
        )
    )
    prefix_length = (F.col("size") - F.ceil(F.col("size") * threshold) + 1).cast("int")
    prefix_grams = F.posexplode(F.slice("grams", 1, prefix_length)).alias(
        "place", "gram"
    )
    return ordered.select("id", *blocking_keys, "size", "low", "high", prefix_grams)


def suggest_members(
    catalog: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Suggest the most similar member for each catalog name with no exact match at its level.

    Includes n_rows, the name's row count, and n_candidates, the number of members at or above
    ``threshold``. Ties are broken by lowest id. Both sides are deduplicated by trigram set first.
    """
    stack_args = ", ".join(
        f"'{level.table}', {level.columns['name']}" for level in LEVELS
    )
    names = catalog.selectExpr(
        f"stack({len(LEVELS)}, {stack_args}) AS (table_name, name)"
    ).dropna()
    names = names.groupBy("table_name", "name").agg(F.expr("count(*) AS n_rows"))
    unmatched = force_repartition(
        anti_join(names, members, ["table_name", "name"]), "name"
    )
    unmatched = pin_table(unmatched.withColumn("grams", trigrams("name")))
    query_sets = unmatched.select("table_name", "grams").distinct()
    member_sets = first_per_key(
        members.select("table_name", trigrams("name").alias("grams"), "id", "name"),
        ["table_name", "grams"],
        ["id"],
        F.expr("count(*) AS n_members"),
    ).withColumnsRenamed({"id": "suggested_id", "name": "suggested_name"})
    query_sets, member_sets = run_concurrently(
        catalog.sparkSession,
        lambda sets: pin_table(sets.withColumn("id", F.monotonically_increasing_id())),
        [query_sets, member_sets],
    )
    pairs = find_similar_sets(query_sets, member_sets, threshold, ["table_name"])
    suggestions = member_sets.drop("table_name", "grams").withColumnRenamed(
        "id", "right_id"
    )
    pairs = lookup(pairs, suggestions, "right_id")
    n_candidates = F.expr("sum(n_members) AS n_candidates")
    best_matches = first_per_key(
        pairs, "left_id", ["-similarity", "suggested_id"], n_candidates
    )
    results = query_sets.join(best_matches, query_sets.id == best_matches.left_id)
    return lookup(unmatched, results, ["table_name", "grams"]).selectExpr(
        "table_name",
        "name AS catalog_name",
        "n_rows",
        "coalesce(n_candidates, 0) AS n_candidates",
        "suggested_id",
        "suggested_name",
        "similarity",
    )
