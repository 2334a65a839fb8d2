"""Phrase and proximity search, by intersecting the positions of postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.functions.spanish import search_vector
from anaquel.operators.joins import semi_join, lookup
from anaquel.operators.search import distinct_searches, match_all_terms
from anaquel.scratch import pin_table

_MAX_POSITION = 2**31 - 1

# For each query lexeme: its offsets from the first lexeme and its positions in the family.
_MATCHED_TERMS = """zip_with(offsets, filter(vector, entry -> array_contains(terms, entry.lexeme)),
    (own, entry) -> struct(own AS offsets, entry.positions AS positions))"""

# The positions in the family at which the phrase starts.
_PHRASE_STARTS = """aggregate(paired, transform(paired[0].positions, at -> at - paired[0].offsets[0]),
    (starts, term) -> aggregate(term.offsets, starts, (left, shift) ->
        IF(size(left) = 0, left,
           array_intersect(left, transform(term.positions, at -> at - shift)))))"""

# Single pass: a span that starts after one occurrence of a lexeme must extend to its next one.
_TERM_OCCURRENCES = f"""sort_array(flatten(transform(paired.positions, own ->
    transform(own, (at, i) -> struct(at AS at, coalesce(get(own, i + 1), {_MAX_POSITION}) AS next)))))"""
_MIN_SPAN = f"""aggregate(
    {_TERM_OCCURRENCES},
    struct(array_max(transform(paired.positions, own -> own[0])) AS reach, {_MAX_POSITION} AS shortest),
    (seen, use) -> IF(seen.reach = {_MAX_POSITION}, seen, struct(
        greatest(seen.reach, use.next) AS reach,
        least(seen.shortest, seen.reach - use.at + 1) AS shortest)),
    seen -> seen.shortest)"""


def search_phrases(searches: DataFrame, text: str, postings: DataFrame) -> DataFrame:
    """Return one row per distinct ``text`` and family that contains all of its lexemes.

    A query with no lexemes returns no rows. n_phrases counts phrase matches, including overlapping
    ones; a stop word inside the phrase matches any single token. first_position is the start of the
    first match, or null. min_span is the length in tokens of the family's shortest span that
    contains all the lexemes in any order.

    Only (query, family) pairs in the result are generated, however common their lexemes are.
    """
    queries = distinct_searches(searches, text).withColumn(
        "wanted", search_vector(text)
    )
    first_position = F.expr("array_min(flatten(wanted.positions))")
    queries = pin_table(queries.withColumn("first", first_position)).selectExpr(
        text,
        "no",
        "wanted.lexeme AS terms",
        "transform(wanted.positions, own -> transform(own, at -> at - first)) AS offsets",
    )
    query_postings = semi_join(
        postings, queries.selectExpr("explode(terms) AS lexeme"), "lexeme"
    )
    vector = F.expr("sort_array(collect_list(struct(lexeme, positions))) AS vector")
    families = pin_table(query_postings.groupBy("family_id").agg(vector))
    pairs = match_all_terms(
        queries, families.withColumn("held", F.col("vector.lexeme"))
    )
    # Join the vectors last so that each is shuffled once rather than once per pair.
    matches = lookup(
        lookup(pairs, queries, "no", "inner"), families, "family_id", "inner"
    )
    matches = matches.withColumn("paired", F.expr(_MATCHED_TERMS))
    return matches.withColumn("starts", F.expr(_PHRASE_STARTS)).selectExpr(
        text,
        "family_id",
        "size(starts) AS n_phrases",
        "array_min(starts) AS first_position",
        f"{_MIN_SPAN} AS min_span",
    )
