"""Full-text search over the codes and names of families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anaquel.functions.spanish import distinct_lexemes, search_vector
from anaquel.hierarchy import FAMILY
from anaquel.operators.feed import get_latest_key_events
from anaquel.operators.joins import lookup
from anaquel.operators.rows import force_repartition, union_by_name
from anaquel.scratch import pin, pin_measured, pin_table

VECTOR = "search_vector"

# The 64-bit words of a Bloom filter over the terms that can follow a branch of the search trie.
_NEXT_TERM_COLUMNS = ("next_a", "next_b", "next_c")


def family_text() -> Column:
    return F.concat_ws(" ", "family_code", "family_name")


def with_search_vectors(families: DataFrame) -> DataFrame:
    """Add search_vector. It is computed per row, so no shuffle is needed."""
    return families.withColumn(VECTOR, search_vector(family_text()))


def fill_missing_vectors(families: DataFrame) -> DataFrame:
    """Compute search_vector for the rows where it is missing."""
    if VECTOR not in families.columns:
        return with_search_vectors(families)
    return families.withColumn(VECTOR, F.coalesce(VECTOR, search_vector(family_text())))


def refresh_search_vectors(families: DataFrame, indexed: DataFrame) -> DataFrame:
    """Set search_vector, reusing the one in ``indexed`` where the id and text are unchanged."""
    if VECTOR not in indexed.columns:
        return with_search_vectors(families)
    text = "struct(family_code, family_name)"
    existing = indexed.selectExpr(
        "family_id", f"{text} AS _text", f"{VECTOR} AS _vector"
    )
    vector = F.coalesce(
        F.expr(f"IF(_text = {text}, _vector, NULL)"), search_vector(family_text())
    )
    return (
        lookup(families, existing, "family_id")
        .withColumn(VECTOR, vector)
        .drop("_text", "_vector")
    )


def postings(vectors: DataFrame) -> DataFrame:
    """Explode the search vectors into one (lexeme, family_id, positions) row per entry."""
    # A plain inline would make Spark test for empty vectors first, computing each one twice.
    entries = vectors.selectExpr("family_id", "inline_outer(search_vector)")
    return entries.filter("lexeme IS NOT NULL").select(
        "lexeme", "family_id", "positions"
    )


def with_family_counts(entries: DataFrame) -> DataFrame:
    """Add n_families, the number of families containing the lexeme, to each posting."""
    counts = entries.groupBy("lexeme").agg(F.expr("count(*) AS n_families"))
    return lookup(entries, counts, "lexeme")


def get_latest_texts(changes: DataFrame, *extra_fields: str) -> DataFrame:
    """Return last_seq, is_removed and the latest code and name for each family id in the feed.

    ``extra_fields`` names additional member fields to include.
    """
    latest_columns = (
        f"leaves.{field} AS {FAMILY.columns[field]}"
        for field in ("code", "name", *extra_fields)
    )
    latest_events = get_latest_key_events(FAMILY.only(changes))
    return latest_events.selectExpr(
        "id AS family_id", "last_seq", "leaves IS NULL AS is_removed", *latest_columns
    )


def filter_changed_texts(texts: DataFrame, indexed: DataFrame) -> DataFrame:
    """Keep the rows of :func:`get_latest_texts` that remove a family or differ from the index."""
    text = "struct(family_code, family_name)"
    joined = lookup(
        texts, indexed.selectExpr("family_id", f"{text} AS indexed"), "family_id"
    )
    return joined.filter(f"is_removed OR NOT indexed <=> {text}").drop("indexed")


def search_all_terms(searches: DataFrame, text: str, families: DataFrame) -> DataFrame:
    """Return n_terms, n_families and first_family_id for each distinct ``text``.

    A family matches if it contains every term. Searches with the same terms are evaluated once,
    and families with the same terms are collapsed into one weighted document.
    """
    documents = pin_table(
        families.groupBy(
            F.sort_array(distinct_lexemes(family_text())).alias("held")
        ).agg(F.expr("count(*) AS n_families"), F.expr("min(family_id) AS document"))
    )
    queries = pin_table(
        distinct_searches(searches, text).withColumn("terms", distinct_lexemes(text))
    )
    ordered_terms = pin(_order_terms_by_frequency(queries, documents))
    results = (
        _match_documents_via_trie(ordered_terms.select("wanted").distinct(), documents)
        .groupBy("wanted")
        .agg(
            F.expr("sum(n_families) AS n_families"),
            F.expr("min(document) AS first_family_id"),
        )
    )
    return queries.join(
        lookup(ordered_terms, results, "wanted", "inner"), "no", "left"
    ).selectExpr(
        text,
        "size(terms) AS n_terms",
        "coalesce(n_families, 0) AS n_families",
        "first_family_id",
    )


def distinct_searches(searches: DataFrame, text: str) -> DataFrame:
    """Deduplicate non-null ``text`` values and add an id, ``no``, that is stable once pinned."""
    texts = force_repartition(searches.select(text).dropna().distinct(), text)
    return texts.withColumn("no", F.monotonically_increasing_id())


def match_all_terms(queries: DataFrame, families: DataFrame) -> DataFrame:
    """Pair each family_id with the ``no`` of every query whose terms are all in its ``held`` array.

    Pairs contain only ids, because families with many terms also match the most queries.
    """
    documents = pin_table(
        families.groupBy("held").agg(F.expr("min(family_id) AS document"))
    )
    document_families = lookup(families, documents, "held", "inner").select(
        "document", "family_id"
    )
    ordered_terms = pin(_order_terms_by_frequency(queries, documents))
    matches = _match_documents_via_trie(
        ordered_terms.select("wanted").distinct(), documents
    )
    query_matches = matches.join(ordered_terms, "wanted").select("no", "document")
    return (
        force_repartition(query_matches, "no")
        .join(document_families, "document")
        .drop("document")
    )


def _order_terms_by_frequency(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Sort each query's terms rarest first as ``wanted``; drop queries with a term in no document."""
    frequencies = documents.selectExpr("explode(held) AS term").groupBy("term").count()
    return (
        lookup(queries.selectExpr("no", "explode(terms) AS term"), frequencies, "term")
        .groupBy("no")
        .agg(F.expr("sort_array(collect_list(struct(count, term))) AS ranked"))
        .filter("ranked[0].count IS NOT NULL")
        .selectExpr("no", "ranked.term AS wanted")
    )


def _match_documents_via_trie(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Pair each document with every ``wanted`` term list that it fully contains.

    The query terms form a trie. Each iteration advances the documents one node down every branch
    whose terms they contain. A document is only paired with a query once it reaches that query's
    terminal node, and it carries only the terms that may match a branch from its current node.
    """
    root = F.expr("CAST(array() AS array<string>)")
    queries = queries.withColumn("run", root)
    frontier = documents.select(
        "document", root.alias("run"), F.col("held").alias("ahead")
    )
    bloom_aggregates = [
        F.expr(
            f"bit_or(IF(run = wanted, 0, {_term_bitmask_sql(word, 'get(wanted, size(run))')})) AS {word}"
        )
        for word in _NEXT_TERM_COLUMNS
    ]
    might_contain = " AND ".join(
        f"({word} & {_term_bitmask_sql(word, 'each')}) <> 0"
        for word in _NEXT_TERM_COLUMNS
    )
    candidate_terms = F.expr(
        f"IF(goes_on, filter(held, each -> {might_contain}), NULL)"
    )
    matches, n_active = [], 1
    while n_active:
        queries = pin(_advance_trie_level(queries))
        branches = queries.groupBy("fork", "term", "run").agg(
            F.expr("bool_or(run = wanted) AS ends"),
            F.expr("bool_or(run <> wanted) AS goes_on"),
            *bloom_aggregates,
        )
        probes = frontier.selectExpr("document", "xxhash64(run) AS fork", "ahead")
        probes = probes.selectExpr("document", "fork", "explode(ahead) AS term")
        transitions = lookup(probes, branches, ["fork", "term"], "inner").drop(
            "fork", "term"
        )
        transitions = lookup(transitions, documents, "document", "inner")
        transitions = transitions.filter(
            "size(array_except(run, held)) = 0"
        ).withColumn("ahead", candidate_terms)
        frontier, n_active = pin_measured(
            transitions.drop("held", *_NEXT_TERM_COLUMNS), "count_if(goes_on)"
        )
        matches.append(frontier.filter("ends"))
        queries = queries.filter("run <> wanted")
        frontier = frontier.filter("goes_on")
    return union_by_name(matches).withColumnRenamed("run", "wanted")


def _term_bitmask_sql(word: str, term: str) -> str:
    return f"shiftleft(1L, hash('{word}', {term}) & 63)"


def _advance_trie_level(queries: DataFrame) -> DataFrame:
    """Return each query's trie node (``fork``), next term and prefix up to the next node (``run``)."""
    query_nodes = queries.selectExpr(
        "wanted", "xxhash64(run) AS fork", "wanted[size(run)] AS term"
    )
    # The common prefix of a branch's first and last query in sort order is shared by all of them.
    term_equality = (
        "array_append(zip_with(min(wanted), max(wanted), (a, b) -> a <=> b), false)"
    )
    prefix_length = F.expr(
        f"int(array_position({term_equality}, false)) - 1 AS n_shared"
    )
    branches = query_nodes.groupBy("fork", "term").agg(prefix_length)
    query_nodes = lookup(query_nodes, branches, ["fork", "term"])
    return query_nodes.selectExpr(
        "wanted", "fork", "term", "slice(wanted, 1, n_shared) AS run"
    )
