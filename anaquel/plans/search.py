"""Spanish full-text search over item families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anaquel.hierarchy import FAMILY
from anaquel.operators import phrase_search, ranking, search
from anaquel.operators.joins import lookup, update_from
from anaquel.operators.rows import union_by_name
from anaquel.scratch import pin
from anaquel.sources.tables import Tables
from anaquel.store import Upsert


def search_vector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each family's search vector from its code and name, and publish it in item_family."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    store.publish(
        {"item_family": search.with_search_vectors(tables.stored("item_family"))}
    )
    return store.read("item_family").select("family_id", "search_vector")


def search_vector_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Refresh search vectors from the change feed, recomputing only those whose text changed.

    Merges inserted, renamed and deleted families into item_family, backfilling the vector column
    first if it is missing. Other updates to existing families are left to hierarchy_apply_changes.
    """
    tables = Tables(spark, data_dir, changes_dir)
    families = tables.stored("item_family")
    store = tables.output(out_dir)
    if search.VECTOR not in families.columns:
        published = store.read("item_family") if "item_family" in store else families
        store.publish(
            {"item_family": search.refresh_search_vectors(families, published)}
        )
    elif copies := tables.copies_for(store, "item_family"):
        store.publish(copies)

    latest_texts = search.get_latest_texts(
        tables["hierarchy_changes"], "parent_id", "prefix", "active"
    )
    changed = pin(search.filter_changed_texts(latest_texts, families))
    upserts = changed.filter("NOT is_removed").select(*FAMILY.columns.values())
    preserved = families.drop("family_code", "family_name", search.VECTOR)
    merge_rows = update_from(
        union_by_name([families.limit(0), upserts]), preserved, "family_id"
    )
    merge = Upsert(
        search.with_search_vectors(merge_rows),
        ["family_id"],
        changed.filter("is_removed"),
    )
    store.publish({"item_family": merge})

    refresh_flags = changed.selectExpr("family_id", "true AS _refreshed")
    return lookup(store.read("item_family"), refresh_flags, "family_id").selectExpr(
        "family_id", "search_vector", "_refreshed IS NOT NULL AS refreshed"
    )


def inverted_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each lexeme to the families that contain it.

    Publishes postings, sorted so that a lookup by lexeme skips nearly all of its files.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    source_versions = [tables.edition("item_family")]
    entries = pin(search.postings(search.with_search_vectors(tables["item_family"])))
    postings = search.with_family_counts(entries).orderBy("lexeme", "family_id")
    store.publish({"postings": postings}, progress={"postings_origin": source_versions})
    return store.read("postings")


def family_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the families that contain all terms of each request description."""
    tables = Tables(spark, data_dir)
    return search.search_all_terms(
        tables["request_rows"], "description", tables["item_family"]
    )


def family_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a phrase search over families for each request description and report term proximity.

    Reuses the postings published by inverted_index unless the families have changed since.
    """
    tables = Tables(spark, data_dir)
    return phrase_search.search_phrases(
        tables["request_rows"], "description", _load_or_build_postings(tables)
    )


def family_ranked_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` families for each request description, ranked by BM25.

    Reuses the postings published by inverted_index unless the families have changed since.
    """
    tables = Tables(spark, data_dir)
    requests = tables["request_rows"]
    n_families = tables["item_family"].count()
    return ranking.search_ranked(
        requests, "description", _load_or_build_postings(tables), n_families, k
    )


def _load_or_build_postings(tables: Tables) -> DataFrame:
    published = tables.derived("postings", [tables.edition("item_family")])
    return (
        inverted_index(tables.spark, tables.location)
        if published is None
        else published
    )
