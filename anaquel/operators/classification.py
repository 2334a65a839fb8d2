"""Assigns items to families by item code prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.functions.codes import ITEM_NO_WIDTH, code_prefix
from anaquel.hierarchy import SENTINEL_ID
from anaquel.operators.assets import with_asset_counts
from anaquel.operators.joins import lookup
from anaquel.operators.rows import with_defaults

_MATCH_STATUS = """CASE WHEN item_code IS NULL THEN 'null_code'
                  WHEN _prefix IS NULL THEN 'short_code'
                  WHEN _n_owners IS NULL THEN 'unmatched'
                  WHEN _n_owners > 1 THEN 'ambiguous'
                  ELSE 'matched' END"""


def classify(
    items: DataFrame, families: DataFrame, suffix_width: int = ITEM_NO_WIDTH
) -> DataFrame:
    """Set family_id to the lowest family id matching the item's prefix, or else to the sentinel.

    Adds previous_family_id and match_status: 'matched', 'ambiguous', 'unmatched', 'short_code' or
    'null_code'. An item with a null code keeps its family, which defaults to the sentinel if the
    table has no family_id column yet.
    """
    prefixes = _group_families_by_prefix(families)
    items = with_defaults(items, family_id=F.lit(SENTINEL_ID).cast("long"))
    prefixed = items.withColumn("_prefix", code_prefix("item_code", suffix_width))
    family_id_expr = (
        f"IF(item_code IS NULL, family_id, coalesce(_owner, {SENTINEL_ID}))"
    )
    updates = {
        "previous_family_id": F.col("family_id"),
        "family_id": F.expr(family_id_expr),
        "match_status": F.expr(_MATCH_STATUS),
    }
    return (
        lookup(prefixed, prefixes, "_prefix")
        .withColumns(updates)
        .drop(*prefixes.columns)
    )


def with_classification_details(
    classified: DataFrame, families: DataFrame, paths: DataFrame
) -> DataFrame:
    """Add the family's ``paths`` columns and match_status to items assigned by :func:`classify`.

    The status is derived from the assigned family, so the items are joined only once.
    """
    prefixes = _group_families_by_prefix(families).toDF(
        "_won", "family_id", "_n_owners"
    )
    joined = lookup(classified, paths.join(prefixes, "family_id", "left"), "family_id")
    joined = joined.withColumn("_prefix", code_prefix("item_code"))
    joined = joined.withColumn(
        "_n_owners", F.expr("IF(_prefix = _won, _n_owners, NULL)")
    )
    return joined.withColumn("match_status", F.expr(_MATCH_STATUS)).drop(
        "_won", "_prefix", "_n_owners"
    )


def _group_families_by_prefix(families: DataFrame) -> DataFrame:
    return families.groupBy(F.col("family_prefix").alias("_prefix")).agg(
        F.expr("min(family_id) AS _owner"), F.expr("count(*) AS _n_owners")
    )


def find_shared_prefixes(
    families: DataFrame, items: DataFrame, assets: DataFrame
) -> DataFrame:
    """Find prefixes shared by multiple families, with the item and asset counts for each."""
    shared = (
        families.filter("family_prefix IS NOT NULL")
        .groupBy("family_prefix")
        .agg(F.expr("sort_array(collect_list(family_id)) AS family_ids"))
        .filter("size(family_ids) > 1")
    )
    usage_counts = (
        with_asset_counts(items, assets)
        .groupBy(code_prefix("item_code").alias("family_prefix"))
        .agg(F.expr("count(*) AS n_items"), F.expr("sum(n_assets) AS n_assets"))
    )
    return shared.join(usage_counts, "family_prefix", "left").fillna(
        0, ["n_items", "n_assets"]
    )


def count_family_reassignments(
    items: DataFrame, families: DataFrame, assets: DataFrame
) -> DataFrame:
    """Count the items and assets :func:`classify` would move between each pair of families."""
    reassigned = (
        classify(items, families)
        .filter("NOT family_id <=> previous_family_id")
        .selectExpr(
            "item_id",
            "previous_family_id AS old_family_id",
            "family_id AS new_family_id",
        )
    )
    return (
        with_asset_counts(reassigned, assets)
        .groupBy("old_family_id", "new_family_id")
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("sum(n_assets) AS n_assets"),
            F.expr("sum(n_registered) AS n_registered"),
        )
    )
