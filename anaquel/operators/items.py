"""Item version history, hierarchy paths and relationships between items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.functions.text import normalize_text
from anaquel.operators.assets import with_asset_counts
from anaquel.operators.graph import (
    connected_components,
    find_roots,
    compute_subtree_totals,
)
from anaquel.operators.joins import lookup
from anaquel.operators.rows import (
    first_per_key,
    descending_time_key,
    nulls_last,
    union_by_name,
)
from anaquel.operators.timeline import Timeline, first_after
from anaquel.scratch import pin, pin_table

CURRENT_VERSION = 0
CODE_LENGTH = 12

# Columns sourced from the history row. All other columns come from the current item.
_HISTORY_COLUMN_EXPRS = {
    "item_code": "item_code",
    "item_name": "item_name",
    "asset_kind": "coalesce(asset_kind, item.asset_kind)",
    "registered_by": "modified_by",
    "registered_at": "registered_at",
    "verified": "verified",
}


def get_historical_versions(items: DataFrame, history: DataFrame) -> DataFrame:
    """Return history rows of existing items, filling the remaining columns from the current item."""
    columns = [name for name in items.columns if name != "item_id"]
    current = items.select("item_id", F.struct(*columns).alias("item"))
    select_exprs = [
        f"{_HISTORY_COLUMN_EXPRS.get(name, f'item.{name}')} AS {name}"
        for name in columns
    ]
    return lookup(history, current, "item_id", "inner").selectExpr(
        "item_id", "version_no", *select_exprs
    )


def get_all_versions(items: DataFrame, history: DataFrame) -> DataFrame:
    """Union current items (as version 0) with their historical versions, keeping duplicates."""
    version_expr = f"{CURRENT_VERSION}L AS version_no"
    current = items.selectExpr("item_id", version_expr, "* EXCEPT (item_id)")
    return current.unionByName(get_historical_versions(items, history))


def get_version_changes(items: DataFrame, history: DataFrame) -> DataFrame:
    """Return code or name changes between consecutive versions of each item."""
    valid_history = history.filter(
        f"version_no > {CURRENT_VERSION} AND item_id IS NOT NULL"
    )
    versions = first_per_key(
        valid_history.select(
            "item_id", "version_no", "item_code", "item_name", "registered_at"
        ),
        ["item_id", "version_no"],
        nulls_last(descending_time_key("registered_at"), "item_code", "item_name"),
    )
    transitions = Timeline(valid_history, "item_id", "version_no").scan(
        versions, later=first_after(F.struct("version_no", "item_code", "item_name"))
    )
    current = items.selectExpr(
        "item_id",
        f"struct({CURRENT_VERSION}L AS version_no, item_code, item_name) AS current",
    )
    return (
        lookup(transitions, current, "item_id", "inner")
        .withColumn("next", F.coalesce("later", "current"))
        .filter("NOT (item_code <=> next.item_code AND item_name <=> next.item_name)")
        .selectExpr(
            "item_id",
            "version_no AS from_version",
            "next.version_no AS to_version",
            "item_code AS old_code",
            "next.item_code AS new_code",
            "item_name AS old_name",
            "next.item_name AS new_name",
        )
    )


def build_family_paths(
    families: DataFrame, classes: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return each family with its ancestors' ids and names and its path's highest inactive tier."""
    path = groups.selectExpr(
        "group_id", "group_name", "IF(NOT active, 'group', NULL) AS above"
    )
    path = lookup(classes, path, "group_id").selectExpr(
        "class_id",
        "class_name",
        "group_id",
        "group_name",
        "coalesce(above, IF(NOT active, 'class', NULL)) AS above",
    )
    return lookup(families, path, "class_id").selectExpr(
        "family_id",
        "family_name",
        *path.columns[:-1],
        "coalesce(above, IF(NOT active, 'family', NULL)) AS inactive_tier",
    )


def with_family_paths(items: DataFrame, paths: DataFrame) -> DataFrame:
    """Join items to family paths, flagging active items with an inactive ancestor as is_stranded."""
    return lookup(items, paths, "family_id").selectExpr(
        "item_id",
        *paths.columns,
        "active <=> 1 AND inactive_tier IS NOT NULL AS is_stranded",
    )


def find_duplicate_names(items: DataFrame, assets: DataFrame) -> DataFrame:
    """Find items sharing a family and normalized name; the one with the most assets is preferred."""
    keys = ["family_id", "name_key"]
    normalized = items.filter("family_id IS NOT NULL").select(
        "item_id", "family_id", F.upper(normalize_text("item_name")).alias("name_key")
    )
    normalized = pin(
        with_asset_counts(normalized, assets).select("item_id", *keys, "n_assets")
    )
    name_groups = normalized.groupBy(*keys).agg(
        F.expr("count(*) AS n_twins"),
        F.expr("min_by(item_id, struct(-n_assets, item_id)) AS preferred_item_id"),
    )
    duplicates = lookup(
        normalized, name_groups.filter("n_twins > 1 AND name_key <> ''"), keys, "inner"
    )
    return duplicates.select(
        "item_id", *keys, "n_twins", "n_assets", "preferred_item_id"
    )


def roots(items: DataFrame) -> DataFrame:
    """Return each item's root ancestor, depth and outcome: 'rooted', 'dangling' or 'loop'."""
    nodes = pin_table(_with_existing_parent(items))
    paths = find_roots(
        nodes.filter("parent IS NOT NULL").selectExpr("node", "parent AS target")
    )
    root_nodes = nodes.filter("parent IS NULL").selectExpr(
        "node AS end", "IF(parent_item_id IS NULL, 'rooted', 'dangling') AS outcome"
    )
    descendants = lookup(paths, root_nodes, "end").fillna({"outcome": "loop"})
    return union_by_name(
        [descendants, root_nodes.selectExpr("end AS node", "*", "0L AS n_steps")]
    ).selectExpr("node AS item_id", "end AS root_item_id", "n_steps", "outcome")


def count_subtree_assets(items: DataFrame, assets: DataFrame) -> DataFrame:
    """Count the items and registered assets in each item's subtree, including the item itself."""
    asset_counts = with_asset_counts(items.select("item_id", "parent_item_id"), assets)
    nodes = pin_table(
        _with_existing_parent(asset_counts, "1L AS n_items", "n_registered")
    )
    totals = compute_subtree_totals(nodes, ["n_items", "n_registered"])
    direct_counts = nodes.selectExpr("node", "n_registered AS n_own_assets")
    return totals.join(direct_counts, "node").selectExpr(
        "node AS item_id", "n_items", "n_own_assets", "n_registered AS n_subtree_assets"
    )


def find_code_lineages(items: DataFrame, history: DataFrame) -> DataFrame:
    """Group items transitively connected by a shared well-formed code, current or historical."""
    item_ids = items.select("item_id")
    historical_codes = lookup(
        history.select("item_id", "item_code"), item_ids, "item_id", "left_semi"
    )
    item_codes = union_by_name(
        [items.select("item_id", "item_code"), historical_codes]
    ).filter(
        f"length(item_code) = {CODE_LENGTH} AND item_code <> '{'0' * CODE_LENGTH}'"
    )
    # Connect items through the minimum item_id per code to avoid generating all pairs.
    min_ids = item_codes.groupBy("item_code").agg(F.min("item_id").alias("b"))
    edges = (
        lookup(item_codes, min_ids, "item_code", "inner")
        .selectExpr("item_id AS a", "b")
        .distinct()
    )
    components = connected_components(edges).toDF("item_id", "lineage_id")
    lineage_sizes = components.groupBy("lineage_id").agg(
        F.expr("count(*) + 1 AS n_items")
    )
    labelled = item_ids.join(components, "item_id", "left")
    labelled = labelled.selectExpr(
        "item_id", "coalesce(lineage_id, item_id) AS lineage_id"
    )
    return lookup(labelled, lineage_sizes, "lineage_id").fillna({"n_items": 1})


def _with_existing_parent(items: DataFrame, *extra_exprs: str) -> DataFrame:
    existing_ids = items.selectExpr("item_id AS parent_item_id", "item_id AS parent")
    joined = lookup(items, existing_ids, "parent_item_id")
    return joined.selectExpr(
        "item_id AS node", "parent", "parent_item_id", *extra_exprs
    )
