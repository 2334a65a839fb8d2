"""Reports on item versions, hierarchy paths and relationships between items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import items
from anaquel.sources.tables import Tables


def item_history_view(
    spark: SparkSession, data_dir: str, view: str = "item_history_view"
) -> DataFrame:
    """Return all current and historical item versions and register them as a temporary view."""
    tables = Tables(spark, data_dir)
    versions = items.get_all_versions(tables["item_master"], tables["item_history"])
    versions.createOrReplaceTempView(view)
    return versions


def item_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return code and name changes between consecutive item versions, including the current one."""
    tables = Tables(spark, data_dir)
    return items.get_version_changes(tables["item_master"], tables["item_history"])


def item_hierarchy_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Denormalize items with family, class and group; flag active items with inactive ancestors.

    Publishes item_paths.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    paths = items.build_family_paths(
        tables["item_family"], tables["item_class"], tables["item_group"]
    )
    store.publish({"item_paths": items.with_family_paths(tables["item_master"], paths)})
    return store.read("item_paths")


def item_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each item's root and depth, detecting missing parents and cycles."""
    return items.roots(Tables(spark, data_dir)["item_master"])


def item_subtree_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered assets of each item and all of its descendants."""
    tables = Tables(spark, data_dir)
    return items.count_subtree_assets(tables["item_master"], tables["assets"])


def item_code_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the items linked by current or former codes, so reused codes are reviewed together."""
    tables = Tables(spark, data_dir)
    return items.find_code_lineages(tables["item_master"], tables["item_history"])
