"""End-to-end migration from catalog files to the hierarchy, item and asset tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.hierarchy import as_members
from anaquel.operators import assets as register
from anaquel.operators import dimensions
from anaquel.operators.classification import classify, with_classification_details
from anaquel.operators.constraints import validate_hierarchy
from anaquel.operators.items import build_family_paths
from anaquel.operators.joins import lookup
from anaquel.operators.portions import in_small_splits, join_in_portions
from anaquel.operators.rows import union_by_name
from anaquel.operators.search import with_search_vectors
from anaquel.operators.snapshots import preserve_search_index
from anaquel.scratch import short_lived_tables
from anaquel.session import run_concurrently
from anaquel.sinks.scripts import build_hierarchy_scripts, write_ordered_scripts
from anaquel.sources import catalog_csv
from anaquel.sources.tables import Tables
from anaquel.store import Export, Output, Store, build_sequential_steps

log = logging.getLogger(__name__)

_INPUTS = ("source_files", "item_master", "assets")


def catalog_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the hierarchy dimensions from the source catalog files and assign items to families.

    Publishes the three hierarchy tables, their INSERT scripts as load_scripts, item_master and
    rejected_lines. Returns each item with its new hierarchy path.
    """
    tables = Tables(spark, data_dir)
    items = tables.stored("item_master")
    store = tables.output(out_dir)
    hierarchy_rows, rejected = catalog_csv.summarize(
        tables.catalog_lines(), dimensions.HIERARCHY_COLUMNS
    )
    hierarchy = dimensions.derive_hierarchy(hierarchy_rows)
    validate_hierarchy(as_members(hierarchy))
    *parent_steps, families = build_sequential_steps(
        preserve_search_index(hierarchy, store)
    )
    store.publish(
        *parent_steps,
        {
            **families,
            "item_master": _classify_initial_load(
                items, hierarchy["item_family"]
            ).select(*items.columns),
            "load_scripts": Export(
                lambda destination: write_ordered_scripts(
                    build_hierarchy_scripts(hierarchy), destination
                )
            ),
            "rejected_lines": rejected,
        },
    )
    groups, classes, families = (store.read(name) for name in hierarchy)
    paths = build_family_paths(families, classes, groups)
    return with_classification_details(
        store.read("item_master"), families, paths
    ).select(
        "item_id",
        "family_id",
        "class_id",
        "group_id",
        "family_name",
        "class_name",
        "group_name",
        "match_status",
    )


@short_lived_tables()
@in_small_splits
def full_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full migration, from catalog files to migrated assets, one stage at a time.

    Each stage publishes on completion. A rerun into the same output directory resumes after the
    last completed stage, or restarts if an input has changed. Returns the item and asset counts
    for each new family.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    input_versions = dict(
        zip(_INPUTS, run_concurrently(spark, tables.edition, _INPUTS))
    )
    is_resumed = store.progress.get("migrating_from") == input_versions
    completed_stages = store.progress["migrated_stages"] if is_resumed else []
    for name, stage in STAGES.items():
        if name in completed_stages:
            log.info("stage %s is already done", name)
            continue
        log.info("running stage %s", name)
        outputs = stage(tables, store)
        completed_stages = [*completed_stages, name]
        if store.folder.location == tables.location:
            # Inputs overwritten by the migration itself must not count as changed on resume.
            input_versions |= dict.fromkeys(
                input_versions.keys() & outputs.keys(), store.edition()
            )
        store.publish(
            outputs,
            progress={
                "migrating_from": input_versions,
                "migrated_stages": completed_stages,
            },
        )
    return _compute_family_totals(store)


def _classify_initial_load(items: DataFrame, families: DataFrame) -> DataFrame:
    """Classify items into families with newly assigned ids, discarding the stale family_id."""
    return classify(items.drop("family_id"), families)


def _build_group_outputs(tables: Tables, store: Store) -> dict[str, Output]:
    hierarchy_rows, rejected = catalog_csv.summarize(
        tables.catalog_lines(), dimensions.HIERARCHY_COLUMNS
    )
    groups = dimensions.derive_groups(hierarchy_rows)
    return {
        "catalog_outline": hierarchy_rows,
        "rejected_lines": rejected,
        "item_group": groups,
    }


def _build_class_outputs(tables: Tables, store: Store) -> dict[str, Output]:
    hierarchy_rows = store.read("catalog_outline")
    groups = store.read("item_group")
    return {"item_class": dimensions.derive_classes(hierarchy_rows, groups)}


def _build_family_outputs(tables: Tables, store: Store) -> dict[str, Output]:
    parents = {name: store.read(name) for name in ("item_group", "item_class")}
    families = dimensions.derive_families(
        store.read("catalog_outline"), parents["item_class"]
    )
    validate_hierarchy(as_members({**parents, "item_family": families}))
    return {"item_family": with_search_vectors(families)}


def _items(tables: Tables, store: Store) -> dict[str, Output]:
    items = tables.stored("item_master")
    return {
        "item_master": _classify_initial_load(items, store.read("item_family")).select(
            *items.columns
        )
    }


def _build_asset_outputs(tables: Tables, store: Store) -> dict[str, Output]:
    migration = register.AssetMigration(
        tables.stored("assets"), store.read("item_master")
    )
    input_counts = migration.placed.groupBy("family_id").agg(
        F.count("*").alias("n_assets")
    )
    return {
        "uniqueness_violations": migration.remaining_clashes(),
        "assets": migration.migrated(),
        "assets_received": input_counts,
    }


STAGES = {
    "groups": _build_group_outputs,
    "classes": _build_class_outputs,
    "families": _build_family_outputs,
    "items": _items,
    "assets": _build_asset_outputs,
}


def _compute_family_totals(store: Store) -> DataFrame:
    """Count the items, kept assets and removed assets per family.

    Uses one aggregation and one join, since a join per count would accumulate in a single task.
    """
    items = store.read("item_master").selectExpr("family_id", "1 AS n_items")
    migrated_assets = store.read("assets").selectExpr("family_id", "1 AS n_assets_kept")
    partial_counts = union_by_name(
        [items, migrated_assets, store.read("assets_received")]
    )
    count_columns = partial_counts.columns[1:]
    totals = partial_counts.groupBy("family_id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    classes = store.read("item_class").select("class_id", "group_id")
    families = lookup(store.read("item_family"), classes, "class_id")
    return (
        join_in_portions(families, totals, "family_id")
        .fillna(0, count_columns)
        .selectExpr(
            "family_id",
            "family_prefix",
            "class_id",
            "group_id",
            "n_items",
            "n_assets_kept",
            "n_assets - n_assets_kept AS n_assets_removed",
        )
    )
