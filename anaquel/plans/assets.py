"""Jobs that migrate the asset register from items to families, and related reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.operators import assets as register
from anaquel.operators import estimates
from anaquel.operators.constraints import IntegrityError
from anaquel.operators.joins import lookup, update_from
from anaquel.operators.portions import in_small_splits
from anaquel.operators.rows import with_defaults
from anaquel.scratch import pin_table, short_lived_tables
from anaquel.sources.tables import Tables
from anaquel.store import Replace

log = logging.getLogger(__name__)


@short_lived_tables()
@in_small_splits
def asset_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate assets to families, deduplicate registered serials and backfill the specific item.

    Publishes assets. Remaining serial conflicts are published first, as uniqueness_violations;
    they do not fail the job or cause any rows to be dropped.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    migration = register.AssetMigration(tables.stored("assets"), tables["item_master"])
    store.publish({"uniqueness_violations": migration.remaining_clashes()})
    if migration.n_remaining:
        log.warning(
            "%d serials will still clash; see uniqueness_violations",
            migration.n_remaining,
        )
    store.publish({"assets": migration.migrated()})
    return store.read("assets").select(*register.MIGRATED_COLUMNS)


@short_lived_tables()
@in_small_splits
def reissue_serials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the assets and assign new serials to resolve the remaining conflicts.

    In each conflict, the asset of the most used item keeps its serial. Validates both uniqueness
    constraints, then publishes assets, and the changed serials as reissued_serials.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    migration = register.AssetMigration(tables.stored("assets"), tables["item_master"])
    reissued = pin_table(migration.reissued_serials())
    serial_updates = reissued.selectExpr("asset_id", "new_serial_no AS serial_no")
    assets = pin_table(update_from(migration.migrated(), serial_updates, "asset_id"))
    if conflict := register.serial_clashes(assets).first():
        raise IntegrityError(f"serials still clash: {conflict}")
    store.publish({"assets": assets, "reissued_serials": reissued})
    return store.read("reissued_serials")


@in_small_splits
def dedupe_by_priority(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the registered assets dropped by deduplication, each with the asset kept instead.

    Publishes ranked_assets, partitioned by outcome (kept or removed).
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    ranked = register.rank(tables["assets"], tables["item_master"])
    ranked = ranked.withColumn(
        "outcome", F.expr("IF(priority_rank > 1, 'removed', 'kept')")
    )
    store.publish({"ranked_assets": Replace(ranked, partition_by=["outcome"])})
    removed = store.read("ranked_assets").filter("outcome = 'removed'")
    return removed.select(
        "asset_id",
        "item_id",
        *register.SERIAL_KEY,
        "item_frequency",
        "priority_rank",
        "kept_asset_id",
    )


@in_small_splits
def migration_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-item counts of the assets that the migration keeps, removes and backfills."""
    tables = Tables(spark, data_dir)
    return register.reconcile(tables["assets"], tables["item_master"])


def asset_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assets and the items in use per family, class and group, with a grand total."""
    tables = Tables(spark, data_dir)
    return register.rollup_asset_counts(
        tables["assets"],
        tables["item_master"],
        tables["item_family"],
        tables["item_class"],
    )


def approx_distinct_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of registered assets per group after deduplication."""
    tables = Tables(spark, data_dir)
    candidates = tables["assets"].filter(register.IS_DEDUP_CANDIDATE)
    # Join the items to the hierarchy first, so the asset register needs only one join.
    used_items = register.with_family_id(
        candidates.select("item_id").distinct(), tables["item_master"]
    )
    item_hierarchy = register.with_class_and_group(
        used_items, tables["item_family"], tables["item_class"]
    )
    return estimates.estimate_distinct_serials(
        lookup(candidates, item_hierarchy, "item_id"), "group_id"
    )


def approx_frequent_items(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return items that account for at least ``share`` of assets, with estimated frequencies."""
    return estimates.estimate_frequent_values(
        Tables(spark, data_dir)["assets"], "item_id", share
    )


def uuid_column(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign every asset a random UUID that is stable once written.

    Publishes the current assets as identified_assets. UUIDs assigned by an earlier run into the
    same output directory are preserved.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    assets = with_defaults(
        tables.stored("assets"), asset_uuid=F.lit(None).cast("string")
    )
    if "identified_assets" in store:
        existing_uuids = store.read("identified_assets").select(
            "asset_id", "asset_uuid"
        )
        assets = update_from(assets, existing_uuids, "asset_id")
    assets_with_uuid = assets.withColumn(
        "asset_uuid", F.expr("coalesce(asset_uuid, uuid())")
    )
    store.publish({"identified_assets": assets_with_uuid})
    return store.read("identified_assets").select("asset_id", "asset_uuid")
