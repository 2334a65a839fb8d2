"""Compute row-level diffs between two snapshots of a table."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import merkle
from anaquel.operators.assets import AssetMigration, place
from anaquel.operators.classification import classify
from anaquel.operators.portions import use_small_splits
from anaquel.scratch import short_lived_tables
from anaquel.session import run_concurrently
from anaquel.sources.tables import Tables
from anaquel.store import Store


def seal_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str,
    key: str,
) -> DataFrame:
    """Store the Merkle tree of a table, so that snapshot_diff reads only the ranges that differ.

    ``key`` is a comma-separated list of key columns. Publishes and returns "<table>_tree".
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    name = f"{table}_tree"
    tree = merkle.build_merkle_tree(tables.stored(table), key.split(",")).orderBy(
        "shift", "node"
    )
    store.publish(
        {name: tree}, progress={f"{name}_origin": [tables.edition(table), key]}
    )
    return store.read(name)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    new_dir: str,
    key: str,
    table: str | None = None,
) -> DataFrame:
    """Find the rows that were added, removed or changed between two snapshots of any table.

    Compares the Parquet data at the two paths or, if ``table`` is given, that table in the two data
    directories. ``key`` is a comma-separated list of key columns. A Merkle tree stored by
    seal_snapshot is reused as long as its table is unchanged.
    """
    if table is None:
        return merkle.diff_snapshots(
            *map(spark.read.parquet, (data_dir, new_dir)), key.split(",")
        )
    sources = Tables(spark, data_dir), Tables(spark, new_dir)
    trees = [
        source.derived(f"{table}_tree", [source.edition(table), key])
        for source in sources
    ]
    return merkle.diff_snapshots(
        *(source.stored(table) for source in sources), key.split(","), trees
    )


@short_lived_tables()
def asset_snapshot_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the assets whose migration result changes if the items are reclassified first.

    Publishes the two migrated asset tables as assets_as_classified and assets_reclassified, and
    the diff between the written tables as asset_differences.
    """
    tables = Tables(spark, data_dir)
    items = tables["item_master"]
    store = tables.output(out_dir)
    variants = {
        "assets_as_classified": items,
        "assets_reclassified": classify(items, tables["item_family"]),
    }
    assets = tables.stored("assets")

    def migrate_variant(name: str) -> DataFrame:
        return AssetMigration(assets, variants[name], placements[name]).migrated()

    def diff_variants(written: Store) -> dict[str, DataFrame]:
        # Build the trees with large splits: each task shuffles a partial sum per leaf it reads.
        small_splits_scope.close()
        return {
            "asset_differences": merkle.diff_snapshots(
                *map(written.read, variants), ["asset_id"]
            )
        }

    with ExitStack() as small_splits_scope:
        small_splits_scope.enter_context(use_small_splits(spark))
        placements = dict(zip(variants, place(assets, *variants.values())))
        store.publish(
            dict(zip(variants, run_concurrently(spark, migrate_variant, variants))),
            diff_variants,
        )
    return store.read("asset_differences").selectExpr(
        "asset_id",
        "outcome",
        "changed_fields",
        "old_row.family_id AS old_family_id",
        "new_row.family_id AS new_family_id",
    )
