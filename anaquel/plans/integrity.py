"""Integrity checks to run on the stored tables before relying on or enforcing their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import constraints
from anaquel.operators.assets import serial_clashes, with_family_id
from anaquel.operators.numbering import get_key_stats
from anaquel.operators.portions import in_small_splits
from anaquel.operators.rows import union_by_name
from anaquel.scratch import pin_table, short_lived_tables
from anaquel.sources.tables import Tables

PRIMARY_KEYS = {
    "item_group": "group_id",
    "item_class": "class_id",
    "item_family": "family_id",
    "item_master": "item_id",
    "assets": "asset_id",
}

# Expected but unenforced unique keys: check name -> (table, key columns).
INTENDED_KEYS = {
    "item_history": ("item_history", ["item_id", "version_no"]),
    "catalog_rows": (
        "catalog_rows",
        ["kind", "group_code", "class_code", "family_code", "item_no"],
    ),
    "item_code": ("item_master", ["item_code"]),
}

# Referenced table -> the (table, column) pairs that reference it.
FOREIGN_KEYS = {
    "item_group": [("item_class", "group_id")],
    "item_class": [("item_family", "class_id")],
    "item_family": [("item_master", "family_id")],
    "item_master": [
        ("item_master", "parent_item_id"),
        ("item_history", "item_id"),
        ("assets", "item_id"),
        ("assets", "specific_item_id"),
    ],
}


def key_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum primary key of each table, so that new keys can start above it."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        get_key_stats(tables[name], key).selectExpr(f"'{name}' AS table_name", "*")
        for name, key in PRIMARY_KEYS.items()
    )


def check_primary_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check primary and intended unique keys for nulls and duplicates. Publishes key_violations."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    checks = {name: (tables[name], [key]) for name, key in PRIMARY_KEYS.items()}
    checks |= {
        name: (tables[table], key) for name, (table, key) in INTENDED_KEYS.items()
    }
    store.publish({"key_violations": constraints.find_key_violations(checks)})
    return constraints.summarize_key_violations(checks, store.read("key_violations"))


def check_foreign_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find foreign keys that reference missing members or items. Publishes them as broken_links."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    violations = union_by_name(
        constraints.find_foreign_key_violations(
            {
                f"{table}.{column}": (tables[table], column)
                for table, column in references
            },
            tables[parent_table],
            PRIMARY_KEYS[parent_table],
        )
        for parent_table, references in FOREIGN_KEYS.items()
    )
    store.publish({"broken_links": violations})
    return store.read("broken_links")


@short_lived_tables()
@in_small_splits
def check_partial_unique(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find duplicate serials within a family, checking registered and annulled assets separately.

    Publishes serial_clashes, where n_left counts the assets the migration would keep per conflict.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    assets_with_family = pin_table(
        with_family_id(tables["assets"], tables["item_master"])
    )
    store.publish({"serial_clashes": serial_clashes(assets_with_family)})
    return store.read("serial_clashes")
