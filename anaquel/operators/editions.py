"""Compares catalog editions and upserts an edition into the stored hierarchy and items.

Entries within an edition are deduplicated by keeping the first row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.functions.codes import family_prefix, item_code
from anaquel.hierarchy import FAMILY, GROUP, LEVELS, SENTINEL_ID, Level
from anaquel.operators.dimensions import (
    HIERARCHY_COLUMNS,
    get_min_parent_ids,
    recode_item_kinds,
)
from anaquel.operators.joins import anti_join, lookup
from anaquel.operators.numbering import get_next_key, number_rows
from anaquel.operators.rows import first_per_key, union_by_name
from anaquel.schemas import MEMBER
from anaquel.scratch import pin, pin_table

ENTRY_KEY = ["kind", "item_code"]

_FAMILY_PATH = ["kind", "group_code", "class_code", "family_code"]
HAS_FAMILY_PATH = " AND ".join(f"{column} IS NOT NULL" for column in _FAMILY_PATH)
IS_ENTRY = f"{HAS_FAMILY_PATH} AND item_no IS NOT NULL"


def get_entry_names(catalog: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one (kind, item_code, item_name) per entry, keeping the first row by ``order_by``."""
    entries = catalog.filter(IS_ENTRY).withColumn("item_code", item_code())
    entries = entries.select(*ENTRY_KEY, "item_name", *order_by)
    return first_per_key(entries, ENTRY_KEY, order_by).drop(*order_by)


def diff_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return entries 'added', 'removed' or 'renamed' between two :func:`get_entry_names` results."""
    old = old.selectExpr(*ENTRY_KEY, "item_name AS old_name", "true AS in_old")
    new = new.selectExpr(*ENTRY_KEY, "item_name AS new_name", "true AS in_new")
    outcome = """CASE WHEN in_old IS NULL THEN 'added'
                      WHEN in_new IS NULL THEN 'removed'
                      WHEN NOT old_name <=> new_name THEN 'renamed' END AS outcome"""
    joined = old.join(new, ENTRY_KEY, "full")
    return joined.selectExpr(*ENTRY_KEY, outcome, "old_name", "new_name").dropna(
        subset="outcome"
    )


def merge_hierarchy(
    stored: Mapping[str, DataFrame], catalog: DataFrame
) -> dict[str, DataFrame]:
    """Upsert an edition into the three tables, marking members 'kept', 'renamed' or 'inserted'.

    Members match on parent and code (kind and code, for groups). Existing ids are preserved, and
    new members get ids above the current maximum.
    """
    paths = catalog.filter(HAS_FAMILY_PATH).select("row_no", *HIERARCHY_COLUMNS)
    paths = recode_item_kinds(first_per_key(paths, _FAMILY_PATH, ["row_no"]))
    paths = pin(
        paths.fillna({"item_kind": ""}).withColumn("family_prefix", family_prefix())
    )
    merged = {}
    for level in LEVELS:
        join_keys = [
            level.columns["kind" if level is GROUP else "parent_id"],
            level.columns["code"],
        ]
        merged[level.table], ids = _merge_level(
            level, stored[level.table], paths, join_keys
        )
        paths = lookup(paths, ids, join_keys)
    return merged


def _merge_level(
    level: Level, target: DataFrame, paths: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the merged table and a lookup from ``join_keys`` to id for the edition's members."""
    id_col = level.key
    name_col = level.columns["name"]
    attribute_cols = [
        column for column in target.columns if column not in (id_col, "active")
    ]
    source = first_per_key(
        paths.select(*attribute_cols, "row_no"), join_keys, ["row_no"]
    ).drop("row_no")
    source = pin(
        source.join(get_min_parent_ids(target, join_keys, id_col), join_keys, "left")
    )
    matched = source.filter(f"{id_col} IS NOT NULL")
    added = number_rows(
        source.filter(f"{id_col} IS NULL").drop(id_col),
        join_keys,
        id_col,
        get_next_key(target, id_col),
    )

    existing = target.join(
        matched.selectExpr(id_col, f"{name_col} AS listed_name"), id_col, "left"
    )
    outcome = F.expr(
        f"IF(listed_name IS NULL OR listed_name <=> {name_col}, 'kept', 'renamed')"
    )
    existing = existing.withColumns(
        {"outcome": outcome, name_col: F.coalesce("listed_name", name_col)}
    )
    inserted = added.selectExpr("*", "true AS active", "'inserted' AS outcome")
    ids = union_by_name([matched, added]).select(*join_keys, id_col)
    return union_by_name([existing, inserted]).select(*target.columns, "outcome"), ids


def build_merge_changes(stored: DataFrame, merged: DataFrame, actor: str) -> DataFrame:
    """Build a feed row with the current timestamp for each inserted or renamed member."""
    old = stored.select("table_name", "id", F.struct(*MEMBER.names).alias("old"))
    changed = lookup(merged.filter("outcome <> 'kept'"), old, ["table_name", "id"])
    return changed.withColumn("actor", F.lit(actor)).selectExpr(
        "CAST(NULL AS bigint) AS seq",
        "localtimestamp() AS changed_at",
        "actor",
        "current_user() AS db_user",
        "table_name",
        "IF(outcome = 'inserted', 'INSERT', 'UPDATE') AS op",
        *(f"old.{name} AS old_{name}" for name in MEMBER.names),
        *(f"{name} AS new_{name}" for name in MEMBER.names),
    )


def merge_items(items: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upsert an edition into the items, adding outcome, former_name and saved_version_no.

    Every item whose code is in the edition takes its name from the edition. New codes are inserted
    as active items in the sentinel family, with ids above the current maximum.
    """
    entries = catalog.select(
        item_code().alias("item_code"), "item_name", "kind", "row_no"
    )
    entries = entries.dropna(subset=["item_code", "item_name"])
    source = pin_table(first_per_key(entries, "item_code", ["row_no"]))
    last_versions = history.groupBy("item_id").agg(
        F.max("version_no").alias("last_version")
    )

    source_names = source.selectExpr("item_code", "item_name AS listed_name")
    existing = lookup(items, source_names, "item_code").join(
        last_versions, "item_id", "left"
    )
    is_renamed = "listed_name IS NOT NULL AND NOT listed_name <=> item_name"
    updates = {
        "item_name": F.coalesce("listed_name", "item_name"),
        "outcome": F.expr(f"IF({is_renamed}, 'renamed', 'kept')"),
        "former_name": F.expr(f"IF({is_renamed}, item_name, NULL)"),
        "saved_version_no": F.expr(
            f"IF({is_renamed}, coalesce(last_version, 0) + 1, NULL)"
        ),
    }
    unmatched = anti_join(source, items, "item_code")
    inserted = number_rows(
        unmatched, ["item_code"], "item_id", get_next_key(items, "item_id")
    ).selectExpr(
        "item_id",
        "item_code",
        "item_name",
        "kind AS item_type",
        "1 AS active",
        f"{SENTINEL_ID}L AS family_id",
        "'inserted' AS outcome",
    )
    return union_by_name(
        [existing.withColumns(updates).drop("listed_name", "last_version"), inserted]
    )


def build_item_history_rows(merged: DataFrame) -> DataFrame:
    """Build a history row with the previous state of each item renamed by :func:`merge_items`."""
    return merged.filter("outcome = 'renamed'").selectExpr(
        "item_id",
        "saved_version_no AS version_no",
        "item_code",
        "former_name AS item_name",
        "asset_kind",
        "registered_by AS modified_by",
        "registered_at",
        "verified",
    )


def summarize_family_outcomes(
    old_families: DataFrame, old_items: DataFrame, families: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each family's merge outcome and total, inserted, renamed and moved-in item counts."""
    old_items = old_items.selectExpr("item_id", "struct(item_name, family_id) AS _old")
    is_existing = "_old IS NOT NULL"
    item_counts = (
        items.join(old_items, "item_id", "left")
        .groupBy("family_id")
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("count_if(_old IS NULL) AS n_inserted"),
            F.expr(
                f"count_if({is_existing} AND NOT _old.item_name <=> item_name) AS n_renamed"
            ),
            F.expr(
                f"count_if({is_existing} AND NOT _old.family_id <=> family_id) AS n_moved_in"
            ),
        )
    )
    old_families = old_families.selectExpr("family_id", "struct(family_name) AS _old")
    outcome = """CASE WHEN _old IS NULL THEN 'inserted'
                      WHEN _old.family_name <=> family_name THEN 'kept'
                      ELSE 'renamed' END AS outcome"""
    joined = families.join(old_families, "family_id", "left")
    joined = joined.selectExpr(*FAMILY.columns.values(), outcome, "search_vector")
    return joined.join(item_counts, "family_id", "left").fillna(
        0, item_counts.columns[1:]
    )
