"""Converts changed members back into per-level tables, preserving all stored columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.hierarchy import FAMILY, LEVELS, Level
from anaquel.operators.feed import with_stored_ids
from anaquel.operators.joins import lookup
from anaquel.operators.rows import with_defaults
from anaquel.operators.search import VECTOR, refresh_search_vectors, with_search_vectors
from anaquel.store import Store


def as_snapshots(
    members: DataFrame,
    stored: Callable[[str], DataFrame],
    changes: DataFrame | None = None,
    indexed: bool = False,
) -> dict[str, DataFrame]:
    """Return the three tables by name, parents first, each with its ``stored`` table's columns.

    Columns outside the member schema are looked up by ``stored_id`` and are null for new members.
    ``stored_id`` defaults to the member's id, unless ``members`` provides it or it is derived from
    ``changes``. Search vectors are recomputed wherever a code or name has changed. With
    ``indexed``, they are also added if the stored families have none.
    """
    tables = [stored(level.table) for level in LEVELS]
    if changes is not None and any(map(_get_extra_columns, LEVELS, tables)):
        members = with_stored_ids(members, changes)
    members = with_defaults(members, stored_id=F.col("id"))
    snapshots = {
        level.table: _build_snapshot(level, members, table)
        for level, table in zip(LEVELS, tables)
    }
    if indexed and VECTOR not in snapshots[FAMILY.table].columns:
        snapshots[FAMILY.table] = with_search_vectors(snapshots[FAMILY.table])
    return snapshots


def preserve_search_index(
    hierarchy: dict[str, DataFrame], store: Store
) -> dict[str, DataFrame]:
    """Add search vectors to a newly derived hierarchy if the one it replaces had them."""
    if FAMILY.table in store and VECTOR in store.read(FAMILY.table).columns:
        return {**hierarchy, FAMILY.table: with_search_vectors(hierarchy[FAMILY.table])}
    return hierarchy


def _build_snapshot(level: Level, members: DataFrame, stored: DataFrame) -> DataFrame:
    rows = level.as_table(members, "stored_id AS _stored_id")
    if extra_columns := _get_extra_columns(level, stored):
        extra_values = stored.select(
            F.col(level.key).alias("_stored_id"), *extra_columns
        )
        rows = lookup(rows, extra_values, "_stored_id")
    if VECTOR in stored.columns:
        rows = refresh_search_vectors(rows, stored)
    return rows.select(*stored.columns)


def _get_extra_columns(level: Level, stored: DataFrame) -> list[str]:
    return [
        name for name in stored.columns if name not in (*level.columns.values(), VECTOR)
    ]
