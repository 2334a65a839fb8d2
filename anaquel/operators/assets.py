"""Migrates the asset register from items to families.

Serials were unique per item and must become unique per family. Registered assets that then conflict
are deduplicated, keeping the one whose item has the most assets and breaking ties by oldest asset.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anaquel.hierarchy import SENTINEL_ID
from anaquel.operators.joins import lookup, update_from
from anaquel.operators.numbering import number_rows
from anaquel.operators.portions import join_in_portions, reduce_skew_aware
from anaquel.operators.rows import (
    first_per_key,
    ensure_min_parallelism,
    union_by_name,
    with_defaults,
)
from anaquel.operators.timeline import Timeline, min_before, sum_before
from anaquel.scratch import pin_measured, pin_table

SERIAL_KEY = ["family_id", "serial_no", "serial_ordinal"]
UNIQUE_KEY = ["status", *SERIAL_KEY]
MIGRATED_COLUMNS = ["asset_id", "item_id", "specific_item_id", *SERIAL_KEY, "status"]

# Registered ('R') and annulled ('A') assets must each be unique, unless their key contains a null.
REQUIRES_UNIQUE_KEY = (
    "status IN ('R', 'A') AND family_id IS NOT NULL "
    "AND serial_no IS NOT NULL AND serial_ordinal IS NOT NULL"
)

# Only these assets are deduplicated by serial key, with null-safe equality. All others are kept.
IS_DEDUP_CANDIDATE = "status <=> 'R' AND item_id IS NOT NULL"
_PRIORITY_ORDER = ["-item_frequency", "asset_id"]

# The same order encoded as one number, with assets that have no item last. Spark can use hash
# aggregation for the minimum of a number, but would sort all rows for the minimum of a struct.
_PRIORITY_SORT_KEY = (
    f"asset_id - CAST(coalesce(item_frequency, 0) AS decimal(15)) * {1 << 64}BD"
)

# A conflict remains after migration only if it involves an asset exempt from deduplication: an
# annulled one, or one without an item, which is always in the sentinel family.
_NEEDS_UNIQUENESS_CHECK = (
    f"{REQUIRES_UNIQUE_KEY} AND (status = 'A' OR family_id = {SENTINEL_ID})"
)


def count_assets_per_item(assets: DataFrame) -> DataFrame:
    """Return n_assets, n_registered and n_annulled per item_id, including the null item_id."""
    return assets.groupBy("item_id").agg(
        F.expr("count(*) AS n_assets"),
        F.expr("count_if(status = 'R') AS n_registered"),
        F.expr("count_if(status = 'A') AS n_annulled"),
    )


def with_asset_counts(items: DataFrame, assets: DataFrame) -> DataFrame:
    """Add the three asset counts to a table with one row per item; they are 0 for unused items."""
    counts = count_assets_per_item(assets)
    return items.join(counts, "item_id", "left").fillna(0, counts.columns[1:])


def with_family_id(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Set family_id from each row's item, even if null; unmatched rows default to the sentinel."""
    rows = with_defaults(rows, family_id=F.lit(SENTINEL_ID).cast("long"))
    families = items.select("item_id", "family_id")
    # Only asset-level rows can be heavily skewed on item_id.
    if "asset_id" in rows.columns:
        return join_in_portions(rows, families, "item_id", update_from)
    return update_from(rows, families, "item_id")


def with_priority_columns(assets: DataFrame, items: DataFrame) -> DataFrame:
    """Add family_id and item_frequency, the item's number of assets of any status.

    Both are aggregated per item first, so that the register itself is joined only once.
    """
    return _with_family_variants(assets, {"family_id": items})


def _with_family_variants(
    assets: DataFrame, variants: Mapping[str, DataFrame]
) -> DataFrame:
    """Add item_frequency and one family column per items variant, named by its mapping key."""
    item_refs = assets.select("item_id", F.lit(1).alias("uses"))
    family_lookups = [
        items.selectExpr("item_id", f"family_id AS {name}", f"true AS _has_{name}")
        for name, items in variants.items()
    ]
    family_aggs = (
        F.max(name).alias(name)
        for items in family_lookups
        for name in items.columns[1:]
    )
    per_item = (
        union_by_name([item_refs, *family_lookups])
        .groupBy("item_id")
        .agg(F.expr("count(uses) AS item_frequency"), *family_aggs)
        .filter("item_frequency > 0")
    )
    family_cols = {
        name: F.expr(f"IF(_has_{name}, {name}, {SENTINEL_ID})") for name in variants
    }
    enriched = join_in_portions(assets, per_item, "item_id")
    return enriched.withColumns(family_cols).drop(
        *(f"_has_{name}" for name in variants)
    )


def place(assets: DataFrame, *variants: DataFrame) -> list[DataFrame]:
    """Return :func:`with_priority_columns` for each items variant, sharing one materialized join."""
    named_variants = {f"_family_{n}": items for n, items in enumerate(variants)}
    enriched = pin_table(
        _with_family_variants(
            ensure_min_parallelism(assets.drop("family_id"), "asset_id"), named_variants
        )
    )
    return [
        enriched.withColumnRenamed(name, "family_id").drop(*named_variants)
        for name in named_variants
    ]


def backfill_specific_item(assets: DataFrame) -> DataFrame:
    """Fill null specific_item_id values with item_id."""
    return assets.withColumn(
        "specific_item_id", F.coalesce("specific_item_id", "item_id")
    )


class AssetMigration:
    """Migrates an asset register, reusing a single join to its items for all results.

    Several migrations of one register can share that join by each passing a :func:`place` result.
    """

    def __init__(
        self, assets: DataFrame, items: DataFrame, enriched: DataFrame | None = None
    ):
        self._columns = list(dict.fromkeys([*MIGRATED_COLUMNS, *assets.columns]))
        self.placed = place(assets, items)[0] if enriched is None else enriched

    def migrated(self) -> DataFrame:
        """Return the deduplicated register with family_id added and specific_item_id backfilled."""
        return backfill_specific_item(_deduplicate_serials(self.placed)).select(
            *self._columns
        )

    def remaining_clashes(self) -> DataFrame:
        """Return the :func:`serial_clashes` left after migration, each with its holder_asset_id."""
        return self._remaining[0]

    @property
    def n_remaining(self) -> int:
        return self._remaining[1]

    @cached_property
    def _remaining(self) -> tuple[DataFrame, int]:
        holder_agg = F.expr(
            f"min_by(asset_id, {_PRIORITY_SORT_KEY}) AS holder_asset_id"
        )
        conflicts = _shared_keys(
            self.placed.filter(_NEEDS_UNIQUENESS_CHECK), holder_agg
        ).filter("n_left > 1")
        return pin_measured(conflicts, "count(*)", using=pin_table)

    def reissued_serials(self) -> DataFrame:
        """Assign a new_serial_no to each asset that still conflicts with the holder of its serial.

        New serials continue from the family's highest pre-migration serial, in asset_id order.
        """
        holders = self.remaining_clashes().select(*UNIQUE_KEY, "holder_asset_id")
        deduplicated = _deduplicate_serials(
            self.placed.filter(_NEEDS_UNIQUENESS_CHECK)
        ).select("asset_id", *UNIQUE_KEY)
        to_reissue = lookup(deduplicated, holders, UNIQUE_KEY, "inner").filter(
            "asset_id <> holder_asset_id"
        )
        to_reissue = number_rows(to_reissue, ["family_id", "asset_id"], "place")
        by_family = union_by_name(
            [self.placed.select("family_id", "serial_no"), to_reissue]
        ).groupBy("family_id")
        offsets = by_family.agg(
            F.max("serial_no").alias("highest"), F.min("place").alias("first")
        )
        return lookup(to_reissue, offsets, "family_id").selectExpr(
            "asset_id",
            "status",
            "family_id",
            "serial_ordinal",
            "serial_no AS old_serial_no",
            "highest + (place - first + 1) AS new_serial_no",
            "holder_asset_id",
        )


def _deduplicate_serials(assets: DataFrame) -> DataFrame:
    def keep_top_ranked(rows: DataFrame) -> DataFrame:
        priority = F.desc("item_frequency"), F.asc_nulls_last("asset_id")
        window = Window.partitionBy(*SERIAL_KEY, "_run").orderBy(*priority)
        # Spark also applies the rank limit before the shuffle, so a hot key cannot overload a task.
        return (
            rows.withColumn("_rank", F.rank().over(window))
            .filter("_rank = 1")
            .drop("_rank")
        )

    return union_by_name(
        [
            _reduce_by_serial(assets.filter(IS_DEDUP_CANDIDATE), keep_top_ranked),
            assets.filter(f"NOT ({IS_DEDUP_CANDIDATE})"),
        ]
    )


def rank(assets: DataFrame, items: DataFrame) -> DataFrame:
    """Add priority_rank and kept_asset_id, both null for assets exempt from deduplication.

    Heavily skewed serial keys are ranked in slices.
    """
    enriched, n_candidates = pin_measured(
        with_priority_columns(assets, items),
        f"count_if({IS_DEDUP_CANDIDATE})",
        using=pin_table,
    )
    candidates = enriched.filter(IS_DEDUP_CANDIDATE).withColumn(
        "rarity", F.expr(_PRIORITY_ORDER[0])
    )
    ranked = Timeline(
        candidates, SERIAL_KEY, ["rarity", "asset_id"], n_candidates
    ).scan(
        candidates,
        n_better=sum_before(F.lit(1)),
        best=min_before(F.struct("rarity", "asset_id")),
    )
    ranked = ranked.selectExpr(
        *enriched.columns,
        "coalesce(n_better, 0) + 1 AS priority_rank",
        "coalesce(best.asset_id, asset_id) AS kept_asset_id",
    )
    return union_by_name([ranked, enriched.filter(f"NOT ({IS_DEDUP_CANDIDATE})")])


def serial_clashes(assets: DataFrame) -> DataFrame:
    """Return the keys that violate the unique constraint among assets with a family_id.

    n_left is the number of assets the migration keeps per key. The input is read more than once.
    """
    return _shared_keys(assets.filter(REQUIRES_UNIQUE_KEY))


def _shared_keys(assets: DataFrame, *more: Column) -> DataFrame:
    def count_per_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*UNIQUE_KEY, "_run").agg(
            F.expr("count(*) AS n_assets"),
            F.expr("min(asset_id) AS first_asset_id"),
            F.expr(
                f"count(*) - greatest(count_if({IS_DEDUP_CANDIDATE}) - 1, 0) AS n_left"
            ),
            *more,
        )

    return _reduce_by_serial(assets, count_per_key).filter("n_assets > 1")


def _reduce_by_serial(
    assets: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a reduction that groups by serial and by _run, a bucket of consecutive serials.

    Each bucket of a family stays in one task, because similar rows compress well when colocated.
    """
    bucketed = assets.withColumn("_run", F.shiftright("serial_no", 8))
    return reduce_skew_aware(bucketed, ["family_id", "_run"], reduce_fn).drop("_run")


def find_rejected_inserts(inserts: DataFrame, register: DataFrame) -> DataFrame:
    """Return inserts whose key is taken by an existing asset or an insert with a lower asset_id.

    holder_asset_id identifies the asset that has the key.
    """
    combined = union_by_name(
        [inserts, register.withColumnRenamed("asset_id", "registered_id")]
    )
    duplicate_keys = (
        combined.filter(REQUIRES_UNIQUE_KEY)
        .groupBy(*UNIQUE_KEY)
        .agg(
            F.expr("coalesce(min(registered_id), min(asset_id)) AS holder_asset_id"),
            F.expr("count(*) AS n_claims"),
        )
        .filter("n_claims > 1")
        .drop("n_claims")
    )
    return lookup(inserts, duplicate_keys, UNIQUE_KEY, "inner").filter(
        "asset_id <> holder_asset_id"
    )


def highest_serials(assets: DataFrame) -> DataFrame:
    """Return the highest_serial per family_id among assets subject to the unique constraint."""
    constrained = assets.filter(REQUIRES_UNIQUE_KEY)
    return constrained.groupBy("family_id").agg(
        F.max("serial_no").alias("highest_serial")
    )


def find_candidate_key_conflicts(
    inserts: DataFrame, max_serials: DataFrame
) -> DataFrame:
    """Return incoming keys that may already exist, given the register's :func:`highest_serials`."""
    joined = lookup(
        inserts.filter(REQUIRES_UNIQUE_KEY), max_serials, "family_id", "inner"
    )
    return joined.filter("serial_no <= highest_serial").select(*UNIQUE_KEY)


def reconcile(assets: DataFrame, items: DataFrame) -> DataFrame:
    """Count the assets that the migration keeps, removes and backfills for each item."""

    def get_top_item_per_serial(rows: DataFrame) -> DataFrame:
        item_stats = rows.groupBy(*SERIAL_KEY, "_run", "item_id", "item_frequency").agg(
            F.expr("count(*) AS n_entered"),
            F.expr("min(asset_id) AS asset_id"),
            F.expr("min_by(specific_item_id IS NULL, asset_id) AS is_blank"),
        )
        return first_per_key(item_stats, [*SERIAL_KEY, "_run"], _PRIORITY_ORDER)

    candidates = pin_table(
        with_priority_columns(assets, items).filter(IS_DEDUP_CANDIDATE)
    )
    retained_counts = (
        _reduce_by_serial(candidates, get_top_item_per_serial)
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS n_won"),
            F.expr("sum(n_entered) AS n_in_won_serials"),
            F.expr("count_if(is_blank) AS n_won_blank"),
        )
    )
    source_counts = assets.groupBy("item_id").agg(
        F.expr("count(*) AS n_before"),
        F.expr(f"count_if({IS_DEDUP_CANDIDATE}) AS n_competing"),
        F.expr(
            f"count_if(NOT ({IS_DEDUP_CANDIDATE}) AND specific_item_id IS NULL) AS n_other_blank"
        ),
    )
    counts = source_counts.join(retained_counts, "item_id", "left").fillna(
        0, retained_counts.columns[1:]
    )
    return with_family_id(counts, items).selectExpr(
        "item_id",
        "family_id",
        "n_before",
        "n_competing - n_won AS n_removed",
        "n_before - n_competing + n_won AS n_after",
        "n_competing - n_in_won_serials AS n_lost_to_other_item",
        "IF(item_id IS NULL, 0, n_other_blank + n_won_blank) AS n_backfilled",
    )


def with_class_and_group(
    rows: DataFrame, families: DataFrame, classes: DataFrame
) -> DataFrame:
    """Add class_id and group_id to rows with a family_id; null where a foreign key has no match."""
    hierarchy = lookup(
        families.select("family_id", "class_id"),
        classes.select("class_id", "group_id"),
        "class_id",
    )
    return lookup(rows, hierarchy, "family_id")


def rollup_asset_counts(
    assets: DataFrame, items: DataFrame, families: DataFrame, classes: DataFrame
) -> DataFrame:
    """Roll up asset and item counts by family, class and group, with a grand total.

    Each item belongs to one family, so aggregating per item first makes the distinct count a sum.
    """
    per_item = with_family_id(count_assets_per_item(assets), items)
    sums = [
        F.sum(name).alias(name) for name in ("n_assets", "n_registered", "n_annulled")
    ]
    per_family = per_item.groupBy("family_id").agg(
        *sums, F.count("item_id").alias("n_items")
    )
    count_cols = per_family.columns[1:]
    tiers = with_class_and_group(per_family, families, classes).selectExpr(
        """stack(4,
            'family', group_id, class_id, family_id,
            'class', group_id, class_id, NULL,
            'group', group_id, NULL, NULL,
            'total', NULL, NULL, NULL
        ) AS (tier, group_id, class_id, family_id)""",
        *count_cols,
    )
    total_if_empty = assets.sparkSession.sql("SELECT 'total' AS tier")
    return (
        union_by_name([tiers, total_if_empty])
        .groupBy("tier", "group_id", "class_id", "family_id")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
    )
