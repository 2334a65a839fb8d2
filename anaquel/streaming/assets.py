"""Enforces serial number uniqueness on a stream of assets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anaquel.operators.assets import (
    UNIQUE_KEY,
    highest_serials,
    find_candidate_key_conflicts,
    find_rejected_inserts,
    with_family_id,
)
from anaquel.operators.joins import semi_join
from anaquel.scratch import pin_table
from anaquel.store import Append, Output, Store, Upsert
from anaquel.streaming.runner import publish_batches


def start_asset_register(
    assets: DataFrame, items: DataFrame, store: Store, **trigger
) -> StreamingQuery:
    """Append incoming assets to asset_register, or to rejected_assets if their serial is in use.

    The register itself serves as the deduplication state. Within a batch, the lowest ID is kept.
    highest_serials tracks each family's high-water mark. Serials above it skip the lookup, so newly
    issued serials never require reading the register, regardless of volume.
    """

    def build_outputs(batch: DataFrame) -> dict[str, Output]:
        new_assets = pin_table(
            with_family_id(batch, semi_join(items, batch, "item_id"))
        )
        existing_assets = new_assets.limit(0)
        max_serials = highest_serials(new_assets)
        if "asset_register" in store:
            previous_max = _get_max_serials(store, new_assets)
            existing_assets = store.read(
                "asset_register",
                matching=find_candidate_key_conflicts(new_assets, previous_max),
            )
            max_serials = max_serials.union(previous_max).groupBy("family_id")
            max_serials = max_serials.agg(
                F.max("highest_serial").alias("highest_serial")
            )
        rejected = pin_table(find_rejected_inserts(new_assets, existing_assets))
        accepted = new_assets.join(rejected, "asset_id", "left_anti")
        return {
            "asset_register": Append(accepted, found_by=UNIQUE_KEY),
            "rejected_assets": Append(rejected),
            "highest_serials": Upsert(max_serials, ["family_id"]),
        }

    return publish_batches(assets, store, "asset_register", build_outputs, trigger)


def _get_max_serials(store: Store, new_assets: DataFrame) -> DataFrame:
    """Read the incoming families' max serials, or compute them for all families if not stored."""
    if "highest_serials" in store:
        return pin_table(
            store.read("highest_serials", matching=new_assets.select("family_id"))
        )
    return pin_table(highest_serials(store.read("asset_register")))
