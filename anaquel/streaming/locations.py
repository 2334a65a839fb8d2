"""Maintains the SCD Type 2 location history from a stream of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from anaquel.operators import versions
from anaquel.scratch import pin_table
from anaquel.store import Output, Store, Upsert
from anaquel.streaming.runner import publish_batches


def start_location_history(
    changes: DataFrame, store: Store, **trigger
) -> StreamingQuery:
    """Close and insert versions in location_versions, handling out-of-order changes.

    In addition to the history columns, the table stores closes_at and closed_by so that late
    changes can be inserted in the correct position. A batch rewrites only versions it can affect.
    """

    def build_outputs(batch: DataFrame) -> dict[str, Output]:
        if "location_versions" in store:
            existing_versions = store.read(
                "location_versions", matching=batch.select(versions.KEY)
            )
            open_versions = pin_table(
                versions.get_versions_to_revise(existing_versions, batch)
            )
        else:
            open_versions = versions.open_versions(batch)
        updated_versions = versions.close_versions(open_versions)
        return {
            "location_versions": Upsert(
                updated_versions, ["seq"], found_by=[versions.KEY]
            )
        }

    return publish_batches(changes, store, "location_history", build_outputs, trigger)
