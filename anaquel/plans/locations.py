"""Jobs that maintain and query the SCD Type 2 location history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import estimates, intervals, versions
from anaquel.sources.tables import Tables


def scd2_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the location history by replaying the change feed. Publishes location_history."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    store.publish(
        {"location_history": versions.build_history(tables["location_changes"])}
    )
    return store.read("location_history")


def scd2_apply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Merge the change feed into the existing history: close open versions and insert new ones.

    The feed is read from ``changes_dir`` if provided. Publishes location_history. New versions
    retain their seq, which makes the merge idempotent.
    """
    tables = Tables(spark, data_dir, changes_dir)
    history = tables.stored("location_history")
    store = tables.output(out_dir)
    merged = versions.extend_history(history, tables["location_changes"])
    store.publish({"location_history": merged})
    return Tables.of(store)["location_history"]


def location_current(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the current locations from open versions and the change feed. Publishes locations."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    current = versions.get_current_locations(
        tables["location_history"], tables["location_changes"]
    )
    store.publish({"locations": current})
    return store.read("locations")


def location_as_of(
    spark: SparkSession,
    data_dir: str,
    first: str = "2021-01-01",
    last: str = "2025-01-01",
) -> DataFrame:
    """Return a snapshot of each location at the start of every quarter, for period inventories."""
    history = Tables(spark, data_dir)["location_history"]
    return intervals.build_periodic_snapshots(
        history, date.fromisoformat(first), date.fromisoformat(last)
    )


def location_custody_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods during which each person was responsible for a location."""
    return intervals.merge_custody_periods(Tables(spark, data_dir)["location_history"])


def location_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlaps, gaps, reversed intervals and open versions per location."""
    return intervals.check_history_integrity(
        Tables(spark, data_dir)["location_history"]
    )


def backdated_change_conflicts(
    spark: SparkSession,
    data_dir: str,
    changes_dir: str | None = None,
    grace_hours: float = 24.0,
) -> DataFrame:
    """Compare each backdated change with the history as of its effective time.

    Run this before applying the feed to the history. Counts the versions valid at that time and
    those with a different owner, and reports the version with the latest start time.
    """
    tables = Tables(spark, data_dir, changes_dir)
    history = tables.stored("location_history")
    changes = tables["location_changes"]
    return versions.find_backdated_conflicts(
        history, changes, timedelta(hours=grace_hours)
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of location version lifetimes per site."""
    return estimates.estimate_lifetime_quantiles(
        Tables(spark, data_dir)["location_history"], "site_id"
    )
