"""Queries over the validity intervals in the location history. A null valid_to is open-ended."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.operators.rows import first_per_key, descending_time_key, nulls_last
from anaquel.operators.timeline import Timeline, last_before, max_before

_IS_NONEMPTY_INTERVAL = "(valid_to IS NULL OR valid_to > valid_from)"
# Sorts open-ended versions after all closed ones.
_END_SORT_KEY = "struct(valid_to IS NULL AS is_open, valid_to)"
_SNAPSHOT_COLUMNS = ("location_name", "site_id", "owner_id", "status")


def check_history_integrity(history: DataFrame) -> DataFrame:
    """Count each location's open and reversed versions, and overlaps and gaps among non-empty ones."""
    versions_by_start = history.groupBy("location_id", "valid_from").agg(
        F.expr("count(*) AS n_versions"),
        F.expr("count_if(valid_to IS NULL) AS n_open"),
        F.expr("count_if(valid_to < valid_from) AS n_reversed"),
        F.expr(f"count_if({_IS_NONEMPTY_INTERVAL}) AS n_covering"),
        F.expr(f"max(IF({_IS_NONEMPTY_INTERVAL}, {_END_SORT_KEY}, NULL)) AS end"),
    )
    timeline = Timeline(history, "location_id", "valid_from")
    # Among versions with the same valid_from, all but the first count as overlaps. The first also
    # counts if it starts before an earlier version ends.
    overlaps_previous = "reach.is_open OR reach.valid_to > valid_from"
    return (
        timeline.scan(versions_by_start, reach=max_before(F.col("end")))
        .groupBy("location_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_versions", "n_open", "n_reversed")
            ),
            F.expr(
                f"sum(greatest(n_covering - IF({overlaps_previous}, 0, 1), 0)) AS n_overlaps"
            ),
            F.expr(
                "count_if(n_covering > 0 AND reach.valid_to < valid_from) AS n_gaps"
            ),
        )
        .withColumn(
            "is_sound", F.expr("n_open = 1 AND n_reversed + n_overlaps + n_gaps = 0")
        )
    )


def merge_custody_periods(history: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent versions into continuous periods per location and owner."""
    keys = ["location_id", "owner_id"]
    owned_versions = history.filter(f"owner_id IS NOT NULL AND {_IS_NONEMPTY_INTERVAL}")
    versions_by_start = owned_versions.groupBy(*keys, "valid_from").agg(
        F.expr("count(*) AS n_versions"), F.expr(f"max({_END_SORT_KEY}) AS end")
    )
    timeline = Timeline(owned_versions, keys, "valid_from")
    versions_by_start = timeline.scan(versions_by_start, reach=max_before(F.col("end")))
    new_period_start = F.expr(
        "IF(reach IS NULL OR reach.valid_to < valid_from, valid_from, NULL)"
    )
    return (
        timeline.scan(versions_by_start, last_opening=last_before(new_period_start))
        .groupBy(
            *keys, F.coalesce(new_period_start, "last_opening").alias("period_start")
        )
        .agg(
            F.expr("max(end).valid_to AS period_end"),
            F.expr("sum(n_versions) AS n_versions"),
        )
    )


def build_periodic_snapshots(
    history: DataFrame, start_date: date, end_date: date, interval_months: int = 3
) -> DataFrame:
    """Snapshot each location as of midnight on periodic dates, using the latest valid version."""
    snapshot_dates = f"sequence(DATE '{start_date}', DATE '{end_date}', INTERVAL {interval_months:d} MONTHS)"
    covered_dates = f"""filter(
        CAST({snapshot_dates} AS array<timestamp_ntz>),
        cutoff -> valid_from <= cutoff AND (valid_to IS NULL OR valid_to > cutoff))"""
    valid_versions = history.selectExpr(
        "*", f"explode(CAST({covered_dates} AS array<date>)) AS as_of_date"
    )
    keys = ["location_id", "as_of_date"]
    value_cols = ["valid_from", *_SNAPSHOT_COLUMNS]
    latest_versions = first_per_key(
        valid_versions.select(*keys, *value_cols),
        keys,
        [descending_time_key("valid_from"), *nulls_last(*_SNAPSHOT_COLUMNS)],
        F.expr("count(*) AS n_valid"),
    )
    return latest_versions.select(*keys, "n_valid", *value_cols)
