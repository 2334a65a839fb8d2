"""Sessionization: groups each user's changes into editing sessions split by an inactivity gap.

Each change starts as its own session, and sessions are then merged. The same operation therefore
handles a full feed, an incremental batch, and a late-arriving change that bridges two sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anaquel.functions.changes import acting_user, is_deactivation
from anaquel.operators.timeline import Timeline, last_before, max_before
from anaquel.scratch import pin_measured

GAP_MINUTES = 30

_BOUND_AGGREGATES = {
    "session_start": F.min,
    "session_end": F.max,
    "first_seq": F.min,
    "last_seq": F.max,
}


def as_sessions(changes: DataFrame) -> DataFrame:
    """Convert each row of the feed, including duplicates, into a single-change session."""
    return changes.select(
        acting_user().alias("actor"),
        F.col("changed_at").alias("session_start"),
        F.col("changed_at").alias("session_end"),
        F.col("seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        F.expr("1L AS n_changes"),
        F.expr("bigint(op = 'DELETE') AS n_deletes"),
        is_deactivation().cast("long").alias("n_deactivations"),
    )


def session_aggregates(sessions: DataFrame) -> list[Column]:
    """Return the aggregates that merge several sessions into one. All n_* columns are summed."""
    counts = {name: F.sum for name in sessions.columns if name.startswith("n_")}
    return [
        agg_func(name).alias(name)
        for name, agg_func in (_BOUND_AGGREGATES | counts).items()
    ]


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each actor's sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same time bucket of width ``gap`` are pre-aggregated map-side, so
    even a user who makes most of the changes contributes only one row per bucket.
    """
    bucket_width = F.lit(max(gap, timedelta(microseconds=1)))
    bucket = F.call_function(
        "div", F.expr("session_start - TIMESTAMP_NTZ '0001-01-01'"), bucket_width
    )
    buckets = sessions.groupBy("actor", bucket.alias("slot")).agg(
        *session_aggregates(sessions)
    )
    buckets, n_buckets = pin_measured(buckets, "count(*)")
    timeline = Timeline(buckets, "actor", "slot", n_buckets)
    buckets = timeline.scan(buckets, reach=max_before(F.col("session_end")))
    idle_time = F.col("session_start") - F.col("reach")
    start_bucket = F.when(idle_time.isNull() | (idle_time > F.lit(gap)), F.col("slot"))
    return (
        timeline.scan(buckets, last_opening=last_before(start_bucket))
        .groupBy("actor", F.coalesce(start_bucket, "last_opening").alias("opening"))
        .agg(*session_aggregates(sessions))
        .drop("opening")
    )
