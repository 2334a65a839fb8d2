"""Streaming sessionization: an upserted table that includes late data, and an append-only one."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anaquel.operators.joins import lookup
from anaquel.operators.rows import union_by_name
from anaquel.operators.sessions import as_sessions, merge_sessions, session_aggregates
from anaquel.scratch import pin_measured, pin_table
from anaquel.session import with_settings
from anaquel.store import Append, Output, Store, Upsert
from anaquel.streaming.hierarchy import build_seq_range_filter
from anaquel.streaming.runner import publish_batches

# Merge sessions within each partition before the shuffle to limit skew from very active actors.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Watermarks require a timezone-aware timestamp. Converting via the epoch offset avoids DST shifts.
_EVENT_TIME_SQL = """timestamp_micros(
    timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', session_start))"""


def start_edit_sessions(
    changes: DataFrame, gap: timedelta, store: Store, **trigger
) -> StreamingQuery:
    """Incrementally sessionize all changes into edit_sessions, however late they arrive.

    session_seqs tracks processed changes for deduplication. Each batch is merged with the stored
    sessions for its actors and time range, and only new, extended or merged sessions are written.
    """

    def build_outputs(batch: DataFrame) -> dict[str, Output]:
        incoming = as_sessions(batch).distinct()
        if "session_seqs" in store:
            processed_seqs = (
                store.read("session_seqs")
                .filter(build_seq_range_filter(batch))
                .toDF("first_seq")
            )
            incoming = lookup(incoming, processed_seqs, "first_seq", "left_anti")
        time_bounds = "string(min(session_start))", "string(max(session_end))"
        incoming, *time_bounds = pin_measured(incoming, *time_bounds, using=pin_table)
        existing = (
            store.read("edit_sessions")
            if "edit_sessions" in store
            else incoming.limit(0)
        )
        earliest, latest = (F.lit(bound).cast("timestamp_ntz") for bound in time_bounds)
        existing = existing.filter(existing.session_end >= earliest - gap)
        existing = existing.filter(existing.session_start <= latest + gap)
        existing = lookup(
            existing, incoming.select("actor").distinct(), "actor", "left_semi"
        )
        combined = union_by_name([existing, incoming.withColumn("n_new", F.lit(1))])
        merged = pin_table(merge_sessions(combined, gap))
        updated = merged.filter("n_new > 0").drop("n_new")
        superseded = existing.join(merged, "first_seq", "left_anti")
        return {
            "edit_sessions": Upsert(updated, ["first_seq"], cleared=superseded),
            "session_seqs": Append(incoming.selectExpr("first_seq AS seq")),
        }

    return publish_batches(changes, store, "edit_sessions", build_outputs, trigger)


def start_closed_sessions(
    changes: DataFrame, gap: timedelta, delay: timedelta, store: Store, **trigger
) -> StreamingQuery:
    """Append each session to closed_sessions once, when the watermark passes its end plus ``gap``.

    Intended for consumers that cannot handle retractions. Open sessions and recent seqs are kept
    in Spark's state store, so the cost does not grow with history. A change that arrives more
    than ``delay`` late may be dropped; :func:`start_edit_sessions` still counts it.
    """
    events = as_sessions(changes).withColumn("event_time", F.expr(_EVENT_TIME_SQL))
    deduplicated = events.withWatermark("event_time", _format_interval(delay))
    deduplicated = deduplicated.dropDuplicates(["first_seq", "event_time"])
    windows = deduplicated.groupBy(
        "actor", F.session_window("event_time", _format_interval(gap))
    )
    closed_sessions = windows.agg(*session_aggregates(events)).drop("session_window")

    def build_outputs(batch: DataFrame) -> dict[str, Output]:
        return {"closed_sessions": Append(batch)}

    with with_settings(store.spark, _LOCAL_SESSION_MERGE_CONF):
        return publish_batches(
            closed_sessions, store, "closed_sessions", build_outputs, trigger
        )


def _format_interval(duration: timedelta) -> str:
    return f"{duration.total_seconds():f} seconds"
