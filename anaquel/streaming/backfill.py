"""Runs the streaming jobs over stored tables to backfill history or dry-run a deployment.

The source table is split into batches, which are moved one at a time into a landing directory that
the job monitors. An interrupted backfill resumes with the remaining batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anaquel.hierarchy import LEVELS
from anaquel.operators.assets import UNIQUE_KEY
from anaquel.operators.rows import union_by_name
from anaquel.operators.sessions import GAP_MINUTES, as_sessions, merge_sessions
from anaquel.sources.landing import read_parquet_stream
from anaquel.sources.tables import Tables
from anaquel.store import Store
from anaquel.streaming import assets, deliveries, hierarchy, locations, sessions

N_BATCHES = 3

_BY_CHANGE_TIME = "unix_timestamp(changed_at)"
_BY_RECEIPT = "unix_timestamp(received_at)"


def stream_audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Stream hierarchy changes into the audit table in event-time order."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    feed = _BatchedFeed(tables["hierarchy_changes"], _BY_CHANGE_TIME, n_batches)
    feed.run(hierarchy.start_audit_log, store=store)
    return store.read("streamed_audit")


def stream_cascade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Stream deactivations and reactivations through the hierarchy and annul affected items.

    Returns the active flag of every member and item, with the seq of the last change to update it.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    feed = _BatchedFeed(tables["hierarchy_changes"], "seq", n_batches)
    initial_tables = {name: tables.stored(name) for name in hierarchy.CASCADE_TABLES}
    feed.run(hierarchy.start_cascade, initial_tables, store=store)
    key_by_table = {level.table: level.key for level in LEVELS} | {
        "item_master": "item_id"
    }
    return union_by_name(
        store.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"{key} AS record_id",
            "int(active) AS active",
            "cause_seq",
        )
        for name, key in key_by_table.items()
    )


def stream_search_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Stream family inserts, renames and deletes into the search index."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    feed = _BatchedFeed(tables["hierarchy_changes"], _BY_CHANGE_TIME, n_batches)
    feed.run(hierarchy.start_search_index, tables["item_family"], store=store)
    return store.read("live_postings")


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = N_BATCHES,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Stream hierarchy changes in seq order and sessionize them by user."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    feed = _BatchedFeed(tables["hierarchy_changes"], "seq", n_batches)
    feed.run(sessions.start_edit_sessions, timedelta(minutes=gap_minutes), store=store)
    return store.read("edit_sessions")


def stream_closed_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = N_BATCHES,
    gap_minutes: int = GAP_MINUTES,
    delay_hours: float = 24.0,
) -> DataFrame:
    """Sessionize hierarchy changes with a watermark and reconcile against the batch result.

    Returns the batch sessions with n_closed (changes counted in a closed session) and a state:
    'closed' if all were counted, 'open' until the watermark has passed, and otherwise 'late'.
    """
    tables = Tables(spark, data_dir)
    changes = tables["hierarchy_changes"]
    store = tables.output(out_dir)
    gap = timedelta(minutes=gap_minutes)
    delay = timedelta(hours=delay_hours)
    _BatchedFeed(changes, "seq", n_batches).run(
        sessions.start_closed_sessions, gap, delay, store=store
    )
    closed = store.read("closed_sessions")
    closed = closed.selectExpr("actor", "session_start", "n_changes AS n_closed")
    merged = merge_sessions(
        union_by_name([as_sessions(changes).distinct(), closed]), gap
    ).fillna(0)
    (max_event_time,) = changes.selectExpr("string(max(changed_at))").first()
    is_open = F.lit(max_event_time).cast("timestamp_ntz") - F.col(
        "session_end"
    ) < F.lit(gap + delay)
    state = (
        F.when(F.expr("n_closed = n_changes"), "closed")
        .when(is_open, "open")
        .otherwise("late")
    )
    return merged.withColumn("state", state)


def stream_scd2(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Stream location changes into the SCD Type 2 history in event-time order."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    feed = _BatchedFeed(tables["location_changes"], _BY_CHANGE_TIME, n_batches)
    feed.run(locations.start_location_history, store=store)
    return store.read("location_versions").drop("closes_at", "closed_by")


def stream_asset_uniqueness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Stream assets in id order into an empty register and return the unique key violations."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    feed = _BatchedFeed(tables["assets"], "asset_id", n_batches)
    feed.run(assets.start_asset_register, tables["item_master"], store=store)
    return store.read("rejected_assets").select(
        "asset_id", *UNIQUE_KEY, "holder_asset_id"
    )


def stream_catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Stream catalog files in arrival order into a table of current entries."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    feed = _BatchedFeed(
        tables["source_files"].filter("file_name LIKE '%.csv'"), _BY_RECEIPT, n_batches
    )
    feed.run(deliveries.start_catalog_ingest, store=store)
    return store.read("catalog_entries").drop("received_at", "line_no")


def stream_request_resolution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Stream request workbooks in arrival order and resolve each to a list of item ids."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    feed = _BatchedFeed(
        tables["source_files"].filter("file_name LIKE '%.xlsx'"), _BY_RECEIPT, n_batches
    )
    feed.run(deliveries.start_request_answers, tables["item_master"], store=store)
    return store.read("answers")


class _BatchedFeed:
    """Replays a table as batches covering ascending, equal-width ranges of a numeric expression."""

    def __init__(self, rows: DataFrame, order: str, n_batches: int):
        self._rows = rows
        self._order = F.expr(order).cast("double")
        self._n_batches = n_batches

    def run(
        self, start: Callable[..., StreamingQuery], *job_args, store: Store
    ) -> None:
        """Start a streaming job on the landing directory and process the batches sequentially."""
        folder = store.folder
        job_dir = f"backfill/{start.__name__}"
        if not folder.exists(f"{job_dir}/waiting"):
            staging_dir = f"{job_dir}/draft-{uuid.uuid4().hex}"
            self._write_deliveries(folder.path(staging_dir))
            folder.move(staging_dir, f"{job_dir}/waiting")
        folder.make(f"{job_dir}/landing")
        stream = read_parquet_stream(
            store.spark, folder.path(f"{job_dir}/landing"), self._rows.schema
        )
        query = start(stream, *job_args, store)
        try:
            query.processAllAvailable()
            for batch_dir in folder.names(f"{job_dir}/waiting"):
                folder.move(
                    f"{job_dir}/waiting/{batch_dir}", f"{job_dir}/landing/{batch_dir}"
                )
                query.processAllAvailable()
        finally:
            query.stop()

    def _write_deliveries(self, path: str) -> None:
        min_value, max_value = self._rows.agg(
            F.min(self._order), F.max(self._order)
        ).first()
        if min_value is None:
            # Write one empty batch so that the job still publishes its tables.
            self._rows.write.parquet(f"{path}/empty")
            return
        range_width = (max_value - min_value) // self._n_batches + 1
        batch_id = F.format_string(
            "%06d", F.floor((self._order - min_value) / range_width)
        )
        self._rows.withColumn("delivery", batch_id).write.partitionBy(
            "delivery"
        ).parquet(path)
