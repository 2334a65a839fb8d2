"""Audit logs and change reports for the hierarchy and other tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.hierarchy import as_members
from anaquel.operators import audit, feed, row_audit, sessions
from anaquel.operators.classification import classify
from anaquel.operators.joins import lookup
from anaquel.operators.numbering import number_rows
from anaquel.operators.rows import union_by_name
from anaquel.scratch import pin_measured
from anaquel.session import run_concurrently
from anaquel.sources.tables import Tables
from anaquel.store import Output, Store, Upsert


def audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Log every change to a group, class or family with its old and new row, user and timestamp.

    Adds changes not yet logged to audit_log. Late-arriving changes cause subsequent rows to be
    renumbered, so audit_id always follows seq order. Changes missing a table, operation or record
    are published as unloggable_changes.
    """
    tables = Tables(spark, data_dir, changes_dir)
    changes = tables["hierarchy_changes"].distinct()
    store = tables.output(out_dir)
    increment = (
        _build_audit_increment(store, changes)
        if "audit_log" in store
        else audit.build_numbered_audit_rows(changes)
    )
    store.publish(
        {
            "audit_log": increment,
            "unloggable_changes": changes.filter(~audit.is_loggable()),
        }
    )
    return store.read("audit_log")


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed field of each update, with its old and new value."""
    return audit.get_field_changes(Tables(spark, data_dir)["hierarchy_changes"])


def audit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hierarchy changes by user, month and level."""
    return audit.summarize_user_activity(Tables(spark, data_dir)["hierarchy_changes"])


def edit_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = sessions.GAP_MINUTES
) -> DataFrame:
    """Sessionize each user's hierarchy changes, splitting on gaps longer than ``gap_minutes``."""
    single_edit_sessions = sessions.as_sessions(
        Tables(spark, data_dir)["hierarchy_changes"]
    ).distinct()
    return sessions.merge_sessions(single_edit_sessions, timedelta(minutes=gap_minutes))


def audit_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in the feed: changes whose old row does not match the record's previous state."""
    tables = Tables(spark, data_dir)
    return feed.find_inconsistent_changes(
        as_members(tables), tables["hierarchy_changes"]
    )


def audit_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str,
    key: str,
    changes: str | None = None,
) -> DataFrame:
    """Log changes to any table with full row images, given only its name and key column.

    Reads the table ``changes``, by default "<table>_changes", which has seq, op, and either the
    table's columns or the structs old_row and new_row. Adds changes not yet logged to the shared
    row_audit table and returns it. Invalid changes are quarantined in unloggable_rows.
    """
    tables = Tables(spark, data_dir)
    entries = row_audit.build_entries(
        tables.stored(changes or f"{table}_changes"), table, key
    )
    return _extend_row_audit(tables.output(out_dir), entries)


def audit_any_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Log location changes and item reclassifications in the same way as audit_table."""
    tables = Tables(spark, data_dir, changes_dir)
    items = tables.stored("item_master").filter("item_code IS NOT NULL")
    items = items.select("item_code", F.struct("*").alias("old_row"))
    reclassified = classify(items, tables["item_family"]).select(
        F.lit(0).alias("seq"),
        F.lit("UPDATE").alias("op"),
        "old_row",
        F.col("old_row").withField("family_id", F.col("family_id")).alias("new_row"),
    )
    batches = [
        _build_location_entries(tables),
        row_audit.build_entries(reclassified, "item_master", "item_id"),
    ]
    log = _extend_row_audit(tables.output(out_dir), *batches)
    return log.select(
        *row_audit.ENTRY_KEY, "op", "old_values", "new_values", "changed_fields"
    )


def location_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed field of each location update, for any columns in the feed."""
    log = row_audit.get_log_upserts(_build_location_entries(Tables(spark, data_dir)))
    return row_audit.field_changes(log).selectExpr(
        "record_id AS location_id", "seq", "field_name", "old_value", "new_value"
    )


def _build_location_entries(tables: Tables) -> DataFrame:
    return row_audit.build_entries(
        tables.stored("location_changes"), "location", "location_id"
    )


def _extend_row_audit(store: Store, *batches: DataFrame) -> DataFrame:
    log, invalid_entries = None, [
        entries.filter("fault IS NOT NULL") for entries in batches
    ]
    if "row_audit" in store:
        log, invalid_entries = store.read("row_audit"), [
            store.read("unloggable_rows"),
            *invalid_entries,
        ]
    upserts = run_concurrently(
        store.spark, lambda entries: row_audit.get_log_upserts(entries, log), batches
    )
    dedup_columns = [*row_audit.ENTRY_KEY, "op", "old_values", "new_values"]
    store.publish(
        {
            "row_audit": Upsert(union_by_name(upserts), row_audit.ENTRY_KEY),
            "unloggable_rows": union_by_name(invalid_entries).dropDuplicates(
                dedup_columns
            ),
        }
    )
    return store.read("row_audit")


def _build_audit_increment(store: Store, changes: DataFrame) -> Output:
    """Build audit rows for new changes, renumbering any logged rows after the earliest new seq."""
    existing_log = store.read("audit_log")
    new_rows = audit.build_audit_rows(
        lookup(changes, existing_log.select("seq"), "seq", "left_anti")
    )
    new_rows, first_seq = pin_measured(new_rows, "min(seq)")
    rows_to_renumber = existing_log.filter(existing_log.seq > first_seq).drop(
        "audit_id"
    )
    n_to_renumber = rows_to_renumber.count()
    start_id = existing_log.count() - n_to_renumber + 1
    increment = number_rows(
        new_rows.unionByName(rows_to_renumber), ["seq"], "audit_id", start_id
    )
    return (
        Upsert(increment, ["audit_id"])
        if n_to_renumber
        else store.addition("audit_log", increment)
    )
