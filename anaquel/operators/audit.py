"""Builds the hierarchy's audit log, rollback change feeds and audit reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anaquel.functions.changes import (
    acting_user,
    is_deactivation,
    member_from_json,
    member_to_json,
    record_id,
)
from anaquel.hierarchy import LEVELS
from anaquel.operators.numbering import number_rows
from anaquel.schemas import MEMBER

OPERATIONS = ("INSERT", "UPDATE", "DELETE")


def is_loggable() -> Column:
    """Return whether a change has a known table, a valid operation and a record id. Never null."""
    is_known_table = F.col("table_name").isin([level.table for level in LEVELS])
    return (
        is_known_table & F.col("op").isin(*OPERATIONS) & record_id().isNotNull()
    ).eqNullSafe(True)


def build_audit_rows(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one audit row per loggable change, with the old and new values as JSON."""
    return changes.filter(is_loggable()).select(
        "seq",
        "table_name",
        "op",
        record_id().alias("record_id"),
        F.when(F.expr("op <> 'INSERT'"), member_to_json("old")).alias("old_values"),
        F.when(F.expr("op <> 'DELETE'"), member_to_json("new")).alias("new_values"),
        acting_user().alias("actor"),
        "changed_at",
        *extra_cols,
    )


def build_numbered_audit_rows(
    changes: DataFrame, *extra_cols: str, start: int = 1
) -> DataFrame:
    """Build audit rows with a sequential audit_id.

    Rows are ordered by seq and, within a cascading change, by level (top down) and record id.
    """
    depth = F.array_position(
        F.lit([level.table for level in LEVELS]), F.col("table_name")
    )
    with_sort_keys = changes.filter(is_loggable()).withColumns(
        {"depth": depth, "record": record_id()}
    )
    numbered = number_rows(
        with_sort_keys, ["seq", "depth", "record"], "audit_id", start
    )
    return build_audit_rows(numbered, *extra_cols, "audit_id").selectExpr(
        "audit_id", "* EXCEPT (audit_id)"
    )


def build_rollback_changes(audit_log: DataFrame) -> DataFrame:
    """Build a change feed that undoes audit rows in reverse order, swapping old and new values."""
    inverse_op = "CASE op WHEN 'INSERT' THEN 'DELETE' WHEN 'DELETE' THEN 'INSERT' ELSE op END AS op"
    row_images = {
        "old": member_from_json("new_values"),
        "new": member_from_json("old_values"),
    }
    fields = (
        f"{image}.{name} AS {image}_{name}"
        for image in row_images
        for name in MEMBER.names
    )
    return audit_log.withColumns(row_images).selectExpr(
        "-audit_id AS seq", "table_name", inverse_op, *fields
    )


def get_field_changes(changes: DataFrame) -> DataFrame:
    """Return one row per changed field of each UPDATE, with the old and new values as strings."""
    stack_args = ", ".join(
        f"'{n}', string(old_{n}), string(new_{n})" for n in MEMBER.names
    )
    unpivoted = changes.filter("op = 'UPDATE'").selectExpr(
        "*", f"stack({len(MEMBER)}, {stack_args}) AS (field_name, old_value, new_value)"
    )
    return (
        unpivoted.filter("NOT old_value <=> new_value")
        .select(
            "seq",
            "field_name",
            "table_name",
            F.col("new_id").alias("record_id"),
            "old_value",
            "new_value",
            acting_user().alias("actor"),
            "changed_at",
        )
        .distinct()
    )


def summarize_user_activity(changes: DataFrame) -> DataFrame:
    """Aggregate change counts by user, month and hierarchy level."""
    is_unchanged = " AND ".join(f"old_{name} <=> new_{name}" for name in MEMBER.names)
    events = changes.select(
        "seq",
        "op",
        "table_name",
        acting_user().alias("actor"),
        F.expr("trunc(CAST(changed_at AS date), 'month') AS month_start"),
        F.expr(f"op = 'UPDATE' AND {is_unchanged} AS unchanged"),
        is_deactivation().alias("deactivation"),
        record_id().alias("record_id"),
    )
    return (
        events.distinct()
        .groupBy("actor", "month_start", "table_name")
        .agg(
            F.expr("count_if(op = 'INSERT') AS n_inserts"),
            F.expr("count_if(op = 'UPDATE') AS n_updates"),
            F.expr("count_if(op = 'DELETE') AS n_deletes"),
            F.expr("count_if(unchanged) AS n_unchanged"),
            F.expr("count_if(deactivation) AS n_deactivations"),
            F.expr("count(DISTINCT record_id) AS n_records"),
        )
    )
