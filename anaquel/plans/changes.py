"""Jobs that apply the hierarchy change feed to the stored tables, one rule per job.

The feed is assumed to contain the changes made since the tables were written. It is read from
``changes_dir`` if provided. Stored columns that no change sets are preserved, and search vectors
are kept up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anaquel.hierarchy import LEVELS, MEMBER_LISTING_COLUMNS, as_members
from anaquel.operators import cascade, feed, key_changes
from anaquel.operators.audit import build_numbered_audit_rows
from anaquel.operators.joins import lookup
from anaquel.operators.snapshots import as_snapshots
from anaquel.scratch import pin, pin_table
from anaquel.sources.tables import Tables
from anaquel.store import build_sequential_steps


def hierarchy_apply_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Merge inserts, updates and deletes into the hierarchy, without validation or cascades.

    Publishes the three hierarchy tables.
    """
    tables = Tables(spark, data_dir, changes_dir)
    changes = tables["hierarchy_changes"]
    members = pin(feed.apply_changes(as_members(tables), changes))
    tables.output(out_dir).publish(as_snapshots(members, tables.stored, changes))
    return members.selectExpr(
        *MEMBER_LISTING_COLUMNS,
        "prefix AS family_prefix",
        "kind",
        "item_kind",
        "active",
        "last_seq",
    )


def table_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Append the feed's new members to the hierarchy, parents first, rejecting key violations.

    Publishes the three hierarchy tables, and rejected_inserts with the reason for each rejection.
    """
    tables = Tables(spark, data_dir, changes_dir)
    store = tables.output(out_dir)
    validated = feed.validate_inserts(as_members(tables), tables["hierarchy_changes"])
    accepted = validated.filter("reason IS NULL")
    new_rows = as_snapshots(accepted, lambda name: tables.stored(name).limit(0))
    appends = {name: store.addition(name, df) for name, df in new_rows.items()}
    store.publish(
        {
            **tables.copies_for(store, *appends),
            "rejected_inserts": validated.filter("reason IS NOT NULL"),
        },
        *build_sequential_steps(appends),
    )
    members = as_members({level.table: store.read(level.table) for level in LEVELS})
    insert_seqs = accepted.select(*feed.MEMBER_KEY, "seq")
    return lookup(members, insert_seqs, feed.MEMBER_KEY).selectExpr(
        *MEMBER_LISTING_COLUMNS, "active", "seq"
    )


def cascade_deactivate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Cascade deactivations to descendant members and annul their active items.

    Publishes the three hierarchy tables and item_master.
    """
    tables = Tables(spark, data_dir, changes_dir)
    store = tables.output(out_dir)
    traced = pin_table(
        cascade.trace_deactivations(as_members(tables), tables["hierarchy_changes"])
    )
    snapshots = as_snapshots(cascade.apply_deactivations(traced), tables.stored)
    items = cascade.annul_items(tables.stored("item_master"), traced)
    store.publish({**snapshots, "item_master": items})
    return store.read("item_master").select(
        "item_id", "active", "annul_reason", "annulled_at", "annulled_by"
    )


def cascade_audit_trail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Build audit rows for direct and cascaded deactivations. Publishes deactivation_audit."""
    tables = Tables(spark, data_dir, changes_dir)
    changes = tables["hierarchy_changes"]
    store = tables.output(out_dir)
    traced = pin_table(cascade.trace_deactivations(as_members(tables), changes))
    audit_rows = build_numbered_audit_rows(
        cascade.build_deactivation_changes(traced, changes), "old_active"
    )
    store.publish(
        {"deactivation_audit": audit_rows.withColumnRenamed("old_active", "was_active")}
    )
    return store.read("deactivation_audit").select(
        "audit_id",
        "seq",
        "table_name",
        "record_id",
        "was_active",
        "actor",
        "changed_at",
    )


def deactivation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cascading impact of deactivating each group, class and family individually."""
    tables = Tables(spark, data_dir)
    return cascade.compute_deactivation_impact(
        as_members(tables), tables["item_master"], tables["assets"]
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Delete members and their descendants, and count the orphaned items.

    Publishes the three updated hierarchy tables, and one row per deleted member as deletion_audit.
    """
    tables = Tables(spark, data_dir, changes_dir)
    traced = pin(
        cascade.trace_deletions(as_members(tables), tables["hierarchy_changes"])
    )
    deletions = feed.as_changes(traced.filter("cause IS NOT NULL"), "DELETE", "cause")
    tables.output(out_dir).publish(
        {
            **as_snapshots(traced.filter("cause IS NULL"), tables.stored),
            "deletion_audit": build_numbered_audit_rows(deletions),
        }
    )
    return cascade.build_deletion_report(traced, tables["item_master"])


def cascade_rekey(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Apply group and class id changes and cascade them to their children's foreign keys.

    Publishes the three hierarchy tables, and one row per affected member as rekey_audit.
    """
    tables = Tables(spark, data_dir, changes_dir)
    traced = pin(
        key_changes.trace_rekeys(as_members(tables), tables["hierarchy_changes"])
    )
    tables.output(out_dir).publish(
        {
            **as_snapshots(key_changes.apply_rekeys(traced), tables.stored),
            "rekey_audit": build_numbered_audit_rows(
                key_changes.build_rekey_changes(traced)
            ),
        }
    )
    return traced.selectExpr(
        "table_name",
        "id AS former_id",
        "final_id AS record_id",
        "final_parent_id AS parent_id",
    )
