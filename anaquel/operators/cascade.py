"""Cascades deactivations and deletions down the hierarchy, one join per level for all changes.

A deactivation propagates only through members whose active flag it changes to false. It stops at
a member that is already inactive, leaving that member's active descendants unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anaquel.functions.changes import (
    is_deactivation,
    parse_person_id,
    record_id,
    stamp_struct,
)
from anaquel.hierarchy import CLASS, FAMILY, LEVELS
from anaquel.operators.assets import with_asset_counts
from anaquel.operators.feed import MEMBER_KEY, as_changes
from anaquel.operators.joins import semi_join, lookup
from anaquel.operators.rows import union_by_name, update_where
from anaquel.operators.timeline import Timeline, as_of_join, first_after, last_before
from anaquel.schemas import MEMBER
from anaquel.scratch import pin_measured

# The annul_reason recorded on items that are annulled because their family was deactivated.
ANNUL_REASON = "ANULACION MASIVA POR ANULACION DE FAMILIA"

IS_ACTIVE_FLAG_UPDATE = "op = 'UPDATE' AND NOT new_active <=> old_active"


def trace_deactivations(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the change stamps ``direct``, ``inherited`` and ``cause`` to each member.

    ``direct`` is the first deactivation that targets the member, ``inherited`` is the one that
    takes effect on its parent, and ``cause`` is the one that takes effect on the member itself.
    Each is null if there is no such change.
    """
    return _propagate_triggers(
        members, changes.filter(is_deactivation()), "NOT active <=> false"
    )


def trace_deletions(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the same stamps as :func:`trace_deactivations`, for DELETE changes."""
    return _propagate_triggers(members, changes.filter("op = 'DELETE'"), "true")


def apply_deactivations(traced: DataFrame) -> DataFrame:
    """Set active to false on the traced members that have a ``cause``."""
    return update_where(traced, F.expr("cause IS NOT NULL"), active=False)


def annul_items(items: DataFrame, traced: DataFrame) -> DataFrame:
    """Annul the active items of the families that have a ``cause``.

    If ``items`` has a cause_seq column, it is set to the seq of that cause.
    """
    families = FAMILY.only(traced).filter("cause IS NOT NULL")
    updates = {
        "active": 0,
        "annul_reason": ANNUL_REASON,
        "annulled_at": F.col("_cause.changed_at"),
        "annulled_by": parse_person_id(F.col("_cause.actor")),
    }
    if "cause_seq" in items.columns:
        updates["cause_seq"] = F.col("_cause.seq")
    items = lookup(
        items, families.selectExpr("id AS family_id", "cause AS _cause"), "family_id"
    )
    should_annul = F.expr("active = 1 AND _cause IS NOT NULL")
    return update_where(items, should_annul, **updates).drop("_cause")


def build_deactivation_changes(traced: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a feed row for each direct or inherited deactivation, even of an inactive member."""
    targets = _get_change_targets(changes.filter(is_deactivation())).distinct()
    direct = lookup(targets, traced, MEMBER_KEY, "inner")
    inherited = traced.filter("inherited IS NOT NULL").withColumn(
        "stamp", F.col("inherited")
    )
    prior_active = F.expr("IF(stamp.seq = cause.seq, active, false)")
    affected = union_by_name([direct, inherited]).withColumn("active", prior_active)
    return as_changes(affected, "UPDATE", "stamp", active="false")


def build_deletion_report(traced: DataFrame, items: DataFrame) -> DataFrame:
    """Report each member's outcome and how many items still reference each deleted family."""
    item_counts = items.groupBy("family_id").agg(F.expr("count(*) AS n_items"))
    deleted_family_id = F.expr(
        f"IF(table_name = '{FAMILY.table}' AND cause IS NOT NULL, id, NULL)"
    )
    return lookup(
        traced.withColumn("family_id", deleted_family_id), item_counts, "family_id"
    ).selectExpr(
        "table_name",
        "id AS record_id",
        """CASE WHEN direct IS NOT NULL THEN 'deleted'
                WHEN inherited IS NOT NULL THEN 'cascaded'
                ELSE 'kept' END AS outcome""",
        "coalesce(n_items, 0) AS n_dangling_items",
    )


def compute_deactivation_impact(
    members: DataFrame, items: DataFrame, assets: DataFrame
) -> DataFrame:
    """Count the records affected by deactivating each member on its own, aggregating bottom up."""
    count_cols = ["n_classes", "n_families", "n_items", "n_registered_assets"]
    children = with_asset_counts(items.filter("active = 1"), assets).selectExpr(
        "family_id AS parent_id",
        "0L AS n_classes",
        "0L AS n_families",
        "1L AS n_items",
        "n_registered AS n_registered_assets",
    )
    level_dfs = []
    for level in reversed(LEVELS):
        child_totals = (
            children.groupBy("parent_id").sum(*count_cols).toDF("id", *count_cols)
        )
        own_counts = {
            "n_classes": int(level is CLASS),
            "n_families": int(level is FAMILY),
        }
        total_exprs = [
            f"IF(active <=> false, 0, coalesce({name}, 0) + {own_counts.get(name, 0)}) AS {name}"
            for name in count_cols
        ]
        children = level.only(members).join(child_totals, "id", "left")
        children = children.selectExpr(
            "table_name", "id AS record_id", "parent_id", *total_exprs
        )
        level_dfs.append(children.drop("parent_id"))
    return union_by_name(level_dfs)


def compute_flag_transitions(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every transition of each member's active flag, including reactivations.

    Each row holds the stored member, the transition's ``stamp`` and the new value in ``set_to``.
    A parent may be deactivated many times, but whenever a child is not false, only the parent's
    next deactivation can change it. The cost therefore scales with the sum of changes and members
    rather than their product.
    """
    updates = _get_change_targets(
        changes.filter(IS_ACTIVE_FLAG_UPDATE), F.col("new_active").alias("set_to")
    ).distinct()
    direct, *event_counts = pin_measured(
        lookup(updates, members, MEMBER_KEY, "inner"),
        *(f"count_if(table_name = '{level.table}')" for level in LEVELS),
    )
    level_dfs, deactivations = [], None
    for level, n_events in zip(LEVELS, event_counts):
        events = level.only(direct)
        if deactivations is not None:
            initial = level.only(members).withColumn("set_to", F.col("active"))
            inherited = _next_parent_deactivations(
                union_by_name([events, initial]), deactivations
            )
            events, n_events = pin_measured(
                union_by_name([events, inherited]), "count(*)"
            )
        events = events.selectExpr("*", "stamp.seq")
        scanned = Timeline(events, "id", "seq", n_events).scan(
            events, before=last_before(F.struct("set_to"))
        )
        transitions = scanned.filter(
            "NOT set_to <=> IF(before IS NULL, active, before.set_to)"
        )
        transitions = transitions.drop("seq", "before")
        n_deactivations = 0
        if n_events and level is not FAMILY:
            transitions, n_deactivations = pin_measured(
                transitions, "count_if(NOT set_to)"
            )
        deactivations = transitions.filter("NOT set_to") if n_deactivations else None
        level_dfs.append(transitions)
    return union_by_name(level_dfs)


def get_final_member_states(transitions: DataFrame) -> DataFrame:
    """Return each changed member's final state, cause_seq and first deactivation (``cause``)."""
    return transitions.groupBy(
        "table_name", *(n for n in MEMBER.names if n != "active")
    ).agg(
        F.expr("max_by(set_to, stamp.seq) AS active"),
        F.expr("max(stamp.seq) AS cause_seq"),
        F.expr("min(IF(NOT set_to, stamp, NULL)) AS cause"),
    )


def _next_parent_deactivations(
    child_events: DataFrame, deactivations: DataFrame
) -> DataFrame:
    """For each non-false child event, return the parent's next deactivation as a child event."""
    events = deactivations.selectExpr(
        "id AS parent_id", "stamp.seq", "stamp AS switch_off"
    )
    eligible = semi_join(
        child_events.filter("NOT set_to <=> false"), events, "parent_id"
    )
    eligible = eligible.selectExpr(
        "* EXCEPT (stamp, set_to)", "stamp.seq", "false AS set_to"
    )
    joined = as_of_join(
        eligible, events, "parent_id", "seq", stamp=first_after(F.col("switch_off"))
    )
    return joined.filter("stamp IS NOT NULL").drop("seq").distinct()


def _get_change_targets(changes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the key of the member that each change targets, along with the change's stamp."""
    return changes.select(
        "table_name",
        record_id().alias("id"),
        stamp_struct().alias("stamp"),
        *extra_cols,
    )


def _propagate_triggers(
    members: DataFrame, triggers: DataFrame, is_affected: str
) -> DataFrame:
    """Propagate triggers top down, keeping the earliest per member matching ``is_affected``."""
    level_dfs = []
    for level in LEVELS:
        direct = (
            _get_change_targets(level.only(triggers))
            .groupBy("id")
            .agg(F.min("stamp").alias("direct"))
        )
        df = level.only(members).join(direct, "id", "left")
        if level_dfs:
            parents = level_dfs[-1].filter("cause IS NOT NULL")
            parent_causes = parents.selectExpr("id AS parent_id", "cause AS inherited")
            df = lookup(df, parent_causes, "parent_id")
        else:
            df = df.withColumn(
                "inherited", F.lit(None).cast(df.schema["direct"].dataType)
            )
        cause = F.expr(f"IF({is_affected}, least(direct, inherited), NULL) AS cause")
        level_dfs.append(df.select(*members.columns, "direct", "inherited", cause))
    return union_by_name(level_dfs)
