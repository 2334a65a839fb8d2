"""Applies the change feed while enforcing all of the hierarchy's constraints and cascade rules.

* A change is rejected if it has a null id, an unknown member, a duplicate id or a missing parent.
* An accepted INSERT or UPDATE writes the full new row, regardless of the old values it reports.
* Deletes, id changes and deactivations cascade from a parent to its children.
* A stored member whose parent is initially missing stays an orphan until it is rewritten.

Changes only cascade downwards, so the feed is not processed one change at a time. Each level is
resolved in full, using the completed history of its parent level:

1. link each written row to its parent's *lifecycle* (``life``): one member across its id changes;
2. find the rejected changes, given that a row is deleted when that lifecycle ends;
3. apply the lifecycle's *events* (``act_no``, from 1) to each row until the row is rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.functions.changes import (
    STAMP_COLUMNS,
    is_deactivation,
    member_struct,
    stamp_struct,
)
from anaquel.hierarchy import FAMILY, LEVELS
from anaquel.operators.feed import MEMBER_KEY, with_prior_rows
from anaquel.operators.graph import find_roots
from anaquel.operators.joins import anti_join, semi_join, lookup
from anaquel.operators.key_changes import refused_changes
from anaquel.operators.rows import union_by_name
from anaquel.operators.timeline import (
    Timeline,
    as_of_join,
    first_after,
    last_before,
    sum_before,
)
from anaquel.schemas import MEMBER
from anaquel.scratch import pin, pin_table

_NEW_COLUMNS = [f"new_{name}" for name in MEMBER.names]
_ATTEMPT_COLUMNS = [*STAMP_COLUMNS, "table_name", "op", "old_id", *_NEW_COLUMNS]
_PARENT_LINK_COLUMNS = [*MEMBER_KEY, "parent_id"]
_MAX_SEQ = 2**63 - 1


@dataclass(frozen=True)
class ReplayResult:
    """``applied`` holds every applied change, with its actual old row and a ``cascaded`` flag."""

    applied: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class _ParentHistory:
    """``holders`` maps each id to its lifecycle as of a seq; ``acts`` holds the cascading events."""

    holders: DataFrame
    acts: DataFrame


def replay(
    members: DataFrame, changes: DataFrame, known_orphans: DataFrame | None = None
) -> ReplayResult:
    """Return the applied changes, including cascades, and the rejected changes.

    To resume from an earlier replay, pass its :func:`get_remaining_orphans` as ``known_orphans``.
    """
    attempts = changes.withColumn("new", member_struct("new")).selectExpr(
        *STAMP_COLUMNS,
        "table_name",
        "op",
        "old_id",
        *(f"new.{n} AS new_{n}" for n in MEMBER.names),
    )
    applied, rejected, parent_history = [], [], None
    for level in LEVELS:
        stored = level.only(members)
        rows = _resolve_parents(
            stored, level.only(attempts).distinct(), parent_history, known_orphans
        )
        rejections = _find_rejections(rows)
        rows = lookup(rows, rejections, "seq", "left_anti")
        accepted = rows.filter("seq IS NOT NULL").selectExpr(
            *_ATTEMPT_COLUMNS, "false AS cascaded"
        )
        if parent_history:
            accepted = pin(
                union_by_name(
                    [accepted, _derive_cascaded_changes(rows, parent_history.acts)]
                )
            )
        old_columns = (f"prior.{name} AS old_{name}" for name in MEMBER.names)
        change_log = with_prior_rows(stored, accepted).selectExpr(
            "* EXCEPT (old_id, prior)", *old_columns
        )
        applied.append(pin_table(change_log))
        rejected.append(rejections)
        if level is not FAMILY:
            parent_history = _build_parent_history(stored, applied[-1])
    return ReplayResult(
        union_by_name(applied), changes.distinct().join(union_by_name(rejected), "seq")
    )


def get_first_deactivations(applied: DataFrame) -> DataFrame:
    """Return, as ``cause``, the first change that deactivated a member with each id."""
    deactivations = applied.filter(is_deactivation())
    by_member = deactivations.groupBy("table_name", F.col("new_id").alias("id"))
    return by_member.agg(F.min(stamp_struct()).alias("cause"))


def get_remaining_orphans(
    members: DataFrame, applied: DataFrame, known_orphans: DataFrame | None
) -> DataFrame:
    """Return the members that were orphans before a replay and were not written by it.

    A new member may have reused the missing parent's id, so the tables alone cannot identify them.
    """
    child_table_cases = " ".join(
        f"WHEN '{a.table}' THEN '{b.table}'" for a, b in pairwise(LEVELS)
    )
    parents = members.selectExpr(
        f"CASE table_name {child_table_cases} END AS table_name", "id AS parent_id"
    )
    parent_links = members.filter("parent_id IS NOT NULL").select(*_PARENT_LINK_COLUMNS)
    orphans = anti_join(parent_links, parents, ["table_name", "parent_id"])
    orphans = (
        orphans
        if known_orphans is None
        else orphans.unionByName(known_orphans).distinct()
    )
    return anti_join(
        orphans, applied.selectExpr("table_name", "old_id AS id"), MEMBER_KEY
    )


def _resolve_parents(
    stored: DataFrame,
    attempts: DataFrame,
    parent_history: _ParentHistory | None,
    known_orphans: DataFrame | None,
) -> DataFrame:
    """Union stored rows (null seq) and attempts, adding ``parent`` and any validation ``fault``."""
    link_sql = "parent_id AS link"
    if parent_history and known_orphans is not None:
        stored = lookup(
            stored,
            known_orphans.withColumn("is_unlinked", F.lit(True)),
            _PARENT_LINK_COLUMNS,
        )
        link_sql = "IF(is_unlinked, NULL, parent_id) AS link"
    initial_rows = stored.selectExpr(
        "table_name", link_sql, *(f"{n} AS new_{n}" for n in MEMBER.names)
    )
    rows = union_by_name(
        [attempts.withColumn("link", F.col("new_parent_id")), initial_rows]
    )
    expires_sql = "CAST(NULL AS bigint)"
    is_orphan = "false"
    if parent_history:
        id_assignments = parent_history.holders.withColumnRenamed("id", "link")
        rows = as_of_join(
            rows, id_assignments, "link", "seq", parent=last_before(F.col("holder"))
        )
        expires_sql = "parent.ends"
        is_orphan = "new_parent_id IS NOT NULL AND parent.life IS NULL"
    fault_sql = f"""CASE WHEN op <> 'INSERT' AND old_id IS NULL THEN 'null_id'
                     WHEN op <> 'DELETE' AND new_id IS NULL THEN 'null_id'
                     WHEN op <> 'DELETE' AND {is_orphan} THEN 'no_such_parent' END"""
    return pin(
        rows.selectExpr("*", f"{expires_sql} AS expires", f"{fault_sql} AS fault")
    )


def _find_rejections(rows: DataFrame) -> DataFrame:
    """Return the seq and reason of attempts that fail validation or have a missing or duplicate id."""
    stored = rows.filter("seq IS NULL").selectExpr(
        "table_name", "new_id AS id", "expires"
    )
    key_violations = refused_changes(
        stored, rows.filter("seq IS NOT NULL AND fault IS NULL")
    )
    return union_by_name(
        [
            key_violations,
            rows.filter("fault IS NOT NULL").selectExpr("seq", "fault AS reason"),
        ]
    )


def _derive_cascaded_changes(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Derive child changes from parent events, joining each row only to the events that affect it."""
    versions = rows.filter("NOT op <=> 'DELETE'").selectExpr(
        "table_name",
        "seq",
        *_NEW_COLUMNS,
        "new_id AS old_id",
        "parent.life",
        "parent.n_acts AS n_earlier",
    )
    rewrites = rows.filter("op <> 'INSERT'").selectExpr(
        "old_id", "seq", "seq AS rewrite"
    )
    versions = semi_join(versions, events, "life")
    versions = as_of_join(
        versions, rewrites, "old_id", "seq", until=first_after(F.col("rewrite"))
    )
    versions = versions.selectExpr(
        "* EXCEPT (seq, until)", "seq AS since", f"coalesce(until, {_MAX_SEQ}) AS seq"
    )
    event_numbers = events.select("life", "seq", "act_no")
    versions = as_of_join(
        pin(versions),
        event_numbers,
        "life",
        "seq",
        n_by_end=last_before(F.col("act_no")),
    )
    version_events = versions.filter("n_by_end > n_earlier").selectExpr(
        "* EXCEPT (seq)", "explode(sequence(n_earlier + 1, n_by_end)) AS act_no"
    )
    overrides = {
        "new_parent_id": "id_after",
        "new_active": "IF(last_off_no > n_earlier, false, new_active)",
    }
    return lookup(version_events, events, ["life", "act_no"], "inner").selectExpr(
        *STAMP_COLUMNS,
        "table_name",
        "op",
        "old_id",
        *(
            f"IF(op = 'DELETE', NULL, {overrides.get(name, name)}) AS {name}"
            for name in _NEW_COLUMNS
        ),
        "true AS cascaded",
    )


def _build_parent_history(stored: DataFrame, change_log: DataFrame) -> _ParentHistory:
    """Build a resolved level's history for its children. Lifecycles are keyed by initial id and seq."""
    inserted = change_log.filter("op = 'INSERT'").selectExpr("new_id AS id", "seq")
    creations = union_by_name([inserted, stored.select("id")])
    events = pin(_number_events(_trace_lifecycle_events(creations, change_log)))

    initial_ids = creations.selectExpr(
        "id", "seq", "struct(id, seq) AS life", "0L AS n_acts"
    )
    updated_ids = events.filter("op = 'UPDATE'").selectExpr(
        "id_after AS id", "seq", "life", "act_no AS n_acts"
    )
    released_ids = events.filter("NOT id <=> id_after").select("id", "seq")
    deletes = events.filter("op = 'DELETE'").selectExpr("life", "seq AS ends")
    id_assignments = lookup(
        union_by_name([initial_ids, updated_ids, released_ids]), deletes, "life"
    )
    id_assignments = id_assignments.selectExpr(
        "id", "seq", "struct(life, n_acts, ends) AS holder"
    )
    return _ParentHistory(id_assignments, events.drop("id"))


def _trace_lifecycle_events(creations: DataFrame, change_log: DataFrame) -> DataFrame:
    """Trace each delete, id change and deactivation through earlier ids to the member's creation."""
    id_changes = change_log.filter("old_id <> new_id").selectExpr("new_id AS id", "seq")
    id_assignments = union_by_name([creations, id_changes]).selectExpr(
        "*", "struct(id, seq) AS arrival"
    )
    events = (
        change_log.withColumn("is_off", is_deactivation())
        .filter("op = 'DELETE' OR old_id <> new_id OR is_off")
        .selectExpr(
            *STAMP_COLUMNS, "op", "old_id AS id", "new_id AS id_after", "is_off"
        )
    )
    events = pin(
        as_of_join(
            events, id_assignments, "id", "seq", node=last_before(F.col("arrival"))
        )
    )
    predecessor_edges = events.filter("id <> id_after").selectExpr(
        "struct(id_after AS id, seq) AS node", "node AS target"
    )
    traced = lookup(events, find_roots(predecessor_edges), "node")
    return traced.withColumn("life", F.coalesce("end", "node"))


def _number_events(events: DataFrame) -> DataFrame:
    """Number each lifecycle's events as act_no; last_off_no is its latest deactivation so far."""
    timeline = Timeline(events, "life", "seq")
    events = timeline.scan(events, n_before=sum_before(F.lit(1)))
    events = events.withColumn("act_no", F.expr("coalesce(n_before, 0) + 1"))
    deactivation_no = F.when(F.col("is_off"), F.col("act_no"))
    events = timeline.scan(events, earlier_off_no=last_before(deactivation_no))
    last_deactivation_no = F.coalesce(deactivation_no, "earlier_off_no").alias(
        "last_off_no"
    )
    return events.select(
        *STAMP_COLUMNS, "op", "id", "id_after", "life", "act_no", last_deactivation_no
    )
