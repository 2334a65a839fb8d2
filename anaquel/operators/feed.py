"""Applies the hierarchy's change feed. Each change affects one member and does not cascade.

Changes are applied in seq order. Rows with the same seq are duplicates of one change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.functions.changes import member_struct
from anaquel.hierarchy import LEVELS
from anaquel.operators.graph import find_roots
from anaquel.operators.joins import lookup, update_from
from anaquel.operators.rows import union_by_name
from anaquel.operators.timeline import Timeline, as_of_join, last_before
from anaquel.schemas import MEMBER
from anaquel.scratch import pin

MEMBER_KEY = ["table_name", "id"]


def as_changes(
    members: DataFrame, op: str, stamp_col: str, **new_values: str
) -> DataFrame:
    """Convert members to UPDATE or DELETE feed rows, with metadata from the ``stamp_col`` struct.

    ``new_values`` are SQL expressions for the fields that an UPDATE sets.
    """
    old = [f"{name} AS old_{name}" for name in MEMBER.names]
    new = [
        f"IF({op == 'UPDATE'}, {new_values.get(n, n)}, NULL) AS new_{n}"
        for n in MEMBER.names
    ]
    return members.selectExpr(
        f"{stamp_col}.*", "table_name", f"'{op}' AS op", *old, *new
    )


def explode_key_events(changes: DataFrame) -> DataFrame:
    """Return one row per change and affected id, with that id's after-image in ``leaves``.

    is_subject marks the id that the change targets. Only an UPDATE of the id produces a second row.
    """
    flags = (
        "IF(op = 'UPDATE' AND NOT old_id <=> new_id, array(true, false), array(true))"
    )
    return (
        changes.selectExpr("*", f"explode({flags}) AS is_subject")
        .withColumn("id", F.expr("IF(is_subject AND op <> 'INSERT', old_id, new_id)"))
        .withColumn(
            "leaves",
            F.when(F.expr("op <> 'DELETE' AND id = new_id"), member_struct("new")),
        )
    )


def get_latest_key_events(changes: DataFrame) -> DataFrame:
    """Return last_seq and the latest after-image (``leaves``, null if removed) per affected id."""
    return (
        explode_key_events(changes)
        .filter("id IS NOT NULL")
        .groupBy(*MEMBER_KEY)
        .agg(F.expr("max(seq) AS last_seq"), F.expr("max_by(leaves, seq) AS leaves"))
    )


def apply_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes to the members and add last_seq. Old values are not validated."""
    return apply_key_events(members, get_latest_key_events(changes))


def apply_key_events(members: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Upsert or delete members using rows from :func:`get_latest_key_events`, adding last_seq."""
    upserts = latest_events.filter("leaves IS NOT NULL").select(
        "table_name", "leaves.*", "last_seq"
    )
    return union_by_name(
        [members.join(latest_events, MEMBER_KEY, "left_anti"), upserts]
    )


def compute_net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two member snapshots into one unstamped feed row per id; op is null if unchanged."""
    old, new = (
        members.select(*MEMBER_KEY, F.struct(*MEMBER.names).alias(side))
        for side, members in (("old", before), ("new", after))
    )
    op = """CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE'
                 WHEN old <> new THEN 'UPDATE' END AS op"""
    fields = (
        f"{side}.{name} AS {side}_{name}"
        for side in ("old", "new")
        for name in MEMBER.names
    )
    return old.join(new, MEMBER_KEY, "full").selectExpr("table_name", op, *fields)


def with_stored_ids(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Add stored_id, the id each resulting member had before the changes, or null if inserted.

    Each member is traced back through its id changes to an id that had not been vacated earlier.
    """
    key_changes = changes.filter("op <> 'UPDATE' OR NOT old_id <=> new_id").distinct()
    events = explode_key_events(key_changes).filter("id IS NOT NULL")
    events = pin(events.selectExpr(*MEMBER_KEY, "seq", "is_subject", "old_id"))
    events = events.withColumn("node", F.struct(*MEMBER_KEY, "seq"))
    id_updates = events.filter("NOT is_subject")
    id_updates = id_updates.selectExpr(
        "table_name", "old_id AS id", "seq - 1 AS seq", "node"
    )
    prior_events = events.selectExpr(*MEMBER_KEY, "seq", "seq AS event")
    id_updates = as_of_join(
        id_updates, prior_events, MEMBER_KEY, "seq", before=last_before(F.col("event"))
    )
    roots = find_roots(
        id_updates.selectExpr("node", "(table_name, id, before AS seq) AS target")
    )
    latest_events = events.groupBy(*MEMBER_KEY).agg(F.max("node").alias("node"))
    stored_id_expr = "IF(end.seq IS NULL, end.id, NULL) AS stored_id"
    stored_ids = lookup(latest_events, roots, "node").selectExpr(
        *MEMBER_KEY, stored_id_expr
    )
    return update_from(
        members.withColumn("stored_id", F.col("id")), stored_ids, MEMBER_KEY
    )


def with_prior_rows(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add ``prior``, the target id's row just before each one, if any."""
    stored = members.select(*MEMBER_KEY, F.struct(*MEMBER.names).alias("leaves"))
    timeline = Timeline(explode_key_events(changes), MEMBER_KEY, "seq")
    history = union_by_name([explode_key_events(changes.distinct()), stored])
    scanned = timeline.scan(history, before=last_before(F.struct("leaves")))
    return scanned.filter("is_subject").selectExpr(
        *changes.columns, "before.leaves AS prior"
    )


def find_inconsistent_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Find changes that conflict with the prior state, which suggests gaps in the feed."""
    problem = (
        F.when(
            F.expr("op = 'INSERT'"), F.expr("IF(prior IS NULL, NULL, 'already_there')")
        )
        .when(F.expr("prior IS NULL"), "not_there")
        .when(F.col("prior") != member_struct("old"), "stale_row")
    )
    target_id = F.expr("IF(op = 'INSERT', new_id, old_id) AS record_id")
    return (
        with_prior_rows(members, changes)
        .select("seq", "table_name", "op", target_id, problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )


def validate_inserts(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the feed's INSERTs as members, with seq and a rejection ``reason`` (null if valid).

    Levels are validated top down, so a parent accepted in this batch counts as existing. If
    several valid inserts share an id, only the earliest is accepted.
    """
    inserts = changes.filter("op = 'INSERT'").withColumn("m", member_struct("new"))
    inserts = inserts.select("table_name", "m.*", "seq").distinct()
    level_dfs, parents = [], None
    for level in LEVELS:
        stored_ids = level.only(members).select("id")
        df = lookup(
            level.only(inserts), stored_ids.selectExpr("id", "true AS taken"), "id"
        )
        if parents is None:
            df = df.withColumn("orphan", F.lit(False))
        else:
            df = lookup(
                df, parents.selectExpr("id AS parent_id", "true AS found"), "parent_id"
            )
            df = df.withColumn(
                "orphan", F.expr("parent_id IS NOT NULL AND found IS NULL")
            )
        earliest = (
            df.filter("NOT orphan").groupBy("id").agg(F.min("seq").alias("earliest"))
        )
        reason = """CASE WHEN id IS NULL THEN 'null_id'
                         WHEN taken OR seq > earliest THEN 'id_taken'
                         WHEN orphan THEN 'no_such_parent' END AS reason"""
        df = pin(lookup(df, earliest, "id").selectExpr(*inserts.columns, reason))
        parents = stored_ids.union(df.filter("reason IS NULL").select("id"))
        level_dfs.append(df)
    return union_by_name(level_dfs)
