"""Key constraint validation for changes that insert, delete or update an id.

Whether a change succeeds depends on which earlier changes succeeded. Instead of processing the feed
sequentially in one task, all changes are validated in parallel assuming none is rejected, then
revalidated with the rejections found, until the results match the assumption. Each pass corrects
the earliest wrong result, so the fixed point is identical to applying the changes in order. Real
feeds converge in one to three passes. More are needed only when rejections form dependency chains,
which are then resolved transitively in a single step.
"""

from __future__ import annotations

from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.functions.changes import STAMP_COLUMNS, stamp_struct
from anaquel.hierarchy import CLASS, GROUP, LEVELS
from anaquel.operators.feed import MEMBER_KEY, as_changes
from anaquel.operators.graph import find_roots
from anaquel.operators.joins import semi_join, lookup
from anaquel.operators.rows import union_by_name, with_defaults
from anaquel.operators.timeline import Timeline, as_of_join, first_after, last_before
from anaquel.scratch import pin, pin_measured

_PASSES_BEFORE_SHORTCUT = 3

_KEY_CLAIMS = """inline(CASE
    WHEN op = 'INSERT' THEN array(struct(new_id AS id, 'enter' AS role))
    WHEN op = 'DELETE' THEN array(struct(old_id AS id, 'leave' AS role))
    WHEN old_id = new_id THEN array(struct(old_id AS id, 'stay' AS role))
    ELSE array(struct(old_id AS id, 'leave' AS role), struct(new_id AS id, 'enter' AS role))
END)"""


def refused_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the seq and reason ('no_such_member' or 'id_taken') of each rejected change.

    Changes must be deduplicated and have their ids set. Either input may include ``expires``, the
    seq at which that version of the row is deleted externally, unless it is overwritten first.
    """
    no_expiry = F.lit(None).cast("long")
    claims = with_defaults(changes, expires=no_expiry).selectExpr(
        "table_name",
        "seq",
        "expires",
        "op = 'INSERT' OR (op = 'UPDATE' AND old_id <> new_id) AS takes_id",
        "op = 'UPDATE' AND old_id <> new_id AS moves",
        _KEY_CLAIMS,
    )
    existing = semi_join(with_defaults(members, expires=no_expiry), claims, MEMBER_KEY)
    existing = existing.selectExpr(*MEMBER_KEY, "expires", "'enter' AS role")
    claims, n_claims = pin_measured(union_by_name([claims, existing]), "count(*)")
    timeline = Timeline(claims, MEMBER_KEY, "seq", n_claims)

    # A rejected change that acquires no id would not have affected which ids are in use, so only
    # changes that acquire an id need to converge.
    assumed_claims = claims.withColumn("refused", F.lit(False))
    for n_passes in count(1):
        checked_claims = _check_claims(assumed_claims, timeline)
        results, n_mismatches = pin_measured(
            checked_claims.filter("takes_id OR reason IS NOT NULL")
            .groupBy("seq", "takes_id", "refused")
            .agg(F.expr("max(reason) AS reason")),
            "count_if(takes_id AND refused = (reason IS NULL))",
        )
        rejections = results.filter("reason IS NOT NULL")
        if not n_mismatches:
            return rejections.select("seq", "reason")
        if n_passes < _PASSES_BEFORE_SHORTCUT:
            assumed_rejections = rejections.filter("takes_id").select("seq")
        else:
            assumed_rejections = _propagate_rejections(checked_claims, timeline)
        assumed_rejections = assumed_rejections.withColumn("refused", F.lit(True))
        assumed_claims = lookup(claims, assumed_rejections, "seq").fillna(
            {"refused": False}
        )


def _check_claims(claims: DataFrame, timeline: Timeline) -> DataFrame:
    """Add each claim's rejection reason, assuming only claims flagged ``refused`` were rejected."""
    applied_write = F.expr("IF(refused OR role = 'leave', NULL, struct(expires))")
    claims = timeline.scan(claims, last_write=last_before(applied_write))
    claims = claims.withColumn(
        "expired", F.expr("coalesce(last_write.expires < seq, false)")
    )
    key_state = F.expr(
        """CASE WHEN NOT refused AND role <> 'stay' THEN struct(role = 'enter' AS held, seq)
                WHEN expired THEN struct(false AS held, seq) END"""
    )
    return timeline.scan(claims, before=last_before(key_state)).selectExpr(
        "*",
        """CASE WHEN before.held AND NOT expired THEN IF(role = 'enter', 'id_taken', NULL)
                WHEN role <> 'enter' THEN 'no_such_member' END AS reason""",
    )


def _propagate_rejections(checked_claims: DataFrame, timeline: Timeline) -> DataFrame:
    """Refine the assumed rejections along dependency chains, saving one pass per dependency.

    A rekey has two claims. If one is valid, the other determines the outcome, and the valid claim's
    id ends up in the state the other claim observed: the old id stays in use if the new id is taken,
    and the new id stays free if the old id does not exist. The next claim on that id therefore
    observes the same state, which can be traced back to a claim with no dependency.
    """
    deciding_role = "IF(reason IS NOT NULL, role, IF(role = 'enter', 'leave', 'enter'))"
    deciding_claim = f"struct(IF(moves, (seq, {deciding_role} AS role), NULL) AS claim)"
    dependency = F.expr(f"IF(role <> 'stay' OR expired, {deciding_claim}, NULL)")
    claims = timeline.scan(checked_claims, handed=last_before(dependency)).filter(
        "takes_id"
    )
    claims = pin(
        claims.selectExpr(
            "(seq, role) AS node",
            "IF(expired, NULL, handed.claim) AS target",
            "(reason IS NULL) = (role = 'leave') AS held",
        )
    )
    roots = find_roots(claims.filter("target IS NOT NULL"))
    root_states = claims.filter("target IS NULL").selectExpr(
        "node AS end", "held AS held_at_end"
    )
    inferred_states = lookup(lookup(claims, roots, "node"), root_states, "end")
    rejected_claims = inferred_states.filter(
        "coalesce(held_at_end, held) = (node.role = 'enter')"
    )
    return rejected_claims.select("node.seq").distinct()


def trace_rekeys(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Resolve group and class id changes and cascade them to child members.

    Adds final_id, final_parent_id and ``cause``, the stamp of the last change to either id.
    A change is skipped if, at that point, its old id does not exist or its new id is already in use.
    """
    rekeys = changes.filter(
        f"op = 'UPDATE' AND old_id <> new_id AND table_name IN ('{GROUP.table}', '{CLASS.table}')"
    )
    rekeys = pin(
        rekeys.select(*STAMP_COLUMNS, "table_name", "op", "old_id", "new_id").distinct()
    )
    id_mapping = pin(
        _resolve_rekey_chains(
            rekeys.join(refused_changes(members, rekeys), "seq", "left_anti")
        )
    )
    parent_id_mapping = union_by_name(
        parent.only(id_mapping).selectExpr(
            f"'{child.table}' AS table_name", "id AS parent_id", "move AS above"
        )
        for parent, child in pairwise(LEVELS)
    )
    traced_members = lookup(
        lookup(members, id_mapping, MEMBER_KEY),
        parent_id_mapping,
        ["table_name", "parent_id"],
    )
    return traced_members.selectExpr(
        *members.columns,
        "coalesce(move.new_id, id) AS final_id",
        "coalesce(above.new_id, parent_id) AS final_parent_id",
        "greatest(move.stamp, above.stamp) AS cause",
    )


def apply_rekeys(traced_members: DataFrame) -> DataFrame:
    """Replace id and parent_id with their final values, keeping the original id as stored_id."""
    column_mapping = {
        "stored_id": "id",
        "id": "final_id",
        "parent_id": "final_parent_id",
    }
    return traced_members.withColumns(
        {name: F.col(source) for name, source in column_mapping.items()}
    )


def build_rekey_changes(traced_members: DataFrame) -> DataFrame:
    """Build one UPDATE feed row, from stored to final ids, per member rekeyed directly or by cascade."""
    rekeyed = traced_members.filter("cause IS NOT NULL")
    return as_changes(
        rekeyed, "UPDATE", "cause", id="final_id", parent_id="final_parent_id"
    )


def _resolve_rekey_chains(rekeys: DataFrame) -> DataFrame:
    """Map each old id to the final ``move`` in the chain that starts with its first rekey."""
    rekey_struct = F.struct(stamp_struct().alias("stamp"), "new_id")
    by_old_id = rekeys.select(
        "table_name", F.col("old_id").alias("id"), "seq", rekey_struct.alias("move")
    )
    by_new_id = rekeys.select(
        "table_name", F.col("new_id").alias("id"), "seq", rekey_struct.alias("node")
    )
    edges = as_of_join(
        by_new_id, by_old_id, MEMBER_KEY, "seq", target=first_after(F.col("move"))
    )
    roots = find_roots(edges.filter("target IS NOT NULL"))
    first_rekeys = by_old_id.groupBy(*MEMBER_KEY).agg(F.min("move").alias("node"))
    return lookup(first_rekeys, roots, "node").selectExpr(
        *MEMBER_KEY, "coalesce(end, node) AS move"
    )
