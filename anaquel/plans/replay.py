"""Replay the hierarchy change feed in batches with all rules, and roll back from the audit log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.hierarchy import FAMILY, as_members
from anaquel.operators import audit, cascade, feed, rules
from anaquel.operators.joins import anti_join, lookup
from anaquel.operators.rows import union_by_name
from anaquel.operators.snapshots import as_snapshots
from anaquel.scratch import pin_table, short_lived_tables
from anaquel.sources.tables import Tables
from anaquel.store import Output, Store, Upsert

LOG, REFUSED = "replay_audit", "refused_changes"
ANNULLED = "annulled_items"
UNLINKED = "unlinked_members"

PERIODS = ("day", "month", "quarter")


@short_lived_tables()
def hierarchy_trigger_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Apply a change feed or one batch with key checks, all three cascades and item annulment.

    Resumes from the state in ``data_dir`` and atomically publishes the three levels (families with
    search vectors), item_master, and four tracking tables: replay_audit (direct and cascaded
    changes), refused_changes, annulled_items, and unlinked_members (pre-existing orphans).
    Previously processed changes are skipped. A change that arrives after a higher seq was applied
    is rejected as 'too_late'. Returns the audit log.
    """
    tables = Tables(spark, data_dir, changes_dir)
    store = tables.output(out_dir)
    store.publish(*_delivery_steps(tables, tables["hierarchy_changes"], store))
    return store.read(LOG)


def hierarchy_delivery_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
    period: str = "quarter",
) -> DataFrame:
    """Apply the feed in daily, monthly or quarterly batches, each as in hierarchy_trigger_replay.

    Changes are assigned to periods by the running maximum of changed_at in seq order, so each batch
    is a contiguous seq range. Reruns resume after the last published seq. Returns every member and
    item with its latest audit id and the batch that last modified it.
    """
    tables = Tables(spark, data_dir, changes_dir)
    changes = tables["hierarchy_changes"]
    store = tables.output(out_dir)
    end_seqs = _collect_delivery_end_seqs(changes, period)
    for end_seq in end_seqs.values():
        delivery = changes.filter(changes.seq <= end_seq)
        previous = tables
        if (delivered_seq := store.progress.get("delivered_seq")) is not None:
            if delivered_seq >= end_seq:
                continue
            delivery = delivery.filter(changes.seq > delivered_seq)
            previous = Tables.of(store)
        with short_lived_tables():
            steps = _delivery_steps(previous, delivery, store)
            store.publish(*steps, progress={"delivered_seq": end_seq})

    result = Tables.of(store) if "delivered_seq" in store.progress else tables
    members = as_members(result).withColumn("active", F.expr("int(active)"))
    items = result["item_master"].selectExpr(
        "'item_master' AS table_name",
        *(f"item_{field} AS {field}" for field in ("id", "code", "name")),
        "family_id AS parent_id",
        "active",
    )
    return lookup(
        union_by_name([members, items]), _get_latest_audit_refs(result), feed.MEMBER_KEY
    ).select(
        "table_name",
        *(F.col(field).alias(f"record_{field}") for field in ("id", "code", "name")),
        "parent_id",
        "active",
        "last_audit_id",
        _delivery_date_expr(F.col("seq"), end_seqs).alias("last_delivery"),
    )


@short_lived_tables()
def restore_hierarchy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    moment: str,
    actor: str = "restore_hierarchy",
) -> DataFrame:
    """Restore the hierarchy to a point in time using only the published tables and replay_audit.

    Rolls back the first change logged at or after ``moment`` and every later log entry.
    Atomically publishes the three levels (families with search vectors), restore_outcomes, and the
    audit log. Each modified member gets one audit row attributed to ``actor``, so a restore can
    itself be rolled back. Annulled items stay annulled. Returns restore_outcomes.
    """
    tables = Tables(spark, data_dir)
    members = as_members(tables)
    log = tables.stored(LOG)
    store = tables.output(out_dir)
    since_cutoff = f"changed_at >= TIMESTAMP_NTZ '{datetime.fromisoformat(moment)}'"
    agg_exprs = (
        f"min(IF({since_cutoff}, audit_id, NULL))",
        "max(seq)",
        "coalesce(max(audit_id), 0)",
    )
    cutoff_id, last_seq, max_audit_id = log.selectExpr(*agg_exprs).first()
    rollback_changes = pin_table(
        audit.build_rollback_changes(log.filter(log.audit_id >= cutoff_id))
    )
    restored = pin_table(feed.apply_changes(members, rollback_changes))
    net_changes = pin_table(feed.compute_net_changes(members, restored))
    modified = net_changes.filter("op IS NOT NULL").withColumns(
        {
            "seq": F.lit(last_seq).cast("long"),
            "changed_at": F.localtimestamp(),
            "actor": F.lit(actor),
            "db_user": F.current_user(),
            "cascaded": F.lit(False),
        }
    )
    outcome = """CASE op WHEN 'DELETE' THEN 'dropped' WHEN 'INSERT' THEN 'recovered'
                         WHEN 'UPDATE' THEN 'reverted' ELSE 'kept' END AS outcome"""
    outcomes = net_changes.selectExpr(
        "table_name",
        "coalesce(new_id, old_id) AS record_id",
        outcome,
        "new_code AS member_code",
        "new_name AS member_name",
        "new_parent_id AS parent_id",
        "new_prefix AS family_prefix",
        *(f"new_{field} AS {field}" for field in ("kind", "item_kind", "active")),
    )
    audit_rows = audit.build_numbered_audit_rows(
        modified, "cascaded", start=max_audit_id + 1
    )
    copies, appends = tables.extended(store, **{LOG: audit_rows})
    levels = as_snapshots(restored, tables.stored, rollback_changes, indexed=True)
    store.publish(copies, appends | levels | {"restore_outcomes": outcomes})
    return store.read("restore_outcomes")


def hierarchy_restore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moment: str = "2025-07-01",
) -> DataFrame:
    """Run a recovery drill: replay the full feed, then roll back with restore_hierarchy."""
    out_dir = Tables(spark, data_dir).output(out_dir).folder.location
    hierarchy_trigger_replay(spark, data_dir, out_dir)
    return restore_hierarchy(spark, out_dir, out_dir, moment=moment)


def _delivery_steps(
    previous: Tables, changes: DataFrame, store: Store
) -> list[dict[str, Output]]:
    members = as_members(previous)
    max_audit_id = 0
    late_rejections = []
    if LOG in previous:
        processed = union_by_name(
            [previous.stored(LOG), previous.stored(REFUSED).select("seq")]
        )
        last_seq, max_audit_id = processed.selectExpr(
            "max(seq)", "coalesce(max(audit_id), 0)"
        ).first()
        is_stale = (changes.seq <= F.lit(last_seq)).eqNullSafe(True)
        stale_changes = changes.filter(is_stale)
        changes = changes.filter(~is_stale)
        if not stale_changes.isEmpty():
            late_changes = anti_join(stale_changes.distinct(), processed, "seq")
            late_rejections = [late_changes.withColumn("reason", F.lit("too_late"))]
    orphans = previous.stored(UNLINKED) if UNLINKED in previous else None
    result = rules.replay(members, changes, orphans)

    deactivations = FAMILY.only(rules.get_first_deactivations(result.applied))
    items = previous.stored("item_master")
    to_annul = deactivations.selectExpr("id AS family_id", "cause.seq AS _seq")
    to_annul = lookup(items.filter("active = 1"), to_annul, "family_id", "inner")
    if previous.copies_for(store, "item_master"):
        items_output = cascade.annul_items(items, deactivations)
    else:
        items_output = Upsert(
            cascade.annul_items(to_annul.drop("_seq"), deactivations), ["item_id"]
        )
    new_records = {
        LOG: audit.build_numbered_audit_rows(
            result.applied, "cascaded", start=max_audit_id + 1
        ),
        REFUSED: union_by_name([result.refused, *late_rejections]),
        ANNULLED: to_annul.selectExpr("item_id", "_seq AS seq"),
    }
    copies, appends = previous.extended(store, **new_records)
    updated_members = feed.apply_changes(members, result.applied)
    updates = as_snapshots(
        updated_members, previous.stored, result.applied, indexed=True
    ) | {
        "item_master": items_output,
        UNLINKED: rules.get_remaining_orphans(members, result.applied, orphans),
    }
    return [copies, appends | updates]


def _collect_delivery_end_seqs(changes: DataFrame, period: str) -> dict[date, int]:
    """Return each batch's inclusive end seq, oldest first. Collects one row per period."""
    if period not in PERIODS:
        raise ValueError(f"the period must be one of {PERIODS}, not {period!r}")
    day = F.expr("date(changed_at)")
    by_period = changes.groupBy(day if period == "day" else F.trunc(day, period))
    seq_ranges = sorted(
        by_period.agg(F.min("seq"), F.max("seq")).collect(), reverse=True
    )
    end_seqs = {}
    end_seq = max((max_seq for _, _, max_seq in seq_ranges), default=0)
    for period_start, min_seq, _ in seq_ranges:
        if min_seq <= end_seq:
            end_seqs[period_start], end_seq = end_seq, min_seq - 1
    return dict(sorted(end_seqs.items()))


def _delivery_date_expr(seq: Column, end_seqs: dict[date, int]) -> Column:
    upper_bounds = F.lit(list(end_seqs.values())).cast("array<long>")
    batch_index = F.size(F.filter(upper_bounds, lambda end_seq: end_seq < seq))
    return F.when(
        seq.isNotNull(), F.get(F.lit(list(end_seqs)).cast("array<date>"), batch_index)
    )


def _get_latest_audit_refs(tables: Tables) -> DataFrame:
    """Return last_audit_id and the latest seq for each audited member and annulled item."""
    audit_refs = tables.spark.createDataFrame(
        [], "table_name string, id long, audit_id long, seq long"
    )
    if LOG in tables:
        audit_rows = tables.stored(LOG).withColumnRenamed("record_id", "id")
        item_exprs = "'item_master' AS table_name", "item_id AS id", "seq"
        audit_refs = union_by_name(
            [audit_rows, tables.stored(ANNULLED).selectExpr(*item_exprs)]
        )
    agg_exprs = F.max("audit_id").alias("last_audit_id"), F.max("seq").alias("seq")
    return audit_refs.groupBy(*feed.MEMBER_KEY).agg(*agg_exprs)
