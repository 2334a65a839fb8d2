"""Streaming jobs over the hierarchy change feed: audit log, cascades and the search index."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anaquel.buckets import MAX_ALTERNATIVES
from anaquel.hierarchy import CLASS, FAMILY, GROUP, LEVELS, Level, as_members
from anaquel.operators import cascade, search
from anaquel.operators.audit import build_audit_rows
from anaquel.operators.joins import semi_join, lookup
from anaquel.scratch import pin_measured, pin_table
from anaquel.store import Append, Output, Replace, Store, Upsert
from anaquel.streaming.runner import publish_batches

CASCADE_TABLES = (*(level.table for level in LEVELS), "item_master")

_SEQS_PER_RANGE = 100_000


def start_audit_log(changes: DataFrame, store: Store, **trigger) -> StreamingQuery:
    """Append exactly one row per change to streamed_audit, even for late or duplicate changes.

    The seq is the audit id. Duplicates can arrive at any time, so batches are deduplicated against
    the table itself. Its files are roughly sorted by seq, so a batch reads only nearby seq ranges.
    """

    def build_outputs(batch: DataFrame) -> dict[str, Output]:
        new_changes = batch.distinct()
        if "streamed_audit" in store:
            logged_seqs = store.read("streamed_audit").select(
                F.col("audit_id").alias("seq")
            )
            new_changes = new_changes.join(
                logged_seqs.filter(build_seq_range_filter(batch)), "seq", "left_anti"
            )
        return {
            "streamed_audit": Append(
                build_audit_rows(new_changes).withColumnRenamed("seq", "audit_id")
            )
        }

    return publish_batches(changes, store, "audit_log", build_outputs, trigger)


def start_cascade(
    changes: DataFrame, stored: Mapping[str, DataFrame], store: Store, **trigger
) -> StreamingQuery:
    """Apply active flag updates to the hierarchy, cascade them and annul affected items.

    The four tables are initialized from ``stored`` and gain cause_seq, the last change to update a
    flag. Batches must arrive in ascending seq order. Duplicates of applied changes are ignored;
    out-of-order changes cannot be applied and are appended to late_changes. Each batch reads all
    groups and classes (few, given their two-digit codes) but only the affected families and items.
    """
    if "applied_changes" not in store:
        null_seq = F.lit(None).cast("long")
        tables = {
            name: stored[name].withColumn("cause_seq", null_seq)
            for name in CASCADE_TABLES
        }
        tables["class_families"] = stored[FAMILY.table].select(CLASS.key, FAMILY.key)
        bucket_levels = {
            "class_families": CLASS,
            FAMILY.table: FAMILY,
            "item_master": FAMILY,
        }
        tables |= {
            name: Replace(tables[name], found_by=[level.key])
            for name, level in bucket_levels.items()
        }
        store.publish({**tables, "applied_changes": store.spark.range(0).toDF("seq")})

    def build_outputs(batch: DataFrame) -> dict[str, Output]:
        (last_seq,) = store.read("applied_changes").agg(F.max("seq")).first()
        is_new = "true" if last_seq is None else f"seq > {last_seq}"
        flag_updates, n_new, n_stale = pin_measured(
            batch.filter(cascade.IS_ACTIVE_FLAG_UPDATE),
            f"count_if({is_new})",
            f"count_if(NOT {is_new})",
        )
        outputs = {}
        if n_new:
            outputs |= _get_cascade_updates(store, flag_updates.filter(is_new))
            outputs["applied_changes"] = Append(
                flag_updates.filter(is_new).select("seq").distinct()
            )
        if n_stale:
            stale_updates = flag_updates.filter(f"NOT {is_new}").distinct()
            applied_seqs = store.read(
                "applied_changes", matching=stale_updates.select("seq")
            )
            outputs["late_changes"] = Append(
                stale_updates.join(applied_seqs, "seq", "left_anti")
            )
        return outputs

    return publish_batches(changes, store, "cascade", build_outputs, trigger)


def build_seq_range_filter(batch: DataFrame) -> str:
    """Build a SQL filter for the batch's seqs, using several ranges so late rows widen none."""
    seq_bounds = batch.groupBy(F.expr(f"seq DIV {_SEQS_PER_RANGE}")).agg(
        F.min("seq"), F.max("seq")
    )
    ranges = [row[1:] for row in seq_bounds.limit(MAX_ALTERNATIVES + 1).collect()]
    if len(ranges) > MAX_ALTERNATIVES:
        ranges = [batch.agg(F.min("seq"), F.max("seq")).first()]
    return (
        " OR ".join(f"seq BETWEEN {low} AND {high}" for low, high in ranges) or "false"
    )


def _get_cascade_updates(store: Store, changes: DataFrame) -> dict[str, Output]:
    """Return the upserts that apply the changes to the four cascade tables."""
    level_tables = {level.table: store.read(level.table) for level in (GROUP, CLASS)}
    affected_families = _get_affected_families(
        store, level_tables[CLASS.table], changes
    )
    level_tables[FAMILY.table] = pin_table(
        store.read(FAMILY.table, matching=affected_families)
    )
    transitions = cascade.compute_flag_transitions(as_members(level_tables), changes)
    final_states = pin_table(cascade.get_final_member_states(transitions))
    deactivated_families = FAMILY.as_table(
        final_states.filter("cause IS NOT NULL")
    ).select(FAMILY.key)
    items = store.read("item_master", matching=deactivated_families).filter(
        "active = 1"
    )
    outputs = {
        "item_master": Upsert(cascade.annul_items(items, final_states), ["item_id"])
    }
    for level in LEVELS:
        flags = level.only(final_states).selectExpr(
            f"id AS {level.key}", "active", "cause_seq"
        )
        updated_rows = lookup(
            level_tables[level.table].drop("active", "cause_seq"),
            flags,
            level.key,
            "inner",
        )
        outputs[level.table] = Upsert(updated_rows, [level.key])
    return outputs


def _get_affected_families(
    store: Store, classes: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ids of families that are changed directly or whose ancestor is deactivated."""

    def select_changed_ids(level: Level, df: DataFrame) -> DataFrame:
        return level.only(df).selectExpr(f"new_id AS {level.key}")

    deactivations = changes.filter("NOT new_active")
    child_classes = semi_join(
        classes, select_changed_ids(GROUP, deactivations), GROUP.key
    ).select(CLASS.key)
    descendants = store.read(
        "class_families",
        matching=child_classes.union(select_changed_ids(CLASS, deactivations)),
    )
    return descendants.select(FAMILY.key).union(select_changed_ids(FAMILY, changes))


def start_search_index(
    changes: DataFrame, families: DataFrame, store: Store, **trigger
) -> StreamingQuery:
    """Incrementally update live_postings, reindexing only families whose text changed.

    indexed_texts tracks the latest change per family, including deletes, so that a change arriving
    after a newer one is ignored.
    """
    if "indexed_texts" not in store:
        default_exprs = ["CAST(NULL AS bigint) AS last_seq", "false AS is_removed"]
        texts = families.selectExpr(
            "family_id", *default_exprs, "family_code", "family_name"
        )
        postings = search.postings(search.with_search_vectors(families))
        tables = {"indexed_texts": texts, "live_postings": postings}
        store.publish(
            {name: Replace(tables[name], found_by=["family_id"]) for name in tables}
        )

    def build_outputs(batch: DataFrame) -> dict[str, Output]:
        texts = pin_table(search.get_latest_texts(batch))
        indexed_texts = store.read("indexed_texts", matching=texts.select("family_id"))
        indexed_seqs = indexed_texts.selectExpr("family_id", "last_seq AS known_seq")
        updates = lookup(texts, indexed_seqs, "family_id").filter(
            "known_seq IS NULL OR known_seq < last_seq"
        )
        updates = pin_table(updates.drop("known_seq"))
        changed_texts = search.filter_changed_texts(
            updates, indexed_texts.filter("NOT is_removed")
        )
        postings = search.postings(search.with_search_vectors(changed_texts))
        return {
            "indexed_texts": Upsert(updates, ["family_id"]),
            "live_postings": Upsert(postings, ["family_id"], cleared=changed_texts),
        }

    return publish_batches(changes, store, "search_index", build_outputs, trigger)
