"""Recurring post-migration jobs: load new catalog editions and apply change batches."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.hierarchy import FAMILY, LEVELS, as_members
from anaquel.operators import audit, editions, feed, versions
from anaquel.operators.classification import classify
from anaquel.operators.constraints import validate_hierarchy
from anaquel.operators.joins import anti_join, semi_join, lookup, bloom_prefilter
from anaquel.operators.rows import row_differences, union_by_name
from anaquel.operators.search import fill_missing_vectors
from anaquel.operators.snapshots import as_snapshots
from anaquel.scratch import pin, pin_table, short_lived_tables
from anaquel.session import run_concurrently
from anaquel.sources import catalog_csv
from anaquel.sources.tables import CHANGE_FEED_TABLES, Tables
from anaquel.store import Append, Output, Store, Upsert

_RUN_COUNTS_SCHEMA = """run_month date, table_name string,
    n_rows long, n_added long, n_removed long, n_changed long"""
_MONTHLY_OUTPUTS = (
    *(level.table for level in LEVELS),
    *("member_seqs", "change_audit", "location_history", "run_counts"),
)


@short_lived_tables()
def catalog_rollout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    actor: str = "catalog_rollout",
) -> DataFrame:
    """Merge a new catalog edition into the existing hierarchy and items, preserving their ids.

    Atomically publishes the three levels (families with current search vectors), the reclassified
    item_master, item_history with each renamed item's old version, rollout_audit with each inserted
    or renamed member attributed to ``actor``, rejected_lines and rejected_catalog_rows. Returns
    a summary of the outcome for each family and its items.
    """
    tables = Tables(spark, data_dir)
    items = tables.stored("item_master")
    store = tables.output(out_dir)
    catalog, rejected = catalog_csv.stage_catalog_lines(tables.catalog_lines())
    catalog = pin_table(catalog)

    def merge_members() -> DataFrame:
        members = pin_table(
            as_members(editions.merge_hierarchy(tables, catalog), "outcome")
        )
        # Check parent keys only for inserts; pre-existing orphans should not fail this edition.
        new_parent_id = F.expr("IF(outcome = 'inserted', parent_id, NULL)")
        validate_hierarchy(members.withColumn("parent_id", new_parent_id))
        return members

    def merge_items() -> DataFrame:
        return pin_table(editions.merge_items(items, tables["item_history"], catalog))

    members, merged_items = run_concurrently(
        spark, lambda task: task(), [merge_members, merge_items]
    )
    changes = editions.build_merge_changes(as_members(tables), members, actor)
    n_audit_rows = (
        tables.stored("rollout_audit").count() if "rollout_audit" in tables else 0
    )
    store.publish(
        *tables.extended(
            store,
            item_history=editions.build_item_history_rows(merged_items),
            rollout_audit=audit.build_numbered_audit_rows(
                changes, start=n_audit_rows + 1
            ).drop("seq"),
        ),
        {
            **as_snapshots(members, tables.stored, indexed=True),
            "item_master": classify(merged_items, FAMILY.as_table(members)).select(
                *items.columns
            ),
            "rejected_lines": rejected,
            "rejected_catalog_rows": catalog.filter(f"NOT ({editions.IS_ENTRY})"),
        },
    )
    return editions.summarize_family_outcomes(
        tables["item_family"],
        items,
        store.read("item_family"),
        store.read("item_master"),
    )


@short_lived_tables()
def apply_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Apply one batch of both feeds to the latest state, each change exactly once even if late.

    Atomically publishes the three levels (families with current search vectors), change_audit,
    location_history, and member_seqs (the latest seq per id). Returns the added, removed and
    changed row counts per table. Adds a version_id to the history so that later in-place runs
    can upsert only the affected versions.
    """
    tables = Tables(spark, data_dir, changes_dir)
    store = tables.output(out_dir)
    before = _get_tracked_tables(tables)
    steps, replaced = _delivery_steps(tables, tables, store)
    store.publish(*steps)
    return _compute_run_counts(before, tables, replaced, store)


@short_lived_tables()
def monthly_change_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Apply both feeds in calendar-month batches, each as in apply_delivery.

    Each run appends its counts to run_counts, which is returned. Reruns, including in-place ones,
    process only new months. If an earlier month's rows have changed, the output tables are rolled
    back to their state before that month, and the feeds must contain all months from then on.
    """
    tables = Tables(spark, data_dir, changes_dir)
    store = tables.output(out_dir)
    month_col = F.expr("trunc(date(changed_at), 'month')")
    feeds = {
        name: tables[name].withColumn("month", month_col) for name in CHANGE_FEED_TABLES
    }
    digests, runs = _compute_monthly_digests(feeds), store.progress.get(
        "monthly_runs", {}
    )
    changed = [
        month
        for month in digests
        if runs.get(month, {}).get("digest") != digests[month]
    ]
    if stale_months := [month for month in runs if changed and month >= min(changed)]:
        version = runs[min(stale_months)]["version_before"]
        runs = {month: run for month, run in runs.items() if month not in stale_months}
        store.revert(_MONTHLY_OUTPUTS, version, progress={"monthly_runs": runs})
        tables = Tables(spark, data_dir)
    if "run_counts" not in store:
        store.publish(
            {"run_counts": spark.createDataFrame([], _RUN_COUNTS_SCHEMA).limit(0)}
        )

    pending = sorted(month for month in digests if changed and month >= min(changed))
    feeds = {
        name: pin_table(df.filter(month_col.isin(pending)), "month")
        for name, df in feeds.items()
    }
    for month in pending:
        previous = Tables.of(store) if runs else tables
        delivery = {name: df.filter(df.month == month) for name, df in feeds.items()}
        runs = runs | {
            month: {"digest": digests[month], "version_before": store.version}
        }
        with short_lived_tables():
            before = _get_tracked_tables(previous)
            steps, replaced = _delivery_steps(previous, delivery, store)
            counts_step = partial(
                _run_counts, date.fromisoformat(month), before, delivery, replaced
            )
            store.publish(*steps, counts_step, progress={"monthly_runs": runs})
    return store.read("run_counts")


def _compute_monthly_digests(feeds: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return a checksum of each month's changes, ignoring duplicate rows."""
    columns = "string(month) AS month", "xxhash64(*) AS hash"
    hashed = union_by_name(df.selectExpr(*columns) for df in feeds.values())
    return dict(hashed.distinct().groupBy("month").agg(F.bit_xor("hash")).collect())


def _delivery_steps(
    previous: Tables, delivery: Mapping[str, DataFrame], store: Store
) -> tuple[list[dict[str, Output]], DataFrame | None]:
    """Return the publish steps and the location versions they replace (None on a full rewrite)."""
    changes = delivery["hierarchy_changes"]
    if "change_audit" in previous:
        applied_seqs = previous.stored("change_audit").selectExpr("audit_id AS seq")
        changes = changes.join(applied_seqs, "seq", "left_anti")

    update_locations = partial(
        _update_history, previous, delivery["location_changes"], store
    )
    tasks = [partial(_update_hierarchy, previous, changes), update_locations]
    hierarchy, (history, replaced) = run_concurrently(
        store.spark, lambda task: task(), tasks
    )
    audit_rows = audit.build_audit_rows(changes.distinct()).withColumnRenamed(
        "seq", "audit_id"
    )
    copies, appends = previous.extended(store, change_audit=audit_rows)
    return [copies, appends | hierarchy | {"location_history": history}], replaced


def _update_history(
    previous: Tables, changes: DataFrame, store: Store
) -> tuple[Output, DataFrame | None]:
    """Return an upsert of the affected location versions, and the versions it replaces.

    Returns the full history and None unless ``store`` already has the history with version ids.
    """
    name = "location_history"
    history = previous.stored(name)
    is_stored_with_ids = "version_id" in history.columns and not previous.copies_for(
        store, name
    )
    if (
        is_stored_with_ids
        and store.revisions(name).filter("version_id IS NULL").isEmpty()
    ):
        affected_ids = versions.get_affected_versions(history, changes).select(
            "version_id"
        )
        applied = bloom_prefilter(store.revisions(name).select("seq"), changes, "seq")
        affected_ids, applied = run_concurrently(
            store.spark, pin_table, [affected_ids, applied]
        )
        replaced = pin(store.read(name, matching=affected_ids))
        upserts = versions.revise_history(
            replaced, changes, only_touched=True, applied=applied
        )
        upserts = upserts.withColumn(
            "version_id", F.expr("coalesce(version_id, 'seq ' || seq)")
        )
        return Upsert(upserts, ["version_id"]), replaced
    version_id = F.expr("'row ' || monotonically_increasing_id()")
    return (
        versions.revise_history(history, changes).withColumn("version_id", version_id),
        None,
    )


def _update_hierarchy(previous: Tables, changes: DataFrame) -> dict[str, DataFrame]:
    """Return the levels and member_seqs after applying changes newer than each id's last seq."""
    events = feed.get_latest_key_events(changes)
    seqs = (
        previous.stored("member_seqs") if "member_seqs" in previous else events.limit(0)
    )
    seqs = seqs.select(*feed.MEMBER_KEY, "last_seq")
    events = lookup(
        events, seqs.withColumnRenamed("last_seq", "known_seq"), feed.MEMBER_KEY
    )
    events = pin_table(events.filter("known_seq IS NULL OR known_seq < last_seq"))
    # Members not referenced by any change bypass the merge and are copied to the new tables.
    ids = pin_table(_get_referenced_ids(changes).distinct())
    affected, unaffected = {}, {}
    for level in LEVELS:
        stored = previous.stored(level.table)
        level_ids = level.only(ids).select("id").toDF(level.key)
        affected[level.table] = semi_join(stored, level_ids, level.key)
        unaffected[level.table] = anti_join(stored, level_ids, level.key)
    unaffected[FAMILY.table] = fill_missing_vectors(unaffected[FAMILY.table])
    members = feed.apply_key_events(as_members(affected), events)
    updated = as_snapshots(members, affected.get, changes, indexed=True)
    unchanged_seqs = seqs.join(events, feed.MEMBER_KEY, "left_anti")
    return {
        **{name: union_by_name([df, unaffected[name]]) for name, df in updated.items()},
        "member_seqs": union_by_name([unchanged_seqs, events.select(*seqs.columns)]),
    }


def _get_referenced_ids(changes: DataFrame) -> DataFrame:
    return changes.selectExpr("table_name", "explode(array(old_id, new_id)) AS id")


def _get_tracked_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return the tables included in the run counts, each with its key column first."""
    levels = {level.table: tables[level.table] for level in LEVELS}
    empty_log = tables.spark.range(0).toDF("audit_id")
    log = tables.stored("change_audit") if "change_audit" in tables else empty_log
    return {**levels, "audit_log": log, "location_history": tables["location_history"]}


def _compute_run_counts(
    before: Mapping[str, DataFrame],
    delivery: Mapping[str, DataFrame],
    replaced: DataFrame | None,
    written: Store,
) -> DataFrame:
    """Compute a run's row counts, comparing only the batch's keys since no other rows can differ.

    If ``replaced`` is given, only those location versions are compared with the newly written ones.
    """
    changes = delivery["hierarchy_changes"]
    history = "location_history"
    after = _get_tracked_tables(Tables.of(written))
    ids = _get_referenced_ids(changes)
    keys = {
        level.table: level.only(ids).select("id").toDF(level.key) for level in LEVELS
    }
    keys["audit_log"] = changes.selectExpr("seq AS audit_id")
    keys[history] = delivery["location_changes"].select(versions.KEY)

    def filter_by_keys(keys_df: DataFrame, df: DataFrame) -> DataFrame:
        return semi_join(
            bloom_prefilter(df, keys_df, keys_df.columns), keys_df, keys_df.columns
        )

    old, new = (
        {name: filter_by_keys(keys[name], state[name]) for name in keys}
        for state in (before, after)
    )
    if replaced is not None:
        revisions = written.revisions(history)
        schema = after[history].schema
        old[history], new[history] = replaced.to(schema), revisions.filter(
            "_is_new"
        ).to(schema)
        # Versions are replaced but never deleted, so distinct version ids give the row count.
        after[history] = revisions.select("version_id").distinct()
    row_counts = union_by_name(
        after[name].selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name in keys
    )
    return row_counts.join(row_differences(old, new).drop("n_rows"), "table_name")


def _run_counts(
    month: date,
    before: Mapping[str, DataFrame],
    delivery: Mapping[str, DataFrame],
    replaced: DataFrame | None,
    written: Store,
) -> dict[str, Output]:
    counts = _compute_run_counts(before, delivery, replaced, written)
    return {"run_counts": Append(counts.select(F.lit(month).alias("run_month"), "*"))}
