"""Test incremental deliveries and restores against a sequential replay of the change feed."""

import json
from datetime import date
from random import Random

import pytest

from anaquel.hierarchy import LEVELS
from anaquel.operators.search import with_search_vectors
from anaquel.plans import replay
from anaquel.store import Store
from tests.messy import generate_messy_hierarchy
from tests.support import (
    to_multiset,
    make_change,
    day,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_rules import ReferenceDatabase

ITEMS = [{"item_id": n, "family_id": n // 2, "active": n % 2} for n in range(50)]


def make_input_tables() -> dict[str, list]:
    """Build tables with a messy three-month feed that inserts, then deletes, a missing parent."""
    tables = generate_messy_hierarchy(Random(3), n_changes=120)
    tables["item_class"].append((50, "50", "ORPHAN", 60, True))
    tables["hierarchy_changes"] += [
        make_change(
            1, "item_group", "INSERT", new=dict.fromkeys(LEVELS[0].columns) | {"id": 60}
        ),
        make_change(239, "item_group", "DELETE", {"id": 60}),
    ]
    for row in tables["hierarchy_changes"]:
        row["changed_at"] = day(1 + row["seq"] / 3 + Random(row["seq"]).randint(0, 8))
    return tables


def make_change_feed() -> list[dict]:
    return [
        row
        for _, row in sorted(
            {c["seq"]: c for c in make_input_tables()["hierarchy_changes"]}.items()
        )
    ]


def replay_changes(changes: list[dict]) -> ReferenceDatabase:
    database = ReferenceDatabase(make_input_tables())
    for change in changes:
        database.apply(change)
    return database


def assert_store_matches_database(store: Store, database: ReferenceDatabase) -> None:
    for level, rows in zip(LEVELS, database.levels):
        expected = [[row[field] for field in level.columns] for row in rows.values()]
        assert to_multiset(
            store.read(level.table).select(*level.columns.values())
        ) == to_multiset(expected)
    assert to_multiset(store.read("item_family")) == to_multiset(
        with_search_vectors(store.read("item_family"))
    )


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Run monthly deliveries, resuming after one injected failure.

    Return the output directory, the result and the audit log at the time of the failure.
    """
    input_dir = write_tables(
        tmp_path_factory.mktemp("feed"), **make_input_tables(), item_master=ITEMS
    )
    out_dir = str(tmp_path_factory.mktemp("delivered"))
    original_steps = replay._delivery_steps

    def fail_on_second_delivery(previous, changes, store):
        if store.version == 1:
            raise OSError("stopped")
        return original_steps(previous, changes, store)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(replay, "_delivery_steps", fail_on_second_delivery)
        replay.hierarchy_delivery_runs(spark, input_dir, out_dir, period="month")
    first_log = to_multiset(Store(spark, out_dir).read(replay.LOG))
    result_df = replay.hierarchy_delivery_runs(
        spark, input_dir, out_dir, period="month"
    )
    return out_dir, result_df, first_log


def test_deliveries_match_full_replay_and_audit_log_is_append_only(spark, delivered):
    out_dir, _, first_log = delivered
    store = Store(spark, out_dir)
    database = replay_changes(make_change_feed())
    assert store.version == 3 and 50 in database.levels[1]
    assert_store_matches_database(store, database)
    assert (
        collect_sorted_tuples(store.read(replay.REFUSED), "seq", "reason")
        == database.refused
    )

    log = collect_dicts(store.read(replay.LOG).orderBy("audit_id"))
    json_pairs = [(row["old_values"], row["new_values"]) for row in log]
    value_pairs = [
        [text and [*json.loads(text).values()] for text in pair] for pair in json_pairs
    ]
    logged = [
        (r["seq"], r["table_name"], *pair, r["cascaded"])
        for r, pair in zip(log, value_pairs)
    ]
    assert to_multiset(logged) == to_multiset(database.log)
    assert [r["audit_id"] for r in log] == list(range(1, len(log) + 1))
    assert first_log and first_log == to_multiset(log[: first_log.total()])


def test_rows_record_last_delivery_that_modified_them(spark, delivered):
    out_dir, result_df, _ = delivered
    month_by_seq, watermark = {}, day(0)
    for row in make_change_feed():
        watermark = max(watermark, row["changed_at"])
        month_by_seq[row["seq"]] = date(watermark.year, watermark.month, 1)
    store = Store(spark, out_dir)
    log = collect_sorted_tuples(
        store.read(replay.LOG), "audit_id", "table_name", "record_id", "seq"
    )
    last_modified = {
        (name, record_id): (audit_id, month_by_seq[seq])
        for audit_id, name, record_id, seq in log
    }
    annulled = dict(collect_sorted_tuples(store.read(replay.ANNULLED)))
    last_modified |= {
        ("item_master", item_id): (None, month_by_seq[seq])
        for item_id, seq in annulled.items()
    }
    actual = collect_sorted_tuples(
        result_df, "table_name", "record_id", "last_audit_id", "last_delivery"
    )
    assert actual == [
        (*row[:2], *last_modified.get(row[:2], (None, None))) for row in actual
    ]
    annulled_df = store.read("item_master").filter(
        "annulled_at IS NOT NULL AND active = 0"
    )
    first_deactivated_at = replay_changes(make_change_feed()).first_off
    assert collect_sorted_tuples(annulled_df, "family_id", "annulled_at") == sorted(
        first_deactivated_at.items()
    )
    assert sorted(annulled) == sorted(
        2 * family_id + 1 for family_id in first_deactivated_at
    )


def test_redelivery_is_idempotent_and_late_change_is_rejected(
    spark, delivered, tmp_path, out_dir
):
    late_change = make_change(3, "item_group", "DELETE", {"id": 2})
    changes_dir = write_tables(
        tmp_path / "again", hierarchy_changes=[*make_change_feed()[:50], late_change]
    )
    replay.hierarchy_trigger_replay(spark, delivered[0], out_dir, changes_dir)
    before = Store(spark, delivered[0])
    after = Store(spark, out_dir)
    changed_tables = [
        name
        for name in before.names
        if to_multiset(before.read(name)) != to_multiset(after.read(name))
    ]
    assert changed_tables == [replay.REFUSED]
    rejected = collect_sorted_tuples(after.read(replay.REFUSED), "seq", "reason")
    assert rejected == sorted(
        [*replay_changes(make_change_feed()).refused, (3, "too_late")]
    )


def test_restore_matches_replay_up_to_cutoff_and_is_reversible(
    spark, delivered, out_dir
):
    final_db = replay_changes(make_change_feed())
    changed_at = {row["seq"]: row["changed_at"] for row in make_change_feed()}
    cutoff_seq = min(seq for seq, *_ in final_db.log if changed_at[seq] >= day(40))
    cutoff_db = replay_changes(
        [row for row in make_change_feed() if row["seq"] < cutoff_seq]
    )
    outcomes_df = replay.restore_hierarchy(
        spark, delivered[0], out_dir, moment=str(day(40))
    )
    assert_store_matches_database(Store(spark, out_dir), cutoff_db)
    expected = []
    for level, before, after in zip(LEVELS, final_db.levels, cutoff_db.levels):
        for record_id in before | after:
            outcome = "dropped" if record_id not in after else "recovered"
            if record_id in before and record_id in after:
                is_unchanged = all(
                    before[record_id][f] == after[record_id][f] for f in level.columns
                )
                outcome = "kept" if is_unchanged else "reverted"
            expected.append((level.table, record_id, outcome))
    assert len({outcome for *_, outcome in expected}) == 4
    assert collect_sorted_tuples(
        outcomes_df, "table_name", "record_id", "outcome"
    ) == sorted(expected)
    old_log_df, new_log_df = (
        Store(spark, path).read(replay.LOG) for path in (delivered[0], out_dir)
    )
    assert to_multiset(old_log_df) < to_multiset(new_log_df)

    replay.restore_hierarchy(spark, out_dir, out_dir, moment=str(day(200)))
    assert_store_matches_database(Store(spark, out_dir), final_db)


def test_delivery_and_restore_are_noops_without_changes(spark, tmp_path):
    input_dir = write_tables(tmp_path, item_group=[{"group_id": 2}])
    result_df = replay.hierarchy_delivery_runs(spark, input_dir)
    assert collect_sorted_tuples(
        result_df, "record_id", "last_audit_id", "last_delivery"
    ) == [(2, None, None)]
    assert collect_sorted_tuples(
        replay.hierarchy_restore(spark, input_dir), "record_id", "outcome"
    ) == [(2, "kept")]
