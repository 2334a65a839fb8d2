"""Tests that compare the output of the change feed jobs with hand-computed results."""

import json
from unittest.mock import Mock

import pytest

from anaquel.functions.changes import parse_person_id
from anaquel.operators import key_changes, versions
from anaquel.operators.cascade import ANNUL_REASON
from anaquel.plans import audit, changes, items, locations, search
from anaquel.store import Store
from tests.support import (
    to_multiset,
    make_change,
    day,
    make_df,
    read_table,
    table,
    collect_sorted_tuples,
    write_tables,
)

STORED_TABLES = {
    "item_group": [{"group_id": 2, "active": True}, {"group_id": 3, "active": True}],
    "item_class": [
        {"class_id": n, "group_id": 2, "active": active}
        for n, active in [(2, True), (3, False), (4, None)]
    ],
    "item_family": [{"family_id": n, "class_id": n, "active": True} for n in (2, 3, 4)],
    "item_master": [
        {"item_id": n, "family_id": family, "active": active}
        for n, family, active in [(1, 2, 1), (2, 2, 0), (3, 3, 1)]
    ],
}
GROUP_DEACTIVATION = make_change(
    5, "item_group", "UPDATE", {"id": 2, "active": True}, {"id": 2, "active": False}
)


@pytest.fixture
def with_feed(tmp_path):
    return lambda *feed: write_tables(
        tmp_path / f"in{len(feed)}", **STORED_TABLES, hierarchy_changes=feed
    )


def make_rekey_change(seq: int, table_name: str, old_id: int, new_id: int) -> dict:
    return make_change(seq, table_name, "UPDATE", {"id": old_id}, {"id": new_id})


def test_deactivation_cascade_stops_at_inactive_class(spark, with_feed, out_dir):
    not_annulled = (None, None, None)
    expected = [
        (1, 0, ANNUL_REASON, day(5), 42),
        (2, 0, *not_annulled),
        (3, 1, *not_annulled),
    ]
    assert (
        collect_sorted_tuples(
            changes.cascade_deactivate(spark, with_feed(GROUP_DEACTIVATION), out_dir)
        )
        == expected
    )
    assert (
        collect_sorted_tuples(changes.cascade_deactivate(spark, out_dir, out_dir))
        == expected
    )
    store = Store(spark, out_dir)
    assert collect_sorted_tuples(store.read("item_group"), "group_id", "active") == [
        (2, False),
        (3, True),
    ]
    assert collect_sorted_tuples(store.read("item_class"), "active") == [(False,)] * 3
    families = collect_sorted_tuples(store.read("item_family"), "family_id", "active")
    assert families == [(2, False), (3, True), (4, False)]


def test_parse_person_id_allows_only_space_padding(spark):
    expected_ids = {
        " 42 ": 42,
        "-7": -7,
        "\x0142": None,
        "42\n": None,
        "4.0": None,
        "9" * 19: None,
    }
    df = make_df(spark, "actor string", [(actor,) for actor in expected_ids])
    assert (
        dict(collect_sorted_tuples(df.withColumn("person", parse_person_id(df.actor))))
        == expected_ids
    )


def test_cascade_audit_includes_no_op_updates(spark, with_feed, out_dir):
    audit_df = changes.cascade_audit_trail(
        spark, with_feed({**GROUP_DEACTIVATION, "actor": ""}), out_dir
    )
    assert collect_sorted_tuples(
        audit_df, "audit_id", "table_name", "record_id", "was_active", "actor"
    ) == [
        (1, "item_group", 2, True, "app"),
        (2, "item_class", 2, True, "app"),
        (3, "item_class", 3, False, "app"),
        (4, "item_class", 4, None, "app"),
        (5, "item_family", 2, True, "app"),
        (6, "item_family", 4, True, "app"),
    ]
    written_df = Store(spark, out_dir).read("deactivation_audit").filter("audit_id = 4")
    json_template = (
        '{"class_id":4,"class_code":null,"class_name":null,"group_id":2,"active":%s}'
    )
    assert collect_sorted_tuples(written_df, "old_values", "new_values") == [
        (json_template % "null", json_template % "false")
    ]


def test_delete_cascades_to_descendants_except_items(spark, with_feed, out_dir):
    changes.cascade_delete(
        spark, with_feed(make_change(1, "item_group", "DELETE", {"id": 2})), out_dir
    )
    store = Store(spark, out_dir)
    assert collect_sorted_tuples(store.read("item_group"), "group_id") == [(3,)]
    assert store.read("item_class").isEmpty() and store.read("item_family").isEmpty()
    assert "item_master" not in store
    audit_rows = collect_sorted_tuples(
        store.read("deletion_audit"), "audit_id", "record_id", "op", "new_values"
    )
    assert audit_rows == [
        (n, i, "DELETE", None) for n, i in enumerate([2, 2, 3, 4, 2, 3, 4], start=1)
    ]


def test_id_swap_cascades_to_child_foreign_keys(spark, with_feed, out_dir):
    moves = [(2, 3), (8, 9), (2, 7), (3, 2), (7, 3)]
    feed = [
        make_rekey_change(seq, "item_group", *move) for seq, move in enumerate(moves)
    ]
    changes.cascade_rekey(
        spark, with_feed(*feed, make_rekey_change(9, "item_class", 4, 40)), out_dir
    )
    store = Store(spark, out_dir)
    assert collect_sorted_tuples(store.read("item_class"), "class_id", "group_id") == [
        (2, 3),
        (3, 3),
        (40, 3),
    ]
    assert collect_sorted_tuples(
        store.read("item_family"), "family_id", "class_id"
    ) == [(2, 2), (3, 3), (4, 40)]
    audit_rows = collect_sorted_tuples(
        store.read("rekey_audit"), "audit_id", "seq", "record_id", "old_values"
    )
    assert [row[1:3] for row in audit_rows] == [
        (3, 2),
        (4, 3),
        (4, 2),
        (4, 3),
        (9, 40),
        (9, 4),
    ]
    assert json.loads(audit_rows[-1][3])["class_id"] == 4


def test_long_rekey_chains_resolve_in_bounded_passes(spark, with_feed, monkeypatch):
    check_claims_spy = Mock(wraps=key_changes._check_claims)
    monkeypatch.setattr(key_changes, "_check_claims", check_claims_spy)
    valid_rekeys = [
        make_rekey_change(2 * n, "item_group", 3 + n, 4 + n) for n in range(200)
    ]
    unknown_id_rekeys = [
        make_rekey_change(2 * n + 1, "item_class", 50 + n % 2, 51 - n % 2)
        for n in range(200)
    ]
    rekeyed_df = changes.cascade_rekey(
        spark, with_feed(*valid_rekeys, *unknown_id_rekeys)
    ).filter("former_id <> record_id")
    assert collect_sorted_tuples(rekeyed_df) == [("item_group", 3, 203, None)]
    assert check_claims_spy.call_count <= 5


def test_append_keeps_existing_files_and_records_rejection_reasons(
    spark, with_feed, out_dir
):
    data_dir = with_feed(
        make_change(1, "item_class", "INSERT", new={"id": 9, "parent_id": 77}),
        make_change(2, "item_class", "INSERT", new={"id": 9, "parent_id": 8}),
        make_change(3, "item_class", "INSERT", new={"id": 9}),
        make_change(4, "item_group", "INSERT", new={"id": 8}),
        make_change(5, "item_family", "INSERT", new={}),
    )
    appended_df = changes.table_append(spark, data_dir, out_dir).filter(
        "seq IS NOT NULL"
    )
    assert collect_sorted_tuples(appended_df, "seq", "active") == [(2, None), (4, None)]
    initial_store = Store(spark, out_dir)
    expected_reasons = [(1, "no_such_parent"), (3, "id_taken"), (5, "null_id")]
    assert (
        collect_sorted_tuples(initial_store.read("rejected_inserts"), "seq", "reason")
        == expected_reasons
    )

    assert changes.table_append(spark, out_dir, out_dir).count() == 10
    assert Store(spark, out_dir).paths("item_class")[:2] == initial_store.paths(
        "item_class"
    )


def test_audit_log_appends_without_duplicates(spark, with_feed, out_dir):
    null_id_insert = make_change(6, "item_group", "INSERT", new={})
    audit.audit_log(spark, with_feed(GROUP_DEACTIVATION), out_dir)
    second_dir = with_feed(
        GROUP_DEACTIVATION,
        GROUP_DEACTIVATION,
        null_id_insert,
        make_rekey_change(7, "item_class", 4, 40),
    )
    audit_df = audit.audit_log(spark, second_dir, out_dir)
    assert collect_sorted_tuples(audit_df, "audit_id", "seq", "record_id") == [
        (1, 5, 2),
        (2, 7, 40),
    ]
    assert collect_sorted_tuples(
        Store(spark, out_dir).read("unloggable_changes"), "seq"
    ) == [(6,)]


def test_refresh_writes_only_changed_search_vectors(spark, with_feed, out_dir):
    data_dir = with_feed(
        make_change(1, "item_family", "UPDATE", {"id": 2}, {"id": 2, "name": "MESAS"}),
        make_change(2, "item_family", "UPDATE", {"id": 3}, {"id": 3, "active": False}),
        make_change(3, "item_family", "DELETE", {"id": 4}),
    )
    assert collect_sorted_tuples(
        search.search_vector_refresh(spark, data_dir, out_dir)
    ) == [
        (2, [{"lexeme": "mes", "positions": [1]}], True),
        (3, [], False),
    ]
    _, delta_path = Store(spark, out_dir).paths("item_family")
    assert collect_sorted_tuples(spark.read.parquet(delta_path), "family_id") == [
        (2,),
        (4,),
    ]


def test_overlapping_incremental_batches_match_full_load(spark, messy_dir, out_dir):
    expected = to_multiset(locations.scd2_apply(spark, messy_dir, out_dir))
    assert to_multiset(locations.scd2_apply(spark, out_dir, out_dir)) == expected

    feed = sorted(read_table(messy_dir, "location_changes"), key=lambda row: row["seq"])
    history_df = table(
        spark, "location_history", read_table(messy_dir, "location_history")
    )
    for batch in (feed[:9], feed[5:120], feed[100:]):
        history_df = versions.extend_history(
            history_df, table(spark, "location_changes", batch)
        )
    assert to_multiset(history_df) == expected


def test_only_updates_with_modified_at_close_versions(spark):
    events = [
        ("INSERT", 1),
        ("UPDATE", 3),
        ("UPDATE", None),
        ("UPDATE", 9),
        ("UPDATE", 7),
    ]
    events += [("DELETE", 11), ("INSERT", 12)]
    feed = [
        {
            "seq": seq,
            "op": op,
            "location_id": 1,
            "changed_at": day(5),
            "modified_at": day(modified_day),
        }
        for seq, (op, modified_day) in enumerate(events)
    ]
    history_df = versions.build_history(table(spark, "location_changes", feed))
    intervals = [
        (0, 1, 3),
        (1, 3, 9),
        (2, 5, 9),
        (3, 9, 7),
        (4, 7, None),
        (6, 12, None),
    ]
    expected = [(seq, day(start), day(end)) for seq, start, end in intervals]
    assert (
        collect_sorted_tuples(history_df, "seq", "valid_from", "valid_to") == expected
    )


def test_item_versions_are_registered_as_view(spark, with_feed):
    items.item_history_view(spark, with_feed(), view="versions")
    assert collect_sorted_tuples(
        spark.sql("SELECT item_id, version_no FROM versions")
    ) == [(1, 0), (2, 0), (3, 0)]
