"""Test the recurring maintenance jobs against the individual jobs they combine."""

from datetime import date
from random import Random

import pytest

from anaquel.hierarchy import LEVELS, as_members
from anaquel.plans import upkeep
from anaquel.sources.tables import Tables
from anaquel.specs import build_spec_query
from anaquel.store import Store
from tests.messy import generate_messy_tables
from tests.support import (
    to_multiset,
    make_catalog_file,
    make_change,
    day,
    connect_to_tables,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)


def read_store_contents(store: Store) -> dict:
    return {name: to_multiset(store.read(name)) for name in store.names}


def test_catalog_rollout_audits_changes_and_is_idempotent(spark, tmp_path, out_dir):
    catalog_file = make_catalog_file(
        "new.csv",
        "B;;04;MUEBLES;22;SALA;0007;SILLAS;0001;SILLA ALTA",
        "B;;04;MUEBLES;22;SALA;0008;MESAS;0001;MESA",
        "B;;04;MUEBLES;22;SALA;;SIN CÓDIGO;0001;X",
        ";" * 10,
    )
    input_dir = write_tables(
        tmp_path,
        source_files=[catalog_file],
        item_group=[(3, "04", "MUEBLES", "B", "", True)],
        item_class=[(4, "22", "SALA", 3, True)],
        item_family=[
            (5, "0007", "BANCOS", 4, "04220007", None),
            (6, "1", None, 99, None, True),
        ],
        item_master=[{"item_id": 7, "item_code": "042200070001", "item_name": "BANCO"}],
    )
    report_df = upkeep.catalog_rollout(spark, input_dir, out_dir, actor="clerk")
    assert collect_sorted_tuples(
        report_df.selectExpr(
            "family_id", "search_vector.lexeme", *report_df.columns[8:]
        )
    ) == [
        (5, ["0007", "sill"], 1, 0, 1, 1),
        (6, ["1"], 0, 0, 0, 0),
        (7, ["0008", "mes"], 1, 1, 0, 0),
    ]
    store = Store(spark, out_dir)
    audit_rows = collect_sorted_tuples(
        store.read("rollout_audit"), "audit_id", "op", "record_id", "actor"
    )
    assert audit_rows == [(1, "UPDATE", 5, "clerk"), (2, "INSERT", 7, "clerk")]
    assert collect_sorted_tuples(
        store.read("item_history"), "version_no", "item_name"
    ) == [(1, "BANCO")]
    assert collect_sorted_tuples(store.read("rejected_catalog_rows"), "row_no") == [
        (3,)
    ]
    assert collect_sorted_tuples(store.read("rejected_lines"), "line_no") == [(5,)]

    assert set(
        collect_sorted_tuples(
            upkeep.catalog_rollout(spark, out_dir, out_dir), "outcome"
        )
    ) == {("kept",)}
    assert read_store_contents(Store(spark, out_dir)) == read_store_contents(store)


def test_monthly_runs_count_late_changes_and_resume_after_failure(
    spark, tmp_path, out_dir, monkeypatch
):
    def make_family_rename(seq: int, name: str, change_day: int) -> dict:
        row_images = {"id": 2}, {"id": 2, "name": name}
        return make_change(
            seq, "item_family", "UPDATE", *row_images, changed_at=day(change_day)
        )

    def make_location_update(seq: int, change_day: int) -> dict:
        timestamps = {"changed_at": day(change_day), "modified_at": day(seq)}
        return {"seq": seq, "op": "UPDATE", "location_id": 1, **timestamps}

    input_dir = write_tables(
        tmp_path,
        item_family=[{"family_id": 2}, {"family_id": 3}],
        hierarchy_changes=[
            make_family_rename(5, "SILLAS", change_day=1),
            make_change(6, "item_family", "DELETE", {"id": 3}),
            *[make_family_rename(2, "TOO LATE", change_day=70)] * 2,
            make_change(3, "item_family", "INSERT", new={"id": 3}, changed_at=day(70)),
        ],
        location_history=[{"location_id": 1, "valid_from": day(0)}] * 2,
        location_changes=[
            make_location_update(5, change_day=1),
            make_location_update(2, change_day=70),
        ],
    )
    original_run_counts = upkeep._run_counts

    def fail_in_march(month, *tables):
        if month.month == 3:
            raise OSError("stopped")
        return original_run_counts(month, *tables)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(upkeep, "_run_counts", fail_in_march)
        upkeep.monthly_change_runs(spark, input_dir, out_dir)
    assert Store(spark, out_dir).read("change_audit").count() == 2
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    unchanged_counts = [
        (month, level.table, 0, 0, 0, 0)
        for month in (january, march)
        for level in LEVELS[:2]
    ]
    assert collect_sorted_tuples(
        upkeep.monthly_change_runs(spark, input_dir, out_dir)
    ) == sorted(
        [
            (january, "audit_log", 2, 2, 0, 0),
            (january, "item_family", 1, 0, 1, 1),
            (january, "location_history", 3, 1, 0, 2),
            (march, "audit_log", 4, 2, 0, 0),
            (march, "item_family", 1, 0, 0, 0),
            (march, "location_history", 4, 1, 0, 2),
            *unchanged_counts,
        ]
    )


def test_out_of_order_batches_match_full_feed_result(spark, tmp_path, out_dir):
    tables = generate_messy_tables(seed=2)
    for row in tables["hierarchy_changes"] + tables["location_changes"]:
        row["changed_at"] = day(Random(row["seq"]).randint(1, 90))
    input_dir = write_tables(tmp_path, **tables)
    assert upkeep.monthly_change_runs(spark, input_dir, out_dir).count() == 3 * 5

    output_tables = Tables(spark, out_dir)
    conn = connect_to_tables(input_dir)
    expected_members = conn.sql(
        f"SELECT * EXCLUDE (last_seq) FROM ({build_spec_query('hierarchy_apply_changes')})"
    )
    assert to_multiset(as_members(output_tables)) == to_multiset(
        expected_members.fetchall()
    )
    for df, spec_name in [
        (output_tables.stored("change_audit"), "stream_audit_log"),
        (output_tables["location_history"], "scd2_apply"),
    ]:
        assert to_multiset(df) == to_multiset(
            conn.sql(build_spec_query(spec_name)).fetchall()
        )

    contents_before = read_store_contents(Store(spark, out_dir))
    replay_counts_df = upkeep.apply_delivery(
        spark, out_dir, out_dir, changes_dir=input_dir
    )
    assert set(
        collect_sorted_tuples(replay_counts_df, "n_added", "n_removed", "n_changed")
    ) == {(0, 0, 0)}
    assert read_store_contents(Store(spark, out_dir)) == contents_before


def test_in_place_rerun_starts_from_first_new_or_changed_month(spark, tmp_path):
    def run_and_collect_counts(*days: int) -> list[tuple]:
        changes = [make_change(n, "item_group", "INSERT", new={"id": n}) for n in days]
        write_rows(tmp_path / "hierarchy_changes.parquet", "hierarchy_changes", changes)
        counts_df = upkeep.monthly_change_runs(spark, store_dir, store_dir).filter(
            "table_name = 'item_group'"
        )
        return collect_sorted_tuples(
            counts_df.selectExpr("month(run_month)", "n_rows", "n_added")
        )

    store_dir = write_tables(tmp_path)
    assert run_and_collect_counts(5) == [(1, 1, 1)]
    version = Store(spark, store_dir).version
    assert run_and_collect_counts(5, 5, 40) == [(1, 1, 1), (2, 2, 1)]
    assert Store(spark, store_dir).version == version + 1
    assert run_and_collect_counts(5, 6, 40) == [(1, 2, 2), (2, 3, 1)]


def test_incremental_run_writes_only_affected_scd2_versions(spark, tmp_path, out_dir):
    def make_location_update(seq: int, change_day: int) -> dict:
        timestamps = {"changed_at": day(change_day), "modified_at": day(change_day)}
        return {"seq": seq, "op": "UPDATE", "location_id": 1, **timestamps}

    history_rows = [{"location_id": n, "valid_from": day(0)} for n in range(1, 501)]
    updates = [
        *(make_location_update(seq, change_day=5) for seq in range(200)),
        make_location_update(200, change_day=40),
    ]
    input_dir = write_tables(
        tmp_path, location_history=history_rows, location_changes=updates
    )
    counts_df = upkeep.monthly_change_runs(spark, input_dir, out_dir)
    counts_df = counts_df.filter("table_name = 'location_history'")
    assert collect_sorted_tuples(counts_df, "n_rows", "n_added", "n_changed") == [
        (700, 200, 1),
        (701, 1, 1),
    ]
    written_df = spark.read.parquet(Store(spark, out_dir).paths("location_history")[-1])
    assert collect_sorted_tuples(written_df, "seq", "valid_to") == [
        (199, day(40)),
        (200, None),
    ]


def test_incremental_run_skips_unaffected_closed_versions(spark, tmp_path, monkeypatch):
    compared_row_counts = []
    original_row_differences = upkeep.row_differences

    def spy_row_differences(*snapshots):
        compared_row_counts.append(
            [snapshot["location_history"].count() for snapshot in snapshots]
        )
        return original_row_differences(*snapshots)

    monkeypatch.setattr(upkeep, "row_differences", spy_row_differences)
    base_update = {"op": "UPDATE", "location_id": 1, "modified_at": day(1)}
    updates = [
        {**base_update, "seq": n, "changed_at": day(40 if n == 197 else 5)}
        for n in range(200)
    ]
    counts_df = upkeep.monthly_change_runs(
        spark, write_tables(tmp_path, location_changes=updates)
    )
    counts_df = counts_df.filter("table_name = 'location_history'")
    assert collect_sorted_tuples(counts_df, "n_rows", "n_added", "n_changed") == [
        (199, 199, 0),
        (200, 1, 0),
    ]
    assert compared_row_counts[-1] == [3, 4]


def test_empty_change_feed_produces_no_runs(spark, empty_dir):
    assert upkeep.monthly_change_runs(spark, empty_dir).isEmpty()
