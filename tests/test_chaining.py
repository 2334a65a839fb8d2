"""Tests that no data is lost when jobs are chained or rerun on changed input."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from anaquel.cli import get_jobs, main
from anaquel.hierarchy import LEVELS
from anaquel.operators.search import with_search_vectors
from anaquel.plans import assets, audit, changes, migration, search
from anaquel.session import with_settings
from anaquel.sources.tables import Tables
from anaquel.store import Append, Store
from tests.support import (
    to_multiset,
    make_catalog_file,
    make_change,
    day,
    make_df,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)

CATALOG_LINES = [
    f"B;;04;MUEBLES;22;SALA;000{n};{name};0001;X"
    for n, name in enumerate(["MESAS", "BANCOS", "CAMAS"], start=2)
]
CHAIRS_FAMILY = {
    "id": 2,
    "code": "0002",
    "name": "SILLAS",
    "parent_id": 2,
    "active": False,
}
CHANGE_FEED = [
    make_change(1, "item_family", "UPDATE", {"id": 2, "active": True}, CHAIRS_FAMILY),
    make_change(
        2, "item_family", "INSERT", new={"id": 9, "name": "LÁMPARAS", "parent_id": 2}
    ),
    make_change(3, "item_family", "DELETE", {"id": 4}),
    make_change(4, "item_class", "UPDATE", {"id": 2}, {"id": 7, "parent_id": 2}),
]
WRITER_JOBS = [
    "table_append",
    "cascade_deactivate",
    "cascade_delete",
    "cascade_rekey",
    "hierarchy_apply_changes",
    "hierarchy_trigger_replay",
    "hierarchy_upsert",
    "search_vector_refresh",
    "stream_cascade",
    "catalog_rollout",
    "apply_delivery",
    "classify_by_prefix",
    "item_upsert",
    "activate_requested_items",
    "asset_migration",
]
PRIMARY_KEYS = {level.table: level.key for level in LEVELS}
PRIMARY_KEYS |= {"item_master": "item_id", "assets": "asset_id"}


@pytest.fixture(scope="module")
def migrated(spark, tmp_path_factory) -> str:
    """Return a full migration's output directory, with a column unknown to any job in each table."""
    data_dir = tmp_path_factory.mktemp("migrated")
    write_tables(
        data_dir,
        source_files=[make_catalog_file("a.csv", *CATALOG_LINES)],
        catalog_rows=[
            (1, "B", None, "04", "M", "22", "S", "0003", "SOFÁS", "0001", "Y")
        ],
        hierarchy_changes=CHANGE_FEED,
        item_master=[{"item_id": 1, "item_code": "042200020001", "active": 1}],
        assets=[{"asset_id": 1, "item_id": 1}],
    )
    migration.full_migration(spark, str(data_dir), str(data_dir))
    store = Store(spark, str(data_dir))
    store.publish(
        {
            name: store.read(name).withColumn("note", F.col(PRIMARY_KEYS[name]))
            for name in PRIMARY_KEYS
        }
    )
    return str(data_dir)


def assert_tables_consistent(tables: Tables) -> None:
    families_df = tables.stored("item_family")
    assert to_multiset(families_df) == to_multiset(with_search_vectors(families_df))
    for name, key in PRIMARY_KEYS.items():
        assert (1, 1) in collect_sorted_tuples(tables.stored(name), key, "note")
    assert collect_sorted_tuples(tables.stored("assets"), "family_id") == [(2,)]


@pytest.mark.parametrize("name", WRITER_JOBS)
def test_job_preserves_unknown_columns_and_keeps_search_vectors_current(
    spark, migrated, out_dir, name
):
    get_jobs()[name](spark, migrated, out_dir)
    assert_tables_consistent(Tables(spark, out_dir))


def test_in_place_incremental_jobs_can_be_chained(spark, migrated, out_dir):
    search.search_vector_refresh(spark, migrated, out_dir)
    for job in (changes.table_append, search.search_vector_refresh, assets.uuid_column):
        job(spark, out_dir, out_dir)
    assert_tables_consistent(Tables(spark, out_dir))
    store = Store(spark, out_dir)
    assert collect_sorted_tuples(
        store.read("item_family"), "family_id", "family_name", "active", "note"
    )[1:] == [
        (2, "SILLAS", True, 2),
        (3, "BANCOS", True, 3),
        (9, "LÁMPARAS", None, None),
    ]
    assert collect_sorted_tuples(
        store.read("identified_assets"), "family_id", "note"
    ) == [(2, 1)]


def test_unknown_columns_stay_with_member_across_rekeys(
    spark, migrated, tmp_path, out_dir
):
    moves = enumerate([(2, 8), (3, 2), (8, 3), (8, 6)])
    feed = [
        make_change(seq, "item_family", "UPDATE", {"id": old_id}, {"id": new_id})
        for seq, (old_id, new_id) in moves
    ]
    feed += [
        CHANGE_FEED[2] | {"seq": 5},
        make_change(6, "item_family", "INSERT", new={"id": 4}),
        feed[0],
    ]
    changes_dir = write_tables(tmp_path / "today", hierarchy_changes=feed)
    changes.hierarchy_apply_changes(spark, migrated, out_dir, changes_dir=changes_dir)
    notes = collect_sorted_tuples(
        Store(spark, out_dir).read("item_family"), "family_id", "note"
    )
    assert notes == [(1, 1), (2, 3), (3, 2), (4, None), (6, None)]


def test_append_supports_schema_evolution(spark, out_dir):
    store = Store(spark, out_dir)
    store.publish({"t": make_df(spark, "a int, b int", [(1, 2)])})
    store.publish({"t": Append(make_df(spark, "a int, c int", [(3, 4)]))})
    assert collect_sorted_tuples(store.read("t")) == [(1, 2, None), (3, None, 4)]


def test_search_vector_refresh_is_deterministic(spark, migrated, out_dir):
    first_run, second_run = (
        collect_sorted_tuples(search.search_vector_refresh(spark, migrated, out_dir))
        for _ in "12"
    )
    assert first_run == second_run
    assert [family_id for family_id, _, refreshed in first_run if refreshed] == [2, 9]


def test_audit_log_orders_late_arriving_changes_by_seq(spark, tmp_path, out_dir):
    for seqs in ([1, 9], [1, 5, 9], [12], []):
        feed = [
            make_change(seq, "item_group", "INSERT", new={"id": seq}) for seq in seqs
        ]
        data_dir = write_tables(tmp_path / str(len(seqs)), hierarchy_changes=feed)
        audit_df = audit.audit_log(spark, data_dir, out_dir)
    assert audit_df.columns[:2] == ["audit_id", "seq"]
    assert collect_sorted_tuples(audit_df, "audit_id", "seq") == [
        (1, 1),
        (2, 5),
        (3, 9),
        (4, 12),
    ]


def test_deleted_assets_are_removed_from_identified_assets(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, assets=[(n, 5, None, 1, 1, "R") for n in (1, 2)])
    first_run = collect_sorted_tuples(assets.uuid_column(spark, data_dir, out_dir))
    assets.asset_migration(spark, out_dir, out_dir)
    assert (
        collect_sorted_tuples(assets.uuid_column(spark, out_dir, out_dir))
        == first_run[:1]
    )


def test_migration_reruns_only_when_input_changes(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    (tmp_path / "source_files").mkdir()
    for file_no, line in enumerate(CATALOG_LINES[:2], start=1):
        name, _, content = make_catalog_file(f"{file_no}.csv", line)
        (tmp_path / "source_files" / name).write_bytes(content)
        for _ in range(2):
            assert (
                migration.full_migration(spark, data_dir, data_dir).count()
                == file_no + 1
            )
        assert Store(spark, data_dir).version == file_no * len(migration.STAGES)


def test_large_catalog_file_is_split_across_partitions(spark, tmp_path):
    file = make_catalog_file(
        "all.csv", *CATALOG_LINES * 300, "too;many" * 10, end="\r\n"
    )
    items = [{"item_id": 1, "item_code": "042200040001"}]
    data_dir = write_tables(tmp_path, item_master=items)
    (tmp_path / "source_files").mkdir()
    (tmp_path / "source_files" / file[0]).write_bytes(file[2])
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        lines_df = Tables(spark, data_dir).catalog_lines()
        assert lines_df.select(F.spark_partition_id()).distinct().count() >= 8
        classified_df = migration.catalog_migration(spark, data_dir, data_dir)
    assert collect_sorted_tuples(classified_df, "family_id", "family_name") == [
        (4, "CAMAS")
    ]
    assert collect_sorted_tuples(
        Store(spark, data_dir).read("rejected_lines"), "line_no"
    ) == [(902,)]


def test_daily_changes_extend_scd2_history_incrementally(spark, tmp_path, out_dir):
    def make_update(seq: int) -> dict:
        timestamps = {"changed_at": day(seq), "modified_at": day(seq)}
        return {"seq": seq, "op": "UPDATE", "location_id": 1, **timestamps}

    first_dir = write_tables(tmp_path / "first", location_changes=[make_update(1)])
    second_dir = write_tables(tmp_path / "second", location_changes=[make_update(2)])
    main(["scd2_apply", first_dir, "--out-dir", out_dir])
    main(["scd2_apply", out_dir, "--out-dir", out_dir, "--changes-dir", second_dir])
    write_rows(
        Path(out_dir, "location_changes.parquet"), "location_changes", [make_update(3)]
    )
    main(["scd2_apply", out_dir, "--out-dir", out_dir])
    history = collect_sorted_tuples(
        Store(spark, out_dir).read("location_history"), "seq", "valid_to"
    )
    assert history == [(1, day(2)), (2, day(3)), (3, None)]
