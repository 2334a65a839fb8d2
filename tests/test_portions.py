"""Tests for the asset jobs on a register that spans many tasks and is skewed by item and serial."""

import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from anaquel.cli import get_jobs
from anaquel.operators import assets, merkle, portions
from anaquel.session import with_settings
from anaquel.sources.tables import Tables
from anaquel.specs import build_spec_query
from anaquel.store import Store
from tests.support import (
    to_multiset,
    make_catalog_file,
    connect_to_tables,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_asset(n: int) -> tuple:
        item_id = 7 if n % 3 == 0 else n % 401 or None
        serial_no = 5 if n % 10 == 0 else None if n % 97 == 0 else n // 900 * 300
        return n, item_id, None, serial_no, 1, "RRRRAAT"[n % 7]

    items = [{"item_id": n, "family_id": n % 190 or None} for n in range(390)]
    rows = list(map(make_asset, range(12_000)))
    return write_tables(
        tmp_path_factory.mktemp("register"), assets=rows, item_master=items
    )


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {
        "spark.anaquel.rowsPerTask": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(spark, settings):
        yield


@pytest.fixture
def register(spark, folder) -> tuple:
    tables = Tables(spark, folder)
    return tables["assets"], tables["item_master"]


def count_max_task_rows(df) -> int:
    partition_counts = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.xxhash64(*df.columns))
    )
    return max(n_rows for _, n_rows, _ in collect_sorted_tuples(partition_counts))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_job_matches_spec(spark, folder: str, job_name: str) -> None:
    expected = connect_to_tables(folder).sql(build_spec_query(job_name)).fetchall()
    assert expected and to_multiset(get_jobs()[job_name](spark, folder)) == to_multiset(
        expected
    )


def test_uniqueness_check_uses_broadcast_join_for_skewed_item(spark, folder, register):
    assert (
        count_max_task_rows(assets.with_family_id(*register).filter("item_id <> 7"))
        < 2_000
    )
    plan = get_executed_plan(assets.with_family_id(*register))
    assert len(re.findall("BroadcastHashJoin", plan)) == 1
    assert len(re.findall("Exchange hashpartitioning", plan)) == 2
    assert_job_matches_spec(spark, folder, "check_partial_unique")


def test_priority_join_has_bounded_partition_size(spark, folder, register):
    assert (
        count_max_task_rows(
            assets.with_priority_columns(*register).filter("item_id <> 7")
        )
        < 2_000
    )
    assert_job_matches_spec(spark, folder, "asset_migration")


def test_migration_deduplicates_without_rejoining_register(register):
    plan = get_executed_plan(assets.AssetMigration(*register).migrated())
    assert "Join" not in plan
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_snapshot_diff_shares_one_join_and_has_bounded_partition_size(
    spark, folder, monkeypatch
):
    join_spy = Mock(wraps=assets.join_in_portions)
    monkeypatch.setattr(assets, "join_in_portions", join_spy)
    assert get_jobs()["asset_snapshot_diff"](spark, folder).isEmpty()
    assert join_spy.call_count == 1
    old_df, new_df = (spark.range(9_000).withColumn("value", F.lit(n)) for n in (0, 1))
    diff_df = merkle.diff_snapshots(
        old_df, new_df.union(new_df.selectExpr("0L", "value")), ["id"]
    )
    assert collect_sorted_tuples(diff_df.groupBy("outcome").count()) == [
        ("changed", 8_999),
        ("repeated", 1),
    ]
    assert count_max_task_rows(diff_df) < 1_000


def test_reissue_serials_migrates_register_once(spark, folder, monkeypatch):
    conflicts_spy = Mock(wraps=assets.serial_clashes)
    migrated_spy = Mock(wraps=assets.AssetMigration.migrated)
    monkeypatch.setattr(assets, "serial_clashes", conflicts_spy)
    monkeypatch.setattr(
        assets.AssetMigration, "migrated", lambda self: migrated_spy(self)
    )
    assert_job_matches_spec(spark, folder, "reissue_serials")
    assert migrated_spy.call_count == 1
    assert "Exchange" not in get_executed_plan(*conflicts_spy.call_args.args)


def test_reconciliation_has_bounded_partition_size(spark, folder, monkeypatch):
    dedup_spy = Mock(wraps=assets.first_per_key)
    monkeypatch.setattr(assets, "first_per_key", dedup_spy)
    assert_job_matches_spec(spark, folder, "migration_reconciliation")
    assert (
        max(count_max_task_rows(call.args[0]) for call in dedup_spy.call_args_list)
        < 1_000
    )


def test_remaining_conflict_check_scans_only_candidate_rows(
    spark, folder, register, monkeypatch
):
    shared_keys_spy = Mock(wraps=assets._shared_keys)
    monkeypatch.setattr(assets, "_shared_keys", shared_keys_spy)
    conflicts_df = (
        assets.AssetMigration(*register).remaining_clashes().drop("holder_asset_id")
    )
    expected = (
        connect_to_tables(folder)
        .sql(build_spec_query("check_partial_unique"))
        .filter("n_left > 1")
        .fetchall()
    )
    assert {status for status, *_ in expected} == {"A", "R"} and to_multiset(
        conflicts_df
    ) == to_multiset(expected)
    assert shared_keys_spy.call_args.args[0].count() < 4_000
    assert_job_matches_spec(spark, folder, "full_migration")


@pytest.mark.parametrize("name", ["full_migration", "asset_migration"])
def test_register_file_is_split_across_tasks_during_publish(
    spark, tmp_path, monkeypatch, name
):
    rows = [(n, n % 50, None, n, 1, "R") for n in range(20_000)]
    folder = write_tables(tmp_path, assets=rows)
    path = tmp_path / "assets.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=500)
    original_publish = Store.publish
    max_task_rows = []

    def measure_and_publish(store, *steps, **options):
        if "assets" in steps[0]:
            max_task_rows.append(count_max_task_rows(Tables(spark, folder)["assets"]))
        original_publish(store, *steps, **options)

    monkeypatch.setattr(Store, "publish", measure_and_publish)
    assert_job_matches_spec(spark, folder, name)
    assert len(max_task_rows) == 1 and max_task_rows[0] < 4_000
    assert count_max_task_rows(Tables(spark, folder)["assets"]) == 20_000


@pytest.mark.parametrize(
    "own, used", [("1GB", "32000"), ("32k", "32000"), ("31k", "31k")]
)
def test_split_size_never_increases_and_is_restored_after_failure(spark, own, used):
    config_key = "spark.sql.files.maxPartitionBytes"

    @portions.in_small_splits
    def failing_job(session):
        raise OSError(session.conf.get(config_key))

    with with_settings(spark, {config_key: own}):
        with pytest.raises(OSError, match=f"^{used}$"):
            failing_job(spark)
        assert spark.conf.get(config_key) == own


def test_family_totals_are_aggregated_and_joined_once(spark, tmp_path):
    lines = [
        f"B;SUMINISTROS;01;G;0{n % 3};C{n % 3};{n:04};F{n};0001;I" for n in range(3_000)
    ]
    items = [
        {"item_id": n, "item_code": f"010{n % 3}{n % 2_400:04}0001"}
        for n in range(3_000)
    ]
    rows = [
        (n, n % 3_100 if n % 5 else None, None, n % 2, 1, "RRA"[n % 3])
        for n in range(9_000)
    ]
    files = [make_catalog_file("catalog.csv", *lines)]
    folder = write_tables(tmp_path, source_files=files, item_master=items, assets=rows)
    totals_df = get_jobs()["full_migration"](spark, folder)
    plan = get_executed_plan(totals_df)
    assert len(re.findall(r"Join \[[^]]*family_id", plan)) == 1
    assert len(re.findall(r"Aggregate.*partial_", plan)) == 1
    assert re.search(r"Exchange hashpartitioning.*family_id.*REPARTITION_BY_NUM", plan)
    expected = (
        connect_to_tables(folder).sql(build_spec_query("full_migration")).fetchall()
    )
    assert len(expected) == 3_001 and to_multiset(totals_df) == to_multiset(expected)
