from pathlib import Path
from random import Random

import pytest

from anaquel import scratch, store as store_module
from anaquel.session import with_settings
from anaquel.sources.tables import Tables
from anaquel.store import Append, Export, Store, Upsert
from tests.support import make_df, collect_sorted_tuples, write_tables


def test_failed_publish_commits_no_tables(spark, out_dir):
    Store(spark, out_dir).publish({"a": spark.range(1), "b": spark.range(1)})

    def fail_export(export_dir: str) -> None:
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        df = spark.range(5)
        Store(spark, out_dir).publish({"a": df}, {"b": df, "c": Export(fail_export)})
    store = Store(spark, out_dir)
    assert (store.version, store.names) == (1, ["a", "b"])
    assert (
        collect_sorted_tuples(store.read("a"))
        == collect_sorted_tuples(store.read("b"))
        == [(0,)]
    )


def test_overwrite_retains_previous_data_files(spark, out_dir):
    store = Store(spark, out_dir)
    store.publish({"a": spark.range(2)})
    previous_df = store.read("a")
    previous_paths = store.paths("a")
    store.publish({"a": previous_df.selectExpr("id + 10 AS id")})
    assert collect_sorted_tuples(store.read("a")) == [(10,), (11,)]
    assert collect_sorted_tuples(previous_df) == [(0,), (1,)]
    assert store.unused_paths() == previous_paths


def test_concurrent_commit_of_same_version_is_rejected(spark, out_dir):
    first_writer = Store(spark, out_dir)
    second_writer = Store(spark, out_dir)
    first_writer.publish(progress={"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.publish(progress={"by": "second"})
    assert Store(spark, out_dir).progress == {"by": "first"}


def test_compaction_preserves_appends_and_upserts(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store_module, "_FOLDERS_PER_GENERATION", 2)
    rng, store = Random(5), Store(spark, out_dir)
    keyed_rows, appended_rows = [(key, -1) for key in range(12)], []
    store.publish({"keyed": make_df(spark, "key int, value int", keyed_rows)})
    for batch_id in range(7):
        rows = [(rng.randrange(14), batch_id) for _ in range(3)]
        delete_keys = [(rng.randrange(14),), rows[0][:1]]
        keyed_rows = [
            row
            for row in keyed_rows
            if row[0] not in {r[0] for r in rows + delete_keys}
        ] + rows
        appended_rows += rows
        batch_df = make_df(spark, "key int, value int", rows)
        upsert = Upsert(batch_df, ["key"], make_df(spark, "key int", delete_keys))
        store.publish({"keyed": upsert, "appended": Append(batch_df)})
        assert collect_sorted_tuples(Store(spark, out_dir).read("keyed")) == sorted(
            keyed_rows
        )
    matched_df = store.read(
        "keyed", matching=make_df(spark, "key int", [(n // 2,) for n in range(16)])
    )
    assert collect_sorted_tuples(matched_df) == sorted(
        row for row in keyed_rows if row[0] < 8
    )
    assert collect_sorted_tuples(store.read("appended")) == sorted(appended_rows)
    assert len(store.paths("appended")) == 3
    with pytest.raises(ValueError, match="keyed by"):
        store.publish({"keyed": Append(batch_df)})


def test_output_dir_used_as_input_falls_back_to_upstream_tables(
    spark, tmp_path, out_dir
):
    input_dir = write_tables(
        tmp_path, assets=[{"asset_id": 1}], item_class=[{"class_id": 2}]
    )
    tables = Tables(spark, input_dir)
    tables.output(out_dir).publish(
        {"assets": make_df(spark, "asset_id long, extra int", [(7, 0)])}
    )
    downstream_tables = Tables(spark, out_dir)
    downstream_tables.output(out_dir).publish()
    assert downstream_tables["assets"].columns == tables["assets"].columns
    assert collect_sorted_tuples(Tables(spark, out_dir)["assets"], "asset_id") == [(7,)]
    assert collect_sorted_tuples(Tables(spark, out_dir)["item_class"], "class_id") == [
        (2,)
    ]


def test_intermediate_results_are_written_to_shared_dir(spark):
    (file,) = scratch.pin_table(spark.range(0, 1, numPartitions=1)).inputFiles()
    shared_dir = scratch.shared_dir(spark).removeprefix("file:")
    assert Path(file.removeprefix("file://")).is_relative_to(shared_dir)


def test_short_lived_tables_deletes_only_tables_pinned_in_scope(spark):
    outer_df = scratch.pin_table(spark.range(1))
    with scratch.short_lived_tables():
        files = scratch.pin_table(outer_df).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert collect_sorted_tuples(scratch.pin_table(outer_df)) == [(0,)]


def test_warns_when_aqe_skew_join_is_disabled(spark, empty_dir):
    with with_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        with pytest.warns(UserWarning, match="hot keys"):
            Tables(spark, empty_dir)


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_dir(spark)
