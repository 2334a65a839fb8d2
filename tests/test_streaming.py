"""Streaming results must match batch results regardless of batching, ordering and restarts."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from anaquel.operators.cascade import ANNUL_REASON
from anaquel.schemas import TABLES
from anaquel.sources import landing
from anaquel.sources.tables import Tables
from anaquel.specs import build_spec_query
from anaquel.store import Store
from anaquel.streaming import (
    assets,
    backfill,
    deliveries,
    hierarchy,
    locations,
    sessions,
)
from tests.support import (
    to_multiset,
    make_catalog_file,
    make_change,
    day,
    read_table,
    connect_to_tables,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)

SESSION_GAP = timedelta(minutes=30)


@pytest.fixture
def deliver(spark, tmp_path, out_dir, monkeypatch):
    """Return a helper that runs a job per batch, injecting a crash after the second is published."""
    original_publish = Store.publish

    def publish_then_crash(store, *steps, progress=None):
        original_publish(store, *steps, progress=progress)
        raise OSError("stopped before Spark could note the batch")

    def run_batches(table_name: str, batches, start_query, *job_args) -> Store:
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def process_available():
            stream_df = landing.read_parquet_stream(
                spark, str(landing_dir), TABLES[table_name]
            )
            start_query(
                stream_df, *job_args, Store(spark, out_dir), availableNow=True
            ).awaitTermination()

        for batch_id, rows in enumerate(batches):
            write_rows(landing_dir / f"{batch_id}.parquet", table_name, rows)
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Store, "publish", publish_then_crash)
                    process_available()
            process_available()
        return Store(spark, out_dir)

    return run_batches


def split_into_random_batches(input_dir: str, table_name: str) -> list[list]:
    """Split a table into three random batches so rows arrive late and duplicates span batches."""
    rows = read_table(input_dir, table_name)
    Random(8).shuffle(rows)
    return [rows[0::3], rows[1::3], rows[2::3]]


def assert_equals_spec(result_df, spec_name: str, input_dir: str) -> None:
    expected = connect_to_tables(input_dir).sql(build_spec_query(spec_name))
    assert to_multiset(result_df.select(*expected.columns)) == to_multiset(
        expected.fetchall()
    )


@pytest.fixture
def bucket_lookups(monkeypatch):
    """Record the names of tables read with a bucket filter pushed down to the scan."""
    original_read, pruned_tables = Store.read, set()

    def spy_read(store, name, matching=None):
        df = original_read(store, name, matching)
        if "IsNull(_bucket)" in df._jdf.queryExecution().explainString(
            get_explain_mode(store.spark)
        ):
            pruned_tables.add(name)
        return df

    def get_explain_mode(spark):
        return spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )

    monkeypatch.setattr(Store, "read", spy_read)
    return pruned_tables


def test_audit_log(deliver, messy_dir):
    batches = split_into_random_batches(messy_dir, "hierarchy_changes")
    store = deliver("hierarchy_changes", batches, hierarchy.start_audit_log)
    assert_equals_spec(store.read("streamed_audit"), "stream_audit_log", messy_dir)


def test_search_index(spark, deliver, messy_dir, bucket_lookups):
    batches = split_into_random_batches(messy_dir, "hierarchy_changes")
    families_df = Tables(spark, messy_dir)["item_family"]
    store = deliver(
        "hierarchy_changes", batches, hierarchy.start_search_index, families_df
    )
    assert_equals_spec(store.read("live_postings"), "stream_search_index", messy_dir)
    assert bucket_lookups == {"indexed_texts"}


def test_location_history(deliver, messy_dir, bucket_lookups):
    batches = split_into_random_batches(messy_dir, "location_changes")
    store = deliver("location_changes", batches, locations.start_location_history)
    assert_equals_spec(store.read("location_versions"), "stream_scd2", messy_dir)
    assert bucket_lookups == {"location_versions"}


def test_catalog_ingest(deliver, messy_dir, bucket_lookups):
    batches = split_into_random_batches(messy_dir, "source_files")
    store = deliver("source_files", batches, deliveries.start_catalog_ingest)
    assert_equals_spec(
        store.read("catalog_entries"), "stream_catalog_ingest", messy_dir
    )
    n_ingested = sum(
        n for (n,) in collect_sorted_tuples(store.read("catalog_entries"), "n_lines")
    )
    n_delivered = len(
        connect_to_tables(messy_dir).sql(build_spec_query("delivered_lines")).fetchall()
    )
    assert n_ingested + store.read("quarantined_lines").count() == n_delivered
    assert bucket_lookups == {"catalog_entries"}


def test_each_asset_is_accepted_or_rejected_exactly_once(
    spark, deliver, messy_dir, bucket_lookups
):
    rows = sorted(read_table(messy_dir, "assets"), key=lambda row: row["asset_id"])
    batches = [rows[:7], rows[7:200], rows[200:]]
    items_df = Tables(spark, messy_dir)["item_master"]
    store = deliver("assets", batches, assets.start_asset_register, items_df)
    assert_equals_spec(
        store.read("rejected_assets"), "stream_asset_uniqueness", messy_dir
    )
    accepted = collect_sorted_tuples(store.read("asset_register"), "asset_id")
    rejected = collect_sorted_tuples(store.read("rejected_assets"), "asset_id")
    assert sorted(accepted + rejected) == [(row["asset_id"],) for row in rows]
    assert bucket_lookups == {"asset_register"}


def test_cascade_ignores_duplicates_and_quarantines_late_changes(
    spark, deliver, tmp_path, bucket_lookups
):
    def make_active_update(seq, table_name, active):
        old = {"id": 2, "active": not active}
        new = {"id": 2, "active": active}
        return make_change(seq, table_name, "UPDATE", old, new)

    input_dir = write_tables(
        tmp_path,
        item_group=[{"group_id": 2, "active": True}],
        item_class=[{"class_id": 2, "group_id": 2, "active": True}],
        item_family=[{"family_id": 2, "class_id": 2, "active": True}],
        item_master=[{"item_id": 1, "family_id": 2, "active": 1}],
    )
    batches = [
        [
            make_active_update(2, "item_group", False),
            make_active_update(3, "item_group", True),
        ],
        [make_active_update(5, "item_family", True)],
        [
            make_active_update(2, "item_group", False),
            make_active_update(4, "item_class", True),
        ],
    ]
    store = deliver(
        "hierarchy_changes", batches, hierarchy.start_cascade, Tables(spark, input_dir)
    )
    active_flags = [
        collect_sorted_tuples(store.read(name), "active", "cause_seq")
        for name in hierarchy.CASCADE_TABLES
    ]
    assert active_flags == [[(True, 3)], [(False, 2)], [(True, 5)], [(0, 2)]]
    annulments = collect_sorted_tuples(
        store.read("item_master"), "annul_reason", "annulled_at", "annulled_by"
    )
    assert annulments == [(ANNUL_REASON, day(2), 42)]
    assert collect_sorted_tuples(store.read("late_changes"), "seq") == [(4,)]
    assert bucket_lookups == {"class_families", "item_family", "item_master"}


def test_interrupted_backfill_resumes_with_remaining_batches(
    spark, messy_dir, out_dir, monkeypatch
):
    original_publish = Store.publish

    def fail_on_second_batch(store, *steps, progress=None):
        if store.version == 1:
            raise OSError("stopped")
        original_publish(store, *steps, progress=progress)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", fail_on_second_batch)
        backfill.stream_audit_log(spark, messy_dir, out_dir, n_batches=4)
    audit_df = backfill.stream_audit_log(spark, messy_dir, out_dir, n_batches=4)
    assert_equals_spec(audit_df, "stream_audit_log", messy_dir)
    assert Store(spark, out_dir).version == 4


def test_resume_raises_when_checkpoint_is_missing(spark, tmp_path, out_dir):
    store = Store(spark, out_dir)
    store.publish(progress={"audit_log_batch": 3})
    changes_df = landing.read_parquet_stream(
        spark, str(tmp_path), TABLES["hierarchy_changes"]
    )
    with pytest.raises(FileNotFoundError, match="cannot resume"):
        hierarchy.start_audit_log(changes_df, store)


def test_ingests_raw_files_from_landing_dir(spark, tmp_path, out_dir):
    file_name, _, content = make_catalog_file(
        "new.csv", "B;;04;G;22;C;0007;SILLAS;0001;SILLA Nº 1"
    )
    Path(tmp_path, "landing").mkdir()
    Path(tmp_path, "landing", file_name).write_bytes(content)
    store = Store(spark, out_dir)
    files_df = landing.read_file_stream(spark, str(tmp_path / "landing"))
    deliveries.start_catalog_ingest(
        files_df, store, availableNow=True
    ).awaitTermination()
    entries = collect_sorted_tuples(
        store.read("catalog_entries"), "item_code", "item_name", "file_name"
    )
    assert entries == [("042200070001", "SILLA Nº 1", "new.csv")]


def make_edit_event(seq: int, offset_minutes: float, actor: str = "42") -> dict:
    event_time = day(1) + timedelta(minutes=offset_minutes)
    return make_change(
        seq, "item_group", "DELETE", {"id": 2}, changed_at=event_time, actor=actor
    )


def test_late_events_extend_and_merge_sessions_without_double_counting(deliver):
    batches = [
        [
            make_edit_event(5, 0),
            make_edit_event(6, 60),
            make_edit_event(7, 200),
            make_edit_event(8, 230.001),
            make_edit_event(9, 0, actor=""),
        ],
        [
            make_edit_event(1, 30),
            make_edit_event(5, 0),
            make_edit_event(10, 30, actor="app"),
        ],
        [make_edit_event(2, 170), make_edit_event(1, 30)],
    ]
    store = deliver(
        "hierarchy_changes", batches, sessions.start_edit_sessions, SESSION_GAP
    )
    assert collect_sorted_tuples(
        store.read("edit_sessions"), "actor", "first_seq", "last_seq", "n_deletes"
    ) == [
        ("42", 1, 6, 3),
        ("42", 2, 7, 2),
        ("42", 8, 8, 1),
        ("app", 9, 10, 2),
    ]


def test_hot_key_sessions_are_independent_of_batch_boundaries(
    deliver, tmp_path, small_slices
):
    rng = Random(3)
    events = [
        make_edit_event(seq, 10 * rng.randrange(300), rng.choice("aaab"))
        for seq in range(150)
    ]
    input_dir = write_tables(tmp_path / "data", hierarchy_changes=events + events[:40])
    batches = split_into_random_batches(input_dir, "hierarchy_changes")
    store = deliver(
        "hierarchy_changes", batches, sessions.start_edit_sessions, SESSION_GAP
    )
    assert_equals_spec(store.read("edit_sessions"), "edit_sessions", input_dir)


def test_watermark_closes_each_session_once_across_restarts(deliver):
    batches = [
        [make_edit_event(1, 0), make_edit_event(3, 60)],
        [make_edit_event(2, 30), make_edit_event(3, 60), make_edit_event(4, 500)],
        [make_edit_event(5, 900)],
    ]
    watermark_delay = timedelta(hours=1)
    store = deliver(
        "hierarchy_changes",
        batches,
        sessions.start_closed_sessions,
        SESSION_GAP,
        watermark_delay,
    )
    closed_sessions = collect_sorted_tuples(
        store.read("closed_sessions"), "first_seq", "last_seq", "n_changes"
    )
    assert closed_sessions == [(1, 3, 3), (4, 4, 1)]


def test_closed_sessions_backfill_reports_late_events_and_open_sessions(
    spark, tmp_path
):
    minute_offsets = [0, 300, 2000, 2010, 10, 4000]
    input_dir = write_tables(
        tmp_path,
        hierarchy_changes=[make_edit_event(*row) for row in enumerate(minute_offsets)],
    )
    reconciled_df = backfill.stream_closed_sessions(spark, input_dir, delay_hours=1)
    assert collect_sorted_tuples(
        reconciled_df, "first_seq", "n_changes", "n_closed", "state"
    ) == [
        (0, 2, 1, "late"),
        (1, 1, 1, "closed"),
        (2, 2, 2, "closed"),
        (5, 1, 0, "open"),
    ]
