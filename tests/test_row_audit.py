"""Test the generic table audit against a row-by-row diff."""

import json
from datetime import datetime
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from anaquel.operators import row_audit
from anaquel.plans.audit import audit_table
from anaquel.store import Store
from tests.support import (
    to_multiset,
    day,
    collect_dicts,
    make_df,
    collect_sorted_tuples,
)


def test_audit_matches_row_by_row_diff_with_late_data_and_schema_evolution(
    spark, tmp_path, out_dir, small_slices
):
    rng = Random(1)
    feed_dir = tmp_path / "rooms_changes.parquet"
    feed_dir.mkdir()
    changes = [
        {
            "seq": seq,
            "op": rng.choice(["INSERT", "DELETE", *["UPDATE"] * 6]),
            "name": rng.choice([None, "", "null", 'a"\n😀']),
            "room_id": rng.choice([1, 1, 1, 2, 3]),
            "a.b": rng.choice([None, "1"]),
        }
        for seq in rng.sample(range(80), 80)
    ]
    for change in changes[40:]:
        change["floor"] = rng.choice([None, "01", "1"])
    for batch_id, batch in enumerate([changes[:40] * 2, changes[40:]]):
        pq.write_table(pa.Table.from_pylist(batch), feed_dir / f"{batch_id}.parquet")
        audit_df = audit_table(
            spark, str(tmp_path), out_dir, table="rooms", key="room_id"
        )

    current_rows, expected_fields, expected_diffs = {}, [], []
    for change in sorted(changes, key=lambda change: change["seq"]):
        row = {
            name: value for name, value in change.items() if name not in ("seq", "op")
        }
        old_row = current_rows.get(row["room_id"]) if change["op"] == "UPDATE" else None
        current_rows[row["room_id"]] = None if change["op"] == "DELETE" else row
        changed_fields = old_row and [
            name for name in row | old_row if old_row.get(name) != row.get(name)
        ]
        expected_fields.append((change["seq"], changed_fields))
        expected_diffs += [
            (change["seq"], name, old_row.get(name), row.get(name))
            for name in changed_fields or []
        ]
    assert any(name == "floor" for _, name, *_ in expected_diffs)
    assert collect_sorted_tuples(audit_df, "seq", "changed_fields") == expected_fields
    diffs_df = row_audit.field_changes(audit_df).select(
        "seq", "field_name", "old_value", "new_value"
    )
    assert to_multiset(diffs_df) == to_multiset(expected_diffs)
    assert audit_df.filter("actor IS NULL OR changed_at IS NULL").isEmpty()
    assert to_multiset(
        audit_table(spark, str(tmp_path), out_dir, table="rooms", key="room_id")
    ) == to_multiset(audit_df)


def test_accepts_before_and_after_images_with_complex_types(spark):
    row_type = (
        "struct<id long, seq double, times array<timestamp_ntz>, tags map<string, int>>"
    )
    metadata_schema = "seq long, op string, actor string, changed_at timestamp_ntz"
    schema = f"{metadata_schema}, old_row {row_type}, new_row {row_type}"
    times = [datetime(2025, 9, 7, 0, 30), datetime(2025, 1, 1, 0, 0, 0, 120)]
    old_row = {"id": 1, "seq": 1e300, "times": times[:1], "tags": [("a", 1)]}
    new_row = {**old_row, "id": 2, "times": times}
    changes_df = make_df(spark, schema, [(5, "UPDATE", "7", day(1), old_row, new_row)])
    (entry,) = collect_dicts(
        row_audit.get_log_upserts(row_audit.build_entries(changes_df, "things", "id"))
    )
    assert json.loads(entry["new_values"]) == {
        "id": 2,
        "seq": 1e300,
        "times": ["2025-09-07T00:30:00", "2025-01-01T00:00:00.00012"],
        "tags": {"a": 1},
    }
    actual = [
        entry[name] for name in ("record_id", "changed_fields", "actor", "changed_at")
    ]
    assert actual == [2, ["id", "times"], "7", day(1)]


def test_invalid_changes_are_quarantined_once(spark, tmp_path, out_dir):
    rows = [(1, "INSERT", "7"), (2, "MERGE", "7"), (3, None, "7"), (4, "DELETE", "x")]
    rows.append((None, "INSERT", "7"))
    make_df(spark, "seq long, op string, id string", rows).write.parquet(
        f"{tmp_path}/feed.parquet"
    )
    for _ in range(2):
        audit_df = audit_table(
            spark, str(tmp_path), out_dir, table="t", key="id", changes="feed"
        )
    assert collect_sorted_tuples(audit_df, "table_name", "record_id", "new_values") == [
        ("t", 7, '{"id":"7"}')
    ]
    assert collect_sorted_tuples(
        Store(spark, out_dir).read("unloggable_rows"), "seq", "fault"
    ) == [
        (None, "no_seq"),
        (2, "no_operation"),
        (3, "no_operation"),
        (4, "no_record_id"),
    ]
