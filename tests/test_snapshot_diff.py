"""Test Merkle tree snapshot diffs against a full comparison."""

from datetime import timedelta
from random import Random

import pytest

from anaquel.operators import merkle
from anaquel.plans.snapshots import seal_snapshot, snapshot_diff
from anaquel.session import with_settings
from anaquel.store import Store
from tests.support import to_multiset, day, make_df, collect_sorted_tuples
from tests.test_bounded_work import count_scanned_rows

SCHEMA = "id long, part string, a int, b int"


@pytest.mark.parametrize("keys", [["id"], ["id", "part"]])
def test_diff_matches_full_comparison(spark, keys):
    rng = Random(1)
    ids = [None, -(2**63), 2**63 - 1, *range(-50_000, 50_000, 100)]
    old_rows, new_rows, expected = [], [], []
    for row_id in ids:
        a, b = rng.choice([None, 1]), rng.choice([None, 1])
        change_type = (
            "set"
            if row_id in ids[:3]
            else rng.choice(["added", "removed", *["swap", None] * 9])
        )
        # A naive row hash would miss a null swapped with a value in another column.
        new_values = {"set": (7, b), "swap": (b, a)}.get(change_type, (a, b))
        old_rows += [(row_id, None, a, b)] * (change_type != "added")
        new_rows += [(row_id, None, *new_values)] * (change_type != "removed")
        if changed_fields := [
            name for name, old, new in zip("ab", (a, b), new_values) if old != new
        ]:
            expected.append((row_id, "changed", changed_fields))
        elif change_type in ("added", "removed"):
            expected.append((row_id, change_type, []))
    diff_df = merkle.diff_snapshots(
        make_df(spark, SCHEMA, old_rows), make_df(spark, SCHEMA, new_rows), keys
    )
    assert to_multiset(
        diff_df.select("id", "outcome", "changed_fields")
    ) == to_multiset(expected)


def test_diff_handles_nested_values_new_columns_and_duplicate_keys(spark):
    schema = "id int, tags map<string, int>, times array<timestamp_ntz>"
    tags = [("a", 1), ("b", 2)]
    later_ts = day(1) + timedelta(microseconds=1)
    old = make_df(spark, schema, [(n, tags, [day(1), None]) for n in range(5)])
    equivalent_values = tags[::-1], [day(1), None]
    new = [
        (0, *equivalent_values, None),
        (1, tags, [later_ts, None], None),
        (2, tags, [None, day(1)], None),
    ]
    new = make_df(
        spark,
        f"{schema}, `a.b` int",
        [*new, (3, *equivalent_values, 1), *[(4, *equivalent_values, None)] * 3],
    )
    assert collect_sorted_tuples(
        merkle.diff_snapshots(old, new, ["id"]), "id", "outcome", "changed_fields"
    ) == [
        (1, "changed", ["times"]),
        (2, "changed", ["times"]),
        (3, "changed", ["a.b"]),
        (4, "repeated", []),
    ]


@pytest.mark.parametrize(
    "limits, n_suspect", [((64, 64), 2**9), ((0, 64), 2**9), ((0, 1), 2**16)]
)
def test_diff_candidates_are_limited_to_mismatched_ranges(
    spark, monkeypatch, limits, n_suspect
):
    for name, limit in zip(("_MAX_FILTERED", "_MAX_BROADCAST"), limits):
        monkeypatch.setattr(merkle, name, limit)
    old_df = spark.range(100_000).selectExpr("id", "false AS flag")
    new_df = spark.range(99_999, -1, -1, 3).selectExpr("id", "id IN (5, 9000) AS flag")
    candidate_dfs = merkle.get_diff_candidates(old_df, new_df, ["id"], (None, None))
    assert [df.count() for df in candidate_dfs] == [n_suspect] * 2


def test_sealed_snapshot_diff_scans_only_mismatched_ranges(spark, tmp_path):
    old_dir = str(tmp_path / "old")
    new_dir = str(tmp_path / "new")
    for snapshot_dir, flagged_id in ((old_dir, -1), (new_dir, 123_456)):
        df = spark.range(400_000).selectExpr("id", f"id = {flagged_id} AS flag")
        Store(spark, snapshot_dir).publish({"t": df})
        seal_snapshot(spark, snapshot_dir, snapshot_dir, table="t", key="id")
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        diff_df = snapshot_diff(spark, old_dir, new_dir=new_dir, key="id", table="t")
        assert count_scanned_rows(diff_df) <= 40_000
    assert collect_sorted_tuples(diff_df, "id", "changed_fields") == [
        (123_456, ["flag"])
    ]

    Store(spark, old_dir).publish(
        {"t": Store(spark, new_dir).read("t").filter("id <> 7")}
    )
    diff_df = snapshot_diff(spark, old_dir, new_dir=new_dir, key="id", table="t")
    assert collect_sorted_tuples(diff_df, "id", "outcome") == [(7, "added")]
    (path,) = Store(spark, new_dir).paths("t")
    assert snapshot_diff(spark, path, new_dir=path, key="id").isEmpty()
