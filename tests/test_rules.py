"""Test the set-based replay against a sequential reference implementation."""

import json
from random import Random

import pytest

from anaquel.hierarchy import LEVELS
from anaquel.operators.cascade import ANNUL_REASON
from anaquel.plans.replay import hierarchy_trigger_replay
from anaquel.store import Store
from tests.messy import generate_messy_hierarchy
from tests.support import (
    to_multiset,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


class ReferenceDatabase:
    """Applies changes sequentially. Each row's "up" key holds a reference to its parent row."""

    def __init__(self, tables):
        self.levels = [
            {row[0]: dict(zip(level.columns, row)) for row in tables[level.table]}
            for level in LEVELS
        ]
        for depth, rows in enumerate(self.levels):
            for row in rows.values():
                row["up"] = self._parent(depth, row)
        self.log = []
        self.refused = []
        self.first_off = {}

    def apply(self, change):
        depth = [level.table for level in LEVELS].index(change["table_name"])
        rows = self.levels[depth]
        op = change["op"]
        old_id = change.get("old_id")
        new_row = (
            None
            if op == "DELETE"
            else {f: change[f"new_{f}"] for f in LEVELS[depth].columns}
        )
        if (op != "INSERT" and old_id is None) or (new_row and new_row["id"] is None):
            self.refused.append((change["seq"], "null_id"))
        elif (
            new_row
            and new_row.get("parent_id") is not None
            and not self._parent(depth, new_row)
        ):
            self.refused.append((change["seq"], "no_such_parent"))
        elif op != "INSERT" and old_id not in rows:
            self.refused.append((change["seq"], "no_such_member"))
        elif new_row and new_row["id"] != old_id and new_row["id"] in rows:
            self.refused.append((change["seq"], "id_taken"))
        else:
            new_row = new_row and {**new_row, "up": self._parent(depth, new_row)}
            self._write(change, depth, rows.get(old_id, {}), new_row, cascaded=False)

    def _parent(self, depth, row):
        return self.levels[depth - 1].get(row["parent_id"]) if depth else None

    def _write(self, change, depth, row, new_row, cascaded):
        level, old_row = LEVELS[depth], dict(row)
        self.levels[depth].pop(old_row.get("id"), None)
        if new_row:
            row.update(new_row)
            self.levels[depth][row["id"]] = row
        row_images = [
            tuple(image[f] for f in level.columns) if image else None
            for image in (old_row, new_row)
        ]
        self.log.append((change["seq"], level.table, *row_images, cascaded))
        if not old_row:
            return
        is_deactivation = (
            new_row and new_row["active"] is False and old_row["active"] is not False
        )
        if depth == 2:
            if is_deactivation:
                self.first_off.setdefault(new_row["id"], change["changed_at"])
        elif not new_row or is_deactivation or new_row["id"] != old_row["id"]:
            for child in [c for c in self.levels[depth + 1].values() if c["up"] is row]:
                active = False if is_deactivation else child["active"]
                updated_child = new_row and {
                    **child,
                    "parent_id": new_row["id"],
                    "active": active,
                }
                self._write(change, depth + 1, child, updated_child, cascaded=True)


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_matches_sequential_reference(spark, request, tmp_path, out_dir, seed):
    if seed == 2:
        request.getfixturevalue("small_slices")
    tables = generate_messy_hierarchy(Random(seed))
    items = [{"item_id": n, "family_id": n // 2, "active": n % 2} for n in range(50)]
    reference_db = ReferenceDatabase(tables)
    for _, change in sorted({c["seq"]: c for c in tables["hierarchy_changes"]}.items()):
        reference_db.apply(change)
    assert any(cascaded for *_, cascaded in reference_db.log)

    folder = write_tables(tmp_path, **tables, item_master=items)
    audit_log = collect_dicts(
        hierarchy_trigger_replay(spark, folder, out_dir).orderBy("audit_id")
    )
    store = Store(spark, out_dir)

    def parse_values(json_text):
        return json_text and tuple(json.loads(json_text).values())

    assert (
        collect_sorted_tuples(store.read("refused_changes"), "seq", "reason")
        == reference_db.refused
    )
    assert to_multiset(reference_db.log) == to_multiset(
        (
            r["seq"],
            r["table_name"],
            parse_values(r["old_values"]),
            parse_values(r["new_values"]),
            r["cascaded"],
        )
        for r in audit_log
    )
    assert [r["audit_id"] for r in audit_log] == list(range(1, len(audit_log) + 1))
    assert [r["seq"] for r in audit_log] == sorted(r["seq"] for r in audit_log)
    for level, rows in zip(LEVELS, reference_db.levels):
        expected = [[row[field] for field in level.columns] for row in rows.values()]
        assert to_multiset(
            store.read(level.table).select(*level.columns.values())
        ) == to_multiset(expected)
    assert "search_vector" in store.read("item_family").columns
    annulled_df = store.read("item_master").filter(
        f"annul_reason = '{ANNUL_REASON}' AND active = 0"
    )
    assert collect_sorted_tuples(annulled_df, "family_id", "annulled_at") == sorted(
        reference_db.first_off.items()
    )
