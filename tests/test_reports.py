"""Test reports against hand-computed results, covering nulls, ties and duplicates."""

from datetime import date

import pytest

from anaquel.cli import get_jobs
from tests.support import (
    make_catalog_file,
    make_change,
    day,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    return lambda job_name, **tables: collect_sorted_tuples(
        get_jobs()[job_name](spark, write_tables(tmp_path, **tables))
    )


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_asset_rows(*values: tuple) -> list[dict]:
    return rows(
        "asset_id item_id status",
        *((asset_id, *row) for asset_id, row in enumerate(values)),
    )


def make_location_versions(columns: str, *values: tuple) -> list[dict]:
    versions = (
        (location_id, day(start), day(end), *rest)
        for location_id, start, end, *rest in values
    )
    return rows(f"location_id valid_from valid_to {columns}", *versions)


CODE_COLUMNS = "row_no kind group_code class_code family_code item_no item_name"
HIERARCHY_TABLES = {
    "item_group": rows("group_id group_name active", (2, "G2", None), (3, "G3", False)),
    "item_class": rows(
        "class_id class_name group_id active",
        (20, "C20", 2, True),
        (21, "C21", 2, False),
        (30, "C30", 3, False),
        (40, "C40", 99, True),
    ),
    "item_family": rows(
        "family_id family_name class_id active",
        (200, "F200", 20, None),
        (210, "F210", 21, True),
        (300, "F300", 30, False),
        (400, None, 40, True),
    ),
    "item_master": rows(
        "item_id family_id active",
        (1, 200, 1),
        (2, 200, 0),
        (3, 210, 1),
        (4, 300, None),
        (5, 400, 1),
        (6, 777, 1),
        (7, None, 1),
    ),
    "assets": make_asset_rows(
        (1, "R"), (1, "R"), (1, "r"), (2, "A"), (3, "R"), (None, "R"), (88, None)
    ),
}


def test_first_n_rows(report):
    catalog_rows = rows(
        "row_no kind", (70, "B"), (9, None), (-3, "S"), (80, "B"), (8, "B"), (20, "O")
    )
    actual = report("first_n_rows", catalog_rows=catalog_rows)
    assert [row[:2] for row in actual] == [
        (-3, "S"),
        (8, "B"),
        (9, None),
        (20, "O"),
        (70, "B"),
    ]


def test_compose_codes(report):
    catalog_rows = rows(
        CODE_COLUMNS,
        (1, None, "04", "2 ", "0007", "1", " SILLA"),
        (2, "B", "04", "22", "0007", "0001", None),
        (3, "B", "04", "22", "0007", None, "X"),
        (4, "B", "04", None, "0007", "0001", "X"),
    )
    assert report("compose_codes", catalog_rows=catalog_rows) == [
        (1, "042 0007", "042 00071", "042 00071 -  SILLA"),
        (2, "04220007", "042200070001", None),
        (3, "04220007", None, None),
        (4, None, None, None),
    ]


def test_parent_name_conflicts(report):
    catalog_rows = rows(
        "kind group_code group_name class_code class_name",
        ("S", "02", "VARIOS", "01", "OTROS"),
        ("B", "02", "VARIOS", "01", "OTROS "),
        ("B", "02", "VARIOS", "02", "OTROS"),
        ("B", None, "VARIOS", "03", "OTROS"),
        ("B", "03", None, None, "OTROS"),
        ("B", "04", None, "01", None),
    )
    assert report("parent_name_conflicts", catalog_rows=catalog_rows) == [
        ("class", "OTROS", ["B/02/02", "S/02/01"], 2),
        ("group", "VARIOS", ["B/02", "S/02"], 3),
    ]


FAMILY_PREFIX_TABLES = {
    "item_family": rows(
        "family_id family_prefix",
        *[(9, "AA"), (5, "AA"), (6, "BB"), (7, None), (8, None), (10, ""), (11, "")],
    ),
    "item_master": rows(
        "item_id item_code family_id",
        *[(1, "AA0001", 9), (2, "AA0002", 9), (3, "BB0001", 6), (4, " AA0001", None)],
        *[(5, "001", 6), (6, None, 6)],
    ),
    "assets": make_asset_rows((1, "R"), (1, "A"), (2, "R "), (3, "R"), (None, "R")),
}


def test_ambiguous_prefixes(report):
    assert report("ambiguous_prefixes", **FAMILY_PREFIX_TABLES) == [
        ("", [10, 11], 0, 0),
        ("AA", [5, 9], 2, 3),
    ]


def test_reclassification_impact(report):
    expected = [(None, 1, 1, 0, 0), (6, 1, 1, 0, 0), (9, 5, 2, 3, 1)]
    assert report("reclassification_impact", **FAMILY_PREFIX_TABLES) == expected


def test_catalog_edition_diff(report):
    names = {1: "SAME", 2: None, 3: "OLD", 4: None, 5: "GONE"}
    old_rows = rows(
        CODE_COLUMNS,
        *((n, "B", "1", "2", "3", str(n), name) for n, name in names.items()),
    )
    old_rows += rows(
        CODE_COLUMNS,
        (9, "B", "1", "2", "3", "1", "LATER"),
        (10, None, "1", "2", "3", "7", "X"),
    )
    entries = [
        "B;1;SAME",
        "B;2;",
        "B;3;OLD ",
        "B;3;OLD",
        "B;4;NAMED",
        "S;5;GONE",
        "B;;X",
    ]
    new_file = make_catalog_file(
        "a.csv", *("{};;1;;2;;3;;{};{}".format(*e.split(";")) for e in entries)
    )
    assert report(
        "catalog_edition_diff", catalog_rows=old_rows, source_files=[new_file]
    ) == [
        ("B", "1233", "renamed", "OLD", "OLD "),
        ("B", "1234", "renamed", None, "NAMED"),
        ("B", "1235", "removed", "GONE", None),
        ("S", "1235", "added", None, "GONE"),
    ]


def test_resolve_former_codes(report):
    actual = report(
        "resolve_former_codes",
        request_rows=[
            {"item_code": c} for c in ("a", "\ta\x1f", "b", "c", "now", " ", None)
        ],
        item_master=rows("item_id item_code", (1, "now"), (2, None), (3, None)),
        item_history=rows(
            "item_id item_code registered_at",
            *[(1, "a", None), (3, "a", day(2)), (3, "a", day(2)), (2, "a", day(2))],
            *[(99, "a", day(9)), (3, "b", None), (1, "c ", day(1)), (2, "now", day(1))],
        ),
    )
    assert actual == [
        ("a", 2, 3, 2, day(2)),
        ("b", 1, 1, 3, None),
        ("c", 1, 0, None, None),
    ]


def test_migration_reconciliation(report):
    assets = [
        (1, 1, None, 5, None, "R"),
        (2, 2, None, 5, None, "R"),
        (3, 2, 7, 5, None, "R"),
    ]
    assets += [
        (4, 3, None, 6, 1, "R"),
        (5, 4, None, 6, 1, "R"),
        (6, None, None, 6, 1, "R"),
    ]
    items = rows("item_id family_id", (1, None), (2, None))
    assert report("migration_reconciliation", assets=assets, item_master=items) == [
        (None, 1, 1, 0, 1, 0, 0),
        (1, None, 1, 1, 0, 1, 0),
        (2, None, 2, 1, 1, 0, 1),
        (3, 1, 1, 0, 1, 0, 1),
        (4, 1, 1, 1, 0, 1, 0),
    ]


def test_reissue_serials(report):
    assets = [(1, 1, None, 5, 1, "A"), (2, 2, None, 5, 1, "A"), (3, 2, None, 5, 1, "A")]
    assets += [
        (4, 2, None, 40, 1, "x"),
        (5, 1, None, None, 1, "A"),
        (6, 2, None, None, 1, "A"),
    ]
    assets += [
        (7, None, None, 6, 1, "R"),
        (8, 88, None, 6, 1, "R"),
        (9, 89, None, 6, 1, "R"),
    ]
    items = rows("item_id family_id", (1, 3), (2, 3))
    assert report("reissue_serials", assets=assets, item_master=items) == [
        (1, "A", 3, 1, 5, 41, 2),
        (3, "A", 3, 1, 5, 42, 2),
        (7, "R", 1, 1, 6, 7, 8),
    ]


def test_asset_rollup(report):
    assert report("asset_rollup", **HIERARCHY_TABLES) == [
        ("class", None, None, None, 2, 1, 0, 1),
        ("class", 2, 20, None, 4, 2, 1, 2),
        ("class", 2, 21, None, 1, 1, 0, 1),
        ("family", None, None, 1, 2, 1, 0, 1),
        ("family", 2, 20, 200, 4, 2, 1, 2),
        ("family", 2, 21, 210, 1, 1, 0, 1),
        ("group", None, None, None, 2, 1, 0, 1),
        ("group", 2, None, None, 5, 3, 1, 3),
        ("total", None, None, None, 7, 4, 1, 4),
    ]


def test_check_foreign_key(report):
    tables = HIERARCHY_TABLES | {
        "item_history": rows("item_id", (55,), (55,), (1,), (None,))
    }
    tables["assets"] = [
        *HIERARCHY_TABLES["assets"],
        {"asset_id": 99, "specific_item_id": 88},
    ]
    tables["item_master"] = [
        *HIERARCHY_TABLES["item_master"],
        {"item_id": 8, "parent_item_id": 9},
    ]
    assert report("check_foreign_key", **tables) == [
        ("assets.item_id", 88, 1),
        ("assets.specific_item_id", 88, 1),
        ("item_class.group_id", 99, 1),
        ("item_history.item_id", 55, 2),
        ("item_master.family_id", 777, 1),
        ("item_master.parent_item_id", 9, 1),
    ]


def test_deactivation_impact(report):
    assert report("deactivation_impact", **HIERARCHY_TABLES) == [
        ("item_class", 20, 1, 1, 1, 2),
        ("item_class", 21, 0, 0, 0, 0),
        ("item_class", 30, 0, 0, 0, 0),
        ("item_class", 40, 1, 1, 1, 0),
        ("item_family", 200, 0, 1, 1, 2),
        ("item_family", 210, 0, 1, 1, 1),
        ("item_family", 300, 0, 0, 0, 0),
        ("item_family", 400, 0, 1, 1, 0),
        ("item_group", 2, 1, 1, 1, 2),
        ("item_group", 3, 0, 0, 0, 0),
    ]


def test_item_hierarchy_paths(report):
    assert report("item_hierarchy_paths", **HIERARCHY_TABLES) == [
        (1, 200, "F200", 20, "C20", 2, "G2", None, False),
        (2, 200, "F200", 20, "C20", 2, "G2", None, False),
        (3, 210, "F210", 21, "C21", 2, "G2", "class", True),
        (4, 300, "F300", 30, "C30", 3, "G3", "group", False),
        (5, 400, None, 40, "C40", 99, None, None, False),
        (6, 777, *[None] * 6, False),
        (7, *[None] * 7, False),
    ]


CHANGE_FEED = [
    *[
        make_change(
            1, "item_class", "UPDATE", {"id": 2}, {"id": 3, "name": "", "active": False}
        )
    ]
    * 2,
    make_change(
        2,
        "item_class",
        "UPDATE",
        {"id": 3, "active": False},
        {"id": 3, "active": False},
    ),
    make_change(3, "item_class", "INSERT", new={"id": 3}),
    make_change(4, "item_class", "DELETE", {"id": 2}),
    make_change(
        40, "item_class", "UPDATE", {"id": 3}, {"id": 3, "code": "a"}, actor=""
    ),
    make_change(41, "item_class", "DELETE", actor=None),
]


def test_audit_field_changes(report):
    assert report("audit_field_changes", hierarchy_changes=CHANGE_FEED) == [
        (1, "active", "item_class", 3, None, "false", "42", day(1)),
        (1, "id", "item_class", 3, "2", "3", "42", day(1)),
        (1, "name", "item_class", 3, None, "", "42", day(1)),
        (40, "code", "item_class", 3, None, "a", "app", day(40)),
    ]


def test_audit_activity(report):
    assert report("audit_activity", hierarchy_changes=CHANGE_FEED) == [
        ("42", date(2025, 1, 1), "item_class", 1, 2, 1, 1, 1, 2),
        ("app", date(2025, 2, 1), "item_class", 0, 1, 1, 0, 0, 1),
    ]


def test_audit_chain_breaks(report):
    assert report(
        "audit_chain_breaks",
        hierarchy_changes=CHANGE_FEED,
        item_class=[{"class_id": 2}],
    ) == [
        (2, "item_class", "UPDATE", 3, "stale_row"),
        (3, "item_class", "INSERT", 3, "already_there"),
        (4, "item_class", "DELETE", 2, "not_there"),
        (41, "item_class", "DELETE", None, "not_there"),
    ]


def test_item_version_changes(report):
    history = rows(
        "item_id version_no item_code item_name registered_at",
        *[(1, 1, "0", "x", None), (1, 1, None, "x", day(2)), (1, 1, "a", None, day(2))],
        *[
            (1, 2, "a", None, day(1)),
            (1, 2, "a", None, day(1)),
            (1, 7, "b", None, None),
        ],
        *[(1, 0, "z", "z", None), (1, None, "z", "z", None), (99, 1, "z", "z", None)],
    )
    items = rows("item_id item_code item_name", (1, "b", "NOW"), (2, "c", "ALONE"))
    assert report("item_version_changes", item_master=items, item_history=history) == [
        (1, 2, 7, "a", "b", None, None),
        (1, 7, 0, "b", "b", None, "NOW"),
    ]


def test_location_current(report):
    history = make_location_versions(
        "location_code",
        *[(1, 1, None, "a"), (1, 2, None, None), (1, 2, None, "b"), (1, 2, None, "b")],
        *[
            (1, 3, 4, "0"),
            (2, 1, 2, "closed"),
            (3, 1, None, "deleted"),
            (4, 50, None, "old"),
        ],
    )
    changes = rows(
        "seq op location_id location_code changed_at modified_at",
        (1, "DELETE", 3, "deleted", day(9), None),
        (2, "UPDATE", 4, "later", day(30), day(30)),
        *[(3, "UPDATE", 4, "last", day(8), None)] * 2,
    )
    assert report(
        "location_current", location_history=history, location_changes=changes
    ) == [
        (1, "b", *[None] * 4, day(2), None),
        (4, "last", *[None] * 4, day(8), 3),
    ]


def test_location_as_of(report):
    # Day 1 is the latest cutoff date, and day -91 is the previous one.
    history = make_location_versions(
        "location_name",
        *[(1, -91, 1, "a"), (1, -5, None, None), (1, -5, 9, "b"), (1, -5, 9, "b")],
        *[(2, 1, 1, "empty"), (2, 9, -200, "reversed"), (2, -80, -10, "between")],
    )
    assert report("location_as_of", location_history=history) == [
        (1, date(2024, 10, 1), 1, day(-91), "a", None, None, None),
        (1, date(2025, 1, 1), 3, day(-5), "b", None, None, None),
    ]


LOCATION_VERSIONS = make_location_versions(
    "owner_id",
    *[
        (1, 1, 9, 7),
        (1, 2, 3, 7),
        (1, 2, 3, 7),
        (1, 9, 10, 7),
        (1, 12, None, 7),
        (1, 20, 21, 8),
    ],
    *[
        (1, 11, 10, 7),
        (1, 11, 11, 7),
        (2, 1, 2, None),
        (2, 2, None, None),
        (3, 1, 2, None),
    ],
)


def test_location_custody_periods(report):
    assert report("location_custody_periods", location_history=LOCATION_VERSIONS) == [
        (1, 7, day(1), day(10), 4),
        (1, 7, day(12), None, 1),
        (1, 8, day(20), day(21), 1),
    ]


def test_location_history_check(report):
    assert report("location_history_check", location_history=LOCATION_VERSIONS) == [
        (1, 8, 1, 1, 3, 1, False),
        (2, 2, 1, 0, 0, 0, True),
        (3, 1, 0, 0, 0, 0, False),
    ]


NAMED = rows(
    "family_id family_code family_name active",
    (1, None, "de la", None),
    (2, "07", "SILLAS DE MADERA, SILLA", False),
    (3, None, "madera para sillas", True),
    (4, None, "MADERA", True),
)


def test_inverted_index(report):
    assert report("inverted_index", item_family=NAMED) == [
        ("07", 2, [1], 1),
        *[("mader", 2, [4], 3), ("mader", 3, [1], 3), ("mader", 4, [1], 3)],
        *[("sill", 2, [2, 5], 2), ("sill", 3, [3], 2)],
    ]


def test_family_search(report):
    queries = [
        "Madera",
        "Madera",
        "silla, silla de madera",
        "07 madera sillas",
        "silla roja",
        "de",
    ]
    requests = [{"description": text} for text in [*queries, None]]
    assert report("family_search", item_family=NAMED, request_rows=requests) == [
        ("07 madera sillas", 3, 1, 2),
        ("Madera", 1, 3, 2),
        ("de", 0, 0, None),
        ("silla roja", 2, 0, None),
        ("silla, silla de madera", 2, 2, 2),
    ]
