"""Test the catalog and asset migrations against hand-computed results."""

import re

import pytest

from anaquel.hierarchy import as_members
from anaquel.operators.constraints import IntegrityError, validate_hierarchy
from anaquel.plans import assets, catalog, integrity, migration
from anaquel.specs import build_spec_query
from anaquel.store import Store
from tests.support import (
    to_multiset,
    make_catalog_file,
    read_file_texts,
    read_table,
    connect_to_tables,
    table,
    collect_sorted_tuples,
    write_tables,
)

CATALOG = make_catalog_file(
    "catalog.csv",
    "B;SUMINISTROS;02;ÚTILES;05;PAPEL, CARTÓN ;0001;CUADERNOS;0001;CUADERNO Nº 5",
    "B;SUMINISTROS;02;ÚTILES;05;PAPEL, CARTÓN ;0001;CUADERNOS;0002;CUADERNO D'ARTE",
    "S;;02;REPARTO;05;MENSAJERÍA;0001;ENVÍOS;0001;ENVÍO LOCAL",
    "B;ACTIVOS FIJOS;04;MUEBLES;22;ASIENTOS;0007;SILLAS;0001;SILLA ALTA",
    "B;SUMINISTROS;09;X;01;Y;0001;Z;0001;ONE FIELD;TOO MANY",
)
CODES = {
    10: "042200070001",
    20: "042200070002",
    30: "020500010002",
    40: "1234",
    50: "123",
    60: None,
}
ASSETS = [
    (1, 10, None, 1, 1, "R"),
    (2, 20, None, 1, 1, "R"),
    (3, 20, 9, 1, 1, "A"),
    (4, 20, None, 1, 1, "A"),
    (5, None, None, 1, 1, "R"),
    (6, 10, None, 2, None, "R"),
    (7, 20, None, 2, None, "R"),
    (8, 99, None, 1, 1, "R"),
]


@pytest.fixture
def folder(tmp_path) -> str:
    items = [
        {"item_id": i, "item_code": code, "family_id": 2} for i, code in CODES.items()
    ]
    return write_tables(
        tmp_path, source_files=[CATALOG], item_master=items, assets=ASSETS
    )


def test_catalog_migration_builds_hierarchy_and_classifies_every_item(
    spark, folder, out_dir
):
    unknown = (1, 1, 1, "SIN FAMILIA", "SIN CLASE", "SIN GRUPO")
    assert collect_sorted_tuples(
        migration.catalog_migration(spark, folder, out_dir)
    ) == [
        (10, 3, 3, 3, "SILLAS", "ASIENTOS", "MUEBLES", "matched"),
        (20, 3, 3, 3, "SILLAS", "ASIENTOS", "MUEBLES", "matched"),
        (30, 2, 2, 2, "CUADERNOS", "PAPEL, CARTÓN ", "ÚTILES", "ambiguous"),
        (40, *unknown, "unmatched"),
        (50, *unknown, "short_code"),
        (60, *unknown, "null_code"),
    ]
    store = Store(spark, out_dir)
    assert collect_sorted_tuples(store.read("item_group")) == [
        (1, "00", "SIN GRUPO", " SIN TIPO", "", True),
        (2, "02", "ÚTILES", "B", "SU", True),
        (3, "04", "MUEBLES", "B", "AF", True),
        (4, "02", "REPARTO", "S", "", True),
    ]
    family_by_item = dict(
        collect_sorted_tuples(store.read("item_master"), "item_id", "family_id")
    )
    assert family_by_item == {10: 3, 20: 3, 30: 2, 40: 1, 50: 1, 60: 1}
    assert collect_sorted_tuples(
        store.read("rejected_lines"), "line_no", "n_fields"
    ) == [(6, 11)]
    script = "".join(read_file_texts(*store.paths("load_scripts")))
    assert re.findall(r"INSERT INTO (\w+)", script) == [
        "item_group",
        "item_class",
        "item_family",
    ]
    assert "\n(2, '0001', '02050001', 'CUADERNOS', 2)," in script


def test_most_used_item_keeps_serial_and_remaining_conflicts_are_reported(
    spark, folder, out_dir
):
    migrated_df = assets.asset_migration(spark, folder, out_dir)
    assert collect_sorted_tuples(
        migrated_df, "asset_id", "specific_item_id", "family_id"
    ) == [
        (2, 20, 2),
        (3, 9, 2),
        (4, 20, 2),
        (5, None, 1),
        (7, 20, 2),
        (8, 99, 1),
    ]
    violations_df = Store(spark, out_dir).read("uniqueness_violations")
    assert collect_sorted_tuples(violations_df, "status", "family_id", "n_left") == [
        ("A", 2, 2),
        ("R", 1, 2),
    ]
    assert to_multiset(assets.asset_migration(spark, out_dir, out_dir)) == to_multiset(
        migrated_df
    )


def test_reported_uniqueness_violations_match_remaining_duplicates(
    spark, messy_dir, out_dir
):
    assets.asset_migration(spark, messy_dir, out_dir)
    key_cols = ["status", "family_id", "serial_no", "serial_ordinal"]
    remaining = connect_to_tables(messy_dir).sql(
        f"""SELECT {", ".join(key_cols)}, count(*) FROM ({build_spec_query("asset_migration")})
            WHERE status IN ('R', 'A') AND family_id + serial_no + serial_ordinal IS NOT NULL
            GROUP BY ALL HAVING count(*) > 1"""
    )
    reported_df = (
        Store(spark, out_dir).read("uniqueness_violations").select(*key_cols, "n_left")
    )
    assert to_multiset(reported_df) == to_multiset(remaining.fetchall())


def test_migration_resumes_after_each_failure_without_rerunning_completed_stages(
    spark, folder, out_dir, monkeypatch
):
    calls = []

    def fail_once(name, stage):
        def run(tables, store):
            calls.append(name)
            if calls.count(name) == 1:
                raise OSError(f"stopped in {name}")
            return stage(tables, store)

        return run

    stages = {name: fail_once(name, stage) for name, stage in migration.STAGES.items()}
    monkeypatch.setattr(migration, "STAGES", stages)
    for name in stages:
        with pytest.raises(OSError, match=f"stopped in {name}"):
            migration.full_migration(spark, folder, out_dir)
        assert "assets" not in Store(spark, out_dir)
    assert collect_sorted_tuples(migration.full_migration(spark, folder, out_dir)) == [
        (1, "00000000", 1, 1, 3, 2, 0),
        (2, "02050001", 2, 2, 1, 0, 0),
        (3, "04220007", 3, 3, 2, 4, 2),
        (4, "02050001", 4, 4, 0, 0, 0),
    ]
    assert calls == [name for name in stages for _ in range(2)]
    chairs_df = Store(spark, out_dir).read("item_family").filter("family_id = 3")
    (vector,) = collect_sorted_tuples(chairs_df, "search_vector")
    assert vector == (
        [{"lexeme": "0007", "positions": [1]}, {"lexeme": "sill", "positions": [2]}],
    )


@pytest.mark.parametrize(
    "classes, message",
    [
        ([{"class_id": 1}, {"class_id": 1}], "item_class has 2 rows with id 1"),
        ([{"class_id": 1, "group_id": 5}], "item_group has 0 rows with id 5"),
        ([{"class_id": None}], "item_class has 1 rows with id None"),
    ],
)
def test_invalid_hierarchy_raises_integrity_error(spark, classes, message):
    rows = {"item_group": [{"group_id": 1}], "item_class": classes, "item_family": []}
    with pytest.raises(IntegrityError, match=message):
        validate_hierarchy(
            as_members({name: table(spark, name, rows[name]) for name in rows})
        )


def test_ids_are_independent_of_row_order_and_duplicates(spark, messy_dir, tmp_path):
    rows = read_table(messy_dir, "catalog_rows")
    reordered_dir = write_tables(tmp_path, catalog_rows=rows[::-1] + rows[:40])
    expected = to_multiset(catalog.family_dimension(spark, messy_dir))
    assert to_multiset(catalog.family_dimension(spark, reordered_dir)) == expected


def test_classification_updates_only_family_id_and_is_idempotent(
    spark, messy_dir, out_dir
):
    first_df = catalog.classify_by_prefix(spark, messy_dir, out_dir)
    second_df = catalog.classify_by_prefix(spark, out_dir, out_dir)
    family_by_item = dict(collect_sorted_tuples(first_df, "item_id", "family_id"))
    assert (
        dict(collect_sorted_tuples(second_df, "item_id", "previous_family_id"))
        == family_by_item
    )
    items = read_table(messy_dir, "item_master")
    expected = [
        {**item, "family_id": family_by_item[item["item_id"]]} for item in items
    ]
    assert to_multiset(Store(spark, out_dir).read("item_master")) == to_multiset(
        expected
    )


def test_ranked_assets_are_partitioned_by_outcome(spark, folder, out_dir):
    assets.dedupe_by_priority(spark, folder, out_dir)
    (ranked_path,) = Store(spark, out_dir).paths("ranked_assets")
    for outcome, ids in {"kept": [2, 3, 4, 5, 7, 8], "removed": [1, 6]}.items():
        partition_df = spark.read.parquet(f"{ranked_path}/outcome={outcome}")
        assert collect_sorted_tuples(partition_df, "asset_id") == [
            (asset_id,) for asset_id in ids
        ]


def test_catalog_edition_upsert_is_idempotent(spark, messy_dir, out_dir):
    first_df = catalog.hierarchy_upsert(spark, messy_dir, out_dir)
    second_df = catalog.hierarchy_upsert(spark, out_dir, out_dir)
    assert set(collect_sorted_tuples(second_df, "outcome")) == {("kept",)}
    assert to_multiset(second_df.drop("outcome")) == to_multiset(
        first_df.drop("outcome")
    )

    n_renamed = (
        catalog.item_upsert(spark, out_dir, out_dir)
        .filter("outcome = 'renamed'")
        .count()
    )
    assert set(
        collect_sorted_tuples(catalog.item_upsert(spark, out_dir, out_dir), "outcome")
    ) == {("kept",)}
    ((n_before,),) = (
        connect_to_tables(messy_dir).sql("SELECT count(*) FROM item_history").fetchall()
    )
    assert (
        n_renamed
        and Store(spark, out_dir).read("item_history").count() == n_before + n_renamed
    )


def test_upserted_members_and_items_are_fully_populated(spark, tmp_path, out_dir):
    rows = [
        (
            1,
            "B",
            "ACTIVOS FIJOS",
            "04",
            "MUEBLES",
            "22",
            "SALA",
            "0007",
            "SILLAS",
            "0001",
            "NEW",
        ),
        (2, "B", None, "04", "LATER", "22", "LATER", "0007", "LATER", "0002", "ADDED"),
        (3, "B", None, None, "X", "22", "X", "0007", "X", "0003", "X"),
    ]
    items = [
        {"item_id": 5, "item_code": "042200070001", "item_name": "OLD", "family_id": 9}
    ]
    input_dir = write_tables(tmp_path, catalog_rows=rows, item_master=items)
    catalog.hierarchy_upsert(spark, input_dir, out_dir)
    catalog.item_upsert(spark, out_dir, out_dir)
    store = Store(spark, out_dir)
    assert collect_sorted_tuples(store.read("item_group")) == [
        (2, "04", "MUEBLES", "B", "AF", True)
    ]
    assert collect_sorted_tuples(store.read("item_family")) == [
        (2, "0007", "SILLAS", 2, "04220007", True)
    ]
    assert collect_sorted_tuples(store.read("rejected_catalog_rows"), "row_no") == [
        (3,)
    ]
    merged = collect_sorted_tuples(
        store.read("item_master"), "item_id", "item_name", "active", "family_id"
    )
    assert merged == [(5, "NEW", None, 9), (6, "ADDED", 1, 1)]
    history = collect_sorted_tuples(
        store.read("item_history"), "item_id", "version_no", "item_name"
    )
    assert history == [(5, 1, "OLD")]


def test_primary_key_violations_are_written_with_counts(spark, tmp_path, out_dir):
    history = [{"item_id": 1, "version_no": n} for n in (1, 1, 1, 2)] + [{"item_id": 2}]
    integrity.check_primary_key(
        spark, write_tables(tmp_path, item_history=history), out_dir
    )
    assert collect_sorted_tuples(Store(spark, out_dir).read("key_violations")) == [
        ("item_history", '{"item_id":1,"version_no":1}', False, 3),
        ("item_history", '{"item_id":2,"version_no":null}', True, 1),
    ]


def test_uuids_are_valid_unique_and_stable_across_runs(
    spark, folder, tmp_path, out_dir
):
    first_run = dict(collect_sorted_tuples(assets.uuid_column(spark, folder, out_dir)))
    expanded_dir = write_tables(
        tmp_path / "grown", assets=[{"asset_id": n} for n in range(1, 501)]
    )
    second_run = collect_sorted_tuples(assets.uuid_column(spark, expanded_dir, out_dir))
    pattern = "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
    assert all(re.fullmatch(pattern, value) for _, value in second_run)
    assert len(second_run) == len({value for _, value in second_run}) == 500
    assert first_run.items() <= dict(second_run).items()
