"""Generators for small synthetic tables of messy test data.

Values are drawn from small pools so that ties, key collisions, cycles, nulls, duplicates
and skewed keys are common.
"""

from __future__ import annotations

from random import Random

from anaquel.hierarchy import LEVELS
from anaquel.schemas import CATALOG_LINE
from tests.support import (
    make_catalog_file,
    make_change,
    day,
    make_sheet_xml,
    make_workbook,
)

NAMES = [
    None,
    "",
    " ",
    "SILLAS DE MADERA",
    "sillas de madera ",
    "Silla, de MADERA.",
    "MESAS PLEGABLES DE ROBLE PARA JARDINES",
    "mesa plegable roble jardín",
    "MESA PLEGABLE DE ROBLE Y MADERA",
    "D'ARTE 5\"",
    "CAÑÓN; Nº ½",
    "SIN GRUPO",
    "SIN CLASE",
    "de la",
]
EDGE_CASE_NAMES = [*NAMES, "dos\r\nlíneas\\", "表\t𝒜😀", "\uffee", "cano\u0303n"]
CODES = [
    f"0{g}0{c}000{f}000{i}" for g in "12" for c in "12" for f in "12" for i in "123"
]
EDGE_CASE_CODES = [
    None,
    "",
    "123",
    "0001",
    "0" * 12,
    " 010100010001",
    "10100010001",
    "0101000100😀1",
]


def generate_messy_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return {
        **generate_messy_hierarchy(rng),
        **_items(rng),
        **_generate_locations(rng),
        "catalog_rows": [
            {"row_no": 3 * n, **_generate_catalog_line(rng, EDGE_CASE_NAMES)}
            for n in range(150)
        ],
        "request_rows": [
            (2 * n, rng.choice([1, 1, 2, 3, n]), *_generate_request(rng))
            for n in range(120)
        ],
        "source_files": _generate_source_files(rng),
    }


def generate_messy_hierarchy(rng: Random, n_changes: int = 240) -> dict[str, list]:
    """Generate the three hierarchy tables and their change feed.

    The feed often contains unknown ids, key collisions, duplicates and late-arriving changes.
    """
    choice, n_ids = rng.choice, (6, 12, 24)

    def generate_member(depth: int, member_id: int | None) -> dict:
        fields = {
            "id": member_id,
            "code": choice([None, "01", "02", "0001", "0002"]),
            "name": choice(EDGE_CASE_NAMES),
            "parent_id": choice([None, 2, 2, 2, *range(1, n_ids[depth - 1] + 1)]),
            "prefix": choice(
                [None, "", "00000000", *(code[:8] for code in CODES[:15])]
            ),
            "kind": choice([None, "B", "B", "S"]),
            "item_kind": choice([None, "", "SU"]),
            "active": choice([True, True, True, False, None]),
        }
        return {field: fields[field] for field in LEVELS[depth].columns}

    tables, changes = {}, []
    for depth, level in enumerate(LEVELS):
        ids = [i for i in range(1, n_ids[depth] + 1) if i < 3 or rng.random() < 0.75]
        tables[level.table] = [tuple(generate_member(depth, i).values()) for i in ids]
    for seq in range(2, 2 * n_changes + 2, 2):
        depth = choice([0, 1, 1, 2, 2, 2])
        op = choice(["UPDATE"] * 11 + ["INSERT"] * 3 + ["DELETE"])
        ids = [None, *[2] * (n_ids[depth] // 2), *range(1, n_ids[depth] + 1)]
        old_id = choice(ids)
        new_id = choice(ids) if rng.random() < 0.15 else old_id
        old = None if op == "INSERT" else generate_member(depth, old_id)
        new = None if op == "DELETE" else generate_member(depth, new_id)
        if old and new and rng.random() < 0.1:
            new = old
        actor = choice([None, "", " ", "7", " 77 ", "nightly", "9" * 22, "1.5"])
        changed_at = day(seq + rng.randint(-90, 90))
        row = make_change(
            seq, LEVELS[depth].table, op, old, new, actor=actor, changed_at=changed_at
        )
        changes += [row] * choice([1, 1, 1, 2])
    rng.shuffle(changes)
    return {**tables, "hierarchy_changes": changes}


def _generate_catalog_line(rng: Random, names: list) -> dict:
    choice = rng.choice
    values = (
        choice([None, *"BBBBSS"]),
        choice([None, "SUMINISTROS", "ACTIVOS FIJOS", "SU", "OTROS"]),
        choice([None, "1", *["01", "02", "03"] * 3]),
        choice(names),
        choice([None, "001", *["01", "02"] * 4]),
        choice(names),
        choice([None, *["0001", "0002"] * 4]),
        choice(names),
        choice([None, *["0001", "0002", "0009"] * 3]),
        choice(names),
    )
    return dict(zip(CATALOG_LINE.names, values))


def _generate_request(rng: Random) -> tuple:
    code = rng.choice(
        CODES + EDGE_CASE_CODES + ["990100010001", "1", "12", "0101000100012"]
    )
    if code is not None:
        code = rng.choice(["", "", "\t", "\xa0", "​"]) + code
        code += rng.choice(["", "", "\n "])
    return code, rng.choice(NAMES + ["madera", "0001 silla"]), rng.choice([None, 1, 5])


def _generate_source_files(rng: Random) -> list[tuple]:
    def generate_csv_line() -> str:
        values = [*_generate_catalog_line(rng, NAMES).values(), None, "x"]
        fields = []
        for value in values[: rng.choice([0, 4, 9, 11, 12, *[10] * 15])]:
            text = rng.choice(["", "NA", "#N/A"]) if value is None else value
            is_quoted = ";" in text or rng.random() < 0.2
            fields.append('"' + text.replace('"', '""') + '"' if is_quoted else text)
        return ";".join(fields)

    files = [
        make_catalog_file(
            f"{name}.csv",
            *(generate_csv_line() for _ in range(n)),
            received=received,
            end=end,
        )
        for name, n, received, end in [
            ("b", 70, 1, "\n"),
            ("a", 30, 2, "\r\n"),
            ("Z", 30, 2, "\n"),
            ("empty", 0, 3, "\n"),
            ("ñ", 20, 4, "\r\n"),
        ]
    ]
    for n in range(5):
        rows = [["CODIGO_ITEM", "DESCRIPCION", "CANTIDAD"]]
        rows += [_generate_request(rng) for _ in range(8 * n)]
        files.append((f"request{n}.xlsx", day(n), make_workbook(make_sheet_xml(rows))))
    # Truncate broken.xlsx on purpose to simulate a corrupt workbook.
    return [
        *files,
        ("broken.xlsx", day(2), files[-1][2][:200]),
        ("notes.txt", day(1), b"a\nb"),
    ]


def _items(rng: Random) -> dict[str, list]:
    choice, ids = rng.choice, list(range(1, 80))
    skewed_item_ids = [None, 999, *[5] * 40, *ids]
    items = [
        {
            "item_id": item_id,
            "item_code": choice(
                CODES[:20] + EDGE_CASE_CODES + [f"{item_id:012d}"] * 20
            ),
            "item_name": choice(EDGE_CASE_NAMES),
            "asset_kind": choice([None, "M"]),
            "active": choice([1, 1, 1, 0, 2, None]),
            "registered_by": choice([None, 3]),
            "registered_at": choice([None, day(1), day(2.123456)]),
            "parent_item_id": choice(
                [None, 999, item_id, choice(skewed_item_ids), *[item_id - 1] * 4]
            ),
            "annul_reason": choice([None, "", "old"]),
            "annulled_by": choice([None, 8]),
            "verified": choice([None, 0, 1]),
            "family_id": choice([None, 999, *[2] * 10, *range(1, 25)]),
        }
        for item_id in ids
    ]
    history = [
        (
            choice(skewed_item_ids),
            choice([None, -1, 0, 1, 1, 2, 3, rng.randint(1, 40)]),
            choice(CODES[17:] + EDGE_CASE_CODES + [f"{choice(ids):012d}"] * 5),
            choice(EDGE_CASE_NAMES),
            choice([None, "", "N"]),
            choice([None, 9]),
            day(choice([None, 1, 2])),
            choice([None, 1]),
        )
        for _ in range(100)
    ]
    assets = [
        (
            asset_id,
            choice(skewed_item_ids + [None] * 10),
            choice([None, None, 7, 999]),
            choice([None, 1, 1, 1, 2]),
            choice([None, 1, 1, 1]),
            choice([None, "r", "R ", *"AARRRRRR"]),
        )
        for asset_id in rng.sample(range(1000), 400)
    ]
    return {
        "item_master": items,
        "item_history": history + history[:10],
        "assets": assets,
    }


def _generate_locations(rng: Random) -> dict[str, list]:
    choice = rng.choice

    def generate_location(max_id: int) -> dict:
        return {
            "location_id": choice([1, rng.randint(1, max_id), rng.randint(1, max_id)]),
            "location_code": choice([None, "L1", "L2"]),
            "location_name": choice(EDGE_CASE_NAMES),
            "site_id": choice([None, 1, 2]),
            "owner_id": choice([None, 1, 1, 1, 2]),
            "status": choice([None, "R"]),
        }

    history, changes = [], []
    for _ in range(150):
        start = 1 - 23 * rng.randint(0, 70)
        end = choice([None, *[start + 23 * n for n in (-1, 0, 1, 1, 1, 2, 5)] * 2])
        history.append(
            {**generate_location(25), "valid_from": day(start), "valid_to": day(end)}
        )
    for seq in range(150):
        changed_at = day(seq + rng.randint(-60, 60))
        timestamps = {
            "changed_at": changed_at,
            "modified_at": day(choice([None, seq, 3])),
        }
        op = choice(["INSERT", "DELETE", "UPDATE", "UPDATE", "UPDATE"])
        changes += [
            {"seq": 5 * seq, "op": op, **generate_location(12), **timestamps}
        ] * choice([1, 1, 2])
    return {"location_history": history + history[:15], "location_changes": changes}
