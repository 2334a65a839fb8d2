import html
import io
import re
import zipfile
from collections import defaultdict
from random import Random

import pytest

from anaquel.operators import resolution
from anaquel.plans import requests
from anaquel.sources import workbooks, xlsx
from anaquel.store import Store
from anaquel.streaming import backfill
from tests.support import (
    day,
    collect_dicts,
    read_file_texts,
    make_df,
    read_table,
    make_sheet_xml,
    table,
    collect_sorted_tuples,
    make_workbook,
    write_tables,
)

STORED_CODES = {7: "01", 9: "01", 8: "02 ", 0: "03"}
ITEMS = [
    {"item_id": item_id, "item_code": code} for item_id, code in STORED_CODES.items()
]


@pytest.fixture
def landed(tmp_path) -> str:
    codes = [
        ["CODIGO_ITEM"],
        ["03"],
        ["01"],
        ["\xa001"],
        ["02"],
        [None],
        ["01"],
        ["\u200b01"],
        [1],
    ]
    valid_workbook = make_workbook(make_sheet_xml(codes))
    files = [
        ("good.xlsx", day(1), valid_workbook),
        ("blank.xlsx", day(2), make_workbook(make_sheet_xml([["CODIGO_ITEM"]]))),
        (
            "misnamed.xlsx",
            day(3),
            make_workbook(make_sheet_xml([["CODIGO"], ["01"]]), make_sheet_xml(codes)),
        ),
        # The next two workbooks are deliberately corrupted.
        ("cut.xlsx", day(4), valid_workbook[:300]),
        ("torn.xlsx", day(5), make_workbook(make_sheet_xml(codes) + "<row>")),
    ]
    return write_tables(tmp_path, source_files=files, item_master=ITEMS)


def test_reads_all_cell_types_from_first_sheet(spark):
    shared_strings = (
        "<si><t>CODIGO_ITEM</t></si>"
        "<si><r><t> 00</t></r><r><t>7&amp;_x000D_</t></r><rPh><t>sound</t></rPh></si>"
    )
    first_sheet = """
        <row r="1"><c r="A1" t="str"><v>CANTIDAD</v></c><c r="AB1" t="s"><v>0</v></c></row>
        <row r="3"><c r="A3"><v>4.0</v></c><c r="AB3" t="s"><v>1</v></c></row>
        <row><c><v>2.5</v></c><c r="AB4"><v>1.23456789012E+11</v></c></row>
        <row r="5"><c r="A5"><v>3000000000</v></c><c r="AB5" t="e"><v>#REF!</v></c></row>
        <row r="6"><c r="A6"><v>6</v></c><c r="AB6" t="inlineStr"><is><t>N/A</t></is></c></row>
        <row r="7"><c r="A7" t="str"><v>two</v></c><c r="B7"><v>1</v></c><c r="AB7"/></row>"""
    content = make_workbook(
        first_sheet,
        make_sheet_xml([["CODIGO_ITEM"], ["other tab"]]),
        shared=shared_strings,
    )
    sheet_rows = workbooks.read_sheet_rows(
        table(spark, "source_files", [("a.xlsx", day(1), content)])
    )
    assert collect_sorted_tuples(workbooks.request_rows(sheet_rows)) == [
        ("a.xlsx", 3, " 007&\r", None, 4),
        ("a.xlsx", 4, "123456789012", None, None),
        ("a.xlsx", 6, None, None, 6),
    ]


def read_first_sheet_with_regex(content: bytes) -> dict[int, dict[str, str]]:
    """Parse the first sheet with regexes, as a minimal reference reader for the sample workbooks."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_match = re.search(
        rf'Id="{rel_id}"[^>]*(worksheets/[^"]+)', parts["xl/_rels/workbook.xml.rels"]
    )
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    rows = defaultdict(dict)
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_match[1]}"], re.S
    )
    for column, row_no, attrs, inner_xml in cells:
        markup = (
            shared_strings[int(re.sub("<.*?>", "", inner_xml))]
            if '"s"' in attrs
            else inner_xml
        )
        rows[int(row_no)][column] = html.unescape(re.sub("<.*?>", "", markup))
    return rows


def test_resolution_writes_annotated_requests_and_id_lists(spark, landed, out_dir):
    for _ in range(2):
        annotated_df = requests.request_resolution(spark, landed, out_dir)
    expected = [(2, 0), (3, 7), (4, 7), (5, 0), (7, 7), (8, 0), (9, 0)]
    assert collect_sorted_tuples(annotated_df, "sheet_row", "item_id") == expected
    store = Store(spark, out_dir)
    id_lists = "".join(read_file_texts(*store.paths("id_lists")))
    assert sorted(id_lists.splitlines()) == ["blank.xlsx\t", "good.xlsx\t0,7,7"]
    header = "file_name,sheet_row,item_code,description,quantity,item_id\n"
    assert all(
        text.startswith(header)
        for text in read_file_texts(*store.paths("annotated_requests"))
    )


def test_stream_emits_one_result_per_workbook(spark, landed):
    assert collect_sorted_tuples(backfill.stream_request_resolution(spark, landed)) == [
        ("blank.xlsx", "done", 0, 0, ""),
        ("cut.xlsx", "rejected", 0, 0, ""),
        ("good.xlsx", "done", 7, 4, "0,7,7"),
        ("misnamed.xlsx", "rejected", 0, 0, ""),
        ("torn.xlsx", "rejected", 0, 0, ""),
    ]


def test_sample_workbook_resolution_matches_dict_lookup(spark, data_dir):
    items = sorted(
        read_table(data_dir, "item_master"), key=lambda item: -item["item_id"]
    )
    id_by_code = {item["item_code"]: item["item_id"] for item in items}
    rows = collect_sorted_tuples(requests.request_resolution(spark, data_dir))
    assert rows
    for _, _, code, _, _, item_id in rows:
        assert item_id == (0 if code is None else id_by_code.get(code.strip(), 0))
    for result in collect_dicts(backfill.stream_request_resolution(spark, data_dir)):
        file_rows = [(row[2], row[5]) for row in rows if row[0] == result["file_name"]]
        assert result["n_rows"] == len(file_rows)
        assert result["n_resolved"] == sum(item_id != 0 for _, item_id in file_rows)
        assert result["id_list"] == ",".join(
            str(i) for i in dict(file_rows).values() if i
        )


def test_id_list_for_large_request_is_complete_and_ordered(spark):
    n = 120_000
    requests_df = spark.range(n).selectExpr(
        "1 AS request", "id AS row_no", f"string({n} - id) item_code"
    )
    items_df = spark.range(0, n + 1, 2).selectExpr(
        "id AS item_id", "string(id) AS item_code"
    )
    expected = ",".join(map(str, range(n, 0, -2)))
    assert collect_sorted_tuples(
        resolution.id_lists(requests_df, items_df, "request", "row_no")
    ) == [(1, expected, n // 2)]


def test_escapes_beyond_latin_1_are_decoded():
    content = make_workbook(
        make_sheet_xml([["A"], ["_x2028_01_xD83D__xDE00__x005F_x0041__xD800_"]])
    )
    assert xlsx.read_columns(content, ["A"]) == (None, [(2, "\u202801😀_x0041_\ufffd")])


def test_suggests_all_codes_at_edit_distance_one(spark):
    rng = Random(4)
    codes = {"".join(rng.choices("01a😀", k=rng.randrange(6))) for _ in range(500)}
    stored_codes = {"", *rng.sample(sorted(codes), len(codes) // 2)}

    def generate_single_edits(code):
        splits = [
            (code[:i], code[i + gap :]) for i in range(len(code) + 1) for gap in (0, 1)
        ]
        return {
            prefix + char + suffix
            for prefix, suffix in splits
            for char in ["", *"01a😀"]
        }

    unmatched_df = make_df(
        spark, "stripped_code string", [(code,) for code in codes - stored_codes]
    )
    items_df = make_df(
        spark,
        "item_code string",
        [(code,) for code in [None, *stored_codes, *stored_codes]],
    )
    actual = collect_sorted_tuples(
        resolution.find_similar_codes(unmatched_df, items_df),
        "stripped_code",
        "candidates",
    )
    assert dict(actual) == {
        code: sorted(generate_single_edits(code) & stored_codes)
        for code in codes - stored_codes
    }


def test_item_activation_is_idempotent(spark, tmp_path, out_dir):
    request_rows = [
        (1, 1, " 01", None, None),
        (2, 1, "01", None, None),
        (3, 1, "02", None, None),
    ]
    items = [{**item, "active": 0, "annul_reason": "old"} for item in ITEMS]
    folder = write_tables(tmp_path, request_rows=request_rows, item_master=items)
    activated_df = requests.activate_requested_items(spark, folder, out_dir).filter(
        "activated"
    )
    assert collect_sorted_tuples(
        activated_df, "item_id", "active", "annul_reason", "n_requests"
    ) == [(7, 1, None, 2)]
    assert collect_sorted_tuples(Store(spark, out_dir).read("unresolved_codes")) == [
        ("02", 1)
    ]
    assert (
        requests.activate_requested_items(spark, out_dir, out_dir)
        .filter("activated")
        .isEmpty()
    )
