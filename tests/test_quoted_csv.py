from __future__ import annotations

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anaquel.cli import main
from anaquel.session import with_settings
from anaquel.sources.quoted_csv import read_quoted_csv, split_records
from anaquel.store import Store
from tests.support import to_multiset, collect_sorted_tuples

SCHEMA = "id bigint, record string, reason string"


def write_files(tmp_path, **files: str | bytes) -> str:
    folder = tmp_path / "files"
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_adversarial_csv(n_rows: int, line_terminator: str) -> str:
    rng, buffer = random.Random(n_rows), io.StringIO()
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        "ñ",
        "\U0001f600",
        " ",
        "\\",
        '\n7,"a",b\n',
    ]
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(["id", "record", "reason"])
    for n in range(n_rows):
        values = ("".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(2))
        writer.writerow([n // 2, *values])
    return buffer.getvalue()


def parse_csv(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline="")))


@pytest.mark.parametrize("block_bytes", [1, 40, 1 << 18])
def test_rows_match_sequential_reader(spark, tmp_path, small_slices, block_bytes):
    files = {
        "lf": make_adversarial_csv(150, "\n"),
        "crlf": make_adversarial_csv(60, "\r\n").removesuffix("\r\n"),
    }
    folder = write_files(tmp_path, **files)
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        valid_df, rejected_df = read_quoted_csv(
            spark, folder, StructType.fromDDL(SCHEMA), block_bytes
        )
    expected = [
        (int(n), *rest) for text in files.values() for n, *rest in parse_csv(text)[1:]
    ]
    assert collect_sorted_tuples(valid_df) == sorted(expected)
    assert rejected_df.isEmpty()


def test_single_file_is_split_across_tasks_preserving_order(spark, tmp_path):
    text = make_adversarial_csv(20_000, "\n")
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "60000"}):
        records_df, _ = split_records(spark, write_files(tmp_path, one=text), 4096)
        actual = collect_sorted_tuples(
            records_df.select("record_no", "record", F.spark_partition_id())
        )
    assert [n for n, *_ in actual] == list(range(20_001))
    assert [parse_csv(record)[0] for _, record, _ in actual] == parse_csv(text)
    assert (
        max(to_multiset((partition_id,) for *_, partition_id in actual).values())
        < len(actual) / 4
    )


@pytest.mark.parametrize("block_bytes", [1, 1 << 18])
def test_parse_errors_reject_only_affected_row_or_file(spark, tmp_path, block_bytes):
    # The malformed files are synthetic test data.
    folder = write_files(
        tmp_path,
        rows='id,record\n1,""\n\n2\nx,a\n3,a"b"c\n1,""\n',
        reordered="\ufeffreason,id\r\n a ,4\r\n",
        last_field_empty=f"id,record,reason\n5,{'a' * 40},",
        header_only="id\n",
        empty="",
        unclosed='id,record\n6,a\n7,2" nail\n8,b\n',
        latin1="id,record\n9,año\n".encode("latin-1"),
        unknown="id,colour\n10,red\n",
        repeated="id,id\n11,11\n",
        malformed='"id"x\n12\n',
    )
    valid_df, rejected_df = read_quoted_csv(
        spark, folder, StructType.fromDDL(SCHEMA), block_bytes
    )
    assert collect_sorted_tuples(valid_df) == [
        (1, "", None),
        (1, "", None),
        (4, None, " a "),
        (5, "a" * 40, None),
    ]
    assert collect_sorted_tuples(rejected_df) == [
        ("latin1", None, "not_utf8", None),
        ("malformed", 0, "malformed_header", None),
        ("repeated", 0, "repeated_column", None),
        ("rows", 3, "wrong_field_count", "2\n"),
        ("rows", 4, "wrong_type", "x,a\n"),
        ("rows", 5, "malformed_row", '3,a"b"c\n'),
        ("unclosed", 2, "unclosed_quote", None),
        ("unknown", 0, "unknown_column", None),
    ]


def test_oversized_record_is_never_assembled(spark, tmp_path):
    folder = write_files(tmp_path, long='a\n"' + "line\n" * 100 + '"\nb\n', short="a\n")
    records_df, errors_df = split_records(spark, folder, 20, max_record_bytes=200)
    assert collect_sorted_tuples(records_df) == [("short", 0, "a\n")]
    assert collect_sorted_tuples(errors_df) == [("long", 1, "oversized_record")]


def test_cli_imports_table_with_custom_schema(spark, tmp_path, out_dir):
    folder = write_files(
        tmp_path, a='code,since\n"00\n7",2025-03-01 08:00:00.000001\n1,never\n'
    )
    schema = "code string, since timestamp_ntz"
    main(
        [
            "import_csv",
            folder,
            "--out-dir",
            out_dir,
            "--table",
            "vendor",
            "--columns",
            schema,
        ]
    )
    store = Store(spark, out_dir)
    assert collect_sorted_tuples(store.read("vendor")) == [
        ("00\n7", datetime(2025, 3, 1, 8, 0, 0, 1))
    ]
    assert collect_sorted_tuples(store.read("rejected_records")) == [
        ("a", 2, "wrong_type", "1,never\n")
    ]
