import csv

import pytest
from anaquel.schemas import CATALOG_LINE
from anaquel.session import with_settings
from anaquel.sources import catalog_csv, landing
from tests.support import (
    to_multiset,
    make_catalog_file,
    read_table,
    table,
    collect_sorted_tuples,
)


def test_parsing_preserves_field_values(spark):
    line = 'B;"NA"; NA;"a;""b""";007;5" x 2";"";\x85ñ\r ;\\;""""'
    lines_df = catalog_csv.catalog_lines(
        table(spark, "source_files", [make_catalog_file("a.csv", line)])
    )
    assert collect_sorted_tuples(
        catalog_csv.get_accepted_rows(lines_df), *CATALOG_LINE.names
    ) == [("B", None, " NA", 'a;"b"', "007", '5" x 2"', None, "\x85ñ\r ", "\\", '"')]


def test_whole_file_and_split_reads_return_same_rows(spark, messy_dir, tmp_path):
    files = read_table(messy_dir, "source_files")
    files = [{**file, "file_name": f"a+b {file['file_name']}"} for file in files]
    files = [file for file in files if file["file_name"].isascii()]
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["file_bytes"])
    expected_df = catalog_csv.catalog_lines(table(spark, "source_files", files))
    expected = to_multiset(expected_df.drop("received_at"))

    whole_file_df = catalog_csv.catalog_lines(landing.read_files(spark, str(tmp_path)))
    assert to_multiset(whole_file_df.drop("received_at")) == expected
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        split_df = catalog_csv.read_catalog_lines(spark, str(tmp_path))
    assert to_multiset(split_df.drop("received_at")) == expected
