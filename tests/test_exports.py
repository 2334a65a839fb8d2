"""Test exported scripts by running or parsing them and comparing the resulting data."""

import csv
import io
import re
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F
from anaquel.functions.literals import csv_field, sql_literal, sql_name
from anaquel.session import with_settings
from anaquel.sinks import files, scripts
from anaquel.store import Store
from tests.support import (
    to_multiset,
    read_file_texts,
    make_df,
    read_table,
    collect_sorted_tuples,
)


def read_exported_texts(spark, out_dir: str, name: str) -> list[str]:
    return [
        text for text in read_file_texts(*Store(spark, out_dir).paths(name)) if text
    ]


def test_values_are_rendered_by_type(spark):
    # This time falls in New York's daylight saving time (DST) gap.
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    values = ('D\'A, "b"', "", None, 5, float("nan"), dst_gap_time, date(2024, 3, 9))
    schema = "a string, b string, c string, d int, e double, f timestamp_ntz, g date"
    df = make_df(spark, schema, [values])

    def render_row(render, **options):
        columns = (
            render(F.col(f.name), f.dataType, **options).alias(f.name)
            for f in df.schema
        )
        return "|".join(collect_sorted_tuples(df.select(*columns))[0])

    with with_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert render_row(sql_literal) == (
            "'D''A, \"b\"'|''|NULL|'5'|NULL|'2024-03-10 02:30:00.000000'|'2024-03-09'"
        )
        assert render_row(sql_literal, keep_time=False, bare_integers=True) == (
            "'D''A, \"b\"'|''|NULL|5|NULL|'2024-03-10'|'2024-03-09'"
        )
        assert (
            render_row(csv_field)
            == '"D\'A, ""b"""|""||5||2024-03-10 02:30:00.000000|2024-03-09'
        )


def test_identifiers_are_quoted_only_when_needed():
    assert sql_name("stock.item_2") == "stock.item_2"
    assert sql_name('stock.My "Item"') == 'stock."My ""Item"""'
    assert sql_name('"order"."a.b"') == '"order"."a.b"'


def test_copy_script_quotes_values_matching_end_of_data_marker(spark):
    script = scripts.build_copy_script(
        make_df(spark, "a string", [("\\.",), ("\\.x",)]), "t"
    )
    assert collect_sorted_tuples(script.rows, "entry") == [('"\\."',), ("\\.x",)]


def test_csv_round_trip_preserves_strings(spark, out_dir):
    texts = ["", None, " a ", "007", "a,b", "#", "\0"]
    texts += ["\r", "a\r\nb", "\n", '"', '""', '"a"', "\\", '\\"']
    df = make_df(
        spark, "a string, b string", [(a, b) for a in texts for b in texts]
    ).repartition(3)
    files.write_csv(df, out_dir)
    assert to_multiset(files.read_csv(spark, out_dir, df.schema)) == to_multiset(df)
