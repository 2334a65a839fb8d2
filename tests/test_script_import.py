"""Test that SQL scripts parse back to the original rows regardless of block boundaries."""

import csv
import io
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.types import StructType

from anaquel.operators import automaton
from anaquel.session import with_settings
from anaquel.sources import scripts
from anaquel.sources.blocks import BLOCK_BYTES, read_blocks
from tests.support import make_df, collect_sorted_tuples

# Tokens that could be mistaken for the end of a value, row, statement or data section.
EDGE_CASE_TOKENS = [
    *"'\",;()\n\r\\ ñ😀",
    "\n\\.\n",
    "--",
    "/*",
    "$$",
    "NULL",
    " VALUES ",
    " FROM STDIN;\n",
]

PREAMBLE = """﻿-- it's a comment, with; marks
/* another's "one",
   ; */
CREATE FUNCTION f() RETURNS void AS $body$
BEGIN INSERT INTO t (id, a) VALUES (0, 'never;
run'); END $body$;
"""

# Deliberately truncated or corrupted scripts, mapped to the expected rejection reason.
INVALID_SCRIPTS = {
    "INSERT INTO t (id) VALUES (1), (2": "truncated",
    "INSERT INTO t (id, a) VALUES (1, 'x);": "truncated",
    "COPY t (id) FROM STDIN CSV;\n1\n2\n": "truncated",
    "BEGIN;\nCOPY t (id) FROM STDIN CSV;\n1\n\\.\n": "not_committed",
    "INSERT INTO t (id) VALUES (1);\nINSERT INTO t (id) VALUS (2);": "malformed_statement",
    "INSERT INTO t (id) VALUES (1) ON CONFLICT DO NOTHING;": "malformed_statement",
    "COPY t (id) FROM STDIN;\n1\n\\.\n": "malformed_statement",
    "INSERT INTO t (id) VALUES (1) (2);": "malformed_row",
    "INSERT INTO t (id) VALUES (1), (now());": "malformed_row",
    'COPY t (a) FROM STDIN CSV;\nx"y"\n\\.\n': "malformed_row",
    "INSERT INTO t (id) VALUES (1), (2, 3);": "wrong_field_count",
    "INSERT INTO t (id) VALUES (1), ('one');": "wrong_type",
    "INSERT INTO other (id) VALUES (1);": "unknown_table",
    'INSERT INTO t ("ID") VALUES (1);': "unknown_column",
    "INSERT INTO t (id, id) VALUES (1, 1);": "repeated_column",
    "INSERT INTO t (a) VALUES ('\udcf1');": "not_utf8",
    "INSERT INTO t (a) VALUES ('x),\n" + "(1),\n" * 500 + "(1);": "unclosed_quote",
}


def read(spark, folder, script_texts, block_bytes=BLOCK_BYTES) -> scripts.ParsedScripts:
    for index, text in enumerate(script_texts):
        (folder / f"{index:02d}.sql").write_bytes(text.encode(errors="surrogateescape"))
    schemas = {"t": StructType.fromDDL("id long, a string, b string")}
    return scripts.read_scripts(
        spark, str(folder), schemas, {"alias": "t"}, block_bytes
    )


@pytest.mark.parametrize("block_bytes", [1, 40, BLOCK_BYTES])
def test_rows_round_trip_at_every_block_size(spark, tmp_path, block_bytes):
    rng, buffer = Random(block_bytes), io.StringIO()
    values = (
        "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randint(1, 6))) for _ in range(300)
    )
    rows = [[str(n), next(values), next(values)] for n in range(150)]
    csv.writer(buffer).writerows(rows)
    assert list(csv.reader(io.StringIO(buffer.getvalue(), newline=""))) == rows
    literals = [
        "(" + ",".join("'" + v.replace("'", "''") + "'" for v in row) + ")"
        for row in rows
    ]
    insert_sql = (
        'insert into public."t" (id, /* ) */ a, B) values ' + ",\n".join(literals) + ";"
    )
    copy_sql = f"COPY alias FROM STDIN (FORMAT csv, HEADER);\r\nid,a,b\r\n{buffer.getvalue()}\\."

    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        parsed = read(
            spark,
            tmp_path,
            [f"{PREAMBLE}{copy_sql}\n{insert_sql} -- end", copy_sql],
            block_bytes,
        )
    expected = [("00.sql", *row) for row in enumerate(rows * 2, start=1)]
    expected += [("01.sql", *row) for row in enumerate(rows, start=1)]
    assert collect_sorted_tuples(parsed.rejected) == []
    assert (
        collect_sorted_tuples(parsed.records, "file_name", "record_no", "field_values")
        == expected
    )
    assert collect_sorted_tuples(parsed.skipped, "statement_no", "keyword") == [
        (1, "CREATE")
    ]


def test_single_line_statement_is_split_into_small_blocks(spark, tmp_path):
    line = (
        "INSERT INTO t (id) VALUES " + ",".join(f"({n})" for n in range(50_000)) + ";"
    )
    (tmp_path / "dump.sql").write_text(line)
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        blocks_df, _ = read_blocks(spark, str(tmp_path), 1000)
    blocks = [text for _, text in collect_sorted_tuples(blocks_df, "place", "text")]
    assert "".join(blocks) == f"{line}\n" and max(map(len, blocks)) < 1020


def test_invalid_script_loads_no_rows_and_does_not_affect_others(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scripts, "MAX_PIECE_BYTES", 1000)
    valid_scripts = [
        "INSERT INTO t (b, id) VALUES (NULL, DEFAULT), ('NULL', default), ('', -7);;",
        "INSERT INTO t (id) SELECT 1; INSERT INTO t VALUES (DEFAULT, 'DEFAULT', 1.5e3);",
        'BEGIN;\nCOPY t (id, a, b) FROM STDIN WITH CSV;\n9,,""\n\\.\nCOMMIT;\n',
        "",
    ]
    parsed = read(spark, tmp_path, [*valid_scripts, *INVALID_SCRIPTS], block_bytes=100)
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(parsed.rejected, "file_name", "reason")
    ]
    assert reasons == list(INVALID_SCRIPTS.values())
    assert collect_sorted_tuples(parsed.table("t")) == [
        (-7, None, ""),
        (1, None, None),
        (2, None, "NULL"),
        (4, "DEFAULT", "1.5e3"),
        (9, None, ""),
    ]
    assert collect_sorted_tuples(parsed.skipped.filter("file_name < '03'")) == [
        ("01.sql", 1, "INSERT", "INSERT INTO t (id) SELECT 1;"),
        ("02.sql", 1, "BEGIN", "BEGIN;"),
        ("02.sql", 3, "COMMIT", "COMMIT;"),
    ]


def test_prefix_scan_matches_sequential_transitions(spark, monkeypatch):
    monkeypatch.setattr(automaton, "_FAN_IN", 8)
    rng = Random(2)
    transitions = [("f", 10 * n, rng.sample(range(4), 4)) for n in range(300)]
    transitions_df = make_df(
        spark, "file string, place long, step array<int>", transitions
    )
    states = accumulate(transitions, lambda state, block: block[2][state], initial=0)
    expected = [("f", 10 * n, state) for n, state in zip(range(300), states)]
    assert (
        collect_sorted_tuples(
            automaton.compute_start_states(transitions_df, "file", 10, 2990)
        )
        == expected
    )
