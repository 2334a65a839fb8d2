"""Parallel reader for INSERT and COPY scripts with files and statements of any size.

Whether a newline or semicolon is a delimiter depends on all preceding quotes. Files are therefore
split into blocks, a prefix scan determines whether each block starts inside quotes, a comment or
COPY data, and each block's incomplete trailing fragment is carried over to the next. Row numbers
are derived from per-block counts, so rows are never sorted. Scripts are never executed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anaquel.functions import script_syntax as syntax
from anaquel.functions.literals import parse_value
from anaquel.operators.automaton import compute_start_states
from anaquel.operators.joins import lookup
from anaquel.operators.rows import first_per_key, union_by_name
from anaquel.operators.timeline import (
    Timeline,
    first_after,
    last_before,
    scan,
    sum_before,
)
from anaquel.scratch import pin_measured, pin_table
from anaquel.sources.blocks import BLOCK_BYTES, read_blocks

# A tuple or record above this size is assumed to be the rest of a file after an unclosed quote.
MAX_PIECE_BYTES = 64 << 20

_MAX_PREVIEW_CHARS = 200

_BLOCK = ["file_name", "place"]
_STATEMENT = ["file_name", "statement_no"]
_PART = [*_BLOCK, "part_no"]
_PLACE = ["statement_no", "n_earlier"]

_STATEMENT_ERROR_SQL = """CASE
    WHEN NOT is_finished THEN 'truncated'
    WHEN NOT loads THEN NULL
    WHEN target IS NULL OR NOT ends_plainly OR n_records < int(keyword = 'INSERT')
        THEN 'malformed_statement'
    WHEN declared IS NULL THEN 'unknown_table'
    WHEN size(array_except(given, declared)) > 0 THEN 'unknown_column'
    WHEN size(array_distinct(given)) < size(given) THEN 'repeated_column' END"""
_TRANSACTION_DELTA_SQL = """CASE WHEN keyword IN ('BEGIN', 'START') THEN 1
                        WHEN keyword IN ('COMMIT', 'END') THEN -1 END"""


@dataclass(frozen=True)
class ParsedScripts:
    """The result of parsing a directory of scripts.

    * ``records``: file_name, record_no (1-based within the file), table_name, and field_values as
      strings in the statement's column order, for valid scripts only.
    * ``skipped``: file_name, statement_no, keyword and start of each statement that loads no rows.
    * ``rejected``: file_name and reason of each invalid script, with the statement_no and record_no
      of its first error where available.
    """

    records: DataFrame
    skipped: DataFrame
    rejected: DataFrame
    schemas: Mapping[str, StructType]

    def table(self, name: str) -> DataFrame:
        """Return a table's typed rows. Columns omitted from a statement are null."""
        table_records = self.records.filter(F.col("table_name") == name)
        schema = self.schemas[name]
        return table_records.select(
            *(value for _, value in build_typed_fields(schema))
        ).toDF(*schema.names)

    def loaded_tables(self) -> dict[str, DataFrame]:
        """Return the declared tables that received at least one row."""
        names = self.records.select("table_name").distinct().collect()
        return {name: self.table(name) for (name,) in sorted(names)}


def read_scripts(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, StructType],
    aliases: Mapping[str, str] = MappingProxyType({}),
    block_bytes: int = BLOCK_BYTES,
) -> ParsedScripts:
    """Parse the UTF-8 scripts in a directory and validate them against ``schemas``.

    Rows come from ``INSERT ... VALUES`` with literals and from ``COPY ... FROM STDIN`` in CSV. A
    statement without a column list targets all declared columns, and schema qualifiers on table
    names are ignored. ``aliases`` maps undeclared table and column names to declared ones. DEFAULT
    resolves to the row's number among all rows written for its table, ordered by file name, as a
    new sequence would assign. Nested dollar quotes and block comments are not supported.
    """
    parts, file_errors = _split_statements(
        *read_blocks(spark, folder, block_bytes), block_bytes
    )
    part_offsets = _with_statement_numbers(parts)
    statements = _parse_statements(part_offsets, schemas, aliases)
    numbered_parts = lookup(
        parts.select(*_PART, "pieces"), part_offsets.select(*_PART, *_PLACE), _PART
    )
    records = pin_table(
        _parse_records(numbered_parts, statements, schemas), "table_name"
    )
    open_transactions = statements.groupBy("file_name").agg(
        F.expr(
            f"IF(sum({_TRANSACTION_DELTA_SQL}) > 0, 'not_committed', NULL) AS reason"
        ),
        F.expr("max(statement_no) + 1 AS statement_no"),
    )
    errors = union_by_name(
        [file_errors, statements, records, open_transactions]
    ).filter("reason IS NOT NULL")
    order_by = ["statement_no", "record_no", "reason"]
    rejected = pin_table(
        first_per_key(errors.select("file_name", *order_by), "file_name", order_by)
    )
    valid_records = lookup(
        records, rejected.select("file_name"), "file_name", "left_anti"
    )
    skipped = statements.filter("start <> ';' AND reason IS NULL AND n_records = 0")
    skipped = skipped.select(*_STATEMENT, "keyword", "start")
    return ParsedScripts(
        valid_records.drop("statement_no", "reason"), skipped, rejected, schemas
    )


def _split_statements(
    blocks: DataFrame, last_block_position: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each statement's fragments per block, and errors for files that cannot be split."""
    text = F.col("text")
    transitions = blocks.select(*_BLOCK, syntax.state_transitions(text).alias("step"))
    start_states = pin_table(
        compute_start_states(transitions, "file_name", block_bytes, last_block_position)
    )
    tail = F.right(
        text,
        F.length(
            syntax.trailing_fragment(syntax.prepend_state_prefix(text, F.col("state")))
        ),
    )
    tails = lookup(blocks, start_states, _BLOCK).withColumn(
        "tail", F.when(~F.col("is_last"), tail)
    )
    tails, n_blocks = pin_measured(
        tails.selectExpr(
            *_BLOCK,
            "state",
            "tail",
            "length(text) - coalesce(length(tail), 0) AS n_kept",
            "IF(is_valid_utf8(text), NULL, 'not_utf8') AS reason",
        ),
        "count(*)",
        using=pin_table,
    )
    target_block = first_after(F.expr("IF(n_kept > 0, place, NULL)"))
    carryover = Timeline(tails, "file_name", "place", n_blocks).scan(
        tails, target=target_block
    )
    carryover = carryover.filter("tail <> ''")
    carryover = carryover.selectExpr(
        "file_name", "target AS place", "place AS source", "tail"
    )
    sizes = carryover.groupBy(*_BLOCK).agg(F.expr("sum(octet_length(tail)) AS size"))
    oversized = pin_table(sizes.filter(F.col("size") > MAX_PIECE_BYTES).select(*_BLOCK))
    head = F.expr(
        "array_join(sort_array(collect_list(struct(source, tail))).tail, '') AS head"
    )
    heads = lookup(carryover, oversized, _BLOCK, "left_anti").groupBy(*_BLOCK).agg(head)

    boundaries = lookup(
        tails.filter("n_kept > 0").select(*_BLOCK, "state", "n_kept"), heads, _BLOCK
    )
    in_copy_data = F.col("state") >= syntax.FIRST_DATA_STATE
    aligned_text = F.concat_ws("", "head", F.left(text, "n_kept"))
    aligned_text = syntax.prepend_state_prefix(
        aligned_text, F.when(in_copy_data, syntax.FIRST_DATA_STATE).otherwise(0)
    )
    parts = lookup(blocks, pin_table(boundaries), _BLOCK, "inner").select(
        *_BLOCK,
        "state",
        F.posexplode_outer(syntax.split_statements(aligned_text)).alias(
            "part_no", "text"
        ),
    )
    parts = parts.filter("text IS NOT NULL").withColumn(
        "sql", syntax.strip_copy_data(text)
    )
    fragments = F.concat(
        syntax.split_sql_fragments(
            F.when(in_copy_data & (F.col("part_no") == 0), "").otherwise(F.col("sql"))
        ),
        syntax.split_data_fragments(F.substr(text, F.length("sql") + 1)),
    )
    parts = parts.select(
        *_PART,
        fragments.alias("pieces"),
        syntax.is_complete_statement(text).alias("ends"),
    )
    summary_exprs = "size(pieces) AS n_pieces", "slice(pieces, 1, 2) AS opening"
    parts = parts.selectExpr(
        "*", *summary_exprs, "IF(ends, element_at(pieces, -1), NULL) AS closing"
    )
    unclosed_quotes = oversized.select(
        "file_name", F.lit("unclosed_quote").alias("reason")
    )
    return pin_table(parts), tails.select("file_name", "reason").union(unclosed_quotes)


def _with_statement_numbers(parts: DataFrame) -> DataFrame:
    """Add statement_no (1-based) and n_earlier, the statement's fragment count in prior blocks."""
    parts = parts.drop("pieces")
    timeline = Timeline(parts, "file_name", ["place", "part_no"])
    with_offsets = timeline.scan(
        parts,
        n_ended=sum_before(F.expr("int(ends)")),
        first=sum_before(F.col("n_pieces")),
    ).fillna(0, ["n_ended", "first"])
    with_offsets = timeline.scan(
        with_offsets, since=last_before(F.expr("IF(ends, first + n_pieces, NULL)"))
    )
    position_exprs = (
        "n_ended + 1 AS statement_no",
        "first - coalesce(since, 0) AS n_earlier",
    )
    return pin_table(with_offsets.selectExpr(*parts.columns, *position_exprs))


def _parse_statements(
    part_offsets: DataFrame,
    schemas: Mapping[str, StructType],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Return each statement's target table and columns, record offsets and any error ``reason``."""
    first_sql, second_sql = (
        f"max(get(opening, int(greatest({i} - n_earlier, -1))))" for i in (0, 1)
    )
    statements = part_offsets.groupBy(*_STATEMENT).agg(
        F.expr(f"concat_ws('', {first_sql}, {second_sql}) AS start"),
        F.expr("sum(n_pieces) AS n_pieces"),
        F.expr("bool_or(ends) AS is_finished"),
        syntax.is_terminator_only(F.max("closing")).alias("ends_plainly"),
    )

    def resolve_alias(name: Column, known_names: Column) -> Column:
        alias = F.when(
            ~F.array_contains(known_names, name),
            _lookup_literal(aliases, name, "string"),
        )
        return F.coalesce(alias, name)

    start = F.col("start")
    declared_cols = F.col("declared")
    listed_cols = F.transform("listed", lambda name: resolve_alias(name, declared_cols))
    statements = (
        statements.withColumns(
            syntax.parse_statement_header(start)
            | {"loads": syntax.is_load_statement(start)}
        )
        .withColumn(
            "start", F.substring(syntax.statement_preview(start), 1, _MAX_PREVIEW_CHARS)
        )
        .withColumn("keyword", F.upper(F.regexp_extract(start, r"\A\w*", 0)))
        .withColumn("table_name", resolve_alias(F.col("target"), F.lit(list(schemas))))
        .withColumn("declared", _lookup_table_columns(schemas, F.col("table_name")))
        .withColumn(
            "given", F.when(F.size("listed") > 0, listed_cols).otherwise(declared_cols)
        )
        .withColumn("n_leading", F.expr("1 + int(size(listed) > 0) + int(has_header)"))
        .withColumn("n_records", F.expr("IF(loads, n_pieces - n_leading - 1, 0)"))
    )
    statements, n_statements = pin_measured(
        statements.selectExpr(
            *_STATEMENT,
            *("keyword", "start", "table_name", "n_leading", "n_records"),
            "size(given) AS n_fields",
            "transform(declared, name -> int(array_position(given, name)) - 1) AS positions",
            f"{_STATEMENT_ERROR_SQL} AS reason",
        ),
        "count(*)",
    )
    record_offset = sum_before(F.col("n_records"))
    by_file = Timeline(statements, "file_name", "statement_no", n_statements)
    by_table = Timeline(statements, "table_name", _STATEMENT, n_statements)
    with_offsets = by_table.scan(
        by_file.scan(statements, n_in_file=record_offset), n_in_table=record_offset
    )
    return pin_table(with_offsets.fillna(0, ["n_in_file", "n_in_table"]))


def _parse_records(
    parts: DataFrame, statements: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Parse the tuples and CSV records of valid statements, setting ``reason`` on invalid rows."""
    load_statements = statements.filter("reason IS NULL AND n_records > 0").drop(
        "start", "reason"
    )
    fragments = (
        lookup(parts, load_statements, _STATEMENT, "inner")
        .selectExpr("* EXCEPT (pieces)", "posexplode(pieces) AS (piece_no, piece)")
        .withColumn("row_no", F.expr("n_earlier + piece_no + 1 - n_leading"))
        .filter("row_no BETWEEN 1 AND n_records")
    )
    fragment = F.col("piece")
    default = F.expr("string(n_in_table + row_no)")
    values = F.when(
        F.col("keyword") == "COPY", syntax.parse_csv_record(fragment)
    ).otherwise(syntax.parse_tuple_values(fragment, F.col("row_no") == 1, default))
    reason = F.when(F.isnull("field_values"), "malformed_row")
    reason = reason.when(
        F.size("field_values") != F.col("n_fields"), "wrong_field_count"
    )
    for name, schema in schemas.items():
        fields = build_typed_fields(schema)
        cast_failures = F.array(
            *(text.isNotNull() & value.isNull() for text, value in fields)
        )
        reason = reason.when(
            (F.col("table_name") == name) & F.array_max(cast_failures), "wrong_type"
        )
    return fragments.withColumn("field_values", values).select(
        *_STATEMENT,
        F.expr("n_in_file + row_no AS record_no"),
        "field_values",
        "positions",
        reason.alias("reason"),
        "table_name",
    )


def build_typed_fields(schema: StructType) -> list[tuple[Column, Column]]:
    """Return a (raw text, typed value) pair of expressions for each column in ``schema``."""
    raw_values = (
        F.get("field_values", F.col("positions")[i]) for i in range(len(schema))
    )
    return [
        (text, parse_value(text, field.dataType))
        for text, field in zip(raw_values, schema)
    ]


def _lookup_table_columns(
    schemas: Mapping[str, StructType], table_name: Column
) -> Column:
    columns_by_table = {table: schema.names for table, schema in schemas.items()}
    return _lookup_literal(columns_by_table, table_name, "array<string>")


def _lookup_literal(mapping: Mapping[str, object], key: Column, kind: str) -> Column:
    cases = (F.when(key == name, F.lit(value)) for name, value in mapping.items())
    return F.coalesce(*cases, F.lit(None).cast(kind))
