"""Read CSV files with multiline quoted fields, in parallel within each file.

Spark's built-in reader processes each multiline file in a single task. This module splits files
into blocks and uses a prefix scan of quote parity to find which blocks start inside quotes. Each
block is split into records after prepending any partial record from earlier blocks, with no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anaquel.functions.script_syntax import split_data_fragments, parse_csv_record
from anaquel.operators.automaton import compute_start_states
from anaquel.operators.joins import anti_join, lookup
from anaquel.operators.rows import first_per_key, union_by_name
from anaquel.operators.timeline import Timeline, sum_before
from anaquel.scratch import pin_measured, pin_table
from anaquel.sources.blocks import BLOCK_BYTES, read_blocks
from anaquel.sources.scripts import MAX_PIECE_BYTES, build_typed_fields

_BLOCK = ["file_name", "place"]
_RECORD = ["file_name", "record_no"]

_HEADER_ERROR_SQL = """CASE
    WHEN given IS NULL THEN 'malformed_header'
    WHEN size(array_except(given, declared)) > 0 THEN 'unknown_column'
    WHEN size(array_distinct(given)) < size(given) THEN 'repeated_column' END"""


def read_quoted_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_PIECE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Read a directory of UTF-8 CSV files and return the typed rows and the rejects.

    Each file's header lists its columns in any order; missing columns are null. Empty fields are
    null unless quoted. Blank lines are skipped, and duplicate rows are preserved.

    Rejects have file_name, record_no (the header is 0), reason and record. Row-level errors
    (malformed_row, wrong_field_count, wrong_type) reject only that record and include its raw text.
    An entire file is rejected, as a single row with no text, if its header is invalid or
    :func:`split_records` cannot determine its record boundaries.
    """
    records_df, file_errors_df = split_records(
        spark, folder, block_bytes, max_record_bytes
    )
    records_df = pin_table(records_df)
    record = F.col("record")
    headers_df = records_df.filter("record_no = 0").withColumns(
        {"given": parse_csv_record(record), "declared": F.lit(schema.names)}
    )
    headers_df = headers_df.selectExpr(
        *_RECORD,
        "size(given) AS n_fields",
        "transform(declared, name -> int(array_position(given, name)) - 1) AS positions",
        f"{_HEADER_ERROR_SQL} AS reason",
    )
    headers_df = pin_table(headers_df)
    layouts_df = headers_df.filter("reason IS NULL").drop("record_no", "reason")
    body_df = records_df.filter((F.col("record_no") > 0) & ~record.isin("\n", "\r\n"))
    body_df = lookup(body_df, layouts_df, "file_name", "inner")

    fields = build_typed_fields(schema)
    cast_failures = F.array(
        *(text.isNotNull() & value.isNull() for text, value in fields)
    )
    reason = (
        F.when(F.isnull("field_values"), "malformed_row")
        .when(F.size("field_values") != F.col("n_fields"), "wrong_field_count")
        .when(F.array_max(cast_failures), "wrong_type")
    )
    row = F.struct(
        *(value.alias(name) for name, (_, value) in zip(schema.names, fields))
    )
    parsed_df = body_df.withColumn("field_values", parse_csv_record(record)).withColumn(
        "reason", reason
    )
    rejected_record = F.when(F.isnotnull("reason"), record).alias("record")
    parsed_df = pin_table(
        parsed_df.select(*_RECORD, "reason", rejected_record, row.alias("row"))
    )
    errors_df = union_by_name(
        [parsed_df.drop("row"), headers_df.select(*_RECORD, "reason"), file_errors_df]
    )
    return parsed_df.filter("reason IS NULL").select("row.*"), errors_df.filter(
        "reason IS NOT NULL"
    )


def split_records(
    spark: SparkSession,
    folder: str,
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_PIECE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return (file_name, record_no, record) for readable files and each other file's first error.

    Records are numbered from 0 and keep their line endings. The error reason is not_utf8,
    unclosed_quote, or oversized_record if a block's carryover would exceed ``max_record_bytes``.
    """
    blocks_df, max_offset = read_blocks(spark, folder, block_bytes)
    summaries_df = _summarize_blocks(blocks_df, block_bytes, max_offset)
    block_ends_df = summaries_df.withColumn(
        "record_no", F.expr("record_no + n_finished")
    )
    tails_df = block_ends_df.filter("tail IS NOT NULL")
    sizes_df = tails_df.groupBy(*_RECORD).agg(
        F.sum(F.octet_length("tail")).alias("size")
    )
    size_error = F.when(F.col("size") > max_record_bytes, "oversized_record").alias(
        "reason"
    )
    errors_df = block_ends_df.select(*_RECORD, "reason").union(
        sizes_df.select(*_RECORD, size_error)
    )
    errors_df = errors_df.filter("reason IS NOT NULL")
    # Invalid UTF-8 is detected per block, so the affected record number is unknown.
    errors_df = errors_df.withColumn(
        "record_no", F.expr("IF(reason = 'not_utf8', NULL, record_no)")
    )
    errors_df = pin_table(
        first_per_key(errors_df, "file_name", ["record_no", "reason"])
    )

    carryover = F.expr(
        "array_join(sort_array(collect_list(struct(place, tail))).tail, '') AS head"
    )
    carryover_df = (
        anti_join(tails_df, errors_df, "file_name").groupBy(*_RECORD).agg(carryover)
    )
    block_starts_df = anti_join(
        summaries_df.filter("n_finished > 0"), errors_df, "file_name"
    )
    block_starts_df = pin_table(
        lookup(
            block_starts_df.select(*_BLOCK, "record_no", "n_finished"),
            carryover_df,
            _RECORD,
        )
    )
    complete_records = F.slice(
        split_data_fragments(F.concat_ws("", "head", "text")), 1, F.col("n_finished")
    )
    records_df = lookup(blocks_df, block_starts_df, _BLOCK, "inner").select(
        *_RECORD, F.posexplode_outer(complete_records).alias("n_earlier", "record")
    )
    return (
        records_df.selectExpr(
            "file_name", "record_no + n_earlier AS record_no", "record"
        ),
        errors_df,
    )


def _summarize_blocks(
    blocks_df: DataFrame, block_bytes: int, max_offset: int
) -> DataFrame:
    """Return each block's first record_no, completed record count and trailing partial record."""
    text = F.col("text")
    parity = _quote_parity(F.col("text"))
    transitions_df = blocks_df.select(
        *_BLOCK, F.array(parity, 1 - parity).alias("step")
    )
    states_df = pin_table(
        compute_start_states(transitions_df, "file_name", block_bytes, max_offset)
    )
    prefixed_text = F.concat(F.repeat(F.lit('"'), F.col("state")), text)
    summaries_df = (
        lookup(blocks_df, states_df, _BLOCK)
        .withColumns(
            {
                "pieces": split_data_fragments(prefixed_text),
                "ends_quoted": parity != F.col("state"),
            }
        )
        .withColumn("is_open", F.col("ends_quoted") | ~text.endswith("\n"))
        .selectExpr(
            *_BLOCK,
            "size(pieces) - int(is_open) AS n_finished",
            "IF(is_open, IF(size(pieces) = 1, text, element_at(pieces, -1)), NULL) AS tail",
            """CASE WHEN NOT is_valid_utf8(text) THEN 'not_utf8'
                    WHEN is_last AND ends_quoted THEN 'unclosed_quote' END AS reason""",
        )
    )
    summaries_df, n_blocks = pin_measured(summaries_df, "count(*)", using=pin_table)
    timeline = Timeline(summaries_df, "file_name", "place", n_blocks)
    numbered_df = timeline.scan(summaries_df, record_no=sum_before(F.col("n_finished")))
    return pin_table(numbered_df.fillna(0, "record_no"))


def _quote_parity(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2
