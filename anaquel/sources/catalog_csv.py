"""Parse catalog files: Latin-1 text with a header and ten ``;``-separated fields per item line.

Spark's CSV reader provides no line numbers and cannot distinguish short lines (to be padded) from
long lines (to be rejected), so this module parses the fields using only built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.operators.joins import lookup
from anaquel.operators.numbering import with_running_offsets
from anaquel.schemas import CATALOG_LINE
from anaquel.scratch import pin, pin_table
from anaquel.sources.landing import filter_by_extension, null_if_missing_sql

ENCODING = "ISO-8859-1"
N_FIELDS = len(CATALOG_LINE)
IS_ACCEPTED = f"n_fields <= {N_FIELDS}"

# Matches a field and its trailing separator. Quotes are special only if the field starts with one.
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^;]*+);'


def catalog_lines(files_df: DataFrame) -> DataFrame:
    """Return the non-empty lines of each landing ``.csv`` file, excluding the header.

    Output columns are file_name, received_at, line_no (the header is 1), raw_line and n_fields.
    """
    line_array = F.split(F.decode("file_bytes", ENCODING), r"\r?\n")
    lines_df = filter_by_extension(files_df, ".csv").select(
        "file_name",
        "received_at",
        F.posexplode(line_array).alias("line_no", "raw_line"),
    )
    return _extract_records(lines_df.withColumn("line_no", F.expr("line_no + 1L")))


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`catalog_lines`, in blocks, for files too large for a single task."""
    blocks_df = spark.read.text(path, lineSep="\n", pathGlobFilter="*.csv").select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("in_block"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.decode(F.col("value").cast("binary"), ENCODING).alias("line"),
    )
    blocks_df = pin(blocks_df)
    block_keys = ["file_name", "file_block_start"]
    window_sql = "PARTITION BY file_name ORDER BY file_block_start"
    offset = F.expr(f"sum(count(*)) OVER ({window_sql}) - max(in_block) AS shift")
    lines_df = lookup(
        blocks_df, blocks_df.groupBy(*block_keys).agg(offset), block_keys
    ).select(
        F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        "received_at",
        F.expr("in_block + shift AS line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("raw_line"),
    )
    return _extract_records(lines_df)


def with_catalog_fields(lines_df: DataFrame) -> DataFrame:
    """Parse lines into the catalog columns. Absent fields and missing-value tokens become null."""
    line = F.col("raw_line")
    fields = F.when(
        line.contains('"'),
        F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(_FIELD_PATTERN), 1),
    ).otherwise(F.split(line, ";"))
    names = CATALOG_LINE.names
    # The generator blocks predicate pushdown, which would reparse the line for each later filter.
    values_sql = ", ".join(f"{null_if_missing_sql(name)} AS {name}" for name in names)
    return (
        lines_df.withColumn("_fields", fields)
        .selectExpr(
            *lines_df.columns,
            *(f"get(_fields, {i}) AS {n}" for i, n in enumerate(names)),
        )
        .selectExpr(
            *lines_df.columns, *(f"{_unquote_sql(name)} AS {name}" for name in names)
        )
        .selectExpr(*lines_df.columns, f"inline(array(struct({values_sql})))")
    )


def get_accepted_rows(lines_df: DataFrame) -> DataFrame:
    """Parse lines with no extra fields into catalog columns, keeping file and line metadata."""
    return with_catalog_fields(lines_df.filter(IS_ACCEPTED))


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return malformed lines, marked 'rejected' (too many fields) or 'padded' (too few)."""
    return lines_df.filter(f"n_fields <> {N_FIELDS}").selectExpr(
        "file_name",
        "line_no",
        "n_fields",
        f"IF({IS_ACCEPTED}, 'padded', 'rejected') AS outcome",
        "raw_line",
    )


def summarize(
    lines_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return accepted line counts (n_lines) by ``columns`` and the rejected lines, in one pass."""
    grouped = with_catalog_fields(lines_df).groupBy(
        F.expr(f"IF({IS_ACCEPTED}, struct({', '.join(columns)}), NULL) AS accepted"),
        F.expr(
            f"IF({IS_ACCEPTED}, NULL, struct({', '.join(lines_df.columns)})) AS rejected"
        ),
    )
    counts_df = pin(grouped.agg(F.expr("count(*) AS n_lines")))
    rejected_df = get_malformed_lines(
        counts_df.filter("rejected IS NOT NULL").select("rejected.*")
    )
    return (
        counts_df.filter("accepted IS NOT NULL").select("accepted.*", "n_lines"),
        rejected_df,
    )


def stage_catalog_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accepted lines with a 1-based row_no in file name and line order, and rejected lines.

    Only summaries are sorted: one bitmap of accepted lines per 64-line chunk of a file. row_no is
    the accepted count of all preceding chunks plus the set bits up to and including the line's bit.
    """
    lines_df = pin_table(lines_df)
    chunk_keys = ["file_name", "stretch"]
    accepted_df = lines_df.filter(IS_ACCEPTED).selectExpr(
        "file_name", "raw_line", "line_no DIV 64 AS stretch", "int(line_no % 64) AS bit"
    )
    bitmaps_df = accepted_df.groupBy(*chunk_keys).agg(
        F.expr("bit_or(shiftleft(1L, bit)) AS bits"), F.expr("count(*) AS n_lines")
    )
    joined_df = lookup(
        accepted_df,
        with_running_offsets(bitmaps_df, chunk_keys, "n_lines", "n_before"),
        chunk_keys,
    )
    row_no = "n_before + bit_count(shiftleft(bits, 63 - bit)) AS row_no"
    staged_df = with_catalog_fields(joined_df).selectExpr(
        row_no, "file_name", *CATALOG_LINE.names
    )
    return staged_df, get_malformed_lines(lines_df.filter(f"NOT {IS_ACCEPTED}"))


def _extract_records(lines_df: DataFrame) -> DataFrame:
    records_df = lines_df.filter("line_no > 1 AND raw_line <> ''")
    return records_df.withColumn("n_fields", _count_fields(F.col("raw_line")))


def _count_fields(line: Column) -> Column:
    n_separators = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(";")))
    quote_aware_count = F.regexp_count(
        F.concat(line, F.lit(";")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_count).otherwise(n_separators + 1)


def _unquote_sql(field: str) -> str:
    inner_sql = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF({field} LIKE '"%"', replace({inner_sql}, '""', '"'), {field})"""
