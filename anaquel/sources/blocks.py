"""Read text files of any size as blocks, in parallel and without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.operators.joins import lookup
from anaquel.scratch import pin_measured, pin_table

BLOCK_BYTES = 256 << 10

# Files with a line this many times the block size are split on commas instead of newlines.
_MAX_LINE_BLOCKS = 16
_BOM_BYTES = 3


def read_blocks(
    spark: SparkSession, folder: str, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return a directory's files as (file_name, place, text, is_last) blocks, and the max offset.

    Concatenating a file's blocks by offset (``place``) gives its bytes, terminated by a newline.
    Blocks end after the first newline or comma that reaches ``block_bytes``, or at a split's end.
    """
    blocks_df = pin_table(
        _split_into_blocks(
            spark, folder, "\n", block_bytes, _MAX_LINE_BLOCKS * block_bytes
        )
    )
    file_stats_df, max_offset, n_incomplete = _summarize_files(blocks_df)
    if n_incomplete:
        complete_df = file_stats_df.filter("is_complete").select("file_name")
        resplit_df = lookup(
            _split_into_blocks(spark, folder, ",", block_bytes),
            complete_df,
            "file_name",
            "left_anti",
        )
        blocks_df = lookup(blocks_df, complete_df, "file_name", "left_semi").union(
            pin_table(resplit_df)
        )
        file_stats_df, max_offset, _ = _summarize_files(blocks_df)
    # Replace the final separator with a newline, but keep a trailing comma from the source file.
    length_sql = "length(content) - int(is_padded OR endswith(content, X'0A'))"
    terminated_sql = f"concat(substring(content, 1, {length_sql}), X'0A')"
    blocks_df = lookup(
        blocks_df.filter("size > 0"), file_stats_df, "file_name"
    ).selectExpr(
        "file_name",
        "place",
        f"string(IF(place = last_place, {terminated_sql}, content)) AS text",
        "place = last_place AS is_last",
    )
    return blocks_df, max_offset or 0


def _summarize_files(blocks_df: DataFrame) -> tuple[DataFrame, int | None, int]:
    stats_df = blocks_df.groupBy("file_name").agg(
        F.expr("max(place) AS last_place"),
        F.expr(
            f"coalesce(sum(size) + {_BOM_BYTES} >= max(file_size), true) AS is_complete"
        ),
        F.expr(f"max(file_size) - sum(size) NOT IN (0, {_BOM_BYTES}) AS is_padded"),
    )
    return pin_measured(
        stats_df, "max(last_place)", "count_if(NOT is_complete)", using=pin_table
    )


def _split_into_blocks(
    spark: SparkSession,
    folder: str,
    separator: str,
    block_bytes: int,
    max_line_bytes: int = 2**31 - 1,
) -> DataFrame:
    """Return blocks plus one size row per file. The reader skips lines over ``max_line_bytes``."""
    separator_bytes = separator.encode()
    schema = "file_name string, place long, content binary"

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(*(c.to_numpy(False) for c in batch))
        )
        for (name, split_start), lines in groupby(rows, key=lambda row: row[:2]):
            # Except in the first split, the line at the first byte is read by the previous split.
            offset = int(split_start) + int(split_start > 0)
            content = bytearray()
            for _, _, line in lines:
                if len(content) >= block_bytes:
                    yield build_block(name, offset, content)
                    offset = offset + len(content)
                    content = bytearray()
                content += line + separator_bytes
            yield build_block(name, offset, content)

    def build_block(name: str, offset: int, content: bytearray) -> pa.RecordBatch:
        return pa.record_batch(
            {"file_name": [name], "place": [offset], "content": [bytes(content)]}
        )

    reader = spark.read.option(
        "mapreduce.input.linerecordreader.line.maxlength", max_line_bytes
    )
    lines_df = reader.text(folder, lineSep=separator).selectExpr(
        "_metadata.file_name", "_metadata.file_block_start", "binary(value) AS line"
    )
    blocks_df = lines_df.mapInArrow(merge_lines, schema).withColumn(
        "size", F.length("content")
    )
    file_sizes_df = spark.read.load(folder, "binaryFile").selectExpr(
        "_metadata.file_name", "0 AS size", "length AS file_size"
    )
    return blocks_df.unionByName(file_sizes_df, allowMissingColumns=True)
