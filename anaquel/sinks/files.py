"""Text and CSV exports for users and downstream systems. Output directories must not exist yet."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}


def write_lines(rows: DataFrame, text: Column, folder: str) -> None:
    """Write each non-null value as one UTF-8 line, replacing embedded line breaks with spaces."""
    rows.select(F.translate(text, "\r\n", "  ")).dropna().write.text(
        folder, lineSep="\n"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, lineSep="\n").toDF("line_text")


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write standard CSV with a header, preserving whitespace and quoting '' but not null."""
    rows.write.csv(
        folder,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly."""
    # Spark also reads a quoted '' as null unless nullValue is a sentinel absent from the data.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        folder,
        schema,
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
