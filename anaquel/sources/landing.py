"""Read landing files as (file_name, received_at, file_bytes) rows, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anaquel.operators.rows import ensure_min_parallelism

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Strings that data providers and their spreadsheet tools use for missing values.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a directory, one row per file."""
    return _select_file_columns(spark.read.format("binaryFile").load(folder))


def read_file_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream files as they arrive in a directory."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
    )
    return _select_file_columns(reader.load(folder))


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory or its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(folder)


def filter_by_extension(files_df: DataFrame, extension: str) -> DataFrame:
    """Filter files by extension and repartition for decoding (a Parquet file may hold thousands)."""
    return ensure_min_parallelism(
        files_df.filter(F.col("file_name").endswith(extension)), "file_name"
    )


def null_if_missing_sql(column: str) -> str:
    """Return a SQL expression that replaces missing-value tokens in a string column with null."""
    return f"IF({column} IN ({', '.join(map(repr, MISSING_TOKENS))}), NULL, {column})"


def _select_file_columns(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS received_at",
        "content AS file_bytes",
    )
