"""Reads request workbooks: each file is parsed in one task, then Spark casts and filters rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from anaquel.sources import xlsx
from anaquel.sources.landing import filter_by_extension, null_if_missing_sql

# Pickle the xlsx module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Maps sheet headers to column names. The first header is required.
REQUEST_COLUMNS = {
    "CODIGO_ITEM": "item_code",
    "DESCRIPCION": "description",
    "CANTIDAD": "quantity",
}


def read_sheet_rows(
    files: DataFrame, column_mapping: Mapping[str, str] = REQUEST_COLUMNS
) -> DataFrame:
    """Read the first sheet of every ``.xlsx`` file, with cell values as strings.

    Returns file_name, problem, sheet_row and the mapped columns. Each file also gets one status
    row with a null sheet_row, whose problem holds the rejection reason, if any. A rejected file
    has only its status row.
    """
    headers = list(column_mapping)
    column_names = list(column_mapping.values())
    schema = pa.schema(
        [
            ("file_name", pa.string()),
            ("problem", pa.string()),
            ("sheet_row", pa.int64()),
        ]
        + [(name, pa.string()) for name in column_names]
    )
    read_columns = xlsx.read_columns

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                error, rows = read_columns(content.as_py(), headers)
                rows.append((None,) * (len(headers) + 1))
                values = [
                    [file_name] * len(rows),
                    [error] * len(rows),
                    *map(list, zip(*rows)),
                ]
                yield pa.record_batch(values, schema=schema)

    workbooks = filter_by_extension(files, ".xlsx").select("file_name", "file_bytes")
    sheets = workbooks.mapInArrow(parse_workbooks, from_arrow_schema(schema))
    return sheets.withColumns(
        {name: F.expr(null_if_missing_sql(name)) for name in column_names}
    )


def request_rows(sheets: DataFrame) -> DataFrame:
    """Return the sheet rows that have an item code, a description or an integer quantity."""
    typed_rows = sheets.withColumn("quantity", F.col("quantity").try_cast("int"))
    return typed_rows.dropna(how="all", subset=list(REQUEST_COLUMNS.values())).drop(
        "problem"
    )


def get_workbook_statuses(sheets: DataFrame) -> DataFrame:
    """Return one row per workbook: file_name and problem, which is null on success."""
    return sheets.where("sheet_row IS NULL").select("file_name", "problem")


def get_rejected_workbooks(sheets: DataFrame) -> DataFrame:
    """Return the rejected workbooks with their rejection reasons."""
    rejected = get_workbook_statuses(sheets).where("problem IS NOT NULL")
    return rejected.withColumnRenamed("problem", "reason")
