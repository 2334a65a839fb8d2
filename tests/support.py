"""Helpers for building small test inputs and collecting results as plain Python values."""

from __future__ import annotations

import io
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from anaquel.schemas import TABLES

CATALOG_HEADER = (
    "TIPO_BIEN;TIPO_ITEM;GRUPO_BIEN;NOMBRE_GRUPO;CLASE_BIEN;NOMBRE_CLASE;"
    "FAMILIA_BIEN;NOMBRE_FAMILIA;ITEM_BIEN;NOMBRE_ITEM"
)


def day(offset: float | None) -> datetime | None:
    return None if offset is None else datetime(2024, 12, 31) + timedelta(days=offset)


def make_df(spark, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(TABLES[name], rows), TABLES[name])


def write_rows(path: Path, name: str, rows) -> None:
    arrow_table = _to_arrow_table(TABLES[name], rows)
    pq.write_table(
        arrow_table.drop("seq") if name == "location_history" else arrow_table, path
    )


def write_tables(data_dir: Path, **rows) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    values = [
        tuple(row.values())
        for row in collect_dicts(rows.select(*columns) if columns else rows)
    ]
    return sorted(
        values,
        key=lambda row: [(value is not None, _to_hashable(value)) for value in row],
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        map(_to_hashable, collect_dicts(rows) if isinstance(rows, DataFrame) else rows)
    )


def connect_to_tables(data_dir: str):
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def read_file_texts(directory: str) -> list[str]:
    """Return the contents of the non-hidden files in a directory, sorted by file name."""
    paths = sorted(Path(directory.removeprefix("file:")).glob("[!._]*"))
    return [path.read_bytes().decode() for path in paths]


def make_change(
    seq: int, table_name: str, op: str, old=None, new=None, **overrides
) -> dict:
    """Build a hierarchy_changes row from a member's ``old`` and ``new`` field values."""
    metadata = {"seq": seq, "changed_at": day(seq), "actor": "42", "db_user": "app"}
    row_images = {f"old_{k}": v for k, v in (old or {}).items()}
    row_images |= {f"new_{k}": v for k, v in (new or {}).items()}
    return {**metadata, "table_name": table_name, "op": op, **row_images, **overrides}


def make_catalog_file(
    name: str, *lines: str, received: int = 1, end: str = "\n"
) -> tuple:
    return name, day(received), end.join([CATALOG_HEADER, *lines]).encode("latin-1")


def make_sheet_xml(rows: list[list]) -> str:
    """Render rows as worksheet XML with inline strings and plain numbers, omitting None cells."""

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{n}">{"".join(render_cell(f"{c}{n}", v) for c, v in zip("ABCDEF", row))}</row>'
        for n, row in enumerate(rows, start=1)
    )


def make_workbook(*sheets: str, shared: str = "") -> bytes:
    """Build an XLSX workbook from each sheet's row XML, storing the sheets in reverse tab order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(targets: dict[str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="r{i}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for i, (target, rel_type) in enumerate(targets.items())
        )
        return f"<Relationships>{elements}</Relationships>"

    sheet_paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    tabs = "".join(f'<sheet name="t{i}" r:id="r{i}"/>' for i in range(len(sheets)))
    parts = {
        "_rels/.rels": render_relationships({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            dict.fromkeys(sheet_paths, "worksheet")
            | {"/xl/sharedStrings.xml": "sharedStrings"}
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared}</sst>",
    }
    for sheet_path, rows in zip(sheet_paths, sheets):
        parts[f"xl/{sheet_path}"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in sorted(parts):
            archive.writestr(name, parts[name])
    return buffer.getvalue()


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
