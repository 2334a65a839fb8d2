"""PostgreSQL load scripts, rendered and written in parallel.

Each row becomes one script entry. The first row of a batch includes the statement header and the
last includes the footer, so a full statement is never assembled in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.filesystem import Folder
from anaquel.functions.codes import ITEM_NO_WIDTH
from anaquel.functions.literals import csv_field, sql_literal, sql_name, to_sql_literal
from anaquel.hierarchy import FAMILY, LEVELS, SENTINEL_ID, Level
from anaquel.operators.dimensions import SENTINELS
from anaquel.operators.numbering import batch_rows
from anaquel.session import run_concurrently

ROWS_PER_STATEMENT = 1_000
ROWS_PER_COPY = 100_000

# Matches the table number and name, task number, job ID, and file number within the task.
_FILE_NAME_PATTERN = r"^(\d+)_.*-(\d+)-[0-9a-f-]{36}-c(\d+)\.txt$"

# Run after the families are loaded. Produces the same result as classification in Spark.
CLASSIFY_ITEMS_SQL = f"""\
UPDATE item SET family_id = {SENTINEL_ID} WHERE item_code IS NOT NULL;
UPDATE item
SET family_id = holder.family_id
FROM (SELECT family_prefix, min(family_id) AS family_id FROM item_family GROUP BY 1) AS holder
WHERE length(item.item_code) >= {ITEM_NO_WIDTH}
  AND left(item.item_code, -{ITEM_NO_WIDTH}) = holder.family_prefix;"""


@dataclass(frozen=True)
class Script:
    """A load script whose rows have ``entry`` (the rendered row), ``place`` and ``batch_no``."""

    rows: DataFrame
    line: Column
    rows_per_file: int = 0
    ending: str | None = None

    def write(self, folder: str, prefix: str = "part", mode: str = "error") -> None:
        """Write files of complete statements. Names start with ``prefix`` and sort in run order."""
        options = {
            "maxRecordsPerFile": self.rows_per_file,
            "mapreduce.output.basename": prefix,
        }
        self.rows.select(self.line).write.mode(mode).options(**options).text(
            folder, lineSep="\n"
        )
        if self.ending:
            output_dir = Folder(self.rows.sparkSession, folder)
            output_dir.create_text(f"{prefix}-last.txt", f"{self.ending}\n")


def build_insert_script(
    df: DataFrame,
    table: str,
    column_mapping: Mapping[str, str],
    *,
    rows_per_statement: int = ROWS_PER_STATEMENT,
    keep_time: bool = True,
    bare_integers: bool = False,
    generated: Sequence[str] = (),
    prologue: str = "",
    epilogue: str = "",
    ending: str | None = None,
) -> Script:
    """Build multi-row INSERT statements using the source-to-target ``column_mapping``.

    Columns in ``generated`` are written as DEFAULT so the database populates them. Each statement
    is wrapped in ``prologue`` and ``epilogue``, and ``ending`` follows the last statement.
    """
    values = [
        (
            F.lit("DEFAULT")
            if column in generated
            else sql_literal(
                F.col(column), df.schema[column].dataType, keep_time, bare_integers
            )
        )
        for column in column_mapping
    ]
    batched_df = batch_rows(df.select(*column_mapping), rows_per_statement)
    entry = F.concat(F.lit("("), F.concat_ws(", ", *values), F.lit(")"))
    header = f"INSERT INTO {sql_name(table)} ({_format_column_list(column_mapping.values())}) VALUES\n"
    line = _render_line(prologue + header, ",", f";{epilogue}")
    return Script(batched_df.withColumn("entry", entry), line, ending=ending)


def build_hierarchy_scripts(
    tables: Mapping[str, DataFrame],
    rows_per_statement: int = ROWS_PER_STATEMENT,
    generated_keys: bool = False,
) -> dict[str, Script]:
    """Build a script for each newly derived level. The last one also assigns items to families.

    Rows keep the ID order in which they were derived. With ``generated_keys`` the database assigns
    the IDs, which only match the child rows' foreign keys if its sequences are fresh.
    """

    def build_level_script(level: Level) -> Script:
        return build_insert_script(
            tables[level.table],
            level.table,
            {column: column for column in (level.key, *SENTINELS[level.table])},
            rows_per_statement=rows_per_statement,
            bare_integers=True,
            generated=[level.key] if generated_keys else [],
            ending=CLASSIFY_ITEMS_SQL if level is FAMILY else None,
        )

    scripts = run_concurrently(
        tables[FAMILY.table].sparkSession, build_level_script, LEVELS
    )
    return {level.table: script for level, script in zip(LEVELS, scripts)}


def write_ordered_scripts(scripts: Mapping[str, Script], folder: str) -> None:
    """Write scripts to a single new directory, with file names that sort in run order.

    Tasks assign the final file names because a rename is a copy on object stores. Tables are
    written sequentially because concurrent writes to one directory would share its staging area.
    """
    width = max(len(str(len(scripts))), 2)
    for table_no, (name, script) in enumerate(scripts.items(), start=1):
        script.write(
            folder,
            f"{table_no:0{width}d}_{name}",
            "append" if table_no > 1 else "error",
        )


def build_copy_script(
    df: DataFrame,
    table: str,
    *,
    rows_per_script: int = ROWS_PER_COPY,
    serial_column: str | None = None,
) -> Script:
    """Build bulk COPY scripts with one self-contained transaction per file.

    If ``serial_column`` is set, its sequence is reset to the max key before and after each COPY.
    """
    fields = [csv_field(F.col(field.name), field.dataType) for field in df.schema]
    # Quote a lone backslash-dot, which COPY would treat as the end-of-data marker.
    record = F.regexp_replace(F.concat_ws(",", *fields), r"\A\\\.\z", '"$0"')
    reset_sql = _reset_sequence_sql(table, serial_column) if serial_column else ""
    header = (
        f"BEGIN;\n{reset_sql}"
        f"COPY {sql_name(table)} ({_format_column_list(df.columns)}) FROM STDIN WITH CSV HEADER;\n"
        f"{','.join(map(sql_name, df.columns))}\n"
    )
    batched_df = batch_rows(df, rows_per_script).withColumn("entry", record)
    return Script(
        batched_df,
        _render_line(header, "", f"\n\\.\n{reset_sql}COMMIT;"),
        rows_per_script,
    )


def build_insert_transactions(
    df: DataFrame,
    table: str,
    *,
    rows_per_script: int = ROWS_PER_COPY,
    serial_column: str | None = None,
) -> Script:
    """Build scripts like :func:`build_copy_script`, with one INSERT in place of each COPY."""
    reset_sql = _reset_sequence_sql(table, serial_column) if serial_column else ""
    script = build_insert_script(
        df,
        table,
        dict(zip(df.columns, df.columns)),
        rows_per_statement=rows_per_script,
        prologue=f"BEGIN;\n{reset_sql}",
        epilogue=f"\n{reset_sql}COMMIT;",
    )
    return replace(script, rows_per_file=rows_per_script)


def read_entries(
    spark: SparkSession, folder: str, is_insert: bool = False
) -> DataFrame:
    """Read the single-transaction files written by :func:`write_ordered_scripts`.

    Returns each COPY record or INSERT tuple as entry, with a 1-based table_no and a script_no that
    increases in run order. Each task loads one file at a time, bounded by the script's row limit.
    """
    quote, n_header, n_footer = ("'", 2, 1) if is_insert else ('"', 3, 2)
    line_pattern = f"((?:[^{quote}\\n]++|{quote}[^{quote}]*+{quote})*+)\\n"
    table_no, task_no, file_no = (
        F.regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, group).cast("long")
        for group in (1, 2, 3)
    )
    files_df = spark.read.text(folder, wholetext=True).select(
        table_no.cast("int").alias("table_no"),
        (table_no * 10**14 + task_no * 10**7 + file_no).alias("script_no"),
        F.col("value").startswith("BEGIN;\nSELECT").cast("int").alias("n_resets"),
        F.regexp_extract_all("value", F.lit(line_pattern)).alias("lines"),
    )
    start = n_header + 1 + files_df.n_resets
    n_skipped = n_header + n_footer + 2 * files_df.n_resets
    body = F.slice("lines", start, F.greatest(F.size("lines") - n_skipped, F.lit(0)))
    entries_df = files_df.select(
        "table_no", "script_no", F.explode(body).alias("entry")
    )
    return entries_df.withColumn(
        "entry", F.expr(f"left(entry, length(entry) - {is_insert:d})")
    )


def _render_line(header: str, separator: str, footer: str) -> Column:
    return F.concat(
        F.when(F.col("opens_batch"), header).otherwise(""),
        "entry",
        F.when(F.col("closes_batch"), footer).otherwise(separator),
    )


def _format_column_list(columns: Iterable[str]) -> str:
    return ", ".join(map(sql_name, columns))


def _reset_sequence_sql(table: str, column: str) -> str:
    sequence = f"pg_get_serial_sequence({to_sql_literal(sql_name(table))}, {to_sql_literal(column)})"
    max_key = f"coalesce(max({sql_name(column)}), 1)"
    return f"SELECT setval({sequence}, {max_key}) FROM {sql_name(table)};\n"
