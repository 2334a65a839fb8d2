"""Reference SQL queries for validating job output on modestly sized data.

Each is a DuckDB query in a ``sql`` directory next to the job's code, over views named after the
input tables. Note that DuckDB sorts nulls last in ascending order. A ``-- uses: a, b as c`` first
line exposes other files' results as CTEs, under their own name or shadowing an input table.
"""

from __future__ import annotations

import os
import re
import zipfile
from functools import cache
from pathlib import Path

import pyspark

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _SQL_FILES


def build_spec_query(name: str) -> str:
    """Build a job's reference query, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{table} AS (\n{_read_sql(file)})"
        for table, file in _resolve_dependencies(name).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )


def _read_sql(name: str) -> str:
    return (
        _SQL_FILES[name]
        .read_text(encoding="utf-8")
        .replace("{stop_words}", _load_stop_words())
    )


@cache
def _load_stop_words() -> str:
    """Load the Spanish stop words from the MLlib JAR without starting a Spark session."""
    jars_dir = Path(
        os.environ.get("SPARK_HOME") or Path(pyspark.__file__).parent, "jars"
    )
    with zipfile.ZipFile(next(jars_dir.glob("spark-mllib_*.jar"))) as jar:
        words = jar.read("org/apache/spark/ml/feature/stopwords/spanish.txt").decode()
    return " ".join(words.split())


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Map the tables a query transitively depends on to their SQL files, in topological order."""
    header = re.match(r"-- uses: (.+)", _read_sql(name))
    dependencies = {}
    for dependency in header[1].split(", ") if header else []:
        file, _, alias = dependency.partition(" as ")
        dependencies |= _resolve_dependencies(file) | {alias or file: file}
    return dependencies
