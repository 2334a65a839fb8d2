"""Key constraint checks. File storage enforces no constraints, so violations are reported here."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.functions.changes import struct_to_json
from anaquel.hierarchy import LEVELS
from anaquel.operators.rows import union_by_name

# Maps each check name to a table and the columns that should uniquely identify its rows.
KeyChecks = Mapping[str, tuple[DataFrame, Sequence[str]]]


class IntegrityError(ValueError):
    """Raised when tables about to be written violate their key constraints."""


def find_key_violations(checks: KeyChecks) -> DataFrame:
    """Find duplicate keys and keys with nulls: check_name, key as JSON, has_null and n_rows."""
    return union_by_name(
        df.groupBy(*key_cols)
        .agg(F.expr("count(*) AS n_rows"))
        .select(
            F.lit(name).alias("check_name"),
            struct_to_json(F.struct(*key_cols)).alias("key"),
            F.expr(" OR ".join(f"{column} IS NULL" for column in key_cols)).alias(
                "has_null"
            ),
            "n_rows",
        )
        .filter("has_null OR n_rows > 1")
        for name, (df, key_cols) in checks.items()
    )


def summarize_key_violations(checks: KeyChecks, violations: DataFrame) -> DataFrame:
    """Summarize :func:`find_key_violations` output in one row per check, including passing ones."""
    row_counts = union_by_name(
        df.select(F.lit(name).alias("check_name"), F.expr("count(*) AS table_rows"))
        for name, (df, _) in checks.items()
    )
    return (
        union_by_name([row_counts, violations])
        .groupBy("check_name")
        .agg(
            F.expr("max(table_rows) AS n_rows"),
            F.expr("sum(IF(has_null, n_rows, 0)) AS n_null_keys"),
            F.expr("count_if(NOT has_null) AS n_repeated_keys"),
            F.expr("sum(IF(NOT has_null, n_rows - 1, 0)) AS n_surplus_rows"),
            F.expr("count(has_null) = 0 AS passed"),
        )
    )


def find_foreign_key_violations(
    foreign_keys: Mapping[str, tuple[DataFrame, str]], target: DataFrame, key_col: str
) -> DataFrame:
    """Find foreign key values that are missing from the ``key_col`` column of ``target``.

    Returns ref_name, missing_id and n_rows. Values are aggregated before the join.
    """
    references = union_by_name(
        df.select(F.lit(name).alias("ref_name"), F.col(column).alias("missing_id"))
        for name, (df, column) in foreign_keys.items()
    )
    return (
        references.filter("missing_id IS NOT NULL")
        .groupBy("ref_name", "missing_id")
        .agg(F.expr("count(*) AS n_rows"))
        .join(
            target.select(F.col(key_col).alias("missing_id")), "missing_id", "left_anti"
        )
        .select("ref_name", "missing_id", "n_rows")
    )


def validate_hierarchy(members: DataFrame) -> None:
    """Raise :class:`IntegrityError` unless ids are non-null and unique and all parents exist."""
    parent_cases = " ".join(
        f"WHEN '{c.table}' THEN '{p.table}'" for p, c in pairwise(LEVELS)
    )
    id_occurrences = members.selectExpr(
        f"""stack(2, table_name, id, 1, CASE table_name {parent_cases} END, parent_id, 0)
            AS (table_name, id, holders)"""
    )
    violations = (
        id_occurrences.filter("holders = 1 OR id IS NOT NULL")
        .groupBy("table_name", "id")
        .agg(F.sum("holders").alias("holders"))
        .filter("holders <> 1 OR id IS NULL")
        .take(5)
    )
    if violations:
        details = "; ".join(
            f"{v.table_name} has {v.holders} rows with id {v.id}" for v in violations
        )
        raise IntegrityError(f"the hierarchy breaks its keys: {details}")
