"""Expressions over hierarchy change events, with before/after images in ``old_*`` and ``new_*``."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from anaquel.hierarchy import LEVELS
from anaquel.schemas import MEMBER

Side = Literal["old", "new"]

# Audit columns recording when a change happened and who made it. Derived changes inherit them.
STAMP_COLUMNS = ("seq", "changed_at", "actor", "db_user")


def stamp_struct() -> Column:
    """Return the audit columns as a struct that sorts by ``seq``."""
    return F.expr(f"struct({', '.join(STAMP_COLUMNS)})")


def acting_user() -> Column:
    """Return the application user, falling back to the database user if null or empty."""
    return F.expr("coalesce(nullif(actor, ''), db_user)")


def parse_person_id(actor: Column) -> Column:
    """Parse an actor as a 64-bit person ID, ignoring surrounding spaces; null if invalid."""
    return F.when(actor.rlike(r"\A *+[+-]?[0-9]++ *+\z"), actor.try_cast("long"))


def record_id() -> Column:
    """Return the member ID a change is logged under: ``old_id`` for deletes, else ``new_id``."""
    return F.expr("IF(op = 'DELETE', old_id, new_id)")


def is_deactivation() -> Column:
    """Check whether an update changes ``active`` from true or null to false."""
    return F.expr("op = 'UPDATE' AND new_active <=> false AND NOT old_active <=> false")


def member_struct(side: Side) -> Column:
    """Return the before or after image as a struct, with null for fields its level lacks."""
    fields = []
    for name in MEMBER.names:
        tables = [f"'{level.table}'" for level in LEVELS if name in level.columns]
        field_expr = f"{side}_{name}"
        if len(tables) < len(LEVELS):
            field_expr = f"IF(table_name IN ({', '.join(tables)}), {field_expr}, NULL)"
        fields.append(f"{field_expr} AS {name}")
    return F.expr(f"struct({', '.join(fields)})")


def struct_to_json(struct_col: Column) -> Column:
    """Serialize a struct to compact JSON, including null fields."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def member_to_json(side: Side) -> Column:
    """Serialize the before or after image to JSON, using its source table's column names."""
    level_exprs = []
    for level in LEVELS:
        fields = ", ".join(
            f"{side}_{field} AS {column}" for field, column in level.columns.items()
        )
        is_level = F.expr(f"table_name = '{level.table}'")
        level_exprs.append(
            F.when(is_level, struct_to_json(F.expr(f"struct({fields})")))
        )
    return F.coalesce(*level_exprs)


def member_from_json(json_column: str) -> Column:
    """Parse a column written by :func:`member_to_json` into a ``MEMBER`` struct."""
    level_exprs = []
    for level in LEVELS:
        level_fields = [
            StructField(level.columns.get(f.name, f"no_{f.name}"), f.dataType)
            for f in MEMBER
        ]
        is_level = F.expr(f"table_name = '{level.table}'")
        level_exprs.append(
            F.when(
                is_level,
                F.from_json(json_column, StructType(level_fields)).cast(MEMBER),
            )
        )
    return F.coalesce(*level_exprs)


def get_json_integer(json_column: Column | str, key: str) -> Column:
    """Extract the integer at ``key`` from a JSON object; null if missing or not an integer."""
    return F.get_json_object(json_column, f"$['{key}']").try_cast("long")
