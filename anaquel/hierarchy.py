"""The three catalog hierarchy levels and the unified schema that operators use for them.

A *members* DataFrame is the union of groups, classes and families: ``table_name`` followed by the
fields of :data:`anaquel.schemas.MEMBER`. Fields that do not apply to a level are null.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from anaquel.schemas import MEMBER

# ID of each level's "unknown" member, the default parent for orphaned records.
SENTINEL_ID = 1


@dataclass(frozen=True)
class Level:
    """A hierarchy level's table name and its mapping from member fields to table columns."""

    table: str
    columns: Mapping[str, str]

    @property
    def key(self) -> str:
        return self.columns["id"]

    def only(self, df: DataFrame) -> DataFrame:
        """Filter members or change events to this level."""
        return df.filter(f"table_name = '{self.table}'")

    def as_members(self, table_df: DataFrame, *extra_columns: str) -> DataFrame:
        fields = [
            f"CAST({self.columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in MEMBER
        ]
        return table_df.selectExpr(
            f"'{self.table}' AS table_name", *fields, *extra_columns
        )

    def as_table(self, members_df: DataFrame, *extra_columns: str) -> DataFrame:
        columns = [f"{field} AS {column}" for field, column in self.columns.items()]
        return self.only(members_df).selectExpr(*columns, *extra_columns)


GROUP = Level(
    "item_group",
    {
        "id": "group_id",
        "code": "group_code",
        "name": "group_name",
        "kind": "kind",
        "item_kind": "item_kind",
        "active": "active",
    },
)
CLASS = Level(
    "item_class",
    {
        "id": "class_id",
        "code": "class_code",
        "name": "class_name",
        "parent_id": "group_id",
        "active": "active",
    },
)
FAMILY = Level(
    "item_family",
    {
        "id": "family_id",
        "code": "family_code",
        "name": "family_name",
        "parent_id": "class_id",
        "prefix": "family_prefix",
        "active": "active",
    },
)

# Ordered from parent to child.
LEVELS = (GROUP, CLASS, FAMILY)

# Standard projection for members in job results.
MEMBER_LISTING_COLUMNS = (
    "table_name",
    "id AS record_id",
    "code AS member_code",
    "name AS member_name",
    "parent_id",
)


def as_members(tables: Mapping[str, DataFrame], *extra_columns: str) -> DataFrame:
    """Union the three level tables, keyed by table name, into a members DataFrame."""
    level_dfs = [
        level.as_members(tables[level.table], *extra_columns) for level in LEVELS
    ]
    return reduce(DataFrame.unionByName, level_dfs)


def split_by_level(members_df: DataFrame, *extra_columns: str) -> dict[str, DataFrame]:
    """Split members into the three level tables, parents first."""
    return {level.table: level.as_table(members_df, *extra_columns) for level in LEVELS}
