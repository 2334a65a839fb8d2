"""Derives the group, class and family dimension tables from a flat catalog.

Surrogate keys follow a total order of the members, so input order and duplicate rows do not affect
them. Text is compared and stored without normalization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.functions.codes import family_prefix
from anaquel.hierarchy import CLASS, FAMILY, GROUP, SENTINEL_ID, Level
from anaquel.operators.joins import Keys, key_list, lookup
from anaquel.operators.numbering import number_rows
from anaquel.operators.rows import union_by_name

# Maps the catalog's item kinds to the short codes stored on groups. Other kinds are unchanged.
ITEM_KIND_CODES = {"SUMINISTROS": "SU", "ACTIVOS FIJOS": "AF"}

# The "unknown" member of each level. The leading space in the group's kind is intentional.
SENTINELS = {
    GROUP.table: {
        "group_code": "00",
        "group_name": "SIN GRUPO",
        "kind": " SIN TIPO",
        "item_kind": "",
    },
    CLASS.table: {
        "class_code": "00",
        "class_name": "SIN CLASE",
        "group_id": SENTINEL_ID,
    },
    FAMILY.table: {
        "family_code": "0000",
        "family_prefix": "00000000",
        "family_name": "SIN FAMILIA",
        "class_id": SENTINEL_ID,
    },
}

GROUP_COLUMNS = ("group_code", "group_name", "kind", "item_kind")
HIERARCHY_COLUMNS = (
    *GROUP_COLUMNS,
    "class_code",
    "class_name",
    "family_code",
    "family_name",
)


def extract_hierarchy_rows(catalog: DataFrame) -> DataFrame:
    """Extract the distinct hierarchy rows for all three levels in a single catalog scan."""
    return catalog.select(*HIERARCHY_COLUMNS).distinct()


def recode_item_kinds(df: DataFrame) -> DataFrame:
    return df.replace(ITEM_KIND_CODES, subset=["item_kind"])


def distinct_groups(catalog: DataFrame) -> DataFrame:
    return catalog.select(*GROUP_COLUMNS).distinct()


def derive_groups(catalog: DataFrame) -> DataFrame:
    """Build one group per distinct code, name, kind and item_kind.

    Nulls are replaced with '' after keys are assigned.
    """
    groups = recode_item_kinds(distinct_groups(catalog))
    return _assign_surrogate_keys(
        GROUP, groups, ["kind", "group_code", "group_name", "item_kind"]
    ).fillna("")


def derive_classes(catalog: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one class per distinct code, name and group name, joined to its group on group_name."""
    classes = catalog.select("class_code", "class_name", "group_name").distinct()
    classes = link_to_parent(classes, groups, "group_name", GROUP.key)
    return _assign_surrogate_keys(
        CLASS, classes, ["group_id", "class_code", "class_name"]
    )


def derive_families(catalog: DataFrame, classes: DataFrame) -> DataFrame:
    """Build one family per distinct code, prefix, name, kind and class name.

    Each family is joined to its class on class_name.
    """
    families = catalog.select(
        "family_code",
        family_prefix().alias("family_prefix"),
        "family_name",
        "kind",
        "class_name",
    ).distinct()
    families = link_to_parent(families, classes, "class_name", CLASS.key)
    order_by = ["class_id", "family_code", "family_prefix", "family_name", "kind"]
    return _assign_surrogate_keys(FAMILY, families, order_by)


def derive_hierarchy(catalog: DataFrame) -> dict[str, DataFrame]:
    """Return all three dimension tables by name, parents first.

    The input is read three times, so pass a pinned result of :func:`extract_hierarchy_rows`.
    """
    groups = derive_groups(catalog)
    classes = derive_classes(catalog, groups)
    families = derive_families(catalog, classes)
    return {GROUP.table: groups, CLASS.table: classes, FAMILY.table: families}


def get_min_parent_ids(parents: DataFrame, join_keys: Keys, id_col: str) -> DataFrame:
    """Return the lowest ``id_col`` per ``join_keys``, to break ties between matching parents."""
    return parents.groupBy(*key_list(join_keys)).agg(F.min(id_col).alias(id_col))


def link_to_parent(
    children: DataFrame, parents: DataFrame, join_keys: Keys, id_col: str
) -> DataFrame:
    """Add the lowest parent ``id_col`` matching on ``join_keys``; orphans get the sentinel id."""
    return lookup(
        children, get_min_parent_ids(parents, join_keys, id_col), join_keys
    ).fillna({id_col: SENTINEL_ID})


def with_sentinel(level: Level, members: DataFrame) -> DataFrame:
    """Append the level's "unknown" member and add is_listed, which is false only for that row."""
    values = {name: F.lit(value) for name, value in SENTINELS[level.table].items()}
    sentinel = members.sparkSession.sql("SELECT false AS is_listed").withColumns(values)
    return union_by_name([members.withColumn("is_listed", F.lit(True)), sentinel])


def find_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Find group and class names that map to multiple code paths.

    Parents are matched by name, so the children of all those paths end up under one parent.
    """
    name_paths = catalog.selectExpr("""stack(2,
            'group', group_name, kind || '/' || group_code,
            'class', class_name, kind || '/' || group_code || '/' || class_code
        ) AS (tier, member_name, path)""")
    return (
        name_paths.dropna()
        .groupBy("tier", "member_name", "path")
        .count()
        .groupBy("tier", "member_name")
        .agg(
            F.sort_array(F.collect_list("path")).alias("code_paths"),
            F.sum("count").alias("n_rows"),
        )
        .filter("size(code_paths) > 1")
    )


def _assign_surrogate_keys(
    level: Level, members: DataFrame, order_by: list[str]
) -> DataFrame:
    """Assign ids and return the level's table, with its partitions in id order.

    The sentinel sorts first, so it gets ``SENTINEL_ID``.
    """
    members = with_sentinel(level, members.select(*order_by))
    numbered = number_rows(
        members, ["is_listed", *order_by], level.key, start=SENTINEL_ID
    )
    return numbered.select(
        level.key, *SENTINELS[level.table], F.lit(True).alias("active")
    )
