"""Individual pipeline steps exposed as reports, for inspecting their effect on real tables.

Each runs the same operator as its parent job without publishing any output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.functions import changes, codes, literals
from anaquel.hierarchy import CLASS, SENTINEL_ID
from anaquel.operators import (
    assets,
    audit,
    cascade,
    dimensions,
    items,
    resolution,
    rules,
    versions,
)
from anaquel.operators.joins import anti_join, semi_join
from anaquel.operators.numbering import get_next_key, number_rows
from anaquel.operators.portions import in_small_splits
from anaquel.operators.rows import project, with_defaults
from anaquel.plans.exports import INSERT_COLUMNS
from anaquel.sources import catalog_csv
from anaquel.sources.tables import Tables

# Deriving the hierarchy


def source_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging row number, file name and item code of each accepted catalog line."""
    numbered, _ = catalog_csv.stage_catalog_lines(
        Tables(spark, data_dir).catalog_lines()
    )
    return numbered.select("row_no", "file_name", codes.item_code().alias("item_code"))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw catalog groups, before recoding or key assignment."""
    return dimensions.distinct_groups(Tables(spark, data_dir)["catalog_rows"])


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalog line's item kind to the value stored in the group table."""
    catalog = Tables(spark, data_dir)["catalog_rows"]
    return dimensions.recode_item_kinds(catalog).select("row_no", "item_kind")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog line's group columns with nulls replaced by '', as in the group table."""
    catalog = Tables(spark, data_dir)["catalog_rows"]
    return catalog.select("row_no", *dimensions.GROUP_COLUMNS).fillna("")


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest class id per class name, which is used to link families by name."""
    named_classes = Tables(spark, data_dir)["item_class"].filter(
        "class_name IS NOT NULL"
    )
    return dimensions.get_min_parent_ids(named_classes, "class_name", CLASS.key)


def parent_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each catalog line's class id by class name, defaulting to the sentinel."""
    tables = Tables(spark, data_dir)
    lines = tables["catalog_rows"].select("row_no", "class_name")
    return dimensions.link_to_parent(
        lines, tables["item_class"], "class_name", CLASS.key
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next available family ids to catalog prefixes that have no existing family."""
    tables = Tables(spark, data_dir)
    families = tables["item_family"]
    catalog_prefixes = tables["catalog_rows"].select(
        codes.family_prefix().alias("family_prefix")
    )
    new_prefixes = anti_join(
        catalog_prefixes.dropna().distinct(), families, "family_prefix"
    )
    return number_rows(
        new_prefixes,
        ["family_prefix"],
        "family_id",
        get_next_key(families, "family_id"),
    )


def sentinel_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive catalog classes linked to existing groups, numbered after the "unknown" class."""
    tables = Tables(spark, data_dir)
    return dimensions.derive_classes(tables["catalog_rows"], tables["item_group"])


def code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefix used to classify each item, or null if its code is too short."""
    prefix = codes.code_prefix("item_code").alias("code_prefix")
    return Tables(spark, data_dir)["item_master"].select("item_id", prefix)


# Resolving requests


def strip_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested code, stripped for lookup."""
    stripped = codes.strip_code("item_code").alias("stripped_code")
    return Tables(spark, data_dir)["request_rows"].select("row_no", stripped)


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw request codes, each with the row of its first occurrence."""
    return resolution.get_distinct_raw_codes(Tables(spark, data_dir)["request_rows"])


def annotate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged request row with its item id, or 0 if unmatched."""
    tables = Tables(spark, data_dir)
    return resolution.with_item_ids(tables["request_rows"], tables["item_master"])


# Migrating assets


def add_default_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets with the default family_id column, before it is populated from items."""
    assets_df = Tables(spark, data_dir)["assets"]
    return with_defaults(assets_df, family_id=F.lit(SENTINEL_ID).cast("long"))


def update_from_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets with family_id populated from each asset's item."""
    tables = Tables(spark, data_dir)
    return assets.with_family_id(tables["assets"], tables["item_master"])


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, registered and annulled assets per item."""
    return assets.count_assets_per_item(Tables(spark, data_dir)["assets"])


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates for deduplication by serial: registered assets that have an item."""
    return Tables(spark, data_dir)["assets"].filter(assets.IS_DEDUP_CANDIDATE)


def frequency_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplication candidates with the family and item frequency used to rank them."""
    tables = Tables(spark, data_dir)
    candidates = assets.with_priority_columns(
        tables["assets"], tables["item_master"]
    ).filter(assets.IS_DEDUP_CANDIDATE)
    return candidates.select("asset_id", "item_id", "family_id", "item_frequency")


@in_small_splits
def priority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deduplication candidates within each serial; rank 1 is retained."""
    tables = Tables(spark, data_dir)
    ranked = assets.rank(tables["assets"], tables["item_master"]).filter(
        assets.IS_DEDUP_CANDIDATE
    )
    return ranked.select("asset_id", *assets.SERIAL_KEY, "priority_rank")


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored assets without the lower-ranked duplicates of each serial."""
    duplicates = priority_rank(spark, data_dir).filter("priority_rank > 1")
    return Tables(spark, data_dir)["assets"].join(duplicates, "asset_id", "left_anti")


def backfill_null_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets with each missing specific item backfilled from the asset's item."""
    return assets.backfill_specific_item(Tables(spark, data_dir)["assets"])


# Cascading and auditing changes


def deactivation_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct changes that set a member's active flag from true or null to false."""
    feed = Tables(spark, data_dir)["hierarchy_changes"].filter(
        changes.is_deactivation()
    )
    return feed.selectExpr(
        "seq", "table_name", "new_id AS record_id", "old_active"
    ).distinct()


def children_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored families whose parent class is directly deactivated by the feed."""
    tables = Tables(spark, data_dir)
    deactivations = CLASS.only(tables["hierarchy_changes"]).filter(
        changes.is_deactivation()
    )
    parent_ids = deactivations.selectExpr("new_id AS class_id")
    return semi_join(tables["item_family"], parent_ids, "class_id")


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items, annulling only those whose family is directly deactivated by the feed."""
    tables = Tables(spark, data_dir)
    deactivations = rules.get_first_deactivations(tables["hierarchy_changes"])
    items_df = tables["item_master"].withColumn("cause_seq", F.lit(None).cast("long"))
    return cascade.annul_items(items_df, deactivations).select(
        "item_id", "active", "annul_reason", "annulled_at", "annulled_by", "cause_seq"
    )


def resolve_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user recorded in the audit log for each change."""
    feed = Tables(spark, data_dir)["hierarchy_changes"]
    return feed.select("seq", changes.acting_user().alias("actor")).distinct()


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each change's actor as the person id set on annulled items; null if non-numeric."""
    feed = Tables(spark, data_dir)["hierarchy_changes"]
    person_id = changes.parse_person_id(F.col("actor")).alias("person_id")
    return feed.select("seq", "actor", person_id).distinct()


def row_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored family to JSON in the audit log's format."""
    row_json = changes.struct_to_json(F.struct("*")).alias("row_json")
    return Tables(spark, data_dir)["item_family"].select("family_id", row_json)


def json_key_extract(
    spark: SparkSession, data_dir: str, key: str = "class_id"
) -> DataFrame:
    """Extract one integer field from the old and new JSON values of each audit row."""
    audit_rows = audit.build_audit_rows(Tables(spark, data_dir)["hierarchy_changes"])
    return audit_rows.select(
        "seq",
        changes.get_json_integer("old_values", key).alias("old_value"),
        changes.get_json_integer("new_values", key).alias("new_value"),
    ).distinct()


# Tracking history


def history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical versions of existing items, with missing fields from the current record."""
    tables = Tables(spark, data_dir)
    return items.get_historical_versions(tables["item_master"], tables["item_history"])


def default_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location version's valid_from: the client time, defaulting to the change time."""
    new_versions = versions.open_versions(Tables(spark, data_dir)["location_changes"])
    return new_versions.select("seq", "location_id", "valid_from").distinct()


# Exporting


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the exported item columns and rename them to match the target database schema."""
    return project(Tables(spark, data_dir)["item_master"], INSERT_COLUMNS)


def sql_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each exported item value as a SQL literal, preserving the time of day."""
    items_df = Tables(spark, data_dir)["item_master"]
    literal_cols = (
        literals.sql_literal(F.col(column), items_df.schema[column].dataType).alias(
            target
        )
        for column, target in INSERT_COLUMNS.items()
    )
    return items_df.select("item_id", *literal_cols)
