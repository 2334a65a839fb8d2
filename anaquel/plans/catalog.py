"""Jobs that load a staged catalog edition into the hierarchy dimensions and the item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anaquel.functions import codes
from anaquel.hierarchy import MEMBER_LISTING_COLUMNS, as_members
from anaquel.operators import classification, dimensions, editions
from anaquel.operators.numbering import number_rows
from anaquel.operators.snapshots import as_snapshots, preserve_search_index
from anaquel.scratch import pin
from anaquel.sources import catalog_csv
from anaquel.sources.tables import Tables
from anaquel.store import Append, build_sequential_steps

CODE_ORDER = ["kind", "group_code", "class_code", "family_code", "item_no"]


def first_n_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview the first ``n`` rows of the staged catalog."""
    return Tables(spark, data_dir)["catalog_rows"].orderBy("row_no").limit(n)


def compose_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the family prefix, full item code and display label for every catalog row."""
    return Tables(spark, data_dir)["catalog_rows"].select(
        "row_no",
        codes.family_prefix().alias("family_prefix"),
        codes.item_code().alias("item_code"),
        codes.item_label().alias("item_label"),
    )


def sort_multi_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sort the catalog by code and number its rows.

    Publishes sorted_catalog. Reading its files in filename order preserves the sort order.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    numbered = number_rows(tables["catalog_rows"], [*CODE_ORDER, "row_no"], "sort_no")
    store.publish({"sorted_catalog": numbered})
    return store.read("sorted_catalog").select("row_no", "sort_no", *CODE_ORDER)


def parent_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group and class names with multiple codes; joining by name merges their children."""
    return dimensions.find_name_conflicts(Tables(spark, data_dir)["catalog_rows"])


def group_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive the group dimension from the staged catalog. Publishes item_group."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    store.publish({"item_group": dimensions.derive_groups(tables["catalog_rows"])})
    return store.read("item_group")


def class_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive the class dimension from the staged catalog. Publishes item_group, then item_class."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    hierarchy_rows = pin(dimensions.extract_hierarchy_rows(tables["catalog_rows"]))
    groups = dimensions.derive_groups(hierarchy_rows)
    classes = dimensions.derive_classes(hierarchy_rows, groups)
    store.publish({"item_group": groups}, {"item_class": classes})
    return store.read("item_class")


def family_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive the family dimension from the staged catalog. Publishes it after both parents."""
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    hierarchy = dimensions.derive_hierarchy(
        pin(dimensions.extract_hierarchy_rows(tables["catalog_rows"]))
    )
    store.publish(*build_sequential_steps(preserve_search_index(hierarchy, store)))
    return store.read("item_family").select(*hierarchy["item_family"].columns)


def classify_by_prefix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reassign every item to a stored family by the prefix of its code. Publishes item_master."""
    tables = Tables(spark, data_dir)
    items = tables.stored("item_master")
    classified = classification.classify(items, tables["item_family"])
    tables.output(out_dir).publish({"item_master": classified.select(*items.columns)})
    return classified.select(
        "item_id", "previous_family_id", "family_id", "match_status"
    )


def ambiguous_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prefixes shared by multiple families, with counts of the affected items and assets."""
    tables = Tables(spark, data_dir)
    return classification.find_shared_prefixes(
        tables["item_family"], tables["item_master"], tables["assets"]
    )


def reclassification_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items and assets that reclassification would move between each pair of families."""
    tables = Tables(spark, data_dir)
    return classification.count_family_reassignments(
        tables["item_master"], tables["item_family"], tables["assets"]
    )


def catalog_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the source files against the staged catalog to find added, removed and renamed items."""
    tables = Tables(spark, data_dir)
    incoming_rows = catalog_csv.get_accepted_rows(tables.catalog_lines())
    return editions.diff_editions(
        editions.get_entry_names(tables["catalog_rows"], ["row_no"]),
        editions.get_entry_names(incoming_rows, ["file_name", "line_no"]),
    )


def hierarchy_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged catalog into the stored hierarchy, preserving existing ids.

    Publishes the three hierarchy tables, and rows missing a code as rejected_catalog_rows.
    """
    tables = Tables(spark, data_dir)
    catalog = tables["catalog_rows"]
    merged = as_members(editions.merge_hierarchy(tables, catalog), "outcome")
    tables.output(out_dir).publish(
        {
            **as_snapshots(merged, tables.stored),
            "rejected_catalog_rows": catalog.filter(
                f"NOT ({editions.HAS_FAMILY_PATH})"
            ),
        }
    )
    return merged.selectExpr(*MEMBER_LISTING_COLUMNS, "active", "outcome")


def item_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged catalog into the items: update changed names and assign ids to new items.

    Publishes item_master and, in the same step, appends renamed items' old versions to item_history.
    """
    tables = Tables(spark, data_dir)
    items = tables.stored("item_master")
    store = tables.output(out_dir)
    merged = pin(
        editions.merge_items(items, tables["item_history"], tables["catalog_rows"])
    )
    store.publish(
        tables.copies_for(store, "item_history"),
        {
            "item_master": merged.select(*items.columns),
            "item_history": Append(editions.build_item_history_rows(merged)),
        },
    )
    return merged.select(
        "item_id", "item_code", "item_name", "outcome", "saved_version_no"
    )
