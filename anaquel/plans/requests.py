"""Item activation requests: resolve raw codes to item ids and suggest fixes for unmatched codes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.operators import resolution
from anaquel.scratch import pin
from anaquel.sinks.files import read_csv, write_csv, write_lines
from anaquel.sources import workbooks
from anaquel.sources.tables import Tables
from anaquel.store import Export


def request_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the request workbooks and resolve each row to an item id, or 0 if unmatched.

    Publishes annotated_requests as CSV, id_lists (one line per workbook), and rejected_workbooks.
    """
    tables = Tables(spark, data_dir)
    sheet_rows = workbooks.read_sheet_rows(tables["source_files"])
    resolved = resolution.look_up_codes(sheet_rows, tables["item_master"])
    sheet_rows = pin(resolved.select(*sheet_rows.columns, "item_id"))
    annotated = workbooks.request_rows(sheet_rows).fillna(
        {"item_id": resolution.NO_ITEM}
    )
    valid_rows = sheet_rows.filter("problem IS NULL")
    raw_codes = resolution.get_distinct_raw_codes(
        valid_rows, "file_name", "item_id", order="sheet_row"
    )
    id_lists = resolution.aggregate_id_lists(raw_codes, "file_name")
    tables.output(out_dir).publish(
        {
            "annotated_requests": Export(partial(write_csv, annotated)),
            "id_lists": _to_text_export(id_lists, "file_name"),
            "rejected_workbooks": workbooks.get_rejected_workbooks(sheet_rows),
        }
    )
    return annotated


def resolve_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up one item id for each distinct raw code in the staged requests."""
    tables = Tables(spark, data_dir)
    raw_codes = resolution.get_distinct_raw_codes(
        tables["request_rows"].filter("item_code IS NOT NULL")
    )
    return resolution.look_up_codes(raw_codes, tables["item_master"])


def ordered_id_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a comma-separated item id list per staged request. Publishes id_lists as text."""
    tables = Tables(spark, data_dir)
    id_lists = pin(
        resolution.id_lists(
            tables["request_rows"], tables["item_master"], "request_id", "row_no"
        )
    )
    tables.output(out_dir).publish(
        {"id_lists": _to_text_export(id_lists, "request_id")}
    )
    return id_lists


def result_table_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the staged requests with their item ids as CSV, and read the files back.

    Publishes annotated_requests.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    annotated = resolution.with_item_ids(tables["request_rows"], tables["item_master"])
    store.publish({"annotated_requests": Export(partial(write_csv, annotated))})
    return read_csv(spark, *store.paths("annotated_requests"), annotated.schema)


def activate_requested_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Activate every requested item. Publishes item_master and unresolved_codes."""
    tables = Tables(spark, data_dir)
    items = tables.stored("item_master")
    requested = pin(resolution.summarize_requested_codes(tables["request_rows"], items))
    activated = resolution.activate(items, requested)
    tables.output(out_dir).publish(
        {
            "item_master": activated.select(*items.columns),
            "unresolved_codes": requested.filter("item_id IS NULL").drop("item_id"),
        }
    )
    return activated.select(
        "item_id",
        "active",
        "annul_reason",
        "annulled_at",
        "annulled_by",
        "n_requests",
        "activated",
    )


def resolve_former_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested code with no current match to the item that last used it."""
    tables = Tables(spark, data_dir)
    items = tables["item_master"]
    unknown_codes = resolution.find_unknown_codes(tables["request_rows"], items)
    return resolution.with_historical_matches(
        unknown_codes, items, tables["item_history"]
    )


def suggest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest existing codes that are one edit away from each unmatched requested code."""
    tables = Tables(spark, data_dir)
    items = tables["item_master"]
    return resolution.find_similar_codes(
        resolution.find_unknown_codes(tables["request_rows"], items), items
    )


def _to_text_export(id_lists: DataFrame, request_col: str) -> Export:
    """Build a text export with one tab-separated line per request: its name and id list."""
    return Export(
        partial(write_lines, id_lists, F.concat_ws("\t", request_col, "id_list"))
    )
