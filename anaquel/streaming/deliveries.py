"""Streaming ingestion of catalog files and request workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anaquel.functions.codes import item_code
from anaquel.operators import resolution
from anaquel.operators.editions import ENTRY_KEY, IS_ENTRY
from anaquel.operators.rows import union_by_name
from anaquel.scratch import pin_table
from anaquel.sources import catalog_csv, workbooks
from anaquel.store import Append, Output, Store, Upsert
from anaquel.streaming.runner import publish_batches

_PRECEDENCE_LINE_COLUMNS = (
    "family_name",
    "item_name",
    "file_name",
    "received_at",
    "line_no",
)
_REJECTED_LINE_SQL = f"""IF({catalog_csv.IS_ACCEPTED} AND {IS_ENTRY}, NULL, struct(
    file_name,
    line_no,
    IF({catalog_csv.IS_ACCEPTED}, 'missing_code', 'too_many_fields') AS reason,
    raw_line))"""


def start_catalog_ingest(files: DataFrame, store: Store, **trigger) -> StreamingQuery:
    """Upsert catalog files into catalog_entries, regardless of arrival order.

    Each entry takes its values from its first line in the most recently received file. Lines with
    too many fields or missing codes are appended to quarantined_lines.
    """

    def build_outputs(batch: DataFrame) -> dict[str, Output]:
        lines = catalog_csv.with_catalog_fields(catalog_csv.catalog_lines(batch))
        # Put each invalid line in its own group so that the files are parsed only once.
        lines = lines.withColumns(
            {
                "item_code": item_code(),
                "n_lines": F.lit(1),
                "unusable": F.expr(_REJECTED_LINE_SQL),
            }
        )
        deduplicated = pin_table(_deduplicate_lines(lines, *ENTRY_KEY, "unusable"))
        entries = deduplicated.filter("unusable IS NULL").drop("unusable")
        if "catalog_entries" in store:
            existing = store.read(
                "catalog_entries", matching=entries.select(*ENTRY_KEY)
            )
            entries = _deduplicate_lines(union_by_name([entries, existing]), *ENTRY_KEY)
        return {
            "catalog_entries": Upsert(entries, ENTRY_KEY, found_by=ENTRY_KEY),
            "quarantined_lines": Append(
                deduplicated.filter("unusable IS NOT NULL").select("unusable.*")
            ),
        }

    catalog_files = files.filter(F.col("file_name").endswith(".csv"))
    return publish_batches(
        catalog_files, store, "catalog_ingest", build_outputs, trigger
    )


def _deduplicate_lines(lines: DataFrame, *keys: str) -> DataFrame:
    line = F.struct(*_PRECEDENCE_LINE_COLUMNS)
    precedence = F.expr("(received_at, file_name, -line_no)")
    return (
        lines.groupBy(*keys)
        .agg(
            F.max_by(line, precedence).alias("line"), F.sum("n_lines").alias("n_lines")
        )
        .select(*keys, "line.*", "n_lines")
    )


def start_request_answers(
    files: DataFrame, items: DataFrame, store: Store, **trigger
) -> StreamingQuery:
    """Resolve the item ids in each request workbook as it arrives.

    Appends the rows and their item ids to answered_rows, each workbook's outcome and id list to
    answers, and invalid files to quarantined_workbooks.
    """

    def build_outputs(batch: DataFrame) -> dict[str, Output]:
        sheet_rows = pin_table(workbooks.read_sheet_rows(batch))
        request_rows = workbooks.request_rows(sheet_rows)
        requested_items = pin_table(resolution.get_requested_items(request_rows, items))
        counts = (
            resolution.look_up_codes(request_rows, requested_items)
            .groupBy("file_name")
            .agg(F.expr("count(*) AS n_rows"), F.expr("count(item_id) AS n_resolved"))
        )
        answers = (
            workbooks.get_workbook_statuses(sheet_rows)
            .selectExpr(
                "file_name", "IF(problem IS NULL, 'done', 'rejected') AS outcome"
            )
            .join(counts, "file_name", "left")
            .join(
                resolution.id_lists(
                    sheet_rows, requested_items, "file_name", "sheet_row"
                ),
                "file_name",
            )
            .fillna(0)
            .drop("n_ids")
        )
        return {
            "answered_rows": Append(
                resolution.with_item_ids(request_rows, requested_items)
            ),
            "answers": Append(answers),
            "quarantined_workbooks": Append(
                workbooks.get_rejected_workbooks(sheet_rows)
            ),
        }

    request_files = files.filter(F.col("file_name").endswith(".xlsx"))
    return publish_batches(
        request_files, store, "request_answers", build_outputs, trigger
    )
