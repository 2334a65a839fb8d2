"""A schema-agnostic, row-level audit log.

Rows are logged as JSON and compared as variants, so one log supports any table schema, and rows
can be compared before and after a column is added. A missing field is treated as null.

Change events must have seq and op, and may have changed_at, actor and db_user. Two layouts are
supported: ``old_row`` and ``new_row`` structs, or the table's own columns holding the after image
(the before image for a DELETE).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType

from anaquel.functions.changes import STAMP_COLUMNS, acting_user, struct_to_json
from anaquel.operators.audit import OPERATIONS
from anaquel.operators.joins import lookup
from anaquel.operators.rows import (
    quoted_col,
    first_per_key,
    union_by_name,
    with_defaults,
)
from anaquel.operators.timeline import Timeline, last_before
from anaquel.scratch import pin_measured

RECORD_KEY = ["table_name", "record_id"]
ENTRY_KEY = [*RECORD_KEY, "seq"]

_REJECTION_REASON = f"""CASE WHEN NOT (table_name > '') <=> true THEN 'no_table'
                  WHEN NOT (op IN {OPERATIONS}) <=> true THEN 'no_operation'
                  WHEN record_id IS NULL THEN 'no_record_id'
                  WHEN seq IS NULL THEN 'no_seq' END"""

_FIELD_DIFFS = """map_filter(
    map_zip_with(
        CAST(parse_json(old_values) AS map<string, string>),
        CAST(parse_json(new_values) AS map<string, string>),
        (name, before, after) -> struct(before AS old_value, after AS new_value)),
    (name, pair) -> NOT pair.old_value <=> pair.new_value)"""


def build_entries(changes: DataFrame, table_name: str, key: str) -> DataFrame:
    """Convert one table's changes to log entries, with any rejection reason in ``fault``.

    record_id is the integer in column ``key`` of the new row, or of the old row for a DELETE.
    A missing user or timestamp defaults to the session's current user or time.
    """
    if {"old_row", "new_row"} <= set(changes.columns):
        old_col = "old_row"
        new_col = "new_row"
        is_inferred = F.lit(False)
    else:
        metadata_cols = [
            name for name in changes.columns if name in (*STAMP_COLUMNS, "op")
        ]
        data_cols = [
            quoted_col(name) for name in changes.columns if name not in metadata_cols
        ]
        changes = changes.select(*metadata_cols, F.struct(*data_cols).alias("own_row"))
        old_col = "own_row"
        new_col = "own_row"
        is_inferred = F.col("op") == "UPDATE"

    def serialize_row(row_col: str) -> Column:
        return struct_to_json(
            _format_timestamps(F.col(row_col), changes.schema[row_col].dataType)
        )

    null_user = F.lit(None).cast("string")
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    is_delete = F.col("op") == "DELETE"
    record_id = F.when(is_delete, F.col(old_col)[key]).otherwise(F.col(new_col)[key])
    entries = with_defaults(
        changes, actor=null_user, db_user=null_user, changed_at=null_timestamp
    ).select(
        F.lit(table_name).cast("string").alias("table_name"),
        record_id.cast("string").try_cast("long").alias("record_id"),
        F.col("seq").cast("long"),
        "op",
        F.when((F.col("op") != "INSERT") & ~is_inferred, serialize_row(old_col)).alias(
            "old_values"
        ),
        F.when(~is_delete.eqNullSafe(True), serialize_row(new_col)).alias("new_values"),
        F.coalesce(acting_user(), F.current_user()).alias("actor"),
        F.expr(
            "coalesce(CAST(changed_at AS timestamp_ntz), localtimestamp()) AS changed_at"
        ),
        is_inferred.alias("old_is_inferred"),
    )
    return entries.withColumn("fault", F.expr(_REJECTION_REASON))


def get_log_upserts(incoming: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Return the rows to upsert into ``log`` for :func:`build_entries` output, with changed_fields.

    Invalid, duplicate and already logged entries are skipped. An UPDATE without an old row takes it
    from the new row of the record's previous change, regardless of when that was logged. A
    late-arriving change therefore also corrects the logged UPDATE that follows it.
    """
    rows = incoming.filter("fault IS NULL").drop("fault")
    if log is not None:
        existing = _get_adjacent_log_rows(log.select(*rows.columns), rows)
        new_entries = lookup(rows, existing.select(*ENTRY_KEY), ENTRY_KEY, "left_anti")
        rows = union_by_name(
            [new_entries.distinct(), existing.withColumn("is_logged", F.lit(True))]
        )
    else:
        rows = rows.distinct().withColumn("is_logged", F.lit(None).cast("boolean"))
    rows, n_rows, any_inferred = pin_measured(
        rows, "count(*)", "bool_or(old_is_inferred)"
    )
    old_values = F.col("old_values")
    if any_inferred:
        timeline = Timeline(rows, RECORD_KEY, "seq", n_rows)
        rows = timeline.scan(rows, previous=last_before(F.struct("new_values")))
        old_values = F.expr("IF(old_is_inferred, previous.new_values, old_values)")
    upserts = rows.filter(
        F.isnull("is_logged") | ~old_values.eqNullSafe(F.col("old_values"))
    )
    upserts = upserts.withColumn("old_values", old_values).drop("previous", "is_logged")
    return upserts.withColumn("changed_fields", changed_fields())


def changed_fields() -> Column:
    """Return the fields that differ between old_values and new_values, in table column order.

    The result is null if either side is null.
    """
    ordered_fields = (
        "concat(json_object_keys(new_values), json_object_keys(old_values))"
    )
    differing_fields = f"array_intersect({ordered_fields}, map_keys({_FIELD_DIFFS}))"
    return F.expr(f"IF(old_values = new_values, array(), {differing_fields})")


def field_changes(log: DataFrame) -> DataFrame:
    """Return one row per update and changed field, with the old and new values as strings.

    Accepts any log with old_values and new_values, including the hierarchy log.
    """
    fields = log.selectExpr("*", f"explode_outer({_FIELD_DIFFS}) AS (field_name, pair)")
    output_cols = [*ENTRY_KEY, "field_name", "pair.*", "actor", "changed_at"]
    return fields.filter("field_name IS NOT NULL").select(*output_cols)


def _get_adjacent_log_rows(log: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each affected record's log rows from its earliest incoming seq on, plus one before."""
    earliest = incoming.groupBy(*RECORD_KEY).agg(F.min("seq").alias("earliest"))
    affected = lookup(log, earliest, RECORD_KEY, "inner")
    predecessors = first_per_key(
        affected.filter("seq < earliest"), RECORD_KEY, ["-seq"]
    )
    return union_by_name([affected.filter("seq >= earliest"), predecessors]).drop(
        "earliest"
    )


def _format_timestamps(value: Column, data_type: DataType) -> Column:
    """Recursively format timestamps as full-precision ISO 8601 strings without trailing zeros."""
    if "timestamp" not in data_type.simpleString():
        return value
    if isinstance(data_type, StructType):
        fields = (
            _format_timestamps(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda x: _format_timestamps(x, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, v: _format_timestamps(v, data_type.valueType)
        )
    text = F.replace(value.cast("string"), F.lit(" "), F.lit("T"))
    return (
        F.concat(text, F.date_format(value, "xxx"))
        if data_type == TimestampType()
        else text
    )
