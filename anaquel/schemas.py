"""Input table schemas. Codes are always strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_INT = IntegerType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()
_BYTES = BinaryType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _columns(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    return {prefix + field.name: field.dataType for field in schema}


CATALOG_LINE = _build_schema(
    kind=_TEXT,
    item_kind=_TEXT,
    group_code=_TEXT,
    group_name=_TEXT,
    class_code=_TEXT,
    class_name=_TEXT,
    family_code=_TEXT,
    family_name=_TEXT,
    item_no=_TEXT,
    item_name=_TEXT,
)

# Common schema for members of all three hierarchy levels: group, class and family.
MEMBER = _build_schema(
    id=_BIGINT,
    code=_TEXT,
    name=_TEXT,
    parent_id=_BIGINT,
    prefix=_TEXT,
    kind=_TEXT,
    item_kind=_TEXT,
    active=_FLAG,
)

# Location columns tracked in the history table.
LOCATION = _build_schema(
    location_id=_BIGINT,
    location_code=_TEXT,
    location_name=_TEXT,
    kind=_TEXT,
    area_id=_BIGINT,
    site_id=_BIGINT,
    cost_center_id=_BIGINT,
    location_type_id=_BIGINT,
    external_type=_TEXT,
    external_place=_TEXT,
    floor_no=_TEXT,
    label_text=_TEXT,
    status=_TEXT,
    owner_id=_BIGINT,
    modified_by=_BIGINT,
)

TABLES = {
    "source_files": _build_schema(
        file_name=_TEXT, received_at=_TIME, file_bytes=_BYTES
    ),
    "catalog_rows": _build_schema(row_no=_BIGINT, **_columns(CATALOG_LINE)),
    "request_rows": _build_schema(
        row_no=_BIGINT,
        request_id=_BIGINT,
        item_code=_TEXT,
        description=_TEXT,
        quantity=_INT,
    ),
    "item_group": _build_schema(
        group_id=_BIGINT,
        group_code=_TEXT,
        group_name=_TEXT,
        kind=_TEXT,
        item_kind=_TEXT,
        active=_FLAG,
    ),
    "item_class": _build_schema(
        class_id=_BIGINT,
        class_code=_TEXT,
        class_name=_TEXT,
        group_id=_BIGINT,
        active=_FLAG,
    ),
    "item_family": _build_schema(
        family_id=_BIGINT,
        family_code=_TEXT,
        family_name=_TEXT,
        class_id=_BIGINT,
        family_prefix=_TEXT,
        active=_FLAG,
    ),
    "item_master": _build_schema(
        item_id=_BIGINT,
        item_code=_TEXT,
        item_name=_TEXT,
        item_type=_TEXT,
        process=_TEXT,
        asset_kind=_TEXT,
        classification_id=_BIGINT,
        active=_INT,
        unit_id=_BIGINT,
        registered_by=_BIGINT,
        search_text=_TEXT,
        registered_at=_TIME,
        parent_item_id=_BIGINT,
        annulled_at=_TIME,
        annul_reason=_TEXT,
        annulled_by=_BIGINT,
        verified=_INT,
        provisional=_INT,
        family_id=_BIGINT,
    ),
    "item_history": _build_schema(
        item_id=_BIGINT,
        version_no=_BIGINT,
        item_code=_TEXT,
        item_name=_TEXT,
        asset_kind=_TEXT,
        modified_by=_BIGINT,
        registered_at=_TIME,
        verified=_INT,
    ),
    "assets": _build_schema(
        asset_id=_BIGINT,
        item_id=_BIGINT,
        specific_item_id=_BIGINT,
        serial_no=_BIGINT,
        serial_ordinal=_BIGINT,
        status=_TEXT,
    ),
    "hierarchy_changes": _build_schema(
        seq=_BIGINT,
        table_name=_TEXT,
        op=_TEXT,
        changed_at=_TIME,
        actor=_TEXT,
        db_user=_TEXT,
        **_columns(MEMBER, "old_"),
        **_columns(MEMBER, "new_"),
    ),
    # seq is only set on versions from the change feed; it is read as null from older files.
    "location_history": _build_schema(
        seq=_BIGINT, **_columns(LOCATION), valid_from=_TIME, valid_to=_TIME
    ),
    "location_changes": _build_schema(
        seq=_BIGINT, op=_TEXT, changed_at=_TIME, **_columns(LOCATION), modified_at=_TIME
    ),
}
