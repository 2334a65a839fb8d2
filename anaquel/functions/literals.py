"""Value formatting and parsing for SQL scripts and bulk COPY CSV records."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def sql_name(name: str) -> str:
    """Quote each part of a dotted identifier unless it is plain lowercase or already quoted."""
    parts = re.findall(r'(?:"[^"]*")+(?=\.|$)|[^.]+', name)
    is_plain_or_quoted = re.compile(r'[a-z_][a-z0-9_]*|(?:"[^"]*")+').fullmatch
    return ".".join(
        p if is_plain_or_quoted(p) else '"' + p.replace('"', '""') + '"' for p in parts
    )


def to_sql_literal(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def format_value(value: Column, kind: DataType, keep_time: bool = True) -> Column:
    """Format a value as a string a database can parse; null for null and NaN."""
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        if not keep_time:
            return value.cast("date").cast("string")
        # Avoid date_format: it applies the session time zone and shifts times at DST transitions.
        fractional_seconds = F.right(
            F.date_part(F.lit("SECOND"), value).cast("string"), F.lit(7)
        )
        return F.concat(
            F.substring_index(value.cast("string"), ".", 1), fractional_seconds
        )
    if isinstance(kind, (FloatType, DoubleType)):
        return F.when(~F.isnan(value), value.cast("string"))
    if isinstance(kind, BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(kind, BinaryType):
        return F.concat(F.lit("\\x"), F.hex(value))
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    return value.cast("string")


def parse_value(text: Column, kind: DataType) -> Column:
    """Parse a string produced by :func:`format_value`; null if it is invalid for the type."""
    if isinstance(kind, BinaryType):
        return F.when(text.startswith("\\x"), F.try_to_binary(F.substr(text, F.lit(3))))
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.try_parse_json(text).try_cast(kind)
    return text.try_cast(kind)


def sql_literal(
    value: Column, kind: DataType, keep_time: bool = True, bare_integers: bool = False
) -> Column:
    """Format a value as ``NULL`` or a quoted SQL literal; ``bare_integers`` leaves integers unquoted."""
    text = format_value(value, kind, keep_time)
    if not (bare_integers and isinstance(kind, IntegralType)):
        text = _quote(text, "'")
    return F.coalesce(text, F.lit("NULL"))


def csv_field(value: Column, kind: DataType) -> Column:
    """Format a CSV field: blank for null, quoted if empty or containing a comma, quote or newline."""
    text = format_value(value, kind)
    if not isinstance(kind, (NumericType, DateType, TimestampType, TimestampNTZType)):
        text = F.when(
            (text == "") | text.rlike('[,"\r\n]'), _quote(text, '"')
        ).otherwise(text)
    return F.coalesce(text, F.lit(""))


def _quote(text: Column, quote_char: str) -> Column:
    quote_lit = F.lit(quote_char)
    return F.concat(
        quote_lit, F.replace(text, quote_lit, F.lit(quote_char * 2)), quote_lit
    )
