"""Column expressions for lexing and parsing SQL load scripts.

A statement is a sequence of *fragments*. A fragment ends after ``)``, ``;`` or VALUES, after the
line that introduces COPY data, or after a COPY record; never inside quotes or comments. Each tuple
and each record is therefore a single fragment::

    INSERT INTO t (a, b) | VALUES | (1, 'x') | , (2, 'y') | ;
    COPY t (a, b) | FROM STDIN WITH CSV HEADER; | a,b | 1,x | \\.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMENT = r"--[^\n]*+\n|/\*(?:[^*]++|\*(?!/))*+\*/"
_SPACE_OR_COMMENTS = rf"(?:\s++|{_COMMENT})*+"
_DOLLAR_QUOTE_TAG = r"\$(?:[a-z_]\w*+)?+\$"
_QUOTED = rf"""'[^']*+'|"[^"]*+"|{_DOLLAR_QUOTE_TAG}(?:[^$]++|(?!{_DOLLAR_QUOTE_TAG})\$)*+{_DOLLAR_QUOTE_TAG}"""
_STDIN = r"\bFROM[ \t]++STDIN\b"
_VALUES = r"\bVALUES\b"
_PLAIN = rf"""[^'"$/;)fv-]++|(?!--|/\*|{_DOLLAR_QUOTE_TAG}|{_STDIN}|{_VALUES})[$/fv-]"""
_TEXT = f"(?:{_PLAIN}|{_QUOTED}|{_COMMENT})*+"
_CLAUSES = rf"{_TEXT}(?:(?:\)|{_VALUES}){_TEXT})*+"

_LINE_END = r"[ \t\r]*+\n?+"
_DATA_START = rf"{_STDIN}[^;]*+;{_LINE_END}"
_DATA_END = r"\\\.\r?\n"
_FIELDS = r'(?:[^"\n]++|"[^"]*+")*+'
_RECORDS = rf"(?:(?!{_DATA_END}){_FIELDS}\n)*+"
_STATEMENT_END = f";|{_DATA_START}{_RECORDS}{_DATA_END}"
_FRAGMENTS = rf"(?:{_TEXT}(?:\)|{_VALUES}|{_STATEMENT_END}))*+"

_IDENTIFIER = r'(?:"[^"]*+")++|[\p{L}_][\p{L}\p{N}_]*+'
_STATEMENT_HEADER = (
    rf"\A{_SPACE_OR_COMMENTS}(?:INSERT{_SPACE_OR_COMMENTS}INTO|COPY){_SPACE_OR_COMMENTS}(?:(?:{_IDENTIFIER})\.)*+({_IDENTIFIER}){_SPACE_OR_COMMENTS}"
    rf"(?:(\({_SPACE_OR_COMMENTS}(?:{_IDENTIFIER}){_SPACE_OR_COMMENTS}(?:,{_SPACE_OR_COMMENTS}(?:{_IDENTIFIER}){_SPACE_OR_COMMENTS})*+)\){_SPACE_OR_COMMENTS})?+"
    rf"(?:{_VALUES}|{_STDIN}\s*+(?:WITH\s*+)?+(?:CSV|\(\s*+FORMAT\s++CSV)[\s,]*+"
    r"(HEADER(?:\s++TRUE)?+)?+[\s)]*+;)"
)
_LITERAL = r"(?:'[^']*+')++|NULL|DEFAULT|TRUE|FALSE|[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+"
_TUPLE = rf"{_SPACE_OR_COMMENTS}\({_SPACE_OR_COMMENTS}(?:{_LITERAL}){_SPACE_OR_COMMENTS}(?:,{_SPACE_OR_COMMENTS}(?:{_LITERAL}){_SPACE_OR_COMMENTS})*+\)"
_CSV_FIELD = r'(?:"[^"]*+")++|[^",\r\n]*+'

# Possible lexer states after a line feed or comma. Maps the marker computed in get_end_state to a
# prefix that puts the lexer in that state. The last three states are inside COPY data.
_STATES = {
    "": "",
    "'": "'",
    '"': '"',
    "-": "-- ",
    "/": "/* ",
    "$": "$$ ",
    "F": "FROM STDIN ",
    "F;\n": "FROM STDIN;\n",
    "F;": "FROM STDIN;\n,",
    'F;"': 'FROM STDIN;\n"',
}
FIRST_DATA_STATE = list(_STATES).index("F;\n")


def state_transitions(block: Column) -> Column:
    """Return the lexer state at the end of a block for each possible start state."""
    data_pattern = rf"(;){_LINE_END}{_RECORDS}{_FIELDS}(?:\z(?<=(\n)))?+"
    end_state_pattern = _flags(
        rf"\A{_FRAGMENTS}{_TEXT}(?:(F)[^;]*+(?:{data_pattern})?+)?+(.?+).*+"
    )

    def get_end_state(prefix: Column) -> Column:
        marker = F.upper(
            F.regexp_replace(
                F.concat(prefix, block), end_state_pattern, F.lit("$1$2$3$4")
            )
        )
        return (F.array_position(F.lit(list(_STATES)), marker) - 1).cast("int")

    return F.transform(F.lit(list(_STATES.values())), get_end_state)


def prepend_state_prefix(block: Column, state: Column) -> Column:
    """Prepend the prefix that puts the lexer in the block's start state."""
    return F.concat(F.get(F.lit(list(_STATES.values())), state), block)


def trailing_fragment(text: Column) -> Column:
    """Return the text after the last complete fragment."""
    complete_pattern = _flags(rf"\A{_FRAGMENTS}(?:{_TEXT}{_DATA_START}{_RECORDS})?+")
    return F.regexp_replace(text, complete_pattern, F.lit(""))


def split_statements(text: Column) -> Column:
    """Split text into statements; the last may be incomplete. Comment-only text yields none."""
    return _extract_all(
        text, rf"\G(?!{_SPACE_OR_COMMENTS}\z){_CLAUSES}(?:{_STATEMENT_END}|.*+)"
    )


def is_complete_statement(statement: Column) -> Column:
    return _full_match(statement, f"{_CLAUSES}(?:{_STATEMENT_END})")


def strip_copy_data(statement: Column) -> Column:
    """Remove inline COPY data from a statement."""
    return _extract_group(statement, rf"\A{_CLAUSES}(?:{_DATA_START}|.*+)", 0)


def split_sql_fragments(sql: Column) -> Column:
    return _extract_all(sql, rf"(?!\z){_TEXT}(?:[;)]|{_VALUES}|{_DATA_START}|.*+)")


def split_data_fragments(copy_data: Column) -> Column:
    return _extract_all(copy_data, rf"(?!\z){_FIELDS}(?:\n|.*+)")


def statement_preview(statement_start: Column) -> Column:
    """Format the start of a statement as a single line without leading comments."""
    uncommented = F.regexp_replace(
        statement_start, _flags(rf"\A{_SPACE_OR_COMMENTS}"), F.lit("")
    )
    return F.trim(F.regexp_replace(uncommented, r"\s++", " "))


def is_load_statement(statement_start: Column) -> Column:
    """Check whether a statement's first two fragments introduce inline rows, even if malformed."""
    insert_pattern = r"INSERT\b(?!.*\b(?:SELECT|WITH)\b)"
    return F.rlike(
        statement_start,
        _flags(
            rf"\A{_SPACE_OR_COMMENTS}(?:{insert_pattern}|COPY\b.*\bSTDIN\b)|{_STATEMENT_HEADER}"
        ),
    )


def parse_statement_header(statement_start: Column) -> dict[str, Column]:
    """Parse the target table, column list and CSV header flag. The target is null on failure."""
    column_names = _extract_all(
        _extract_group(statement_start, _STATEMENT_HEADER, 2),
        rf"\G{_SPACE_OR_COMMENTS}[(,]{_SPACE_OR_COMMENTS}({_IDENTIFIER})",
        1,
    )
    return {
        "target": _normalize_identifier(
            F.nullif(_extract_group(statement_start, _STATEMENT_HEADER, 1), F.lit(""))
        ),
        "listed": F.transform(column_names, _normalize_identifier),
        "has_header": _extract_group(statement_start, _STATEMENT_HEADER, 3) != "",
    }


def is_terminator_only(fragment: Column) -> Column:
    """Check whether a fragment contains only a statement terminator."""
    return _full_match(fragment, f"{_SPACE_OR_COMMENTS};|{_DATA_END}")


def parse_tuple_values(fragment: Column, is_first: Column, default: Column) -> Column:
    """Parse a tuple of literals into strings; null for other input or a missing or extra comma."""

    def parse_literal(literal: Column) -> Column:
        first_char = F.upper(F.left(literal, F.lit(1)))
        return F.when(first_char == "D", default).when(
            first_char != "N", _unquote(literal, "'")
        )

    is_tuple = F.when(is_first, _full_match(fragment, _TUPLE)).otherwise(
        _full_match(fragment, f"{_SPACE_OR_COMMENTS},{_TUPLE}")
    )
    literals = _extract_all(
        fragment,
        rf"\G(?:{_SPACE_OR_COMMENTS}[(,])++{_SPACE_OR_COMMENTS}({_LITERAL})",
        1,
    )
    return F.when(is_tuple, F.transform(literals, parse_literal))


def parse_csv_record(fragment: Column) -> Column:
    """Parse a CSV record into fields; null if malformed. Unquoted empty fields become null."""
    fields = _extract_all(fragment, rf"\G({_CSV_FIELD})(?:,|\r?\n)", 1)
    values = F.transform(
        fields, lambda field: F.when(field != "", _unquote(field, '"'))
    )
    return F.when(
        _full_match(fragment, rf"(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\r?\n"), values
    )


def _normalize_identifier(name: Column) -> Column:
    return F.when(name.startswith('"'), _unquote(name, '"')).otherwise(F.lower(name))


def _unquote(text: Column, quote_char: str) -> Column:
    unquoted = F.replace(
        F.substring(text, 2, F.length(text) - 2),
        F.lit(quote_char * 2),
        F.lit(quote_char),
    )
    return F.when(text.startswith(quote_char), unquoted).otherwise(text)


def _flags(pattern: str) -> Column:
    return F.lit(f"(?is){pattern}")


def _full_match(text: Column, pattern: str) -> Column:
    return F.rlike(text, _flags(rf"\A(?:{pattern})\z"))


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, _flags(pattern), group)


def _extract_group(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, f"(?is){pattern}", group)
