"""Item codes: group (2) + class (2) + family (4) + item (4) characters, always stored as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_NO_WIDTH = 4

# Unicode whitespace and the four information separators. Excludes zero-width spaces.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def family_prefix() -> Column:
    """Concatenate a catalog row's group, class and family codes; null if any is null."""
    return F.concat("group_code", "class_code", "family_code")


def item_code() -> Column:
    """Build a catalog row's full item code; null if any component is null."""
    return F.concat(family_prefix(), "item_no")


def item_label() -> Column:
    """Format a catalog row as ``code - name``; null if any component is null."""
    return F.concat(item_code(), F.lit(" - "), "item_name")


def code_prefix(code: Column | str, suffix_width: int = ITEM_NO_WIDTH) -> Column:
    """Remove the item number from a code; null if the code is shorter than ``suffix_width``."""
    prefix_length = F.length(code) - suffix_width
    return F.when(prefix_length >= 0, F.left(code, prefix_length))


def strip_code(code: Column | str) -> Column:
    """Strip leading and trailing whitespace from a user-entered code."""
    return F.regexp_replace(
        code, rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )
