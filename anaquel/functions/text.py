"""Text normalization and tokenization for names."""

from __future__ import annotations

import string
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALLOWED_CHARS = string.ascii_letters + string.digits + "_ "
# Within Latin-1, only the three fractions fold to more than one character.
_MAY_EXPAND = r"[^\x00-\xbb\xbf-\xff]"


def normalize_text(text: Column | str) -> Column:
    """Fold text to ASCII, remove punctuation and collapse whitespace; null becomes ''.

    ``'Nº ½  CAÑÓN, eq.nuevo'`` becomes ``'No 12 CANON eqnuevo'``. Folding applies Unicode NFKD
    and drops non-ASCII characters. Each character is folded independently, so this is implemented
    with lookup tables and runs entirely in the JVM.
    """
    folding_map = _build_folding_map()
    multi_char_map = {
        c: replacement for c, replacement in folding_map.items() if len(replacement) > 1
    }
    # Put deletions last: translate removes characters beyond the length of its replacement string.
    single_char_map = {
        c: replacement
        for length in (1, 0)
        for c, replacement in folding_map.items()
        if len(replacement) == length
    }
    expansions = F.str_to_map(
        F.lit(
            ",".join(f"{c}:{replacement}" for c, replacement in multi_char_map.items())
        )
    )
    expanded = F.aggregate(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_MAY_EXPAND), 0)),
        text,
        lambda acc, c: F.replace(
            acc, c, F.coalesce(F.try_element_at(expansions, c), c)
        ),
    )
    folded = F.translate(
        expanded, "".join(single_char_map), "".join(single_char_map.values())
    )
    ascii_text = F.regexp_replace(folded, r"\P{ASCII}+", "")
    return F.coalesce(F.trim(F.regexp_replace(ascii_text, "  +", " ")), F.lit(""))


def spaced_tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters and decimal digits, joined by single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", " ")))


def split_tokens(text: Column) -> Column:
    return F.split(text, " ")


@cache
def _build_folding_map() -> dict[str, str]:
    """Map characters to their normalized form, omitting unchanged and dropped non-ASCII ones."""
    folding_map = {}
    decomposable_chars = filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    )
    for character in (*map(chr, range(128)), *decomposable_chars):
        ascii_chars = filter(str.isascii, unicodedata.normalize("NFKD", character))
        replacement = "".join(
            " " if c.isspace() else c
            for c in ascii_chars
            if c.isspace() or c in _ALLOWED_CHARS
        )
        if replacement != character and (replacement or character.isascii()):
            folding_map[character] = replacement
    return folding_map
