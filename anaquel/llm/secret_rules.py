"""Regex rules for detecting high-confidence secrets and candidate secrets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Rule:
    """Finds leftmost non-overlapping matches whose capture ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def find(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield (row, match) pairs in order. A linear-time prefilter skips texts with no match."""
        regex = re.compile(self.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).to_pylist():
            for match in regex.finditer(texts[row].as_py()):
                if match.end(self.group) - match.start(self.group) >= self.min_length:
                    yield row, match


_ASSIGNMENT = r"""["']? *[:=] *["']?"""

HIGH_CONFIDENCE_RULES = (
    Rule(
        "assign",
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([a-z0-9+/_.=-]+)",
        2,
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

_PASSWORD = "password|passwd|passphrase|pwd"
_SECRET_ASSIGNMENT = (
    rf"""(?i)({_PASSWORD}|pass|secret|token|key|credentials?)["']? *[:=]>? *"""
)
_PEM_MARKER_SUFFIX = "PRIVATE KEY( BLOCK)?-----"

# A private key is identified by its PEM header. A truncated key matches through its last Base64 line.
PRIVATE_KEY_RULE = Rule(
    "pem",
    rf"-----BEGIN [A-Z0-9 ]{{0,20}}{_PEM_MARKER_SUFFIX}((-?[^-])*-----END [A-Z0-9 ]{{0,20}}{_PEM_MARKER_SUFFIX}"
    r"|((\s|\\[rn]){1,20}[A-Za-z0-9+/=]{16,})+(\r?\n[A-Za-z0-9+/=]+\r?(?m:$))?)",
)

# Match full values, including special characters. A high-confidence rule may match only a prefix.
WHOLE_VALUE_RULES = (
    Rule("value", rf'''{_SECRET_ASSIGNMENT}"((\\.|[^"\\\n])+)"''', 2, 6),
    Rule("value", rf"""{_SECRET_ASSIGNMENT}'((\\.|[^'\\\n])+)'""", 2, 6),
    Rule("value", rf"""(?i)({_PASSWORD}) *[:=] *([^\s"';]*[^\s"';,.)])""", 2, 6),
)

CANDIDATE_RULES = (
    Rule("url", r"://[\w.%-]+:([\w.%!$*+=-]+)@", 1, 6),
    Rule(
        "setting",
        rf"(?i)(key|pwd|pass|passphrase|auth|credentials?){_ASSIGNMENT}([\w+/.=-]+)",
        2,
        8,
    ),
    Rule("opaque", r"[\w+/-]{20,}(\.[\w-]{20,})*=*"),
)

# Filters out ordinary words and plain numbers, which never match this pattern.
MIXED_CHARS_PATTERN = re.compile(
    r"[A-Za-z][_+/-]?[0-9]|[0-9][_+/-]?[A-Za-z]|[a-z][A-Z]"
)
