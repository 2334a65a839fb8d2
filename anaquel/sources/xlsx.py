"""Unpacks the first sheet of one workbook inside a task, with the standard library alone."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree

# What the archive and XML readers raise on a truncated, encrypted or otherwise damaged file.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_columns(
    content: bytes, headers: Sequence[str]
) -> tuple[str | None, list[tuple]]:
    """Read the columns that row 1 names by ``headers``, of which the first must be present.

    Returns the problem, if any, and otherwise (row number, text of each column) for later rows.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = _read_first_sheet(archive)
            number, titles = next(rows, (0, {}))
            place = {title: column for column, title in reversed(titles.items())}
            if number != 1 or headers[0] not in place:
                return f"no {headers[0]} column", []
            columns = [place.get(header) for header in headers]
            return None, [(number, *map(cells.get, columns)) for number, cells in rows]
    except _CORRUPT_WORKBOOK_ERRORS as error:
        return f"unreadable: {type(error).__name__}", []


def _read_first_sheet(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, str | None]]]:
    workbook = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook)
    tab = ElementTree.fromstring(archive.read(workbook)).findall("{*}sheets/{*}sheet")[
        0
    ]
    (link,) = (value for name, value in tab.items() if name.endswith("}id"))
    shared = []
    if "sharedStrings" in parts:
        shared = [
            _text(item)
            for item in _iter_elements(archive, parts["sharedStrings"], "si")
        ]
    number = 0
    for row in _iter_elements(archive, parts[link], "row"):
        number = int(row.get("r", number + 1))
        column = 0
        cells = {}
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cells[column] = _get_cell_text(cell, shared)
        yield number, cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The archive members that a part links to, both by link id and by kind of link."""
    folder, name = posixpath.split(part)
    parts = {}
    for link in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, link.attrib["Target"])
        ).lstrip("/")
        parts[link.attrib["Id"]] = parts[posixpath.basename(link.attrib["Type"])] = (
            target
        )
    return parts


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_column_number(address: str) -> int:
    letters = reversed(address.rstrip("0123456789"))
    return sum((ord(letter) - ord("A") + 1) * 26**i for i, letter in enumerate(letters))


def _get_cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if kind == "inlineStr":
        return "".join(map(_text, cell.iterfind("{*}is")))
    if not value or kind == "e":
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return str(value == "1")
    if kind == "n" and float(value).is_integer():
        return str(int(Decimal(value)))
    return value


def _text(item: ElementTree.Element) -> str:
    """Join the formatted pieces of a text, and decode its ``_x000D_`` style UTF-16 escapes."""
    pieces = item.findall("{*}t") + item.findall("{*}r/{*}t")
    text = "".join(piece.text or "" for piece in pieces)
    units = re.sub(r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
    return units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
