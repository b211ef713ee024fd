"""Parse the cells of a workbook's first sheet. This is the only Python code run on executors.

The module imports nothing from the package, so it can be serialized with the task.
"""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

# Exceptions that a corrupt archive or malformed XML can raise.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ParseError,
    LookupError,
    ValueError,
    ArithmeticError,
)


def read_sheet(content: bytes, names: Sequence[str]) -> list[dict]:
    """Return one record per row that has a value in any of the columns in ``names``.

    An invalid workbook produces a single record with the rejection ``reason`` instead. The XLSX
    format limits a sheet to about a million rows, which bounds the result size.
    """
    try:
        with ZipFile(io.BytesIO(content)) as book:
            sheet_path, strings, dates_from_1904 = _read_workbook_metadata(book)
            rows = _iter_rows(book, sheet_path, strings)
            header_row_no, header = next(rows, (None, {}))
            index_by_name = {
                cell["value"]: column for column, cell in reversed(header.items())
            }
            if header_row_no != 1 or not index_by_name.keys() >= set(names):
                return [{"reason": "header"}]
            projected_rows = (
                (row_no, [cells.get(index_by_name[name]) for name in names])
                for row_no, cells in rows
            )
            return [
                {"row_no": row_no, "cells": cells, "dates_from_1904": dates_from_1904}
                for row_no, cells in projected_rows
                if any(cells)
            ]
    except _CORRUPT_FILE_ERRORS:
        return [{"reason": "unreadable"}]


def _read_workbook_metadata(book: ZipFile) -> tuple[str, list[str], bool]:
    """Return the first sheet's path, the shared strings, and whether the 1904 date system is used."""
    workbook_path = _links(book, "")["officeDocument"]
    workbook = fromstring(book.read(workbook_path))
    relationships = _links(book, workbook_path)
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    strings_path = relationships.get("sharedStrings")
    strings = (
        [_extract_text(item) for item in _iter_elements(book, strings_path, "si")]
        if strings_path
        else []
    )
    date1904_flags = {
        item.get("date1904") for item in workbook.findall("{*}workbookPr")
    }
    return relationships[rel_id], strings, bool(date1904_flags & {"1", "true"})


def _links(book: ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in fromstring(book.read(posixpath.join(folder, "_rels", f"{name}.rels"))):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target
    return relationships


def _iter_elements(book: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with book.open(part) as xml:
        for _, element in iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _iter_rows(
    book: ZipFile, sheet_path: str, strings: list[str]
) -> Iterator[tuple[int, dict]]:
    """Yield each row's number and its non-empty cells, keyed by column index.

    A row or cell without an explicit reference takes the next position.
    """
    row_no = 0
    for row in _iter_elements(book, sheet_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        for cell in row.iterfind("{*}c"):
            letters = reversed(cell.get("r", "").rstrip("0123456789"))
            explicit_column = sum(
                (int(letter, 36) - 9) * 26**i for i, letter in enumerate(letters)
            )
            column = explicit_column or column + 1
            if value := _parse_cell_value(cell, strings):
                cells[column] = {"value": value, "is_number": cell.get("t", "n") == "n"}
        yield row_no, cells


def _parse_cell_value(cell: Element, strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in cell.iterfind("{*}is"))
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return strings[int(raw_value)]
    if cell_type == "n" and float(raw_value).is_integer():
        return str(round(Decimal(raw_value)))
    return raw_value


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, decoding ``_xHHHH_`` escapes and skipping phonetic hints."""
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(node.text or "" for node in text_nodes)
    unescaped = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
