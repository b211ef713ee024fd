"""Build XLSX test files in the format variants that spreadsheet programs produce."""

from __future__ import annotations

import io
from collections.abc import Sequence
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


class RawCell(str):
    """Raw XML following the cell reference, for cases ``build_workbook`` does not generate."""


def _links(**targets: tuple[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{relationships}</Relationships>'


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def build_workbook(
    rows: Sequence[Sequence],
    use_shared_strings: bool = True,
    use_rich_text: bool = False,
    dates_from_1904: bool = False,
    include_refs: bool = True,
) -> bytes:
    """Build an XLSX workbook with ``rows`` in its first sheet.

    The second sheet holds unrelated content and is stored before the first in the archive.
    """
    shared_strings: list[str] = []

    def render_text(value: str) -> str:
        if use_rich_text:
            halves = value[: len(value) // 2], value[len(value) // 2 :]
            runs = "".join(
                f'<r><t xml:space="preserve">{escape(half)}</t></r>' for half in halves
            )
            return f'{runs}<rPh sb="0" eb="1"><t>hint</t></rPh>'
        return f'<t xml:space="preserve">{escape(value)}</t>'

    def render_cell(value, cell_ref: str) -> str:
        tag_start = f'<c r="{cell_ref}"' if include_refs else "<c"
        if value is None:
            return "" if include_refs else "<c/>"
        if isinstance(value, RawCell):
            return f"{tag_start} {value}</c>"
        if not isinstance(value, str):
            return f"{tag_start}><v>{value}</v></c>"
        if not use_shared_strings:
            return f'{tag_start} t="inlineStr"><is>{render_text(value)}</is></c>'
        shared_strings.append(f"<si>{render_text(value)}</si>")
        return f'{tag_start} t="s"><v>{len(shared_strings) - 1}</v></c>'

    data_rows_xml = "".join(
        (f'<row r="{row_number}">' if include_refs else "<row>")
        + "".join(
            render_cell(value, f"{_column_letters(index)}{row_number}")
            for index, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
        if row or not include_refs
    )
    other_rows_xml = '<row r="1"><c r="A1"><v>1</v></c></row>'
    parts = {
        "_rels/.rels": _links(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{int(dates_from_1904)}"/><sheets>'
            '<sheet name="Data" sheetId="2" r:id="data"/>'
            '<sheet name="Other" sheetId="1" r:id="other"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            other=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    for name, content in [("sheet1", other_rows_xml), ("sheet2", data_rows_xml)]:
        sheet = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'
        parts[f"xl/worksheets/{name}.xml"] = sheet
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()
