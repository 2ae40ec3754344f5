"""The little of the XLSX file format that tasks need in order to pack and unpack sheets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.sax.saxutils import escape

from tillhouse.sinks.archives import compress, write_archive

# The format's limits: rows in a sheet, the header included, and the width of a column in characters.
SHEET_ROWS, _WIDEST_COLUMN = 1_048_576, 255

SHEET_FOLDER = "xl/worksheets/"
ROW_START, ROW_END = "<row>", "</row>"
CELL_START, _HEADER_START = (
    f'<c s="{style}" t="inlineStr"><is><t xml:space="preserve">' for style in (1, 2)
)
CELL_END = "</t></is></c>"
EMPTY_CELL = '<c s="1"/>'

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Cells are text (format 49) with thin borders; the header is also bold on light green.
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
    '<font><b/><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="3"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
    '<fill><patternFill patternType="solid"><fgColor rgb="FF90EE90"/></patternFill></fill></fills>'
    '<borders count="2"><border/><border><left style="thin"/><right style="thin"/><top style="thin"/>'
    '<bottom style="thin"/></border></borders><cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3"><xf/>'
    '<xf numFmtId="49" borderId="1" applyNumberFormat="1" applyBorder="1"/>'
    '<xf numFmtId="49" fontId="1" fillId="2" borderId="1" applyFont="1" applyFill="1" applyBorder="1"/>'
    "</cellXfs></styleSheet>"
)


def write_workbook(
    stream: BinaryIO, columns: list[str], chunks: Iterable[dict], sheet_rows: int
) -> int:
    """Write chunks, which also carry their number of ``rows`` and longest ``lengths``. Returns the number of rows."""
    rows_by_sheet = []

    def members() -> Iterator[tuple[str, list[dict]]]:
        closing = compress("</sheetData></worksheet>", last=True)
        for number, body in enumerate(_split_into_sheets(chunks, sheet_rows - 1), 1):
            rows_by_sheet.append(sum(chunk["rows"] for chunk in body))
            yield f"{SHEET_FOLDER}sheet{number}.xml", [
                _opening(columns, body),
                *body,
                closing,
            ]
        for name, text in _build_static_parts(range(1, len(rows_by_sheet) + 1)).items():
            yield name, [compress(_XML_DECLARATION + text, last=True)]

    write_archive(stream, members())
    return sum(rows_by_sheet)


def iter_row_blocks(sheet: BinaryIO) -> Iterator[str]:
    """A sheet's XML in pieces of about a megabyte that end where a row ends."""
    rest = b""
    while more := sheet.read(2**20):
        rows, row_end, rest = (rest + more).rpartition(ROW_END.encode())
        yield (rows + row_end).decode()


def _split_into_sheets(chunks: Iterable[dict], most_rows: int) -> Iterator[list[dict]]:
    sheet, rows = [], 0
    for chunk in chunks:
        if rows + chunk["rows"] > most_rows:
            yield sheet
            sheet, rows = [], 0
        sheet.append(chunk)
        rows += chunk["rows"]
    yield sheet


def _opening(columns: list[str], body: list[dict]) -> dict:
    longest = map(max, map(len, columns), *(chunk["lengths"] for chunk in body))
    widths = (min(length + 2, _WIDEST_COLUMN) for length in longest)
    layout = "".join(
        f'<col min="{n}" max="{n}" width="{w}" customWidth="1"/>'
        for n, w in enumerate(widths, 1)
    )
    header = (
        ROW_START
        + "".join(_HEADER_START + escape(name) + CELL_END for name in columns)
        + ROW_END
    )
    return compress(
        f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><cols>{layout}</cols><sheetData>{header}'
    )


def _build_static_parts(numbers: range) -> dict[str, str]:
    types = {
        "workbook": "sheet.main",
        "styles": "styles",
        **{f"worksheets/sheet{n}": "worksheet" for n in numbers},
    }
    overrides = "".join(
        f'<Override PartName="/xl/{p}.xml" ContentType="{_CONTENT_TYPE_PREFIX}.{t}+xml"/>'
        for p, t in types.items()
    )
    sheets = "".join(
        f'<sheet name="Sheet{n}" sheetId="{n}" r:id="rId{n}"/>' for n in numbers
    )
    links = [
        *(("worksheet", f"worksheets/sheet{n}.xml") for n in numbers),
        ("styles", "styles.xml"),
    ]
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
            f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(links),
        "xl/styles.xml": _STYLES_XML,
    }


def _build_relationships_xml(links: list[tuple[str, str]]) -> str:
    items = (
        f'<Relationship Id="rId{n}" Type="{_OFFICE_RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
        for n, (k, t) in enumerate(links, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(items)}</Relationships>'
