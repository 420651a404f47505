"""Parse spreadsheet files on the executors, one file at a time.

Spark has no reader for XLSX or for the HTML tables that some exports save as `.xls`. This module
only converts bytes to rows of text; all business rules are applied downstream in Spark.
"""

from __future__ import annotations

import io
import math
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from profitloom.functions.python_rows import expand_rows, format_plain_decimal

SHEET_ROWS_SCHEMA = """path string, modified_at timestamp, error string, header map<int, string>,
    row_no bigint, cells map<int, string>"""

Sheet = dict[int, dict[int, str]]
"""Cell text keyed by zero-based row and column index."""

_XLS_MAGIC_BYTES = b"\xd0\xcf\x11\xe0"
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
    ArithmeticError,
    AssertionError,
)


def read_sheets(files_df: DataFrame) -> DataFrame:
    """Read the first sheet of each file, returning `header` and `cells` for each non-empty row.

    Both are sparse maps from column number to text, so empty cells in wide rows take no space.

    Every file also produces a row with `row_no` 0 and null `cells`. For an unreadable file, this
    is the only row and `error` holds the reason.
    """
    return expand_rows(
        files_df,
        ["path", "modified_at"],
        ["content"],
        _parse_sheet_rows,
        SHEET_ROWS_SCHEMA,
    )


def _parse_sheet_rows(content: bytes | None) -> Iterator[tuple]:
    try:
        if not content:
            raise ValueError("no content")
        if content.startswith(_XLS_MAGIC_BYTES):
            raise ValueError("old binary format; save the file as .xlsx")
        sheet = (
            _parse_xlsx_sheet(content)
            if content.startswith(b"PK")
            else _parse_html_sheet(content)
        )
        rows = {row_no: _get_non_empty_cells(cells) for row_no, cells in sheet.items()}
    except _CORRUPT_FILE_ERRORS as error:
        yield f"{type(error).__name__}: {error}", None, 0, None
        return
    header = rows.get(0, [])
    yield None, header, 0, None
    for row_no, cells in rows.items():
        if row_no > 0 and cells:
            yield None, header, row_no, cells


def _get_non_empty_cells(cells: dict[int, str]) -> list[tuple[int, str]]:
    non_empty_cells = sorted(
        (column + 1, text) for column, text in cells.items() if text
    )
    if any(column.bit_length() > 31 for column, _ in non_empty_cells):
        raise OverflowError("a column number does not fit an int")
    return non_empty_cells


def _parse_xlsx_sheet(content: bytes) -> Sheet:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_xml_part(target: str) -> ElementTree.Element:
        name = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        return ElementTree.fromstring(archive.read(name))

    relationships = {
        rel.get("Id"): rel.attrib for rel in read_xml_part("_rels/workbook.xml.rels")
    }
    first_sheet = read_xml_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    shared_strings = [
        _extract_rich_text(item)
        for rel in relationships.values()
        if rel["Type"].endswith("/sharedStrings")
        for item in read_xml_part(rel["Target"])
    ]
    sheet: Sheet = {}
    row_no = 0
    for row in read_xml_part(relationships[rel_id]["Target"]).iterfind(
        "{*}sheetData/{*}row"
    ):
        row_no = int(row.get("r", row_no + 1))
        cells = sheet.setdefault(row_no - 1, {})
        column = 0
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cells[column - 1] = _extract_cell_text(cell, shared_strings)
    return sheet


def _parse_column_number(cell_ref: str) -> int:
    column = 0
    for letter in cell_ref.rstrip("0123456789"):
        column = column * 26 + ord(letter) - ord("A") + 1
    return column


def _extract_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    namespace = cell.tag.removesuffix("c")
    if cell_type == "inlineStr":
        return "".join(map(_extract_rich_text, cell.findall(f"{namespace}is")))
    value = cell.findtext(f"{namespace}v")
    if not value:
        return ""
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    return format_plain_decimal(value) if cell_type == "n" else value


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic runs."""
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return "".join(node.text or "" for node in text_nodes)


def _parse_html_sheet(content: bytes) -> Sheet:
    parser = _FirstTableParser()
    parser.feed(content.decode("utf-8-sig"))
    if not parser.complete:
        raise ValueError("neither a workbook nor a complete HTML table")
    return parser.sheet


class _FirstTableParser(HTMLParser):
    """Parser for the first table in an HTML page. Nested tables are flattened into cell text.

    A cell with `rowspan` or `colspan` stores its text in the top-left position and leaves the other
    spanned positions empty.
    """

    def __init__(self) -> None:
        super().__init__()
        self.sheet: Sheet = {}
        self.complete = False
        self._depth = self._next_column = 0
        self._cells: dict[int, str] = {}
        self._column: int | None = None
        # Row spans from earlier rows: start column -> (exclusive end column, last row).
        self._covered: dict[int, tuple[int, float]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table" and not self.complete:
            self._depth += 1
        elif tag == "tr" and self._depth == 1:
            self._cells = self.sheet.setdefault(len(self.sheet), {})
            self._column, self._next_column = None, 0
        elif tag in ("td", "th") and self._depth == 1:
            self._start_cell(dict(attrs))

    def _start_cell(self, attributes: dict[str, str | None]) -> None:
        row, column = len(self.sheet), self._next_column
        while column in self._covered and self._covered[column][1] >= row:
            column = self._covered[column][0]
        spans = (
            (attributes.get(name) or "").strip() for name in ("colspan", "rowspan")
        )
        colspan, rowspan = (int(span) if span.isdecimal() else 1 for span in spans)
        self._column, self._next_column = column, column + max(colspan, 1)
        if rowspan != 1:
            self._covered[column] = self._next_column, row + (rowspan or math.inf) - 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("td", "th", "tr", "table") and self._depth == 1:
            self._column = None
        if tag in ("thead", "tbody", "tfoot") and self._depth == 1:
            self._covered.clear()
        if tag == "table" and self._depth:
            self._depth -= 1
            self.complete = not self._depth

    def handle_data(self, data: str) -> None:
        if self._column is not None:
            self._cells[self._column] = self._cells.get(self._column, "") + data
