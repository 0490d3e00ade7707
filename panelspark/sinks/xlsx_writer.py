"""Writing minimal .xlsx workbooks row by row: named sheets of text and number cells."""

from __future__ import annotations

import math
import os
import re
import uuid
import zipfile
from collections.abc import Iterable
from functools import cache
from xml.sax.saxutils import escape

# Excel's limit of rows per worksheet; one row is kept for the header.
MAX_SHEET_ROWS = 1_048_576
_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '{sheets}</Types>')
_SHEET_TYPE = ('<Override PartName="/xl/worksheets/sheet{n}.xml" ContentType="application/'
               'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
    'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets>{sheets}</sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{sheets}</Relationships>')
_SHEET_REL = ('<Relationship Id="rId{n}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
              'relationships/worksheet" Target="worksheets/sheet{n}.xml"/>')
_SHEET_XML_HEAD = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<sheetData>')


@cache
def column_letters(index: int) -> str:
    """Column letters of a zero-based column index (0 is 'A', 26 is 'AA')."""
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def _cell_xml(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not (isinstance(value, float) and not math.isfinite(value)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    text = escape(_ILLEGAL_XML.sub("", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


class WorkbookStream:
    """Writes a workbook row by row to a path or binary stream, so that memory holds one row."""

    def __init__(self, target):
        self._zip = zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED)
        self._names: list[str] = []
        self._part = None

    def begin_sheet(self, name: str) -> None:
        self._end_sheet()
        self._names.append(escape(_ILLEGAL_XML.sub("", name), {'"': "&quot;"}))
        self._part = self._zip.open(f"xl/worksheets/sheet{len(self._names)}.xml", "w")
        self._part.write(_SHEET_XML_HEAD.encode())

    def row(self, index: int, cells: Iterable) -> None:
        """One row of the sheet begun last; ``index`` counts from 0 and grows. None cells are not stored."""
        body = "".join(_cell_xml(f"{column_letters(i)}{index + 1}", v) for i, v in enumerate(cells))
        if body:
            self._part.write(f'<row r="{index + 1}">{body}</row>'.encode("utf-8", "replace"))

    def _end_sheet(self) -> None:
        if self._part is not None:
            self._part.write(b"</sheetData></worksheet>")
            self._part.close()

    def close(self) -> None:
        """Writes the parts that list the sheets."""
        self._end_sheet()
        numbers = range(1, len(self._names) + 1)
        self._zip.writestr("[Content_Types].xml", _CONTENT_TYPES.format(sheets="".join(_SHEET_TYPE.format(n=n) for n in numbers)))
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("xl/workbook.xml", _WORKBOOK.format(sheets="".join(
            f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>' for n, name in zip(numbers, self._names))))
        self._zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS.format(sheets="".join(_SHEET_REL.format(n=n) for n in numbers)))
        self._zip.close()


def write_workbook(path: str, sheets: list[tuple[str, Iterable[tuple[int, list]]]]) -> None:
    """Write ``sheets`` (name, rows) to a local ``path``; rows are (row index from 0, cell values).

    None cells are not stored. The file appears under its final name only when complete.
    """
    folder = os.path.dirname(path) or "."
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".{os.path.basename(path)}.{uuid.uuid4().hex}.tmp")
    try:
        book = WorkbookStream(tmp)
        for name, rows in sheets:
            book.begin_sheet(name)
            for index, cells in rows:
                book.row(index, cells)
        book.close()
        os.replace(tmp, path)
    finally:
        if os.path.exists(tmp):
            os.remove(tmp)
