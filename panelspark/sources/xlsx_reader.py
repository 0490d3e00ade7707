"""Decoding .xlsx workbooks into positional cell rows, run per file on executors.

An .xlsx file is a zip of XML parts. Rows keep the row number written in the sheet XML (blank
rows are simply absent), cells keep their column letters, shared and inline strings are
resolved, numbers are plain decimals without a trailing '.0', date-styled numbers become ISO text and error cells
are empty. Only the standard library is used, so executors need nothing beyond Python.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import cache

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
_REL_ID = "{%s}id" % _NS["r"]
# Built-in number formats that display dates (ECMA-376 numFmtId 14-22 and 45-47).
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


@cache
def column_index(letters: str) -> int:
    """Zero-based column index of column letters ('A' is 0, 'AA' is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """The text of a cell or shared string, without the phonetic hints (rPh) beside it."""
    if elem.tag == _M + "t":
        return elem.text or ""
    return "".join(_text_of(part) for part in elem if part.tag != _M + "rPh")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall(_M + "si")]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell formats (s attribute) that display dates."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iter(_M + "numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = ("y" in code or "d" in code) and "h" not in code[:1]
    xfs = root.find(_M + "cellXfs")
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(_M + "xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                out.add(i)
    return out


def _number_text(v: str, is_date: bool) -> str:
    x = float(v)
    if is_date:
        moment = _EXCEL_EPOCH + dt.timedelta(days=x)
        if moment.time() == dt.time(0):
            return moment.date().isoformat()
        return moment.isoformat(sep=" ", timespec="seconds")
    if x.is_integer() and abs(x) < 1e15:
        return str(int(x))
    return format(Decimal(repr(x)), "f")


def _sheet_targets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for sheet in wb.iter(_M + "sheet"):
        t = target[sheet.get(_REL_ID)]
        t = t.lstrip("/") if t.startswith("/") else "xl/" + t
        out.append((sheet.get("name"), t))
    return out


def read_workbook(data: bytes, wanted: Callable[[str, int], bool] = lambda sheet, pos: True) -> Iterator[tuple[str, int, int, list]]:
    """Yield (sheet, sheet_pos, row, cells) for each stored row holding at least one cell.

    Sheets for which ``wanted`` is false are not parsed.

    ``cells`` lists texts by column position with None where nothing is stored; trailing
    empty positions are removed. Raises ``zipfile.BadZipFile`` or ``KeyError`` for files that
    are not workbooks.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        for pos, (name, part) in enumerate(_sheet_targets(z)):
            if not wanted(name, pos):
                continue
            next_row = 0
            with z.open(part) as fh:
                for _, elem in ET.iterparse(fh):
                    if elem.tag != _M + "row":
                        continue
                    r = elem.get("r")
                    row = int(r) - 1 if r else next_row
                    next_row = row + 1
                    values: dict[int, str] = {}
                    next_col = 0
                    for c in elem.findall(_M + "c"):
                        ref = c.get("r")
                        col = column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
                        next_col = col + 1
                        text = _cell_text(c, strings, dates)
                        if text is not None:
                            values[col] = text
                    elem.clear()
                    if values:
                        width = max(values) + 1
                        yield name, pos, row, [values.get(i) for i in range(width)]


def _cell_text(c, strings: list[str], dates: set[int]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(_M + "is")
        return _text_of(node) if node is not None else None
    v = c.find(_M + "v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "d"):
        return v.text
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    if kind == "e":
        return None
    style = c.get("s")
    return _number_text(v.text, style is not None and int(style) in dates)
