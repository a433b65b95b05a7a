"""Decoding the first sheet of an .xlsx workbook into rows of text.

A workbook is a zip of XML parts. Only the standard library is used: the
sheet is parsed in parts, shared and inline strings are resolved,
sparse cells are placed by their reference, and numeric date-time cells of
chosen columns are rendered as 'yyyy-MM-dd HH:mm:ss' text. Rows that a sheet
leaves out because they are empty come back as empty rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from functools import lru_cache
from xml.parsers import expat
from xml.sax.saxutils import unescape

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
_CELL, _ROW, _VALUE, _TEXT = (f"{_NS['m']}}}{tag}" for tag in ("c", "row", "v", "t"))
_MAIN_SHEET = re.compile(rb'<worksheet[^>]* xmlns="%s"' % _NS["m"].encode())
_OTHER_ENCODING = re.compile(rb"""encoding=["'](?!utf-8["'])""", re.IGNORECASE)
# A row and its cells as most programs write them; the last group holds what is written otherwise.
_PLAIN_ROW = re.compile(rb'<row(?: r="([0-9]+)")?(?: (?!r=)[a-zA-Z0-9:]+="[^"<>/]*")*>')
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?(?: t="([a-zA-Z]+)")?'
    r'(?:/>|>(?:<v>([^<]*)</v>|<is><t(?: xml:space="preserve")?>([^<]*)</t></is>)?</c>)|(.+)', re.DOTALL)
_ROW_END = b"</row>"
_QUOTES = {"&quot;": '"', "&apos;": "'"}
_CELL_REF = re.compile(r"[A-Z]+[0-9]+$")
BYTES_AT_ONCE = 1 << 20
# Day zero of spreadsheet serial dates (1900 date system).
SERIAL_EPOCH = dt.datetime(1899, 12, 30)


@lru_cache(20_000)
def _column_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_M}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text_of(si) for si in root.findall("m:si", _NS)]


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


@lru_cache(100_000)
def serial_to_text(value: str) -> str | None:
    """Render a spreadsheet serial date-time as 'yyyy-MM-dd HH:mm:ss' (nearest second)."""
    try:
        days = float(value)
    except ValueError:
        return value
    moment = SERIAL_EPOCH + dt.timedelta(seconds=round(days * 86400))
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def plain_number(value: str) -> str:
    """A number cell as plain digits: '17850' for '17850', '17850.0' and '1.785E4'."""
    if value.isdecimal() or not re.search(r"[eE]|\.0+$", value):
        return value
    number = decimal.Decimal(value)
    return format(number.quantize(1) if number == number.to_integral_value() else number, "f")


class _SheetReader:
    """Collects the rows of a sheet from the events of an XML parser, each row as a list of texts."""

    def __init__(self, strings: list[str], date_columns: frozenset[str]):
        self.strings, self.date_columns = strings, date_columns
        self.ready: list[list] = []
        self.header: list[str] | None = None
        self.last = 0
        self.cells: dict[int, str | None] = {}
        self.numeric: set[int] = set()
        self.dates: frozenset[int] = frozenset()
        self.parser = expat.ParserCreate(namespace_separator="}")
        self.parser.buffer_text = True
        self.parser.StartElementHandler = self.start
        self.parser.EndElementHandler = self.end

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == _CELL:
            ref = attributes.get("r", "")
            letters = ref.rstrip("0123456789")
            self.column = _column_index(letters) if _CELL_REF.match(ref) else len(self.cells)
            self.kind = attributes.get("t", "n")
            self.value = ""
        elif tag == _VALUE or tag == _TEXT:
            self.pieces: list[str] = []
            self.parser.CharacterDataHandler = self.pieces.append
        elif tag == _ROW:
            self.number = attributes.get("r")

    def end(self, tag: str) -> None:
        if tag == _CELL:
            self.add(self.column, self.kind, self.value)
        elif tag == _TEXT:
            self.parser.CharacterDataHandler = None
            if self.kind == "inlineStr":
                self.value += "".join(self.pieces)
        elif tag == _VALUE:
            self.parser.CharacterDataHandler = None
            if self.kind != "inlineStr":
                self.value = "".join(self.pieces)
        elif tag == _ROW:
            self.end_row(self.number)

    def add(self, column: int, kind: str, value: str) -> None:
        if value and kind == "s":
            value = self.strings[int(value)]
        elif value and kind == "n":
            self.numeric.add(column)
            value = plain_number(value)
        self.cells[column] = value or None

    def read(self, text: bytes) -> None:
        """Take in the next part of the sheet: a whole row in the usual form is matched, all else is parsed."""
        row = _PLAIN_ROW.match(text)
        if row and b"&#" not in text and b"\r" not in text:
            cells = _PLAIN_CELL.findall(text[row.end():-len(_ROW_END)].decode())
            if not (cells and cells[-1][-1]):
                for letters, kind, value, inline, _ in cells:
                    value = inline if kind == "inlineStr" else value
                    self.add(_column_index(letters), kind or "n", unescape(value, _QUOTES) if "&" in value else value)
                self.end_row(row[1])
                return
        self.parser.Parse(text)

    def end_row(self, number: str | bytes | None) -> None:
        cells, number = self.cells, int(number or self.last + 1)
        values = [cells.get(i) for i in range(max(cells) + 1)] if cells else []
        if self.header is None:
            self.header = [v or "" for v in values]
            self.dates = frozenset(i for i, name in enumerate(self.header) if name in self.date_columns)
            self.ready.append(self.header)
        else:
            self.ready.extend([] for _ in range(number - self.last - 1))
            for i in self.dates & self.numeric:
                if values[i] is not None:
                    values[i] = serial_to_text(values[i])
            self.ready.append(values)
            number = max(number, self.last + 1)
        self.last = number
        self.cells, self.numeric = {}, set()


def first_sheet_rows(content: bytes, date_columns: frozenset[str] = frozenset()) -> Iterator[list]:
    """The rows of the first sheet, header first, while the sheet is being read; cells are text or None.

    Numeric cells in a column named in ``date_columns`` are taken as serial
    date-times; text cells there are kept as text.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        reader = _SheetReader(_shared_strings(zf), date_columns)
        with zf.open(_first_sheet_path(zf)) as sheet:
            rest = sheet.read(BYTES_AT_ONCE)
            start = rest.find(b"<row")
            usual = _MAIN_SHEET.search(rest, 0, max(start, 0)) and not _OTHER_ENCODING.search(rest, 0, start)
            if usual:
                reader.parser.Parse(rest[:start])
                rest = rest[start:]
            while rest:
                # Comments and the like may hold what looks like a row.
                usual = usual and b"<!" not in rest
                *rows, rest = rest.split(_ROW_END) if usual else (rest, b"")
                for row in rows:
                    reader.read(row + _ROW_END) if usual else reader.parser.Parse(row)
                yield from reader.ready
                reader.ready.clear()
                part = sheet.read(BYTES_AT_ONCE)
                if not part:
                    break
                rest += part
        reader.parser.Parse(rest, True)
        yield from reader.ready


def read_first_sheet(content: bytes, date_columns: frozenset[str] = frozenset()) -> tuple[list[str], list[list]]:
    """(header, rows) of the first sheet (see ``first_sheet_rows``)."""
    header, *rows = list(first_sheet_rows(content, date_columns)) or [[]]
    return header, rows
