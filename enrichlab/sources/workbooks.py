"""Spreadsheet (.xlsx) cells, read and written inside Spark tasks.

An .xlsx file is a zip of XML parts.  Only cell values are handled: the
first worksheet's cells placed by their reference (A1, B7...), shared and
inline strings, numbers rendered as text.  No styles or formulas.  Reading
runs per file in `mapInPandas`; writing runs per part of a request file in
`applyInPandas`, so neither passes rows through the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
MAX_SHEET_ROWS = 1_048_576
_REF = re.compile(r"([A-Z]+)(\d+)")


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    s = ""
    index += 1
    while index:
        index, r = divmod(index - 1, 26)
        s = chr(65 + r) + s
    return s


def _numeric_text(v: str) -> str:
    """A number as plain digits, without exponent or empty decimals (191.0 -> '191')."""
    try:
        text = format(Decimal(v.strip()), "f")
    except InvalidOperation:
        return v
    whole, _, decimals = text.partition(".")
    return text if decimals.strip("0") else whole


def _text_of(node) -> str:
    """The text of a shared or inline string: its own or that of its runs, without phonetic hints."""
    return "".join(t.text or "" for t in [*node.findall("{*}t"), *node.findall("{*}r/{*}t")])


def _first_sheet(z: zipfile.ZipFile) -> str:
    """Part name of the first worksheet in workbook order."""
    sheet = ET.fromstring(z.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
    targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
    target = targets[sheet.get(f"{{{REL_NS}}}id")].lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _cell_text(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        inline = c.find("{*}is")
        return None if inline is None else _text_of(inline)
    v = c.findtext("{*}v")
    if not v:
        return None
    if kind == "s":
        return shared[int(v)]
    return v if kind in ("str", "b", "e", "d") else _numeric_text(v)


def first_sheet_rows(data: bytes) -> list[tuple[int, dict[int, str]]]:
    """(row number, text by column index) for every row of the first sheet with a non-empty cell.

    Raises one of UNREADABLE when the file is no workbook or is damaged.
    """
    z = zipfile.ZipFile(io.BytesIO(data))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("{*}si")]
    rows, row_no = [], 0
    with z.open(_first_sheet(z)) as xml:
        for _, row in ET.iterparse(xml):
            if not row.tag.endswith("}row"):
                continue
            row_no = int(row.get("r", row_no + 1))
            cells, column = {}, -1
            for c in row.findall("{*}c"):
                ref = _REF.fullmatch(c.get("r", ""))
                column = column_index(ref.group(1)) if ref else column + 1
                text = _cell_text(c, shared)
                if text:
                    cells[column] = text
            if cells:
                rows.append((row_no, cells))
            row.clear()
    return rows


UNREADABLE = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, TypeError, AttributeError,
    NotImplementedError, RuntimeError,
)


def _columns_of(data: bytes, headers: list[str]) -> list[tuple] | None:
    """(row number, text under each header) of the data rows; None when a header is missing."""
    rows = first_sheet_rows(data)
    titles = rows[0][1] if rows and rows[0][0] == 1 else {}
    found = [min((c for c, title in titles.items() if title.lower() == h.lower()), default=None) for h in headers]
    if None in found:
        return None
    return [(row_no, *[cells.get(c) for c in found]) for row_no, cells in rows if row_no > 1]


def scan_workbooks(files: DataFrame, headers: dict[str, str], missing: str, mark_empty: bool = False) -> DataFrame:
    """The columns of the first sheet found by their headers in row 1, ignoring case.

    `files` has file_name, modified_at and content; `headers` maps each output
    column to its header.  One row per data row with any non-empty cell, `error`
    null.  A file that can't be read gives one row with error 'unreadable', one
    that lacks a header one with `missing`; no file stops the others.  With `mark_empty`,
    a file without data rows gives one row of nulls.
    """
    names = list(headers)
    columns = ["file_name", "modified_at", "row_no", *names, "error"]

    def read(batches):
        for pdf in batches:
            for name, time, content in zip(pdf["file_name"], pdf["modified_at"], pdf["content"]):
                blank = (None,) * (len(names) + 1)
                try:
                    rows = _columns_of(content, list(headers.values()))
                    found = [(*blank, missing)] if rows is None else [(*r, None) for r in rows]
                    if mark_empty and not found:
                        found = [(*blank, None)]
                except UNREADABLE:
                    found = [(*blank, "unreadable")]
                out = pd.DataFrame([(name, time, *r) for r in found], columns=columns)
                yield out.astype({"row_no": "Int32"})

    ddl = f"file_name string, modified_at timestamp, row_no int, {', '.join(f'{n} string' for n in names)}, error string"
    return files.select("file_name", "modified_at", "content").mapInPandas(read, ddl)


# ------------------------------------------------------------------ write --
_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<workbook xmlns="{NS["m"]}" xmlns:r="{REL_NS}">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    "</Relationships>"
)
_BAD_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and value != value):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, Decimal)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value}</v></c>'
    text = escape(_BAD_XML.sub("", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def workbook_bytes(header: list[str], rows) -> bytes:
    """A one-sheet workbook: header in row 1, then the rows; no index column."""
    letters = [column_letters(i) for i in range(len(header))]
    parts = [
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>',
        f'<worksheet xmlns="{NS["m"]}"><sheetData>',
    ]
    for r, values in enumerate([header, *rows], start=1):
        if r > MAX_SHEET_ROWS:
            raise ValueError("a worksheet holds at most 1,048,576 rows")
        cells = "".join(_cell(f"{letters[i]}{r}", v) for i, v in enumerate(values))
        parts.append(f'<row r="{r}">{cells}</row>')
    parts.append("</sheetData></worksheet>")
    buf = io.BytesIO()
    parts_by_name = [
        ("[Content_Types].xml", _CONTENT_TYPES),
        ("_rels/.rels", _ROOT_RELS),
        ("xl/workbook.xml", _WORKBOOK),
        ("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS),
        ("xl/worksheets/sheet1.xml", "".join(parts)),
    ]
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts_by_name:
            # A fixed entry time keeps the bytes a function of the content.
            info = zipfile.ZipInfo(name, date_time=(1980, 1, 1, 0, 0, 0))
            info.compress_type = zipfile.ZIP_DEFLATED
            z.writestr(info, text)
    return buf.getvalue()


def safe_file_name(name: str) -> str:
    return name.replace("/", "_").replace("\\", "_") or "_"
