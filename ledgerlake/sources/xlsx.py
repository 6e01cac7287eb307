"""Reading uploaded ``.xlsx`` workbooks as cells.

Each workbook file is one row, from Spark's ``binaryFile`` source or a table; ``mapInPandas``
opens it on an executor and streams the cells of every sheet out in batches, in the
same layout as decoded workbook cells (workbook, sheet, row, column, kind, text,
number). Turning cells into invoice lines is then an ordinary Spark job
(``sources.workbook.decode_rows``), so only the file format itself is read in Python.

Kinds: ``s`` text (shared, inline or formula strings), ``n`` number, ``d`` a number
whose cell format is a date or time, or an ISO date as its day number, ``e`` an error
value. Booleans become numbers.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from string import ascii_letters
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import WORKBOOK_CELLS_SCHEMA

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{" + _NS["m"] + "}"

# Built-in number formats that show dates or times (ECMA-376, 18.8.30).
DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])

_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_DATE_CODES = re.compile(r"[dmyhs]", re.IGNORECASE)

BATCH_CELLS = 100_000

_EPOCH = dt.datetime(1899, 12, 30)

# What reading a cut-off or foreign file raises: no archive, a missing part, broken data.
_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, LookupError, ValueError, AttributeError, ET.ParseError,
           NotImplementedError, RuntimeError, OSError)


def _column_number(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def _is_date_format(code: str) -> bool:
    stripped = _QUOTED.sub("", code)
    return stripped.lower() != "general" and bool(_DATE_CODES.search(stripped))


def _whole_text(item: ET.Element | None) -> str:
    """The text of a string item in one or several runs, without its phonetic hints."""
    parts = [] if item is None else [*item.findall("m:t", _NS), *item.findall("m:r/m:t", _NS)]
    return "".join(t.text or "" for t in parts)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for si in ET.parse(zf.open("xl/sharedStrings.xml")).getroot().iter(_M + "si"):
        out.append(_whole_text(si))
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format is a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.parse(zf.open("xl/styles.xml")).getroot()
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.iter(_M + "numFmt")
    }
    xfs = root.find("m:cellXfs", _NS)
    styles = set()
    for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
            styles.add(i)
    return styles


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ET.parse(zf.open("xl/_rels/workbook.xml.rels")).getroot()
    target = {r.get("Id"): r.get("Target") for r in rels.iter("{" + _NS["p"] + "}Relationship")}
    book = ET.parse(zf.open("xl/workbook.xml")).getroot()
    out = []
    for s in book.iter(_M + "sheet"):
        t = target[s.get("{" + _NS["r"] + "}id")].lstrip("/")
        out.append((s.get("name"), t if t.startswith("xl/") else f"xl/{t}"))
    return out


def _date_cell(text: str) -> tuple[str, str | None, float | None]:
    """An ISO date as days since the serial epoch; what isn't one is an error value."""
    try:
        day = dt.datetime.fromisoformat(text.strip()).replace(tzinfo=None)
    except ValueError:
        return "e", text, None
    return "d", None, (day - _EPOCH) / dt.timedelta(days=1)


def workbook_cells(path: str, content: bytes) -> Iterator[tuple]:
    """Every non-empty cell of every sheet of one workbook.

    Rows and cells without a reference follow the one before; empty ones count as well.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(zf)
    dates = _date_styles(zf)
    for sheet, part in _sheets(zf):
        row_num = col = 0
        for event, el in ET.iterparse(zf.open(part), events=("start", "end")):
            if el.tag == _M + "row":
                if event == "start":
                    row_num, col = int(el.get("r", row_num + 1)), 0
                else:
                    el.clear()
                continue
            if el.tag != _M + "c" or event == "start":
                continue
            ref = el.get("r", "")
            col = _column_number(ref) if ref else col + 1
            row_num = int(ref.lstrip(ascii_letters)) if ref else row_num
            kind = el.get("t", "n")
            v = el.find("m:v", _NS)
            value = v.text if v is not None else None
            if kind == "inlineStr":
                yield (path, sheet, row_num, col, "s", _whole_text(el.find("m:is", _NS)), None)
            elif value is None:
                pass
            elif kind == "s":
                yield (path, sheet, row_num, col, "s", strings[int(value)], None)
            elif kind == "str":
                yield (path, sheet, row_num, col, "s", value, None)
            elif kind == "e":
                yield (path, sheet, row_num, col, "e", value, None)
            elif kind == "d":
                yield (path, sheet, row_num, col, *_date_cell(value))
            else:
                style = int(el.get("s", "0"))
                cell_kind = "d" if style in dates and kind == "n" else "n"
                yield (path, sheet, row_num, col, cell_kind, None, float(value))
            el.clear()


def _readable(path: str, content: bytes) -> bool:
    """Whether a file can be read to its end, so that a damaged one gives no cells at all."""
    try:
        for _ in workbook_cells(path, content):
            pass
    except _DAMAGE:
        return False
    return True


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in WORKBOOK_CELLS_SCHEMA.fields]
    for files in batches:
        for path, content in zip(files.iloc[:, 0], files.iloc[:, 1]):
            content = bytes(content)
            if not _readable(path, content):
                yield pd.DataFrame([(path, *[None] * (len(cols) - 1))], columns=cols)
                continue
            cells = workbook_cells(path, content)
            while buffer := list(islice(cells, BATCH_CELLS)):
                yield pd.DataFrame(buffer, columns=cols)


def decode_files(files: DataFrame) -> DataFrame:
    """Cells of workbook files given as (path, bytes).

    A file that can't be read gives one row that holds only its path.
    """
    return files.mapInPandas(_decode_batches, WORKBOOK_CELLS_SCHEMA)


def read_workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """``decode_files`` for every workbook under ``path`` (searched recursively)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    return decode_files(files)
