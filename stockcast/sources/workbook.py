"""Read a folder of spreadsheet workbook exports (``.xlsx``) as typed rows.

Each workbook is one ``binaryFile`` row, so workbooks are decoded in parallel
across tasks (a workbook cannot be split; scale comes from the number of
files). The first sheet is read, its first row is the header and columns may
come in any order; a workbook whose header lacks a column of the schema is
rejected. Empty cells are NULL; date cells (numeric cells with a date style)
become timestamps, and error values such as ``#N/A`` are NULL. Every row
carries its ``source_file`` and 1-based ``row_number`` (the header is row 1).
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import os
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = {"r": "http://schemas.openxmlformats.org/package/2006/relationships"}

ROW, CELL, VALUE, TEXT = (f"{{{NS['m']}}}{tag}" for tag in ("row", "c", "v", "t"))

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
# Day 0 of workbooks that use the 1904 date system.
EPOCH_1904 = dt.datetime(1904, 1, 1)


@functools.cache
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("r:Relationship", PKG_REL_NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _epoch(zf: zipfile.ZipFile) -> dt.datetime:
    properties = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", NS)
    return EPOCH_1904 if properties is not None and properties.get("date1904") in ("1", "true") else EXCEL_EPOCH


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _cell_value(c, strings, date_styles, epoch):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(TEXT))
    text = next((v.text for v in c if v.tag == VALUE), None)
    if text is None or kind == "e":
        return None
    if kind == "s":
        return strings[int(text)]
    if kind == "str":
        return text
    if kind == "b":
        return text == "1"
    number = float(text)
    if int(c.get("s", "0")) in date_styles:
        return epoch + dt.timedelta(microseconds=round(number * 86_400_000_000))
    return number


def _moment(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def _text(value) -> str:
    return str(int(value)) if isinstance(value, float) and value.is_integer() else str(value)


def _converter(t: T.DataType):
    """The function that gives a cell's value the type ``t``."""
    if isinstance(t, (T.LongType, T.IntegerType)):
        return lambda value: int(round(float(value)))
    if isinstance(t, T.DoubleType):
        return float
    if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
        return _moment
    if isinstance(t, T.DateType):
        return lambda value: _moment(value).date()
    return _text


def parse_workbook(content: bytes, name: str, schema: T.StructType) -> pd.DataFrame:
    """Rows of the first sheet of one workbook, typed by ``schema``, with file name and row number."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings, date_styles, epoch = _shared_strings(zf), _date_styles(zf), _epoch(zf)
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    number, targets = 0, None
    out, numbers = {f.name: [] for f in schema.fields}, []
    for r in sheet.iter(ROW):
        number = int(r.get("r", number + 1))  # rows and cells without a position follow the one before
        cells, column = {}, -1
        for c in r:
            if c.tag == CELL:
                column = _col_index(c.get("r").rstrip("0123456789")) if c.get("r") else column + 1
                cells[column] = _cell_value(c, strings, date_styles, epoch)
        r.clear()  # a long sheet's cells would fill the memory
        if targets is None:
            by_name = {str(v).strip(): i for i, v in cells.items() if v is not None}
            missing = [f.name for f in schema.fields if f.name not in by_name]
            if missing:
                raise ValueError(f"{name}: header lacks required columns {missing}")
            targets = [(by_name[f.name], _converter(f.dataType), out[f.name].append) for f in schema.fields]
        elif cells:
            for column, convert, append in targets:
                value = cells.get(column)
                append(None if value is None else convert(value))
            numbers.append(number)
    if targets is None:
        raise ValueError(f"{name}: empty sheet")
    frame = pd.DataFrame(
        {
            f.name: pd.Series(out[f.name], dtype="Int64" if isinstance(f.dataType, (T.LongType, T.IntegerType)) else None)
            for f in schema.fields
        },
        columns=schema.fieldNames(),
    )
    frame["source_file"] = name
    frame["row_number"] = pd.Series(numbers, dtype="int64")
    return frame


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All workbooks of ``folder`` as rows of ``schema`` plus ``source_file`` and ``row_number``."""
    out_schema = T.StructType(list(schema.fields) + [T.StructField("source_file", T.StringType()), T.StructField("row_number", T.LongType())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    from stockcast.session import ship_package

    ship_package(spark)

    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                frame = parse_workbook(bytes(content), os.path.basename(path), schema)
                if len(frame):
                    yield frame

    return files.mapInPandas(run, out_schema)
