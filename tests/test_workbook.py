"""Workbook ingest on small workbooks built here (values made up for the tests)."""

import datetime as dt
import io
import os
import tracemalloc
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
import pytest

from stockcast import schemas
from stockcast.sources.workbook import parse_workbook, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(rows_xml: str, shared=None, properties="") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{properties}<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/></numFmts>'
            '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


HEADER = '<row r="1">' + "".join(
    _inline(f"{c}1", n) for c, n in zip("ABCDEFG", ["date", "so", "product_id", "wh_id", "customer_id", "product_qty", "mov_id"])
) + "</row>"


def test_parse_types_nulls_and_row_numbers():
    serial = (dt.datetime(2025, 3, 4, 10, 30) - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)
    body = (
        f'<row r="2"><c r="A2" s="1"><v>{serial!r}</v></c><c r="B2" t="s"><v>0</v></c><c r="C2"><v>101</v></c>'
        '<c r="E2"><v>7</v></c><c r="F2"><v>2.5</v></c><c r="G2"><v>9001</v></c></row>'
        f'<row r="4"><c r="A4" s="2"><v>{serial + 1!r}</v></c>{_inline("B4", "SO2 ")}<c r="C4"><v>102</v></c>'
        '<c r="D4"><v>3</v></c><c r="F4"><v>-1</v></c><c r="G4"><v>9002</v></c></row>'
    )
    frame = parse_workbook(_xlsx(HEADER + body, shared=["SO1"]), "book.xlsx", schemas.MOVEMENTS)
    recs = frame.to_dict("records")
    assert [r["row_number"] for r in recs] == [2, 4]
    assert recs[0]["so"] == "SO1" and recs[1]["so"] == "SO2 "
    assert recs[0]["date"] == dt.datetime(2025, 3, 4, 10, 30) and recs[1]["date"] == dt.datetime(2025, 3, 5, 10, 30)
    assert pd.isna(recs[0]["wh_id"]) and pd.isna(recs[1]["customer_id"])
    assert (recs[0]["mov_id"], recs[0]["product_qty"], recs[1]["product_qty"]) == (9001, 2.5, -1.0)


def test_1904_dates_error_values_and_cells_without_position():
    header = "<row>" + "".join(_inline("", n).replace(' r=""', "") for n in ("mov_id", "so", "product_id", "wh_id", "customer_id", "product_qty", "date")) + "</row>"
    body = '<row><c><v>5</v></c><c t="e"><v>#N/A</v></c><c><v>7</v></c><c t="e"><v>#REF!</v></c><c/><c><v>1.5</v></c><c s="1"><v>366.25</v></c></row>'
    row = parse_workbook(_xlsx(header + body, properties='<workbookPr date1904="1"/>'), "mac.xlsx", schemas.MOVEMENTS).to_dict("records")[0]
    assert (row["mov_id"], row["so"], row["product_id"], row["product_qty"], row["row_number"]) == (5, None, 7, 1.5, 2)
    assert row["date"] == dt.datetime(1905, 1, 1, 6) and pd.isna(row["wh_id"]) and pd.isna(row["customer_id"])


def test_header_missing_a_column_is_rejected():
    header = '<row r="1">' + _inline("A1", "mov_id") + _inline("B1", "so") + "</row>"
    with pytest.raises(ValueError, match="lacks required columns"):
        parse_workbook(_xlsx(header), "bad.xlsx", schemas.MOVEMENTS)


def test_read_folder_of_workbooks(spark, tmp_folder):
    for i in range(3):
        body = f'<row r="2"><c r="C2"><v>{i}</v></c><c r="F2"><v>1</v></c><c r="G2"><v>{100 + i}</v></c></row>'
        with open(os.path.join(tmp_folder, f"b{i}.xlsx"), "wb") as fh:
            fh.write(_xlsx(HEADER + body))
    rows = read_workbooks(spark, tmp_folder, schemas.MOVEMENTS).collect()
    assert sorted((r.source_file, r.row_number, r.mov_id) for r in rows) == [("b0.xlsx", 2, 100), ("b1.xlsx", 2, 101), ("b2.xlsx", 2, 102)]


def test_folder_with_bad_header_fails(spark, tmp_folder):
    header = '<row r="1">' + _inline("A1", "mov_id") + _inline("B1", "so") + "</row>"
    with open(os.path.join(tmp_folder, "bad.xlsx"), "wb") as fh:
        fh.write(_xlsx(header + '<row r="2"><c r="A2"><v>1</v></c></row>'))
    with pytest.raises(Exception, match="lacks required columns"):
        read_workbooks(spark, tmp_folder, schemas.MOVEMENTS).collect()


def test_rows_read_take_the_place_of_their_cells_in_memory():
    cells = "".join(f'<c r="{c}%d"><v>%d.5</v></c>' for c in "CDEFG")
    rows = "".join(f'<row r="{n}">{cells % tuple(v for i in range(5) for v in (n, n + i))}</row>' for n in range(2, 5002))
    book = _xlsx(HEADER + rows)
    tracemalloc.start()
    tree = ET.fromstring(zipfile.ZipFile(io.BytesIO(book)).read("xl/worksheets/sheet1.xml"))
    sheet_alone = tracemalloc.get_traced_memory()[1]
    del tree
    tracemalloc.reset_peak()
    assert len(parse_workbook(book, "book.xlsx", schemas.MOVEMENTS)) == 5000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.06 * sheet_alone
