"""Reading a named sheet from made-up workbooks: shared and inline strings, rich text,
absent cells, date serials and an unrelated sheet."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql.utils import PythonException

from cohortlens.sources import workbooks as WB

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet_name: str, rows_xml: str, strings: list[str]) -> bytes:
    """A minimal made-up workbook: an unrelated first sheet, then ``sheet_name``."""
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings)
    parts = {
        "_rels/.rels": f'<Relationships {PKG}><Relationship Id="rId1" Type="{REL}/officeDocument" '
                       'Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook {NS} {R_NS}><sheets><sheet name="Other" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="{sheet_name}" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships {PKG}>'
        f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/a.xml"/>'
        f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/b.xml"/>'
        f'<Relationship Id="rId3" Type="{REL}/sharedStrings" Target="strings.xml"/></Relationships>',
        "xl/worksheets/a.xml": f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is>'
                               '</c></row></sheetData></worksheet>',
        "xl/worksheets/b.xml": f"<worksheet {NS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {NS}>{sst}</sst>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


HEADER = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
# Made-up registry-like rows: a PID with a leading zero and one with a leading blank,
# a rich-text cell, a missing middle cell, day serials 0 and 43466, and a blank row.
ROWS = (HEADER
        + '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" t="s"><v>4</v></c><c r="C2"><v>43466</v></c></row>'
        + '<row r="3"><c r="A3" t="inlineStr"><is><r><t>Comp</t></r><r><t xml:space="preserve">lete </t></r>'
          '</is></c><c r="C3" s="1"><v>0</v></c></row>'
        + '<row r="4"/>'
        + '<row r="5"><c r="B5" t="s"><v>5</v></c><c r="C5" t="d"><v>2020-02-29T00:00:00</v></c></row>')
STRINGS = ["PID", "Genotype", "End_Date", "01234567890", " 1b", "3a"]
SCHEMA = "PID string, Genotype string, End_Date date"
STRUCT = WB.T.StructType([WB.T.StructField("PID", WB.T.StringType()), WB.T.StructField("Genotype", WB.T.StringType()),
                          WB.T.StructField("End_Date", WB.T.DateType())])


def test_sheet_rows_types_and_text():
    rows = WB.sheet_rows(workbook("Registry", ROWS, STRINGS), "Registry", STRUCT)
    assert rows == [("01234567890", " 1b", dt.date(2019, 1, 1)),
                    ("Complete ", None, dt.date(1899, 12, 30)),
                    (None, None, None),
                    (None, "3a", dt.date(2020, 2, 29))]


def test_column_letters():
    assert [WB.column_index(r) for r in ("A1", "Z9", "AA1", "AZ3", "BA1")] == [0, 25, 26, 51, 52]


def test_read_every_workbook_in_folder(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"book{i}.xlsx").write_bytes(workbook("Registry", ROWS, STRINGS))
    (tmp_path / "notes.txt").write_text("not a workbook")
    df = WB.read_sheet(spark, str(tmp_path), "Registry", SCHEMA)
    assert df.count() == 12
    assert sorted(r["PID"] or "" for r in df.collect()).count("01234567890") == 3


def test_missing_sheet_stops_the_job(spark, tmp_path):
    (tmp_path / "book.xlsx").write_bytes(workbook("Other sheet", ROWS, STRINGS))
    with pytest.raises(PythonException, match="no sheet 'Registry'"):
        WB.read_sheet(spark, str(tmp_path), "Registry", SCHEMA).collect()
