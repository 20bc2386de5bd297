"""Typed tables from a named sheet of every workbook (``.xlsx``) in a folder.

The treatment registry is kept as spreadsheet workbooks. Spark lists the folder
with the ``binaryFile`` source, so each workbook is handed whole to one executor
task, and :func:`sheet_rows` reads the named sheet there; the driver never sees
the data. A workbook is an Office Open XML package (a zip archive): the workbook
part names the sheets, a relationship part maps each to its XML part, and text
is usually kept once in a shared-string part and referenced by index.

Column names come from the sheet's first row and are matched to the requested
schema by name. Text cells are kept exactly as stored (leading zeros and blanks
included); a date column accepts Excel day serials (day 0 is 1899-12-30), ISO
date cells and ISO text; an empty or absent cell is NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.sources.tables import declared_schema

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day 0 of the spreadsheet day count (the 1900 date system as spreadsheets use it).
EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]*)")


class SheetMissing(ValueError):
    """A workbook has no sheet of the requested name."""


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``B7`` or ``AA1``."""
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """The text of a string item: plain ``<t>`` or the runs of rich text, phonetic runs skipped."""
    if node is None:
        return ""
    parts = []
    for child in node:
        if child.tag == MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == MAIN + "r":
            parts.extend(t.text or "" for t in child.iter(MAIN + "t"))
    return "".join(parts)


def shared_strings(z: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in z.namelist():
        return []
    root = ET.fromstring(z.read(path))
    return [_text(si) for si in root.iter(MAIN + "si")]


def _part(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(posixpath.dirname(base), target))


def sheet_parts(z: zipfile.ZipFile) -> tuple[dict[str, str], str | None]:
    """Map sheet name to its XML part, and the shared-string part, of an opened workbook."""
    book = "xl/workbook.xml"
    rels_root = ET.fromstring(z.read("_rels/.rels"))
    for rel in rels_root.iter(PKG_REL + "Relationship"):
        if rel.get("Type", "").endswith("/officeDocument"):
            book = _part("", rel.get("Target"))
    book_rels = posixpath.join(posixpath.dirname(book), "_rels", posixpath.basename(book) + ".rels")
    targets, strings = {}, None
    for rel in ET.fromstring(z.read(book_rels)).iter(PKG_REL + "Relationship"):
        targets[rel.get("Id")] = _part(book, rel.get("Target"))
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings = targets[rel.get("Id")]
    sheets = {s.get("name"): targets[s.get(DOC_REL + "id")]
              for s in ET.fromstring(z.read(book)).iter(MAIN + "sheet")}
    return sheets, strings


def _cell_value(cell, strings: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return _text(cell.find(MAIN + "is"))
    v = cell.find(MAIN + "v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e", "d"):
        return v.text
    if kind == "b":
        return v.text == "1"
    return float(v.text)


def raw_rows(content: bytes, sheet: str) -> Iterator[list]:
    """Cell values of every row of ``sheet``, by column position; gaps are ``None``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        sheets, strings_part = sheet_parts(z)
        if sheet not in sheets:
            raise SheetMissing(f"no sheet {sheet!r}; the workbook has {sorted(sheets)}")
        strings = shared_strings(z, strings_part)
        with z.open(sheets[sheet]) as xml:
            for _, row in ET.iterparse(xml, events=("end",)):
                if row.tag != MAIN + "row":
                    continue
                values: list = []
                for cell in row.iter(MAIN + "c"):
                    ref = cell.get("r")
                    pos = column_index(ref) if ref else len(values)
                    values.extend([None] * (pos + 1 - len(values)))
                    values[pos] = _cell_value(cell, strings)
                row.clear()
                yield values


def _number_text(x: float) -> str:
    return str(int(x)) if x.is_integer() else repr(x)


def first_day(content: bytes) -> dt.date:
    """The date that number 0 stands for: workbooks count days from 1900 or, by a flag, from 1904."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for settings in ET.fromstring(z.read("xl/workbook.xml")).iter(MAIN + "workbookPr") if (
                "xl/workbook.xml" in z.namelist()) else ():
            if settings.get("date1904", "0") in ("1", "true"):
                return dt.date(1904, 1, 1)
    return EPOCH


def as_date(value, epoch: dt.date = EPOCH) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, float):
        return epoch + dt.timedelta(days=int(value // 1))
    return dt.date.fromisoformat(str(value)[:10])


def as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, float):
        return _number_text(value)
    return value


def sheet_rows(content: bytes, sheet: str, schema: T.StructType) -> list[tuple]:
    """Rows of ``sheet`` typed by ``schema``; the first row holds the column names."""
    rows = raw_rows(content, sheet)
    header = next(rows, None)
    if header is None:
        return []
    names = [as_text(h) for h in header]
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"sheet {sheet!r} lacks columns {missing}")
    epoch = first_day(content)
    picks = [(names.index(f.name), (lambda value: as_date(value, epoch)) if isinstance(f.dataType, T.DateType) else as_text)
             for f in schema.fields]
    out = []
    filled = 0
    for values in rows:
        out.append(tuple(convert(values[i]) if i < len(values) else None for i, convert in picks))
        if any(v is not None for v in values):
            filled = len(out)
    return out[:filled]  # blank rows count up to the last filled one


def read_sheet(spark: SparkSession, folder: str, sheet: str, schema: T.StructType | str | None = None,
               glob: str = "*.xlsx") -> DataFrame:
    """The named sheet of every workbook in ``folder`` as one typed table (repeats kept).

    ``schema`` defaults to the declared registry columns. A workbook without the sheet
    stops the job with :class:`SheetMissing`, so a registry file is never silently left out.
    """
    if schema is None:
        schema = declared_schema("registry")
    elif isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    names = [f.name for f in schema.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = sheet_rows(bytes(content), sheet, schema)
                except SheetMissing as e:
                    raise SheetMissing(f"{path}: {e}") from None
                if rows:
                    yield pd.DataFrame.from_records(rows, columns=names)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
             .select("path", "content"))
    return files.mapInPandas(parse, schema)


def read_registry_workbooks(spark: SparkSession, folder: str, sheet: str = "Registry") -> DataFrame:
    """The treatment registry from the sheet ``sheet`` of every workbook in ``folder``."""
    return read_sheet(spark, folder, sheet, declared_schema("registry"))
