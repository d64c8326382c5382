"""Upload workbooks: a folder of XLSX files read into ``(file_name, kind, row_no, cells)``.

Each file is read whole by one task (an XLSX file is a zip archive and
cannot be split); files are spread over the cluster.  The reader takes the
active sheet, uses the stored (cached) cell values, skips the header row,
drops rows whose cells are all blank and keeps cells by position, so a
missing cell in the middle of a row reads as null.  Row numbers are the
sheet's own (the first data row is 2).
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("orders", "stock", "purchase", "shipments", "items")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

SHEET_SCHEMA = "file_name string, kind string, row_no int, cells array<string>"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Text of a cell, without the phonetic guides that some cells carry."""
    guides = {id(t) for guide in node.iter(f"{{{_NS['m']}}}rPh") for t in guide.iter()}
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t") if id(t) not in guides)


def _active_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    active = 0
    view = wb.find("m:bookViews/m:workbookView", _NS)
    if view is not None and view.get("activeTab"):
        active = int(view.get("activeTab"))
    rid = sheets[active].get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("active sheet not found")


def parse_workbook(data: bytes) -> list[tuple[int, list[str | None]]]:
    """``(row_no, cells)`` of the data rows of a workbook's active sheet."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
    sheet = ElementTree.fromstring(z.read(_active_sheet_path(z)))
    out = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        row_no = int(row.get("r"))
        if row_no < 2:
            continue
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            ref = _CELL_REF.match(c.get("r", ""))
            col = _column_index(ref.group(1)) if ref else len(cells)
            kind = c.get("t")
            if kind == "inlineStr":
                is_node = c.find("m:is", _NS)
                cells[col] = _text_of(is_node) if is_node is not None else ""
                continue
            v = c.find("m:v", _NS)
            if v is None or v.text is None:
                cells[col] = None
            elif kind == "s":
                cells[col] = shared[int(v.text)]
            elif kind == "b":
                cells[col] = "True" if v.text == "1" else "False"
            else:
                cells[col] = v.text
        if not any(val not in (None, "") for val in cells.values()):
            continue
        width = max(cells) + 1 if cells else 0
        out.append((row_no, [cells.get(i) for i in range(width)]))
    return out


def kind_of(file_name: str) -> str | None:
    prefix = file_name.rsplit("/", 1)[-1].split("_", 1)[0].lower()
    return prefix if prefix in KINDS else None


def _read_files(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            for row_no, cells in parse_workbook(bytes(content)):
                rows.append((name, kind_of(name), row_no, cells))
        yield pd.DataFrame(rows, columns=["file_name", "kind", "row_no", "cells"])


def read_import_sheets(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    """Read every ``*.xlsx`` under ``folder``.

    ``kind`` is the upload kind for all files; by default it comes from the
    file name prefix (``orders_...xlsx``).
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    rows = files.mapInPandas(_read_files, SHEET_SCHEMA)
    if kind:
        rows = rows.withColumn("kind", F.lit(kind))
    return rows
