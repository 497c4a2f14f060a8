"""Spreadsheet exports (.xlsx): first sheet, header row, in parallel.

Spark has no spreadsheet source, and a workbook is a zip archive that cannot
be split, so each file is one unit of work.  The files come as rows of
``(path, content)``, from a table or from a folder read with ``binaryFile``,
and ``mapInPandas`` parses each workbook on the executor that holds it.  Only
the first sheet is read; its first row names the columns and every later row
with a cell becomes one output row of ``(source_file, sheet_row, cells)``,
``cells`` mapping header to cell text.  A damaged file gives one row with the
``error`` instead.  Typed tables are then built with column expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigris.sources.sinks import write_table
from verdigris.sources.tables import read_table
from verdigris.storage import fresh_dir, materialize

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
ROW_SCHEMA = "source_file string, sheet_row int, cells map<string,string>, error string"
#: What the zip and XML readers raise for files that are cut short or lack a part.
DAMAGED = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, StopIteration)

_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes spreadsheets use for control characters."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    first = next(workbook.iter(f"{MAIN}sheet"))
    rel_id = first.get(f"{REL}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rel_id)
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def _shared_strings(archive: zipfile.ZipFile) -> list:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [unescape(_text(si)) for si in root.iter(f"{MAIN}si")]


def _cell_value(cell, shared: list):
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN}is")
        return None if node is None else unescape(_text(node))
    value = cell.find(f"{MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "true" if value.text == "1" else "false"
    return unescape(value.text) if kind in ("str", "e") else value.text


def sheet_rows(content: bytes):
    """``(row number, {column index: text})`` of every row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _shared_strings(archive)
        with archive.open(_first_sheet_path(archive)) as sheet:
            for _, elem in ElementTree.iterparse(sheet):
                if elem.tag != f"{MAIN}row":
                    continue
                cells = {}
                for position, cell in enumerate(elem.iter(f"{MAIN}c")):
                    ref = cell.get("r")
                    index = _column_index(ref) if ref else position
                    cells[index] = _cell_value(cell, shared)
                yield int(elem.get("r")), cells
                elem.clear()


def _first_sheet(name: str, content: bytes, required=()) -> list:
    """Output rows of one workbook; a sheet has about a million rows at most."""
    header, out = None, []
    try:
        for number, cells in sheet_rows(content):
            filled = {i: v for i, v in cells.items() if v is not None}
            if header is None:
                header = filled
            elif filled:
                out.append((name, number, {header[i]: v for i, v in filled.items() if i in header}, None))
    except DAMAGED as error:
        return [(name, None, None, f"{type(error).__name__}: {error}")]
    lacking = [heading for heading in required if heading not in (header or {}).values()]
    return [(name, None, None, f"no column {', '.join(lacking)}")] if lacking else out


def parse_workbooks(files: DataFrame, required=()) -> DataFrame:
    """``(source_file, sheet_row, cells, error)`` of the first sheet of every workbook in ``files`` (path, content).

    A workbook without one of the ``required`` headings counts as damaged.
    """
    def parse(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = _first_sheet(path.rstrip("/").rsplit("/", 1)[-1], bytes(content), required)
                yield pd.DataFrame(rows, columns=["source_file", "sheet_row", "cells", "error"])

    return files.select("path", "content").mapInPandas(parse, ROW_SCHEMA)


def excel_date(text: Column) -> Column:
    """A date cell: ISO text, or a serial day number counted from 1899-12-30."""
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.try_cast("date"))
    serial = F.when(~text.rlike(r"^\d{4}-"), text.try_cast("double"))
    return F.coalesce(iso, F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).try_cast("int")))


# Export header -> patent table column.
PATENT_HEADERS = {
    "Publication Number": "publication_number",
    "Title (English)": "title_english",
    "Title - DWPI": "title_dwpi",
    "Abstract (English)": "abstract_english",
    "Assignee": "assignee",
    "Assignee/Applicant": "assignee",
    "Priority Date": "priority_date",
}


def patent_rows(rows: DataFrame, headers=PATENT_HEADERS) -> DataFrame:
    """Typed patent table of parsed workbooks; columns that a workbook lacks are null."""
    cells: dict[str, list[Column]] = {}
    for header, name in headers.items():
        cells.setdefault(name, []).append(F.col("cells")[header])
    cols = [F.coalesce(*given) for given in cells.values()]
    typed = [(excel_date(c) if name == "priority_date" else c).alias(name) for name, c in zip(cells, cols)]
    return rows.where("error is null").select("source_file", "sheet_row", *typed)


def read_patent_workbooks(spark: SparkSession, folder: str, headers=PATENT_HEADERS, pattern: str = "*.xlsx") -> DataFrame:
    """Typed patent table of a folder of exports, one row per data row of each first sheet."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return patent_rows(parse_workbooks(files), headers)


def ingest_patent_workbooks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed patent table of the received workbooks; damaged files go to a quarantine beside it."""
    output_dir = output_dir or fresh_dir(spark, "patent-workbooks")
    books = read_table(spark, data_dir, "patent_workbooks", [F.col("file_name").alias("path"), "content"])
    rows = materialize(parse_workbooks(books), "workbook-rows")
    write_table(rows.where("error is not null").select("source_file", "error"), f"{output_dir}/quarantine")
    return write_table(patent_rows(rows), f"{output_dir}/patents")
