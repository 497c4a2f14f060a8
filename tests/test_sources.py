"""Readers and writers: CSV feeds, spreadsheet exports, text reports."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from verdigris.functions.validation import number_value
from verdigris.plans import footprints as fp
from verdigris.sources.api_pages import as_long, parsed_pages, quarantine, retail_records
from verdigris.sources.feeds import label_feeds, read_feed_csv
from verdigris.sources.workbooks import ingest_patent_workbooks, read_patent_workbooks, sheet_rows
from verdigris.streaming.workbooks import merge_patent_workbooks


def test_csv_feeds(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    # Made-up feed exports; the second has a headline spanning two lines.
    with open(f"{folder}/climate.csv", "w") as f:
        f.write('Headline,Date\n"Net-Zero by 2050: UN Plan",2020\n,2021\n')
    with open(f"{folder}/other.csv", "w") as f:
        f.write('Headline,Date\n"Album ""of the year""\nannounced",2019\n')
    rows = label_feeds(read_feed_csv(spark, f"{folder}/climate.csv"), read_feed_csv(spark, f"{folder}/other.csv", multi_line=True))
    got = sorted(rows.collect(), key=lambda r: (r["label"], r["headline"] or ""))
    assert [tuple(r) for r in got] == [('Album "of the year"\nannounced', 0), (None, 1), ("Net-Zero by 2050: UN Plan", 1)]


def _minimal_workbook(path):
    # A made-up export with a shared string, an inline string, a number and a skipped cell.
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   '2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId7" Target="/xl/worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><r><t>Title </t></r><r><t>(English)</t></r></si>'
                   '<si><t>Fungal_x0009_mat</t></si></sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Priority Date</t></is></c></row>'
                   '<row r="5"><c r="A5" t="s"><v>1</v></c><c r="C5"><v>43831</v></c></row>'
                   '</sheetData></worksheet>')


def test_workbook_reader(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    _minimal_workbook(f"{folder}/one.xlsx")
    with open(f"{folder}/one.xlsx", "rb") as f:
        assert list(sheet_rows(f.read()))[1] == (5, {0: "Fungal\tmat", 2: "43831"})
    row = read_patent_workbooks(spark, folder).first()
    assert row["source_file"] == "one.xlsx" and row["sheet_row"] == 5
    assert row["title_english"] == "Fungal\tmat" and row["abstract_english"] is None
    assert str(row["priority_date"]) == "2020-01-01"


def test_report_export_overwrites(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="reports-"), "out")
    first = sorted(fp.export_footprint_reports(spark, small_dir, path=path).collect())
    second = sorted(fp.export_footprint_reports(spark, small_dir, path=path).collect())
    assert len(second) == len(first) == fp.render_footprint_reports(spark, small_dir).count()
    assert first == second


def test_received_workbooks(spark, small_dir):
    out = tempfile.mkdtemp(prefix="books-")
    got = ingest_patent_workbooks(spark, small_dir, output_dir=out)
    files = spark.read.parquet(f"{small_dir}/patent_workbooks.parquet")
    damaged = {r["source_file"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    read = {r["source_file"] for r in got.select("source_file").distinct().collect()}
    assert read and not read & damaged
    # Every intact file is a readable archive, and every other one is quarantined.
    for r in files.collect():
        assert (r["file_name"] in damaged) != zipfile.is_zipfile(io.BytesIO(r["content"]))
    assert got.where("priority_date is not null and assignee is not null").count() > 0


def test_api_numbers_are_strict(spark):
    # Made-up field values as they might be quoted in a page.
    rows = spark.createDataFrame([("12.3",), ("NaN",), ("Infinity",), ("1d",), ("7",), (None,)], "v string")
    got = rows.select(number_value(F.col("v")), as_long(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(12.3, None), (None, None), (None, None), (None, None), (7.0, 7), (None, None)]


def test_page_with_a_repeated_key_keeps_its_records(spark):
    # Pages made up for the test: a repeated key, a page cut short, and one without records.
    bodies = [
        '{"response": {"data": [{"period": "2020-01", "stateid": "OH", "price": "9.5", "price": 10.5}, {"stateid": "TX"}]}}',
        '{"response": {"data": [{"period": "2020-01", "stateid": "OH", "price": 1, "price": 2}, {"sta',
        '{"response": {"data": [{"period": "2020-01", "stateid": "OH"}, {"sta',
        '{"request": 1, "request": 2}',
        None,
    ]
    pages = spark.createDataFrame([(i, "retail-sales", 200, b) for i, b in enumerate(bodies)], "response_id long, dataset string, status int, body string")
    pages = pages.withColumns({"request": F.lit(""), "fetched_at": F.lit("2024-01-01").cast("timestamp_ntz")})
    got = retail_records(pages).select("response_id", "position", "period", "stateid", "price").orderBy("position").collect()
    assert [tuple(r) for r in got] == [(0, 0, "2020-01", "OH", 10.5), (0, 1, None, "TX", None)]
    assert sorted(r["response_id"] for r in quarantine(parsed_pages(pages, ["retail-sales"])).collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("damage", ["{page}<html>error</html>", "{page}{page}", "{page},{page}", "{quotes}", "{page}]", "{page}}}", "[{page}]"])
def test_invalid_json_is_quarantined(spark, damage):
    # Made-up pages with a repeated key, which alone is no reason for quarantine.
    page = '{"response": {"data": [{"period": "2019", "period": "2020", "price": 1}]}}'
    bodies = [page, damage.format(page=page, quotes=page.replace('"', "'"))]
    pages = spark.createDataFrame([(i, "retail-sales", "", None, 200, b) for i, b in enumerate(bodies)], "response_id long, dataset string, request string, fetched_at timestamp, status int, body string")
    assert [(r["response_id"], r["period"]) for r in retail_records(pages).collect()] == [(0, "2020")]
    assert [r["response_id"] for r in quarantine(parsed_pages(pages, ["retail-sales"])).collect()] == [1]


def _export(rows, cut=False):
    """A made-up patent export with the given rows as inline text; ``cut`` leaves out its end."""
    book = io.BytesIO()
    _minimal_workbook(book)
    cell = lambda i, text: f'<c r="{chr(65 + i)}1" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    sheet = "".join(f'<row r="{n}">{"".join(cell(i, t) for i, t in enumerate(row) if t is not None)}</row>' for n, row in enumerate(rows, 1))
    out = io.BytesIO()
    with zipfile.ZipFile(book) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            text = f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{sheet}</sheetData></worksheet>'
            new.writestr(name, text if "worksheets/" in name else old.read(name))
    return out.getvalue()[:-40 if cut else None]


def test_patent_register_keeps_the_newest_delivery(spark):
    heads = ["Publication Number", "Title (English)", "Title - DWPI", "Abstract (English)", "Priority Date", "Assignee/Applicant"]
    turned = heads[::-1]
    day = lambda n: dt.datetime(2024, 1, n)
    books = [
        (1, day(1), _export([heads, ["A", "old", "x", "x", "36526", "Co"], ["B", " b\n ", "", None, "-", None]])),
        (2, day(3), _export([turned, [None, "2000-01-01", None, None, "new", "A"], ["Co", None, None, None, "no number", None]])),
        (3, day(3), _export([heads, ["C", "first"], ["C", "last", None, None, "36526"]])),
        (4, day(2), _export([heads, ["A", "between"], ["C", "early"]])),
        (5, day(9), _export([heads, ["A", "cut short"]], cut=True)),
        (6, day(9), _export([heads[:3], ["A", "no abstracts"]])),
    ]
    want = [
        ("A", "new", None, None, None, None, 2),
        ("B", " b\n ", None, None, None, None, 1),
        ("C", "last", None, None, dt.date(2000, 1, 1), None, 3),
    ]
    root = tempfile.mkdtemp(prefix="books-")
    table = lambda some: spark.createDataFrame([(i, f"{i}.xlsx", at, b) for i, at, b in some], "workbook_id long, file_name string, received_at timestamp_ntz, content binary")
    # The newest files arrive first, and one arrives twice.
    for some in (books[2:], books[:3]):
        table(some).coalesce(1).write.mode("append").parquet(f"{root}/patent_workbooks.parquet")
        got = merge_patent_workbooks(spark, root, f"{root}/register")
    assert sorted(map(tuple, got.collect())) == want
    reasons = {r["workbook_id"]: r["reason"] for r in spark.read.parquet(f"{root}/register/quarantine").collect()}
    assert set(reasons) == {5, 6} and reasons[6] == "no column Abstract (English)"
