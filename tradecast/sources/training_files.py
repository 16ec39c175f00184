"""Training tables from a folder of CSV files and spreadsheet workbooks.

Files are listed and read by Spark's ``binaryFile`` source, so each file is
decoded in a task of its own; a small pandas helper turns one file's bytes
into text cells (CSV by the csv module, ``.xlsx`` by its XML parts), and
Spark does all typing. Columns are found by header name in any order.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED = ("date", "quantity", "price")
EXTENSIONS = (".csv", ".xlsx")
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_CELL = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _CELL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def xlsx_rows(data: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet of a workbook, row by row."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rel_id = first.get("{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rel_id)
        sheet = ElementTree.fromstring(z.read("xl/" + target.lstrip("/").removeprefix("xl/")))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                text = None if v is None else v.text
                if kind == "s" and text is not None:
                    text = shared[int(text)]
            cells[_column_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def csv_rows(data: bytes) -> list[list[str | None]]:
    text = data.decode("utf-8-sig")
    return [row for row in csv.reader(io.StringIO(text))]


def _file_cells(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = xlsx_rows(content) if path.lower().endswith(".xlsx") else csv_rows(content)
            if not rows:
                raise ValueError(f"{path}: no header row")
            header = [(h or "").strip().lower() for h in rows[0]]
            missing = [c for c in REQUIRED if c not in header]
            if missing:
                raise ValueError(f"{path}: missing columns {missing}")
            idx = {c: header.index(c) for c in REQUIRED}
            for n, row in enumerate(rows[1:], start=1):
                def cell(c):
                    i = idx[c]
                    return row[i] if i < len(row) else None
                out.append((path, n, cell("date"), cell("quantity"), cell("price")))
        yield pd.DataFrame(out, columns=["source_file", "row_number", "date", "quantity", "price"])


def read_training_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data row of every CSV or ``.xlsx`` file in ``folder`` and below.

    A missing folder, an unknown extension or a file without a date,
    quantity or price column fails the job. Dates that do not parse are
    null; numbers are doubles.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    names = [r[0] for r in files.select("path").collect()]
    if not names:
        raise FileNotFoundError(folder)
    bad = [n for n in names if not n.lower().endswith(EXTENSIONS)]
    if bad:
        raise ValueError(f"unknown file types: {bad}")
    cells = files.select("path", "content").mapInPandas(
        _file_cells, "source_file string, row_number int, date string, quantity string, price string")
    d = F.trim(F.col("date"))
    # Workbooks store dates as day numbers; in a CSV file a bare number is no date.
    serial = F.when(F.lower("source_file").endswith(".xlsx"), d.try_cast("double"))
    date = F.coalesce(F.try_to_date(d, "yyyy-MM-dd"), F.try_to_date(d, "dd/MM/yyyy"),
                      F.when(serial.isNotNull(), F.date_add(F.lit("1899-12-30").cast("date"), serial.cast("int"))))
    return cells.select("source_file", "row_number", date.alias("date"),
                        F.trim("quantity").try_cast("double").alias("quantity"),
                        F.trim("price").try_cast("double").alias("price"))
