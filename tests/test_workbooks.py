"""Workbook header checks and cell decoding on hand-made cells (made up for the tests)."""

import datetime as dt

from ledgerlake.schemas import WORKBOOK_CELLS_SCHEMA
from ledgerlake.sources.workbook import check_headers, decode_rows

HEADERS_Y1 = ["StockCode", " Customer ID", "Invoice", "Price", "Quantity", "InvoiceDate", "Description", "Country "]


def cells(spark, rows):
    return spark.createDataFrame(rows, WORKBOOK_CELLS_SCHEMA)


def header_row(book, sheet, names):
    return [(book, sheet, 1, i + 1, "s", n, None) for i, n in enumerate(names)]


def test_decode_matches_columns_by_name(spark):
    book = "uploads/a.xlsx"
    rows = header_row(book, "Orders Y1", HEADERS_Y1)
    # Row 2: numbers stored for an all-digit invoice and stock code, a serial date.
    rows += [
        (book, "Orders Y1", 2, 1, "n", None, 85123.0),
        (book, "Orders Y1", 2, 2, "n", None, 17850.0),
        (book, "Orders Y1", 2, 3, "n", None, 600123.0),
        (book, "Orders Y1", 2, 4, "n", None, 2.55),
        (book, "Orders Y1", 2, 5, "n", None, 6.0),
        (book, "Orders Y1", 2, 6, "d", None, 40148.3541666667),
        (book, "Orders Y1", 2, 7, "s", " WHITE MUG ", None),
        (book, "Orders Y1", 2, 8, "s", "United Kingdom", None),
        # Row 4 (row 3 is blank): a text invoice, an error price, no customer.
        (book, "Orders Y1", 4, 3, "s", "C600124", None),
        (book, "Orders Y1", 4, 4, "e", "#N/A", None),
        (book, "Orders Y1", 4, 5, "n", None, -1.0),
    ]
    got = sorted(decode_rows(cells(spark, rows)).collect(), key=lambda r: r["source_row"])
    assert len(got) == 2
    a, b = got
    assert (a["Invoice"], a["StockCode"], a["Description"], a["Quantity"]) == ("600123", "85123", " WHITE MUG ", 6)
    assert (a["Price"], a["Customer_ID"], a["Country"]) == (2.55, 17850.0, "United Kingdom")
    assert a["InvoiceDate"] == dt.datetime(2009, 12, 1, 8, 30)
    assert (a["source_file"], a["source_sheet"], a["source_row"]) == (book, "Orders Y1", 2)
    assert (b["Invoice"], b["Price"], b["Customer_ID"], b["Quantity"], b["source_row"]) == ("C600124", None, None, -1, 4)


def test_header_check(spark):
    book = "uploads/b.xlsx"
    good = header_row(book, "Orders Y1", HEADERS_Y1) + [(book, "Orders Y1", 2, 1, "s", "X", None)]
    bad = header_row(book, "Orders Y2", ["Invoice", "Invoice", "Price", "Notes"]) + [
        (book, "Orders Y2", 3, 1, "s", "1", None), (book, "Orders Y2", 3, 2, "s", "2", None),
        (book, "Orders Y2", 5, 1, "s", "3", None),
    ]
    got = {r["sheet"]: r for r in check_headers(cells(spark, good + bad)).collect()}
    assert got["Orders Y1"]["valid"] is True and got["Orders Y1"]["data_rows"] == 1
    y2 = got["Orders Y2"]
    assert y2["missing"] == "StockCode,Description,Quantity,InvoiceDate,Customer_ID,Country"
    assert (y2["unexpected"], y2["repeated"], y2["valid"], y2["data_rows"]) == ("Notes", "Invoice", False, 2)
