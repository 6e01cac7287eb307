"""Small hand-made invoice lines for tests (all values are made up for the tests)."""

import datetime as dt

from ledgerlake.schemas import RAW_SCHEMA


def raw_rows(spark, rows):
    """Build raw lines from dicts; missing columns are NULL, positions are numbered."""
    full = []
    for i, r in enumerate(rows):
        full.append(
            (
                r.get("Invoice", "100000"),
                r.get("StockCode", "20001A"),
                r.get("Description", "MUG"),
                r.get("Quantity", 1),
                r.get("InvoiceDate", dt.datetime(2010, 3, 1, 10, 0)),
                r.get("Price", 1.0),
                r.get("Customer_ID", None),
                r.get("Country", "France"),
                r.get("source_sheet", "Orders Y1"),
                r.get("source_pos", i),
            )
        )
    return spark.createDataFrame(full, RAW_SCHEMA)
