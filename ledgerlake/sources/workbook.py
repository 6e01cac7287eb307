"""Uploaded workbooks: header validation and decoding sheet cells into invoice lines.

Input is one row per non-empty cell (workbook, sheet, row, column, kind, value).
Headers are read from row 1 of each sheet; data cells are matched to their header
by (workbook, sheet, column) and folded into one row per sheet row with a grouped
conditional aggregation, so columns are matched by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.constants import EXPECTED_HEADERS
from ledgerlake.functions.text import sanitize_header
from ledgerlake.schemas import WORKBOOK_ROWS_SCHEMA

SHEET_KEYS = ("workbook", "sheet")

# Serial day numbers count from this day; the fraction is the time of day.
SERIAL_EPOCH = "1899-12-30 00:00:00"

TEXT_COLUMNS = ("Invoice", "StockCode", "Description", "Country")


def header_cells(cells: DataFrame) -> DataFrame:
    """(workbook, sheet, col_num, name) of each header cell, names cleaned."""
    text = F.coalesce(F.col("text"), _number_text(F.col("number")))
    return cells.where(F.col("row_num") == 1).select(
        *SHEET_KEYS, "col_num", sanitize_header(text).alias("name")
    )


def _sorted_join(names: Column) -> Column:
    return F.array_join(F.array_sort(names), ",")


def check_headers(cells: DataFrame) -> DataFrame:
    """Per sheet: data rows, and the expected headers missing, unexpected or repeated."""
    headers = header_cells(cells)
    per_name = headers.groupBy(*SHEET_KEYS, "name").agg(F.count(F.lit(1)).alias("n"))
    expected = F.array(*[F.lit(h) for h in EXPECTED_HEADERS])
    per_sheet = per_name.groupBy(*SHEET_KEYS).agg(
        F.collect_list("name").alias("names"),
        F.collect_list(F.when(F.col("n") > 1, F.col("name"))).alias("repeated_names"),
    )
    data_rows = (
        cells.where(F.col("row_num") > 1)
        .groupBy(*SHEET_KEYS)
        .agg(F.count_distinct("row_num").alias("data_rows"))
    )
    sheets = cells.select(*SHEET_KEYS).distinct()
    out = (
        sheets.join(per_sheet, list(SHEET_KEYS), "left")
        .join(data_rows, list(SHEET_KEYS), "left")
        .select(
            *SHEET_KEYS,
            F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
            F.array_join(
                F.filter(expected, lambda h: ~F.array_contains(F.coalesce("names", F.array()), h)), ","
            ).alias("missing"),
            _sorted_join(
                F.filter(F.coalesce("names", F.array()), lambda n: ~F.array_contains(expected, n))
            ).alias("unexpected"),
            _sorted_join(F.coalesce("repeated_names", F.array())).alias("repeated"),
        )
    )
    return out.withColumn(
        "valid", (F.col("missing") == "") & (F.col("unexpected") == "") & (F.col("repeated") == "")
    )


def _number_text(number: Column) -> Column:
    """A number cell as text: whole numbers as their integer digits."""
    whole = (number == F.floor(number)) & (F.abs(number) < F.lit(1e18))
    return F.when(whole, number.cast("long").cast("string")).otherwise(number.cast("string"))


def _cell_text(kind: Column, text: Column, number: Column) -> Column:
    return F.when(kind == "s", text).when(kind.isin("n", "d"), _number_text(number))


def _cell_long(kind: Column, text: Column, number: Column) -> Column:
    return F.when(kind.isin("n", "d"), number.try_cast("long")).when(kind == "s", text.try_cast("long"))


def _cell_double(kind: Column, text: Column, number: Column) -> Column:
    return F.when(kind.isin("n", "d"), number).when(kind == "s", text.try_cast("double"))


def _cell_timestamp(kind: Column, text: Column, number: Column) -> Column:
    seconds = F.round(number * F.lit(86400.0)).cast("long")
    from_serial = F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
    return F.when(kind.isin("n", "d"), from_serial).when(kind == "s", text.try_cast("timestamp_ntz"))


_DECODERS = {
    "Invoice": _cell_text,
    "StockCode": _cell_text,
    "Description": _cell_text,
    "Quantity": _cell_long,
    "InvoiceDate": _cell_timestamp,
    "Price": _cell_double,
    "Customer_ID": _cell_double,
    "Country": _cell_text,
}


def decode_rows(cells: DataFrame) -> DataFrame:
    """One raw line per sheet row above 1 that holds a cell; repeated lines stay.

    A header used twice in a sheet takes the leftmost column. Error cells and absent
    cells give NULL.
    """
    names = (
        header_cells(cells)
        .where(F.col("name").isin(*EXPECTED_HEADERS))
        .groupBy(*SHEET_KEYS, "name")
        .agg(F.min("col_num").alias("col_num"))
    )
    data = cells.where(F.col("row_num") > 1)
    named = data.join(names, [*SHEET_KEYS, "col_num"], "left")
    kind, text, number = F.col("kind"), F.col("text"), F.col("number")
    values = [
        F.max(F.when(F.col("name") == F.lit(h), decode(kind, text, number))).alias(h)
        for h, decode in _DECODERS.items()
    ]
    rows = named.groupBy(*SHEET_KEYS, "row_num").agg(*values)
    out = rows.select(
        *EXPECTED_HEADERS,
        F.col("sheet").alias("source_sheet"),
        F.col("workbook").alias("source_file"),
        F.col("row_num").alias("source_row"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in WORKBOOK_ROWS_SCHEMA.fields])
