"""Declared schemas at every table boundary."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(17, 9)
SUM_MONEY = T.DecimalType(28, 2)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("Invoice", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Customer_ID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("source_sheet", T.StringType()),
        T.StructField("source_pos", T.LongType()),
    ]
)

WORKBOOK_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("col_num", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
    ]
)

WORKBOOK_FILES_SCHEMA = T.StructType(
    [T.StructField("workbook", T.StringType()), T.StructField("content", T.BinaryType())]
)

WORKBOOK_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("Invoice", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Customer_ID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("source_sheet", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.IntegerType()),
    ]
)

WAREHOUSE_STAGED_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("unit_price", PRICE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_sheet", T.StringType()),
        T.StructField("revenue", MONEY),
        T.StructField("transaction_type", T.StringType()),
    ]
)

ETL_STAGED_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

WAREHOUSE_FACT_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("product_key", T.StringType()),
        T.StructField("customer_key", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", PRICE),
        T.StructField("revenue", MONEY),
    ]
)

ETL_LOADED_FACT_SCHEMA = T.StructType(
    [
        T.StructField("sales_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("product_key", T.IntegerType()),
        T.StructField("customer_key", T.IntegerType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("revenue", T.DecimalType(12, 2)),
        T.StructField("transaction_type", T.StringType()),
    ]
)


def same_columns(actual: T.StructType, declared: T.StructType) -> bool:
    """True when both schemas have the same column names and types, in order."""
    return [(f.name, f.dataType) for f in actual.fields] == [
        (f.name, f.dataType) for f in declared.fields
    ]
