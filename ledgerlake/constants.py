"""Business constants shared by both modelling profiles.

These values define the sales semantics and must stay exactly as written.
"""

import datetime as _dt

# The eight columns of the sales export, in export order.
SOURCE_COLUMNS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer_ID",
    "Country",
)

# Header texts of a workbook sheet after cleaning (outer white space removed,
# inner spaces turned into '_'), in export order.
EXPECTED_HEADERS = SOURCE_COLUMNS

# The five transaction types, in the order the data tests list them.
TRANSACTION_TYPES = ("SALE", "CANCELLATION", "SHIPPING", "WRITE_OFF", "ADJUSTMENT")

# Stock codes of shipping charges.
SHIPPING_CODES = ("POST", "DOT", "C2")

# Stock codes the ETL profile books as accounting adjustments.
ADJUSTMENT_CODES = ("B", "BANK CHARGES", "AMAZONFEE")

# Stock codes that are services or fees rather than products (upper-cased).
NON_PRODUCT_CODES = (
    "POST",
    "DOT",
    "C2",
    "M",
    "B",
    "D",
    "S",
    "BANK CHARGES",
    "AMAZONFEE",
    "CRUK",
    "PADS",
    "GIFT",
)

# Types that make up net revenue: sales plus shipping minus cancellations.
NET_REVENUE_TYPES = ("SALE", "SHIPPING", "CANCELLATION")

# Descriptions that the ETL profile treats as missing after stripping (exact case).
MISSING_DESCRIPTIONS = ("", "nan", "None")

# Default calendar bounds of the warehouse date dimension, both included.
CALENDAR_START = _dt.date(2009, 12, 1)
CALENDAR_END = _dt.date(2011, 12, 31)

# Default day RFM recency is counted to (the day after the last invoice day).
RFM_AS_OF = _dt.date(2011, 12, 10)

# Number of score tiles in RFM scoring.
RFM_TILES = 5

# Unknown-member keys for guest lines.
WAREHOUSE_UNKNOWN_KEY = "UNKNOWN"
ETL_UNKNOWN_KEY = -1
ETL_UNKNOWN_ID = "UNKNOWN"
UNKNOWN_COUNTRY = "Unknown"

# Product key of a fact line without a stock code: 32 characters, none of them a
# hexadecimal digit, so it can never equal an MD5 key.
NULL_PRODUCT_KEY = "-" * 32

# Every character Python's str.strip() treats as white space.
WHITESPACE_CHARS = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Batch size of relational database appends.
JDBC_BATCH_SIZE = 5000
