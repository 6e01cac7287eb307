"""Column expressions. Every function returns a ``Column`` evaluated inside the JVM."""

from ledgerlake.functions.classify import classify_etl, classify_warehouse
from ledgerlake.functions.dates import (
    date_key,
    day_name,
    iso_week,
    month_index,
    month_name,
    month_start,
    weekday_monday_one,
    year_month,
)
from ledgerlake.functions.keys import md5_key
from ledgerlake.functions.money import (
    cents_to_decimal,
    decimal_line_revenue,
    float_line_revenue,
    rounded_ratio,
)
from ledgerlake.functions.text import clean_description, sanitize_header, strip_whitespace

__all__ = [
    "cents_to_decimal",
    "classify_etl",
    "classify_warehouse",
    "clean_description",
    "date_key",
    "day_name",
    "decimal_line_revenue",
    "float_line_revenue",
    "iso_week",
    "md5_key",
    "month_index",
    "month_name",
    "month_start",
    "rounded_ratio",
    "sanitize_header",
    "strip_whitespace",
    "weekday_monday_one",
    "year_month",
]
