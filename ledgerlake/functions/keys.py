"""Surrogate keys that are stable across reloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(col: Column) -> Column:
    """Lower-case 32-digit hex MD5 of the value's text; integers hash their digits."""
    return F.md5(col.cast("string"))


def customer_id_text(customer_id: Column) -> Column:
    """A float customer number (20417.0) as its integer digits; NULL and NaN give NULL."""
    return F.when(~F.isnan(customer_id), customer_id.cast("long").cast("string"))


def customer_id_long(customer_id: Column) -> Column:
    """A float customer number as a long; NULL and NaN give NULL."""
    return F.when(~F.isnan(customer_id), customer_id.cast("long"))
