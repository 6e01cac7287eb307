"""Calendar expressions. All dates and timestamps are zone-free."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Date as the integer yyyymmdd; NULL stays NULL."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(d: Column) -> Column:
    """Month label 'yyyy-MM'."""
    return F.date_format(d, "yyyy-MM")


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def month_index(d: Column) -> Column:
    """12 x year + month, so that differences count calendar months crossed."""
    return F.year(d) * 12 + F.month(d)


def month_name(d: Column) -> Column:
    """Full English month name, such as 'December'."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name, such as 'Wednesday'."""
    return F.date_format(d, "EEEE")


def weekday_monday_one(d: Column) -> Column:
    """Day of week with Monday = 1 up to Sunday = 7."""
    return F.weekday(d) + 1


def iso_week(d: Column) -> Column:
    """ISO-8601 week number (2010-01-03 is in week 53)."""
    return F.weekofyear(d)


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)
