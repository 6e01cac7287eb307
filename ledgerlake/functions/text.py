"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.constants import MISSING_DESCRIPTIONS, WHITESPACE_CHARS


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of every kind (tabs, no-break spaces...).

    Spark's ``trim`` removes only the space character, so the full set is passed.
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def clean_description(col: Column) -> Column:
    """Strip white space, then treat '', 'nan' and 'None' (exact case) as missing."""
    stripped = strip_whitespace(col)
    return F.when(~stripped.isin(*MISSING_DESCRIPTIONS), stripped)


def sanitize_header(col: Column) -> Column:
    """Workbook header text to a column name: strip outer white space, spaces to '_'."""
    return F.replace(strip_whitespace(col), F.lit(" "), F.lit("_"))
