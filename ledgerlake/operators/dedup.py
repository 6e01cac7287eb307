"""Repeated source lines.

Two raw lines are copies when they are equal in the eight export columns; NULL
equals NULL and NaN equals NaN, as Spark's grouping already treats them. Nearly all
lines are distinct, so they are dealt out by some of their columns first and then
grouped: grouping before the shuffle would hold all lines of a scan task in memory
and drop next to none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.constants import SOURCE_COLUMNS
from ledgerlake.schemas import RAW_SCHEMA


def _copies_together(raw: DataFrame) -> DataFrame:
    """The lines, dealt out so that copies of a line are in one partition.

    Lines of an invoice stay side by side, so what they have in common takes little room once
    compressed, in the shuffle and in tables written from it.
    """
    return raw.repartition("Invoice", "InvoiceDate")


def distinct_lines(raw: DataFrame, position: str = "source_pos") -> DataFrame:
    """One row per distinct line with the smallest position of its copies."""
    return _copies_together(raw).groupBy(*SOURCE_COLUMNS).agg(F.min(position).alias("first_pos"))


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Every line that occurs more than once, with where its copies sit.

    A line's few sheets are collected, since a distinct count would shuffle all lines twice.
    """
    groups = _copies_together(raw).groupBy(*SOURCE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set("source_sheet")).cast("long").alias("sheets"),
        F.min("source_pos").alias("first_pos"),
        F.max("source_pos").alias("last_pos"),
    )
    return groups.where(F.col("copies") > 1)


def duplicate_summary(raw: DataFrame) -> DataFrame:
    """rows_in, rows_out (distinct lines) and dropped, in one row."""
    per_line = _copies_together(raw).groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_line.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
    ).withColumn("dropped", F.col("rows_in") - F.col("rows_out"))


def line_key() -> Column:
    """A digest that two raw lines share exactly if all eight export columns are equal."""
    values = []
    for field in RAW_SCHEMA.fields:
        if field.name in SOURCE_COLUMNS:
            value = F.col(field.name)
            text = (value + F.lit(0.0) if field.dataType.typeName() == "double" else value).cast("string")  # -0.0 equals 0.0
            values.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*values), 256))


def lines_not_in(lines: DataFrame, received: DataFrame) -> DataFrame:
    """The ``lines`` whose ``line`` key is not among those of ``received``.

    The received lines are matched with the new ones, not the other way round, so that Spark can
    send a small delivery to them instead of shuffling all that was ever received.
    """
    sent_again = received.select("line").join(lines.select("line"), "line", "left_semi")
    return lines.join(sent_again, "line", "left_anti")
