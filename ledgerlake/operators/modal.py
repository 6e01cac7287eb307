"""Most frequent value per group.

Counting runs as a two-level aggregation: ``(group, value)`` pairs are counted with
map-side partial aggregation first, so a hot group is collapsed to one row per
distinct value and task before any shuffle. Only the small per-pair counts are
then ranked within their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group: str, value: str, count_col: str = "lines") -> DataFrame:
    """One row per (group, value) with its row count; NULL values are counted too."""
    return df.groupBy(group, value).agg(F.count(F.lit(1)).alias(count_col))


def rank_values(
    counts: DataFrame,
    group: str,
    value: str,
    count_col: str = "lines",
    count_nulls: bool = True,
) -> DataFrame:
    """Add ``value_rank`` (1 = the modal value) and ``variants`` to per-pair counts.

    With ``count_nulls`` NULL is a value like any other and wins ties; otherwise NULL
    ranks after every real value, so it is chosen only for a group without one. Ties
    on the count go to the smallest value in binary order.
    """
    order: list[Column] = [F.col(count_col).desc(), F.col(value).asc_nulls_first()]
    if not count_nulls:
        order.insert(0, F.col(value).isNull())
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn("value_rank", F.row_number().over(w)).withColumn(
        "variants", F.count(F.lit(1)).over(Window.partitionBy(group))
    )


def modal_value(df: DataFrame, group: str, value: str, *, count_nulls: bool = True) -> DataFrame:
    """One row per group with its most frequent ``value`` (see ``rank_values``)."""
    counts = value_counts(df, group, value)
    ranked = rank_values(counts, group, value, count_nulls=count_nulls)
    return ranked.where(F.col("value_rank") == 1).select(group, value)
