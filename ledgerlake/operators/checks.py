"""Data checks. Each returns the violations as a DataFrame; empty means the check passes.

Checks on one table share a single scan: all of its not-null counts are computed in
one aggregation, and key checks aggregate per key (map-side combined) before any
join, so a check never ships raw rows between tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column_name, failures) for every listed column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]
    )
    return counts.select(F.inline(pairs)).select(F.lit(model).alias("model"), "column_name", "failures")


def check_not_null(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """Columns holding NULLs, with the number of NULL rows."""
    return null_counts(df, model, columns).where(F.col("failures") > 0)


def key_text(columns: Sequence[str]) -> Column:
    """A key as text; a composite key joins its parts with '|'."""
    if len(columns) == 1:
        return F.col(columns[0]).cast("string")
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def repeated_keys(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column_name, value, occurrences) of key values occurring more than once.

    Rows with a NULL key part are ignored, as a unique test ignores NULL.
    """
    present = df
    for c in columns:
        present = present.where(F.col(c).isNotNull())
    counts = present.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1).select(
        F.lit(model).alias("model"),
        F.lit("|".join(columns)).alias("column_name"),
        key_text(columns).alias("value"),
        "occurrences",
    )


def check_accepted_values(df: DataFrame, model: str, column: str, accepted: Iterable[str]) -> DataFrame:
    """(model, value, occurrences) of non-NULL values outside the accepted list."""
    values = list(accepted)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(model).alias("model"), "value", "occurrences")
    )


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """(relationship, child_key, orphan_rows): non-NULL child keys without a parent.

    The child is first reduced to one row per key with its row count, so the anti
    join sees distinct keys, not fact rows.
    """
    keys = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_key"))
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    parents = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("_key")).distinct()
    return keys.join(parents, "_key", "left_anti").select(
        F.lit(column).alias("relationship"),
        F.col("_key").cast("string").alias("child_key"),
        "orphan_rows",
    )


def row_count_mismatch(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """One row (fact_rows, staging_rows) when the counts differ; none when equal.

    Both counts come from one aggregation over the tagged union of the two inputs.
    """
    tagged = fact.select(F.lit(True).alias("_is_fact")).unionByName(
        staged.select(F.lit(False).alias("_is_fact"))
    )
    counts = tagged.agg(
        F.count_if(F.col("_is_fact")).alias("fact_rows"),
        F.count_if(~F.col("_is_fact")).alias("staging_rows"),
    )
    return counts.where(F.col("fact_rows") != F.col("staging_rows"))


class EmptyTableError(RuntimeError):
    """Raised when a loaded table that must have rows has none."""


def require_rows(df: DataFrame, what: str = "fact") -> DataFrame:
    """Count the rows; raise ``EmptyTableError`` when there are none.

    Returns the one-row count of ``df`` so callers can report it.
    """
    if df.isEmpty():
        log.error("validation failed: the loaded %s has 0 rows", what)
        raise EmptyTableError(f"the loaded {what} has no rows")
    return df.agg(F.count(F.lit(1)).alias("fact_rows"))
