"""Relational database sink and source.

``append_rows`` sends rows in fixed-size batches and turns floating NaN into NULL
first, since databases have no NaN in numeric columns. ``scan_table`` reads a table
in parallel slices over ranges of a numeric column; Spark's range slicing keeps rows
below the lower bound, above the upper bound and with a NULL slicing column in the
first and last slices, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.constants import JDBC_BATCH_SIZE


def nan_to_null(df: DataFrame) -> DataFrame:
    """Every NaN in a float or double column becomes NULL; nothing else changes."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def append_rows(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = JDBC_BATCH_SIZE,
) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows. Appending is not
    refreshing: running twice stores every row twice."""
    (
        nan_to_null(df)
        .write.mode("append")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )


def scan_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    slices: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries over ``column``."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=slices,
        properties=properties or {},
    )


def key_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Smallest and largest value of a numeric column (one aggregate row)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)
