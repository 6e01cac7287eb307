"""Running maxima in landing order without one task per sequence.

A window ``partitionBy(sheet).orderBy(pos)`` would put a whole sheet, which can be
half of all lines, into one task. Here positions are cut into fixed-size blocks:

1. each block's maximum is an ordinary grouped aggregate;
2. the maximum of all earlier blocks comes from a window over the block table,
   which has one row per block (rows / block_size), not one per line;
3. within a block a window over at most ``block_size`` rows adds the running part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def previous_max(
    df: DataFrame,
    sequence: str,
    position: str,
    value: str,
    out: str,
    *,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``sequence`` with a strictly
    smaller ``position`` (NULL when there is none)."""
    blocked = df.withColumn("_block", F.floor(F.col(position) / F.lit(block_size)).cast("long"))
    block_max = blocked.groupBy(sequence, "_block").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(sequence).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(sequence, "_block", F.max("_bmax").over(earlier).alias("_carry"))
    inside = (
        Window.partitionBy(sequence, "_block")
        .orderBy(F.col(position))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_local = blocked.withColumn("_local", F.max(value).over(inside))
    joined = with_local.join(carried, [sequence, "_block"], "left")
    return joined.withColumn(out, F.greatest("_carry", "_local")).drop("_block", "_carry", "_local")
