"""Global numbering and tiles without funnelling rows through one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves every row
into a single partition. ``sequential_index`` instead range-partitions by the order,
numbers rows inside each partition, and adds each partition's offset taken from a
per-partition count table (one row per partition, so its size is bounded by the
partition count, not by the data). The ordered rows are written once to the shared
folder so the counts and the numbering see the same rows and ids, even after a lost
executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import materialize

_ID_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _to_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sequential_index(
    df: DataFrame, order: Sequence[Column | str], name: str, *, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..n in the given total order (the order must have no ties).

    With an empty ``order`` the numbering is dense and unique but in no particular order.
    """
    cols = _to_columns(order)
    laid_out = df
    if cols:
        nparts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid_out = df.repartitionByRange(nparts, *cols).sortWithinPartitions(*cols)
    tagged = materialize(laid_out.withColumn("_mid", F.monotonically_increasing_id()), "numbering")
    pid = F.shiftright(F.col("_mid"), _ID_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), pid == F.col("_pid"), "inner")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _ID_BITS)
    return numbered.withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long")).drop(
        "_mid", "_pid", "_offset"
    )


def tile_of_rank(rank: Column, n: Column | int, tiles: int) -> Column:
    """Tile of the 1-based ``rank`` among ``n`` rows, as SQL NTILE assigns it: the first
    ``n mod tiles`` tiles hold one row more than the others."""
    n_col = F.lit(n) if isinstance(n, int) else n
    q = F.floor(n_col / tiles).cast("long")
    m = (n_col - q * tiles).cast("long")
    big = m * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        m + F.floor((rank - 1 - big) / q) + 1
    ).cast("int")


def ntile_by(
    df: DataFrame, order: Sequence[Column | str], tiles: int, name: str, *, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = NTILE(``tiles``) over the total ``order`` (ties must be broken)."""
    ranked = sequential_index(df, order, "_rank", partitions=partitions)
    total = ranked.agg(F.count("_rank").alias("_total"))  # one row
    tile = tile_of_rank(F.col("_rank"), F.col("_total"), tiles)
    return ranked.join(F.broadcast(total), F.lit(True)).withColumn(name, tile).drop("_rank", "_total")
