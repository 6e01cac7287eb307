"""Merkle manifest of a table: one digest for all rows, and for each row the proof that it is in.

Rows are ranked within their group. The digits of a rank, in the base of the tree's fanout, name
the nodes above a row. Rows are taken in blocks of four digits; one aggregation per digit rolls a
block up, each nesting the nodes below it, and a block's top node is a row of the next round.
The nested nodes are then unfolded from the top down, and each passes its proof on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import materialize

DIGITS = 4  # of a block, so a block holds at most fanout ** 4 rows
_HEX = 64  # letters of a digest
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: sha256 over its values, each after its length in bytes; null is ``-``."""

    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for the siblings of a proof, level by level from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def merkle_manifest(
    rows: DataFrame, digest: str, *, group: str, order: str, fanout: int = 8, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The tree over the column ``digest``, per ``group`` in the order of ``order``, and over the
    groups' roots in the order of ``group``.

    Every ``fanout`` neighbours become the digest of their digests, the last ones even if fewer,
    until one node is left; a single row is its group's root itself. Returns a row for each row:
    the columns group, order, digest and ``keep``, its group's root as subroot, the whole tree's
    root, and ``proof``, which has for each level from the leaf up the digests of the siblings
    before and after it. Nulls come first in both orders, and a null group is a group like
    any other. Rows with equal ``order`` are ordered by digest. No rows give no rows.
    """
    leaves = _ranked(rows.select(
        F.col(group).alias("g"), F.col(order).alias("o"), F.col(digest).alias("h"),
        F.struct(F.col(order).alias("o"), *[F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)]).alias("row"),
    ))
    rounds = _roll_up(leaves, fanout)
    groups = _ranked(rounds[-1].select(F.lit(0).alias("g"), F.col("g").alias("o"), "h", F.col("g").alias("row")))
    group_rounds = _roll_up(groups, fanout)

    tree = group_rounds[-1].select("g", F.struct(F.col("h").alias("root")).alias("known"), F.array().cast(_PROOF).alias("proof"))
    groups = _unfold(group_rounds, tree, fanout)
    groups = groups.select(F.col("row").alias("g"), F.struct("known.root", F.col("h").alias("subroot")).alias("known"), "proof")
    return _unfold(rounds, groups, fanout).select(
        F.col("g").alias(group), F.col("row.o").alias(order), F.col("h").alias(digest),
        *[F.col(f"row.keep{i}").alias(c) for i, c in enumerate(keep)], "known.subroot", "known.root", "proof",
    )


def _ranked(rows: DataFrame) -> DataFrame:
    """The rows (g, o, h, row) with their rank in their group, from 0, and ``nodes``, its size."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(ranges, "g", "o", "h").sortWithinPartitions("g", "o", "h").drop("o")
    # The id's upper bits number the ranges, the lower ones the rows in a range.
    ordered = materialize(ordered.withColumn("id", F.monotonically_increasing_id()), "ordered-rows")
    parts = ordered.groupBy(F.col("g").alias("of"), F.shiftright("id", 33).alias("part")).agg(
        F.count("id").alias("n"), F.min("id").alias("first")
    )
    group = Window.partitionBy("of")  # a group has at most one row here for each range
    before = F.sum("n").over(group.orderBy("part")) - F.col("n")
    parts = parts.select("of", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("nodes"))
    ranked = ordered.join(parts, F.col("g").eqNullSafe(F.col("of")) & (F.shiftright("id", 33) == F.col("part")))
    return ranked.select("g", (F.col("id") + F.col("shift")).alias("rank"), "nodes", "h", "row")


def _level(nodes: str, fanout: int, digit: int) -> Column:
    """How many nodes a group has at the level that ``digit`` numbers."""
    return F.ceil(F.col(nodes) / fanout**digit)


def _roll_up(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Blocks of every round, as stored tables; in the last, each group has one, its root."""
    rounds = []
    while True:
        digits = [F.pmod(F.floor(F.col("rank") / fanout**i), F.lit(fanout)).alias(f"d{i}") for i in range(DIGITS)]
        block = F.floor(F.col("rank") / fanout**DIGITS).alias("block")
        level = nodes.select("g", block, "nodes", *digits, "h", F.col("row").alias("below")).repartition("g", "block")
        for i in range(DIGITS):
            above = [f"d{j}" for j in range(i + 1, DIGITS)]
            below = F.array_sort(F.collect_list(F.struct(f"d{i}", "h", "below")))
            level = level.groupBy("g", "block", "nodes", *above).agg(below.alias("below"))
            joined = F.sha2(F.array_join("below.h", ""), 256)
            level = level.withColumn("h", F.when(_level("nodes", fanout, i) > 1, joined).otherwise(F.col("below")[0]["h"]))
        rounds.append(materialize(level, "tree-blocks"))
        size = _level("nodes", fanout, DIGITS)
        if rounds[-1].where(size > 1).isEmpty():
            return rounds
        nodes = rounds[-1].select("g", F.col("block").alias("rank"), size.alias("nodes"), "h", F.col("block").alias("row"))


def _unfold(rounds: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The rows that were rolled up, with what is ``known`` of their group's top and their proof."""
    tops = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        # A block and the proof of its top node meet by grouping.
        both = blocks.drop("h").unionByName(tops.select("g", "block", "known", "proof"), allowMissingColumns=True)
        level = both.groupBy("g", "block").agg(*[F.any_value(c, True).alias(c) for c in ("nodes", "below", "known", "proof")])
        for i in reversed(range(DIGITS)):
            level = level.select("g", "nodes", "known", "proof", F.array_join("below.h", "").alias("all"), F.posexplode("below"))
            siblings = F.struct(
                F.substring("all", F.lit(1), F.col("pos") * _HEX).alias("before"),
                F.substring("all", F.col("pos") * _HEX + _HEX + 1, F.length("all")).alias("after"),
            )
            longer = F.concat(F.array(siblings), "proof")
            level = level.select(
                "g", "nodes", "known", F.when(_level("nodes", fanout, i) > 1, longer).otherwise(F.col("proof")).alias("proof"),
                F.col("col.h").alias("h"), F.col("col.below").alias("below"),
            )
        found = level.select("g", F.col("below").alias("row"), "h", "known", "proof")
        tops = found.select("g", F.col("row").alias("block"), "known", "proof")
    return found
