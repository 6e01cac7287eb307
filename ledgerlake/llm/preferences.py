"""Format preference pairs: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANSWERS = "assistant"


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the chosen and the rejected conversation of each ``pair_id``.

    Both tables have one row per turn: pair_id, turn, role, text. The longest common prefix of
    turns is rendered once as ``prompt``; the turns after it become the completions ``chosen``
    and ``rejected``. ``chosen_loss`` and ``rejected_loss`` hold the first and end character of
    each assistant turn in its completion; training masks everything else.

    Returns one row per pair_id of either table. A conversation missing on one side, or equal on
    both, gives an empty completion; null roles and texts count as empty. Where a turn number
    repeats within a conversation, its largest (role, text) is taken. Rows with a null pair_id
    or turn are left out.
    """
    sides = []
    for frame, side in ((chosen, "c"), (rejected, "r")):
        turn = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        empty = F.lit(None).cast("struct<role: string, text: string>")
        sides.append(frame.where("pair_id is not null and turn is not null").select(
            "pair_id", "turn", *[(turn if s == side else empty).alias(s) for s in "cr"]))
    turns = sides[0].unionByName(sides[1]).groupBy("pair_id", "turn").agg(F.max("c").alias("c"), F.max("r").alias("r"))
    pairs = turns.groupBy("pair_id").agg(F.array_sort(F.collect_list(F.struct("turn", "c", "r"))).alias("t"))
    first_difference = F.array_position(F.transform("t", lambda t: t["c"].eqNullSafe(t["r"])), F.lit(False))
    common = F.when(first_difference > 0, first_difference - 1).otherwise(F.size("t")).cast("int")
    pairs = pairs.withColumn("n_common_turns", common)
    rest = F.slice("t", F.col("n_common_turns") + 1, F.size("t"))
    pairs = pairs.select(
        "pair_id",
        "n_common_turns",
        F.slice("t", F.lit(1), F.col("n_common_turns"))["c"].alias("p"),
        *[F.filter(rest[side], lambda t: t.isNotNull()).alias(side) for side in "cr"],
    )
    return pairs.select(
        "pair_id",
        "n_common_turns",
        _rendered("p").alias("prompt"),
        _rendered("c").alias("chosen"),
        _answers("c").alias("chosen_loss"),
        _rendered("r").alias("rejected"),
        _answers("r").alias("rejected_loss"),
    )


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: str) -> Column:
    return F.concat_ws("", F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit("\n"))))


def _answers(turns: str) -> Column:
    """Where the assistant's texts, with the line end that closes them, lie in the rendering."""
    spans = "array<struct<first: int, end: int>>"

    def step(so_far: Column, t: Column) -> Column:
        first = so_far["at"] + F.length(_header(t))
        end = first + F.length(t["text"]) + 1
        span = F.struct(first.alias("first"), end.alias("end"))
        found = F.when(t["role"] == ANSWERS, F.array_append(so_far["found"], span)).otherwise(so_far["found"])
        return F.struct(end.alias("at"), found.cast(spans).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("found"))
    return F.aggregate(turns, start, step, lambda x: x["found"])
