"""Exact duplicates by sorting documents on their content.

Sampled splitters deal the texts into ranges, every range is sorted externally, and equal
normalised texts, now neighbours, are compared in full. A text whose copies outweigh a whole
range is dealt over several, so that no task gets all of them.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import materialize

START = 48  # letters of a text in a range's splitter, so that splitters stay small


def normalised(text: str) -> Column:
    """The text with A-Z, and no other letters, in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    # lower() would change other letters too. A chain of replace() is ten times faster than translate().
    letters = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c.lower())), string.ascii_uppercase, text)
    return F.when(ascii_only, F.lower(text)).otherwise(letters)


def exact_duplicates(documents: DataFrame, *, keep: str = "smallest", ranges: int | None = None) -> DataFrame:
    """Group documents whose normalised texts are identical.

    Returns one row per document: doc_id, keep_id (the document of its group that stays: the one
    with the ``smallest`` or ``largest`` doc_id), group_size, kept (whether this row stays) and
    text_sha256 (lowercase hex, normalised text in UTF-8). Null texts count as empty, and empty
    texts are equal. Rows that repeat a doc_id count as documents of their own; one row of each
    group is kept. Rows without a doc_id are left out. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    ranges = ranges or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowered = F.lower(F.coalesce("text", F.lit("")))  # equal for equal normalised texts
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", "text", F.substring(lowered, 1, START).alias("start"), F.xxhash64(lowered).alias("mark")
    )

    # Texts whose copies outweigh an average range. There are fewer of them than ranges.
    weight = F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 64)
    average = texts.agg((weight / ranges).alias("average")).scalar()
    heavy = texts.groupBy("mark").agg(weight.alias("weight"), F.count("mark").alias("n"))
    heavy = heavy.where((F.col("n") > 1) & (F.col("weight") > average))
    heavy = heavy.select("mark", F.ceil(F.col("weight") / average).alias("slots"))
    slot = F.coalesce(F.pmod(F.xxhash64("doc_id"), "slots"), F.lit(-1))
    placed = texts.join(F.broadcast(heavy), "mark", "left").select("doc_id", "text", "start", "mark", slot.alias("slot"))

    # The window's keys include the splitters, so it sorts each range in place.
    first, best = (F.desc, F.max) if keep == "largest" else (F.asc, F.min)
    same = Window.partitionBy("start", "mark", "slot", "text")
    ordered = same.orderBy(first("doc_id"))
    sorted_texts = placed.repartitionByRange(ranges, "start", "mark", "slot").withColumn("text", normalised("text"))
    runs = sorted_texts.select(
        "doc_id",
        F.row_number().over(ordered).alias("place"),
        best("doc_id").over(same).alias("head"),
        F.count("doc_id").over(same).alias("size"),
        F.sha2("text", 256).alias("text_sha256"),
        F.when((F.col("slot") >= 0) & (F.row_number().over(ordered) == 1), F.col("text")).alias("text"),
    )
    runs = materialize(runs, "equal-texts")

    # A heavy text has one run for each of its slots; together they number at most twice the ranges.
    whole = runs.where(F.col("text").isNotNull()).groupBy("text", "text_sha256").agg(
        best("head").alias("keep_id"), F.sum("size").alias("group_size"), F.collect_list("head").alias("heads")
    )
    whole = whole.select("text_sha256", "keep_id", "group_size", F.explode("heads").alias("head"))
    keep_id = F.coalesce("keep_id", "head")
    return runs.drop("text").join(F.broadcast(whole), ["text_sha256", "head"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", "size").alias("group_size"),
        ((F.col("place") == 1) & (F.col("head") == keep_id)).alias("kept"),
        "text_sha256",
    )
