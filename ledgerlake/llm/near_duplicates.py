"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

A hash places a document's shingles on a circle of 2^20 places; one permutation of the places,
shifted by k, ranks them, and the lowest rank is signature coordinate k. So a shingle's ranks for
all coordinates lie side by side in one table. Shingles that meet at a place only make sets look
more alike. Documents that agree in a whole band of coordinates are compared on their full
shingle sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.shingles import map_texts, mix, shingle_hashes, word_hashes
from ledgerlake.session import discard, materialize

BANDS, ROWS = 48, 6  # a pair at similarity 0.8 is missed once in two million
FEW = 48  # members of a bucket that are compared with each other
_BLOCK = 256
_CIRCLE = 20  # bits of a place
_RANKS = np.random.default_rng(20_101).permutation(1 << _CIRCLE).astype(np.uint32)
_RANKS = np.append(_RANKS, _RANKS[: 1 << 12])  # longer signatures than this would leave the circle


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """The circulant MinHash coordinates of a non-empty set of shingle hashes."""
    ranks = np.lib.stride_tricks.sliding_window_view(_RANKS, length)
    places = (mix(shingles) >> np.uint64(64 - _CIRCLE)).astype(np.int64)
    parts = np.split(places, range(_BLOCK, len(places), _BLOCK))
    return np.min([ranks[part].min(axis=0) for part in parts], axis=0)


def near_duplicates(
    documents: DataFrame, *, words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS, few: int = FEW
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, directly or through others.

    Returns one row per document: doc_id, n_shingles (size of its set), component_id (smallest
    doc_id of its group) and kept (whether it is that smallest one). A text with fewer words
    is one shingle; a text without words has none and is linked with nothing.

    Documents with equal sets are compared as one. The members of a band's bucket are compared
    with its hub, the member that shares most buckets with others. Where several groups remain,
    up to ``few`` members are compared with each other; more are dealt into smaller buckets by what they
    have and the hub lacks, and these are treated in the same way. So a large group takes few
    comparisons a member, and no link is lost.
    """

    def sketch(doc_id: int, text: bytes) -> dict:
        found = np.unique(shingle_hashes(word_hashes(text)[0], words))
        if not len(found):
            return {"doc_id": doc_id, "n_shingles": 0, "key_a": 0, "key_b": 0, "bands": []}
        parts = signature(found, bands * rows).reshape(bands, rows).astype(np.uint64)
        keys = np.arange(bands, dtype=np.uint64)
        for i in range(rows):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, i])
        a, b = mix(found).sum(), mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum()
        return {
            "doc_id": doc_id,
            "n_shingles": len(found),
            "key_a": int(a.astype(np.int64)),
            "key_b": int(b.astype(np.int64)),
            "bands": keys.astype(np.int64),
        }

    def full_set(doc_id: int, text: bytes) -> dict:
        found = np.unique(shingle_hashes(word_hashes(text)[0], words))
        return {"doc_id": doc_id, "shingles": found.astype(np.int64)}

    sketches = materialize(
        map_texts(documents, sketch, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"),
        "sketches",
    )
    same = ["n_shingles", "key_a", "key_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    firsts = sketches.join(
        classes.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    entries = firsts.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("id").alias("members")).where("members > 1")
    buckets = materialize(entries.join(shared, "band"), "buckets")

    wanted = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = materialize(
        map_texts(documents.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id", "left_semi"),
                  full_set, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]),
        "shingle-sets",
    )
    central = buckets.groupBy("id").agg(F.sum("members").alias("weight"))
    waiting = materialize(buckets.join(central, "id").select("band", "id", "n", "weight", F.col("id").alias("g")), "open-buckets")
    groups = materialize(central.select(F.col("id").alias("node"), F.col("id").alias("component")), "groups")
    dealt_by_band = True
    while not waiting.isEmpty():
        hubs = waiting.groupBy("band").agg(F.max(F.struct("weight", "id", "n")).alias("hub"))
        members = waiting.join(hubs, "band").where("id != hub.id").withColumns(
            {"hub_n": F.col("hub.n"), "hub": F.col("hub.id")}
        )
        met = materialize(_overlaps(members.select("hub", "id", "n", "hub_n").distinct(), sets), "overlaps")
        close = met.where(_similar("n", "hub_n", "common", percent)).select(F.col("hub").alias("first"), "id")
        groups = _joined_groups(groups, close)
        members = materialize(_with_several_groups(_grouped(members, groups)), "members")
        discard(waiting)

        crowd = members.where(F.col("members") > few).select("hub", "hub_n", "id", "n", "weight", "g").distinct()
        if dealt_by_band:  # later buckets are apart because their members differ from an earlier hub
            crowd, dealt_by_band = _overlaps(_around_one_hub(crowd, groups), sets), False
        else:
            crowd = crowd.join(met.select("hub", "id", "common"), ["hub", "id"])
        crowd = materialize(crowd, "crowd")
        close = crowd.where(_similar("n", "hub_n", "common", percent)).select(F.col("hub").alias("first"), "id")
        pairs = _open_pairs(members.where(F.col("members") <= few), percent)
        pairs = pairs.unionByName(_pairs_within_hub(crowd, percent))
        groups = _joined_groups(groups, _verified(pairs, sets, percent).unionByName(close))
        # Most of a crowd is in one group by now; where all of it is, nothing is left to find.
        open_crowd = _with_several_groups(_grouped(crowd, groups), "hub")
        differences = materialize(_differences(open_crowd, sets, percent), "differences")
        waiting = materialize(_with_several_groups(_deal_by_difference(differences)).drop("members"), "open-buckets")
        discard(met, members, crowd, differences)
    discard(buckets, sets, waiting)
    groups = groups.withColumnRenamed("node", "id")

    members = sketches.join(classes, same, "left").join(groups, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return members.select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def _similar(n: str, m: str, common: str, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles with ``common`` shared ones are similar enough."""
    return F.col(common) * 100 >= (F.col(n) + F.col(m) - F.col(common)) * percent


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The stored groups after joining those that the links connect, stored again.

    Only groups that are still apart take part in the search for components, so its work
    shrinks from step to step.
    """
    ends = links.join(groups.toDF("first", "a"), "first").join(groups.toDF("id", "b"), "id").where("a != b")
    merged = connected_components(ends, "a", "b")
    if merged.isEmpty():
        discard(merged)
        return groups
    found = groups.join(merged.toDF("component", "whole"), "component", "left")
    joined = materialize(found.select("node", F.coalesce("whole", "component").alias("component")), "groups")
    discard(groups, merged)
    return joined


def _grouped(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries with ``g``, the group that their documents are in so far."""
    return entries.drop("g").join(groups.toDF("id", "g"), "id")


def _with_several_groups(entries: DataFrame, bucket: str = "band") -> DataFrame:
    """The entries of buckets whose members are in different groups, with the number of members."""
    sizes = entries.groupBy(bucket).agg(F.min("g").alias("low"), F.max("g").alias("high"), F.count("id").alias("members"))
    return entries.join(sizes.where("low < high").select(bucket, "members"), bucket)


def _around_one_hub(crowd: DataFrame, groups: DataFrame) -> DataFrame:
    """The crowds of all hubs that are in one group as one crowd, around the hub with most members.

    A large group has many buckets with hubs of their own, and most of its members are in several.
    """
    hubs = crowd.groupBy("hub", "hub_n").agg(F.count("id").alias("size")).join(groups.toDF("hub", "hub_g"), "hub")
    largest = hubs.groupBy("hub_g").agg(F.max(F.struct("size", "hub", "hub_n")).alias("to"))
    moved = crowd.drop("hub_n").join(hubs.join(largest, "hub_g").select("hub", "to"), "hub")
    moved = moved.select(F.col("to.hub").alias("hub"), F.col("to.hub_n").alias("hub_n"), "id", "n", "weight", "g")
    return moved.where("id != hub").distinct()


def _open_pairs(waiting: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket that are in different groups and whose sizes allow the similarity."""
    other = waiting.select("band", F.col("id").alias("id2"), F.col("n").alias("n2"), F.col("g").alias("g2"))
    fits = F.least("n", "n2") * 100 >= F.greatest("n", "n2") * percent
    pairs = waiting.join(other, "band").where((F.col("id") < F.col("id2")) & (F.col("g") != F.col("g2")) & fits)
    return pairs.select(F.col("id").alias("first"), F.col("id2").alias("id"))


def _differences(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each member of a crowd, shingles that its hub lacks and one of which it must share with
    every similar member, unless all they share is in the hub.

    A similar set holds ``percent`` of a member's shingles. Those that the hub can't account for
    are among the others, so the first few of these, in one order for all, must meet.
    """
    own = sets.select(F.col("doc_id").alias("id"), "shingles")
    hub = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("h"))
    needed = F.greatest(F.lit(1), F.ceil(F.col("n") * percent / 100) - F.col("common"))
    first = F.slice(F.array_except("shingles", "h"), F.lit(1), (F.col("n") - F.col("common") - needed + 1).cast("int"))
    return crowd.join(own, "id").join(hub, "hub").select("hub", "id", "n", "weight", "g", first.alias("first"))


def _deal_by_difference(differences: DataFrame) -> DataFrame:
    """Buckets of members that share a shingle which their hub lacks."""
    dealt = differences.select("hub", "id", "n", "weight", "g", F.explode("first").alias("shingle"))
    return dealt.select(F.xxhash64("hub", "shingle").alias("band"), "id", "n", "weight", "g")


def _pairs_within_hub(crowd: DataFrame, percent: int) -> DataFrame:
    """Pairs that can be similar though all they share is in their hub.

    One of them is not similar to the hub itself, so the other must be smaller than the hub. That
    leaves few sizes for it, and pairs are joined on those.
    """
    share = F.col("common") * (100 + percent)
    least = F.ceil(F.col("n") * percent / 100)
    most = F.least(F.col("hub_n") - 1, F.floor(share / percent) - F.col("n"))
    apart = crowd.where(~_similar("n", "hub_n", "common", percent) & (least <= most))
    apart = apart.withColumn("m", F.explode(F.sequence(least.cast("long"), most.cast("long"))))
    other = crowd.select("hub", F.col("id").alias("id2"), F.col("n").alias("m"), F.col("g").alias("g2"), F.col("common").alias("common2"))
    enough = F.col("common2") * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    pairs = apart.join(other, ["hub", "m"]).where((F.col("g") != F.col("g2")) & enough)
    return pairs.select(F.least("id", "id2").alias("first"), F.greatest("id", "id2").alias("id"))


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of a hub and a member with the number of shingles in ``common``."""
    hub = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("h"))
    own = sets.select(F.col("doc_id").alias("id"), "shingles")
    return pairs.join(hub, "hub").join(own, "id").select(*pairs.columns, F.size(F.array_intersect("shingles", "h")).alias("common"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("first"), F.col("shingles").alias("s"))
    right = sets.select(F.col("doc_id").alias("id"), F.col("shingles").alias("t"))
    both = F.size(F.array_intersect("s", "t"))
    joined = pairs.distinct().join(left, "first").join(right, "id")
    return joined.where(both * 100 >= (F.size("s") + F.size("t") - both) * percent).select("first", "id")
