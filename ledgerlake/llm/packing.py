"""Pack token sequences of documents into as few training sequences as possible."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import map_texts
from ledgerlake.llm.token_counts import piece_ids
from ledgerlake.session import materialize

GROUP = 50_000  # pieces that one task packs together
_END = b"\0\0\0\0"
# A word ends before these marks in any case, so a space there changes no token, but the word
# is then remembered once and not once with each mark.
_BEFORE_MARK = re.compile(r"(?<=[A-Za-z])(?=[.,])")


def token_pieces(documents: DataFrame, tokenizer_path: str, size: int) -> DataFrame:
    """Cut each document's ids, followed by id 0, into pieces of ``size``; the last may be
    shorter. ``tokenizer_path`` names a tokenizers file of the kind that drops white space."""

    def cut(doc_id: int, raw: bytes) -> list[dict]:
        words = _BEFORE_MARK.sub(" ", raw.decode("utf-8", "replace")).split(" ")
        ids = b"".join(piece_ids(tokenizer_path).of(words)) + _END
        return [
            {
                "doc_id": doc_id,
                "piece": at // (4 * size),
                "start": at // 4,
                "length": len(part := ids[at : at + 4 * size]) // 4,
                "ids_crc32": zlib.crc32(part),
            }
            for at in range(0, len(ids), 4 * size)
        ]

    return map_texts(documents, cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(lengths: list[int], size: int) -> list[list[int]]:
    """Indexes of the items of each bin of ``size``.

    Best fit in descending order comes first. Then the emptiest bin's items are moved to other
    bins with room, or exchanged for one or two smaller items there. Each step raises the sum
    of squared fills, so filled bins get fuller until the emptiest one is empty.
    """
    bins: list[list[int]] = []
    room: list[int] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    open_rooms = 0  # bit r is set if a bin has r left
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fits = open_rooms >> lengths[i]
        if fits:
            r = lengths[i] + (fits & -fits).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                open_rooms ^= 1 << r
        else:
            b, r = len(bins), size
            bins.append([])
            room.append(size)
        bins[b].append(i)
        room[b] = r - lengths[i]
        by_room[room[b]].append(b)
        open_rooms |= 1 << room[b]
    _search(bins, room, lengths)
    return [b for b in bins if b]


def _search(bins: list[list[int]], room: list[int], lengths: list[int]) -> None:
    """Empty underfull bins, emptiest first, as long as steps raise the sum of squared fills."""
    underfull = sorted((b for b in range(len(bins)) if room[b]), key=lambda b: -room[b])
    for source in underfull:
        improved = True
        while bins[source] and improved:
            improved = False
            for target in underfull:
                if target == source or not bins[target] or room[target] == 0 or room[target] > room[source]:
                    continue
                step = _step(bins[source], bins[target], room[target], lengths)
                if step:
                    out, back = step
                    gain = sum(lengths[i] for i in out) - sum(lengths[i] for i in back)
                    bins[source] = [i for i in bins[source] if i not in out] + back
                    bins[target] = [i for i in bins[target] if i not in back] + out
                    room[source] += gain
                    room[target] -= gain
                    improved = True
                    if not bins[source]:
                        break
        if bins[source]:
            return


def _step(source: list[int], target: list[int], room: int, lengths: list[int]) -> tuple[list[int], list[int]] | None:
    """Items to exchange so that the target, the fuller bin, gains most without overflowing."""
    best, found = 0, None
    for i in source:
        if best < lengths[i] <= room:
            best, found = lengths[i], ([i], [])
        for j in target:
            if best < lengths[i] - lengths[j] <= room:
                best, found = lengths[i] - lengths[j], ([i], [j])
    for big, small, forward in ((target, source, True), (source, target, False)):
        order = sorted(small, key=lengths.__getitem__)
        for j in big:
            a, b = 0, len(order) - 1
            while a < b:  # two of the smaller side against one of the larger
                pair = lengths[order[a]] + lengths[order[b]]
                gain = pair - lengths[j] if forward else lengths[j] - pair
                if best < gain <= room:
                    two = [order[a], order[b]]
                    best, found = gain, (two, [j]) if forward else ([j], two)
                if (gain > room) == forward:
                    b -= 1
                else:
                    a += 1
    return found


def pack_documents(documents: DataFrame, tokenizer_path: str, *, size: int = 2048, group: int = GROUP) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``size``.

    Only documents longer than ``size`` are cut. Returns per piece: doc_id, piece, start (ids of
    its document before it), length, ids_crc32, sequence_id and offset in that sequence. Full
    pieces are sequences of their own; the rest is dealt out at random into groups of about
    ``group`` pieces, each packed by one task, which costs at most about one sequence a group.
    """
    pieces = materialize(token_pieces(documents, tokenizer_path, size), "token-pieces")
    rest = pieces.where(F.col("length") < size)
    groups = -(-rest.count() // group) or 1

    def pack_group(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = frame["length"].tolist()
        sequence, offset = [0] * len(frame), [0] * len(frame)
        for b, items in enumerate(pack(lengths, size)):
            at = 0
            for i in items:
                sequence[i], offset[i] = b, at
                at += lengths[i]
        return frame.assign(sequence_id=[(s * groups + g) * 2 + 1 for s, g in zip(sequence, frame["g"], strict=True)],
                            offset=offset).drop(columns="g")

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    dealt = rest.withColumn("g", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    packed = dealt.groupBy("g").applyInPandas(pack_group, columns)
    full = pieces.where(F.col("length") == size).select(
        "*", (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.unionByName(full)
