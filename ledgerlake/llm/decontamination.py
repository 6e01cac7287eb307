"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item's MinHash says little about a document a hundred times its size. So items are
partitioned by size, and each partition is compared with windows of the documents of at most
about four times the items' size. Two neighbouring windows overlap by half, so every passage
as long as an item lies whole in one of them.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import map_texts, mix, shingle_hashes, word_hashes

HASHES = 64  # an item contained at 0.8 is missed at most once in half a million
BLOCK = 20_000  # items that are held in memory at once
_LOW = 0xFFFF


def signature_ranks(shingles: np.ndarray, length: int) -> np.ndarray:
    """Rank of each shingle (second axis) for each of ``length`` coordinates (first axis)."""
    place = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    rank = (place + np.arange(length, dtype=np.uint32)[:, None]) * np.uint32(0x85EBCA6B)
    rank ^= rank >> np.uint32(15)
    rank *= np.uint32(0xC2B2AE35)
    rank ^= rank >> np.uint32(13)
    rank *= np.uint32(0x27D4EB2F)
    return rank


class _Items:
    """The items of one block, by size partition and signature value."""

    def __init__(self, rows: list[tuple[int, str]], words: int):
        self.words = words
        self.ids: list[int] = []
        self.sets: list[np.ndarray] = []
        by_size = defaultdict(lambda: ([], []))
        for item_id, text in rows:
            hashes = word_hashes((text or "").encode())[0]
            if len(hashes) < words:
                continue
            found = np.unique(shingle_hashes(hashes, words))
            keys = signature_ranks(found, HASHES).min(axis=1).astype(np.uint64) | _COORDINATE
            level = max(3, (len(found) - 1).bit_length())
            by_size[level][0].append(keys)
            by_size[level][1].append(np.full(HASHES, len(self.ids)))
            self.ids.append(item_id)
            self.sets.append(found)
        self.levels = {}
        for level, (keys, owners) in sorted(by_size.items()):
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(keys, kind="stable")
            sieve = np.zeros((HASHES, _LOW + 1), bool)
            sieve[(keys >> np.uint64(32)).astype(int), (keys & np.uint64(_LOW)).astype(int)] = True
            self.levels[level] = keys[order], owners[order], sieve

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Items that share a signature value with a window of their size."""
        found: set[int] = set()
        if not self.levels:
            return found
        size = 1 << min(self.levels)
        lowest = [
            np.minimum.reduceat(signature_ranks(part, HASHES), np.arange(0, len(part), size), axis=1)
            for part in np.split(shingles, range(_PART, len(shingles), _PART))
        ]
        blocks = np.concatenate(lowest, axis=1)
        for level in range(min(self.levels), max(self.levels) + 1):
            if level in self.levels:
                keys, owners, sieve = self.levels[level]
                windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
                k, w = np.nonzero(sieve[np.arange(HASHES)[:, None], windows & _LOW])
                values = np.unique(windows[k, w].astype(np.uint64) | _COORDINATE[k])
                for a, b in zip(np.searchsorted(keys, values), np.searchsorted(keys, values, "right"), strict=True):
                    found.update(owners[a:b].tolist())
            if blocks.shape[1] % 2:
                blocks = np.concatenate([blocks, blocks[:, -1:]], axis=1)
            blocks = np.minimum(blocks[:, ::2], blocks[:, 1::2])
        return found


_COORDINATE = np.arange(HASHES, dtype=np.uint64) << np.uint64(32)
_PART = 1 << 16


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, *, words: int = 5, percent: int = 80, block: int = BLOCK
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``percent`` / 100 of
    the ``words``-word shingles: doc_id, item_id, shared, n_shingles (of the item).

    Candidates are verified on the document's full shingle set. Items are searched in blocks of
    about ``block``, one pass over the documents each, so a benchmark of any size fits into
    memory. Items shorter than ``words`` words can't be told from ordinary text and are ignored.
    """
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    count = -(-items.count() // block) or 1
    found = None
    for i in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).distinct().collect()
        part = _search(documents, _Items([tuple(r) for r in rows], words), percent)
        found = part if found is None else found.unionByName(part)
    return found


def _search(documents: DataFrame, items: _Items, percent: int) -> DataFrame:
    def search(doc_id: int, text: bytes) -> list[dict] | None:
        hashes = word_hashes(text)[0]
        if len(hashes) < items.words:
            return None
        shingles = shingle_hashes(hashes, items.words)
        candidates = sorted(items.candidates(shingles))
        if not candidates:
            return None
        own = np.unique(shingles)
        shared = [int(np.isin(items.sets[c], own).sum()) for c in candidates]
        return [
            {"doc_id": doc_id, "item_id": items.ids[c], "shared": n, "n_shingles": len(items.sets[c])}
            for c, n in zip(candidates, shared, strict=True)
            if 100 * n >= percent * len(items.sets[c])
        ]

    return map_texts(documents, search, "doc_id long, item_id long, shared long, n_shingles long")
