"""Remove exact repeats: bytes inside a string of fixed length that also starts elsewhere.

Two equal strings of ``LENGTH`` bytes hold the same anchor, the 16 bytes with the smallest
hash, at the same place. So each text is cut into runs of string starts that share an anchor,
and only runs with equal anchors need comparing. Whole runs that are equal are found by hash.
Runs that agree in part, at the ends of a repeated passage, go to a suffix array, where equal
strings become neighbours; what all strings of a comparison share counts there as one letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import map_texts, mix
from ledgerlake.llm.suffix_array import suffix_array
from ledgerlake.session import discard, materialize

LENGTH = 200
_GRAM = 16
_STEP = 8  # starts compared together in the suffix array
_PIECE = 1 << 23  # texts are anchored in pieces of so many string starts
CROWD = 20_000  # different runs of one anchor that one task compares


def _anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Hash and place of each anchor, with the first and last string start that it serves."""
    found = []
    for base in range(0, len(text) - length + 1, _PIECE):
        piece = text[base : base + _PIECE + length - 1]
        n = len(piece) - length + 1
        eight = np.ndarray((len(piece) - 7,), "<u8", piece, strides=(1,)).copy()
        hashes = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:])
        low = hashes & ~np.uint64(0xFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
        span, width = length - _GRAM + 1, 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:n], low[span - width : span - width + n])
        place = (low & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], n) - 1
        found.append((hashes[place[first]], place[first] + base, first + base, last + base))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def remove_repeats(documents: DataFrame, *, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string (32 or more) that also starts
    elsewhere in the texts, in the same document or another.

    Texts are compared as UTF-8 and as given, not as they are after removal; overlapping
    repeats count. Returns per document: doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes), kept_sha256 (of the remaining bytes) and spans (first and end byte of each run).
    """

    def runs(doc_id: int, text: bytes) -> dict | None:
        if len(text) < length:
            return None
        key, place, first, last = _anchors(text, length)
        ends = (last + length).tolist()
        content = [xxhash.xxh3_64_intdigest(text[i:j]) for i, j in zip(first.tolist(), ends, strict=True)]
        return {
            "doc_id": doc_id,
            "key": key.astype(np.int64),
            "place": place,
            "first": first,
            "last": last,
            "content": np.array(content, np.uint64).astype(np.int64),
        }

    lists = "key array<long>, place array<long>, first array<long>, last array<long>, content array<long>"
    found = materialize(map_texts(documents, runs, f"doc_id long, {lists}"), "runs")
    rows = found.select("doc_id", F.explode(F.arrays_zip("key", "place", "first", "last", "content")).alias("r"))
    rows = rows.select("doc_id", "r.*")
    keys = rows.groupBy("key").agg(
        F.count("key").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")
    )
    keys = keys.where("n > 1").select("key", (F.col("low") == F.col("high")).alias("alike"))
    shared = materialize(rows.join(keys, "key"), "shared-runs")
    discard(found)

    partly = shared.where("not alike")
    different = materialize(
        partly.groupBy("key", "content").agg(
            F.count("key").alias("n"), F.min(F.struct("doc_id", "place", "first", "last")).alias("at")
        ),
        "different-runs",
    )
    whole = shared.where("alike").select("doc_id", "first", "last").unionByName(
        partly.join(different.where("n > 1").select("key", "content"), ["key", "content"], "left_semi")
        .select("doc_id", "first", "last")
    )
    crowded = different.groupBy("key").agg(F.count("key").alias("runs")).where(F.col("runs") > crowd).select("key")
    pieces = materialize(_texts_of_runs(documents, different, length), "run-texts")
    few = pieces.join(crowded, "key", "left_anti")
    part = few.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _compare(batches, length), "doc_id long, first long, last long"
    )
    many = _by_string(pieces.join(crowded, "key", "left_semi"), length)
    starts = materialize(whole.unionByName(part).unionByName(many), "repeated-starts")
    discard(shared, different, pieces)

    def removed(doc_id: int, text: bytes, spans: list[dict] | None) -> dict:
        merged: list[list[int]] = []
        for first, end in sorted((s["first"], s["last"] + length) for s in spans or ()):
            if merged and first <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([first, end])
        kept, at = hashlib.sha256(), 0
        for first, end in merged:
            kept.update(text[at:first])
            at = end
        kept.update(text[at:])
        return {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "n_removed": sum(b - a for a, b in merged),
            "n_spans": len(merged),
            "kept_sha256": kept.hexdigest(),
            "spans": [{"first": a, "end": b} for a, b in merged],
        }

    spans = starts.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("repeats"))
    return map_texts(
        documents.select("doc_id", "text").join(spans, "doc_id", "left"),
        removed,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
        "spans array<struct<first: long, end: long>>",
        "repeats",
    )


def _texts_of_runs(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The runs (key, n, at) with the bytes that their strings cover."""

    def cut(doc_id: int, text: bytes, wanted: list[dict]) -> list[dict]:
        return [
            {"doc_id": doc_id, **r, "bytes": text[r["first"] : r["last"] + length]}
            for r in wanted
        ]

    wanted = runs.select("at.doc_id", F.struct("key", "n", "at.place", "at.first", "at.last").alias("r"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("r").alias("wanted"))
    return map_texts(
        documents.select("doc_id", "text").join(wanted, "doc_id"),
        cut,
        "doc_id long, key long, n long, place long, first long, last long, bytes binary",
        "wanted",
    )


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated string starts among runs sorted by key; all runs of a key are compared together."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if len(held) > 2_000 and row["key"] != held[-1]["key"]:
                yield _repeated(held, length)
                held = []
            held.append(row)
    if held:
        yield _repeated(held, length)


def _repeated(runs: list[dict], length: int) -> pa.RecordBatch:
    step = _STEP
    cores: dict[tuple, list[tuple[int, int]]] = {}
    for i, run in enumerate(runs):
        nearest, farthest = run["place"] - run["last"], run["place"] - run["first"]
        for q in range(nearest // step, farthest // step + 1):
            # The strings that start q * step to q * step + step - 1 bytes before the anchor.
            start = farthest - q * step - step + 1
            core = run["bytes"][start + step - 1 : start + length]
            cores.setdefault((run["key"], q, core), []).append((i, start))
    out: set[tuple[int, int]] = set()
    letters: list[int] = []
    strings: list[tuple[int, int, int, int]] = []  # place in letters, run, first start, number
    for letter, members in enumerate(cores.values(), 300):
        if len(members) < 2:
            continue
        alike: dict[tuple, list[tuple[int, int]]] = {}
        for i, start in members:
            text, last = runs[i]["bytes"], runs[i]["last"] - runs[i]["first"]
            a, b = max(start, 0), min(start + step - 1, last)
            alike.setdefault((a - start, b - start, text[a : b + length]), []).append((i, start))
        for (a, b, _), equal in alike.items():
            if len(equal) > 1:
                out.update((i, start + t) for i, start in equal if runs[i]["n"] == 1 for t in range(a, b + 1))
        if len(alike) < 2:
            continue
        for (a, b, _), equal in alike.items():
            i, start = equal[0]
            text = runs[i]["bytes"]
            strings.append((len(letters), i, start + a, b - a + 1))
            letters += text[start + a : start + step - 1]
            letters.append(letter)
            letters += text[start + length : start + b + length]
            letters.append(299)
    if letters:
        owner = np.full(len(letters), -1)
        for k, (at, _, _, number) in enumerate(strings):
            owner[at : at + number] = k
        order = np.array(suffix_array(letters))
        order = order[owner[order] >= 0]
        padded = np.array(letters + [0] * step, np.int64)
        equal = np.ones(len(order) - 1, bool)
        for j in range(step):
            equal &= padded[order[:-1] + j] == padded[order[1:] + j]
        for p in order[np.append(equal, False) | np.append(False, equal)].tolist():
            at, i, first, _ = strings[owner[p]]
            if runs[i]["n"] == 1:
                out.add((i, first + p - at))
    rows = sorted(out)
    first, last, ids = [], [], []
    for k, (i, start) in enumerate(rows):
        if k and rows[k - 1] == (i, start - 1):
            last[-1] += 1
        else:
            ids.append(runs[i]["doc_id"])
            first.append(runs[i]["first"] + start)
            last.append(runs[i]["first"] + start)
    return pa.RecordBatch.from_pydict(
        {"doc_id": pa.array(ids, pa.int64()), "first": pa.array(first, pa.int64()), "last": pa.array(last, pa.int64())}
    )


def _by_string(runs: DataFrame, length: int) -> DataFrame:
    """Repeated string starts of anchors with too many different runs for one task: every
    string is counted by a 128-bit hash, in as many tasks as there are."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                n = r["last"] - r["first"] + 1
                hashes = [xxhash.xxh3_128_digest(r["bytes"][i : i + length]) for i in range(n)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([r["doc_id"]] * n, pa.int64()),
                        "first": pa.array(range(r["first"], r["last"] + 1), pa.int64()),
                        "string": pa.array(hashes, pa.binary()),
                    }
                )

    each = runs.mapInArrow(strings, "doc_id long, first long, string binary")
    repeated = each.groupBy("string").agg(F.count("string").alias("n")).where("n > 1")
    return each.join(repeated, "string", "left_semi").select("doc_id", "first", F.col("first").alias("last"))
