"""Phrases whose words occur together more often than by chance, by dynamic itemset counting.

The documents are dealt into shards, which are scanned in turn, over and over. Words are counted
from the first scan on. A longer phrase is counted as soon as its parts without the last and
without the first word have reached the threshold, whatever is being counted beside it, and until
each shard was scanned once. The scans know what has reached the threshold from a bit table of
fixed size; a bit that two phrases share makes them count one in vain, but never miss one. A last
cycle takes down the phrases found and their numbers by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import mix, word_hashes
from ledgerlake.session import discard, materialize

SHARDS = 4
BITS = 24  # the bit table has 2 ** BITS places, 2 MB; beyond a tenth as many phrases, more bits save work
_ROW_BITS = 15  # of a row of Spark's distributed bitmaps
_SLICE = 2_000_000  # bytes hashed at a time
_HELD = 3_000_000  # hashes counted at a time

_TABLE = bytearray(range(256))
_TABLE[ord("A") : ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
for _end in b".,;:!?\x0a\x0b\x0c\x0d":
    _TABLE[_end] = ord("\n")  # ends a piece; phrases don't go beyond


class _Scan:
    """Hashes of the phrases in a batch of texts, as far as their parts have reached the threshold."""

    def __init__(self, longest: int, now, before=None):
        self.longest, self.now, self.before = longest, now, before

    def slices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        """Texts of one language, in lower case, cut between pieces."""
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column("text").filter(pa.compute.equal(langs.indices, i)).to_pylist()
                joined, at = b"\n".join(texts).translate(_TABLE), 0
                while at < len(joined):
                    end = len(joined)
                    if end - at > _SLICE:
                        end = joined.rfind(b"\n", at + 1, at + _SLICE)
                        end = end if end > 0 else joined.find(b"\n", at + _SLICE)
                        end = end if end > 0 else len(joined)
                    yield lang, joined[at:end]
                    at = end

    def phrases(self, lang: str, text: bytes):
        """For each length: where phrases start whose parts are known, their hashes, whether the
        parts were known a cycle ago, and whether the phrase is known itself; then the words' places."""
        words, starts, ends = word_hashes(text)
        piece = np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), starts)
        salt = mix(np.frombuffer(lang.encode().ljust(8 + len(lang.encode()) // 8 * 8, b"\0"), np.uint64)).sum()
        run, at, was = words, np.arange(len(words)), np.zeros(len(words), bool)
        for size in range(1, self.longest + 1):
            keys = mix(run[at] * np.uint64(0xD6E8FEB86659FD93) + salt + np.uint64(size))
            known = _has(self.now.value, keys)
            yield size, at, keys, was, known, starts, ends
            if size == self.longest or len(words) <= size:
                return
            now, old = np.zeros((2, len(run)), bool)
            now[at] = known
            if self.before is not None:
                old[at] = _has(self.before.value, keys) & (was | (size == 1))
            at = np.flatnonzero(now[:-1] & now[1:] & (piece[: len(run) - 1] == piece[size:]))
            was = old[at] & old[at + 1]
            run = run[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size:]


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - len(table).bit_length() - 2)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Counter(_Scan):
    """One scan: hash and number of every phrase that is in its cycle."""

    def __init__(self, longest: int, now, before, words: bool):
        super().__init__(longest, now, before)
        self.words = words

    def __call__(self, batches):
        held, size = [], 0
        for lang, text in self.slices(batches):
            for length, _, keys, was, *_ in self.phrases(lang, text):
                if length > 1 or self.words:
                    held.append(keys[~was])
                    size += len(held[-1])
            if size > _HELD:
                yield self.batch(held)
                held, size = [], 0
        if size:
            yield self.batch(held)

    def batch(self, held):
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


class _Namer(_Scan):
    """The last cycle: text and number of every phrase that has reached the threshold, and the
    number of all words as that of the empty phrase."""

    def __call__(self, batches):
        names: dict[int, tuple[str, int, str]] = {}
        numbers: dict[int, int] = {}
        for lang, text in self.slices(batches):
            for size, at, keys, _, known, starts, ends in self.phrases(lang, text):
                if size == 1:
                    names[lang] = (lang, 0, "")
                    numbers[lang] = numbers.get(lang, 0) + len(at)
                at, (found, first, n) = at[known], np.unique(keys[known], return_index=True, return_counts=True)
                for key, i, many in zip(found.tolist(), at[first].tolist(), n.tolist(), strict=True):
                    if key not in names:
                        phrase = b" ".join(text[starts[i] : ends[i + size - 1]].split())
                        names[key] = (lang, size, phrase.decode("utf-8", "replace"))
                    numbers[key] = numbers.get(key, 0) + many
            if len(names) > 500_000:
                yield self.batch(names, numbers)
                names, numbers = {}, {}
        if names:
            yield self.batch(names, numbers)

    def batch(self, names, numbers):
        lang, size, phrase = zip(*names.values(), strict=True)
        columns = [pa.array(lang), pa.array(size, pa.int32()), pa.array(phrase), pa.array([numbers[k] for k in names], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])


def frequent_phrases(
    documents: DataFrame, *, least: int = 100, longest: int = 5, shards: int = SHARDS, bits: int = BITS
) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns lang, size (words), phrase (joined by spaces) and n (occurrences, overlapping ones
    too), and for each language a row of size 0 with the number of all its words. A-Z count as
    lower case. Phrases don't go beyond a line or any of ``.,;:!?``. A null language is ``und``,
    a null text has no words. Every row counts, also one that repeats another.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"),
        F.encode("text", "UTF-8").alias("text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"),
    ).where(F.length("text") > 0)
    parts = [materialize(texts.where(F.col("shard") == s).drop("shard"), "shard") for s in range(shards)]

    sent = spark.sparkContext.broadcast
    tables = [sent(np.zeros(2**bits // 8, np.uint8))]  # of the steps of a cycle and the next one
    waiting = None
    step = 0
    while step < shards or not np.array_equal(tables[-1].value, tables[0].value):
        counter = _Counter(longest, tables[-1], tables[0] if step >= shards else None, words=step < shards)
        counted = parts[step % shards].mapInArrow(counter, "key long, n long").withColumn("since", F.lit(step))
        counted = counted if waiting is None else counted.unionByName(waiting)
        counts = materialize(counted.groupBy("key").agg(F.sum("n").alias("n"), F.min("since").alias("since")), "phrase-counts")
        tables.append(sent(tables[-1].value | _bit_table(counts.where(F.col("n") >= least), bits)))
        if len(tables) > shards + 1:
            tables.pop(0).destroy()
        if waiting is not None:
            discard(last)
        last, waiting = counts, counts.where((F.col("n") < least) & (F.col("since") > step + 1 - shards))
        step += 1
    discard(last)

    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    namer = _Namer(longest, tables[-1])
    named = every.mapInArrow(namer, "lang string, size int, phrase string, n long")
    named = named.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    named = materialize(named.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")
    discard(*parts)
    for table in tables:
        table.destroy()
    return named


def _bit_table(keys: DataFrame, bits: int) -> np.ndarray:
    """The table with a bit for each key; built in Spark, so the driver gets its fixed size only."""
    place = F.shiftrightunsigned("key", 64 - bits)
    rows = keys.groupBy(F.shiftright(place, _ROW_BITS).alias("row")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(2**_ROW_BITS - 1)).alias("bits")
    )
    table = np.zeros((max(1, 2 ** (bits - _ROW_BITS)), 2 ** (_ROW_BITS - 3)), np.uint8)
    for row in rows.collect():
        table[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)[: 2**bits // 8]


def collocations(frequent: DataFrame, *, percent: int = 100, first: int | None = None) -> DataFrame:
    """Phrases of two or more words, by how much more often they occur than their parts would by
    chance, from the result of ``frequent_phrases``.

    A phrase is cut in two at each place; its score is 1000 * a * n / (l * r), rounded down, for
    the cut that gives the lowest one (of equal ones the first), where a, l, r and n count the
    phrase, the parts and all words. A phrase inside a longer one with at least ``percent`` of its
    occurrences is left out. Returns lang, rank (from 1; by score and a, highest first, then
    phrase), phrase, a, l, r, n and score; with ``first``, only that many for each language.
    """
    words = F.split("phrase", " ")
    longer = frequent.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), words.alias("w"))

    def joined(start, length):
        return F.array_join(F.slice("w", start, length), " ")

    inner = longer.where("size > 2").select("lang", "a", "size", "w", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inner = inner.select("lang", "a", "k", "w", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("i"))
    inner = inner.groupBy("lang", joined(F.col("i"), F.col("k")).alias("phrase")).agg(F.max("a").alias("around"))
    free = longer.join(inner, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * percent)
    )

    cuts = free.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("w")).alias("right"))
    parts = frequent.where("size > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(frequent.where("size = 0").select("lang", "n"), "lang")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"], wide["l"] * wide["r"])
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order))
    ranked = ranked if first is None else ranked.where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
