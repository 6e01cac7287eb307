"""Exact top-k search by inner product, pruned by segment statistics from coarse to fine.

With means m and deviations s of the two vectors' segments of length L, their distance is at
least the root of the sum of L * ((m1 - m2)^2 + (s1 - s2)^2) over segments. Together with the
norms this bounds the inner product from above by the sum of L * (m1 * m2 + s1 * s2). More
segments give a tighter bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
_SHORTEST = 2  # components in a segment of the finest level
_EXACT = 2.0**53


def _levels(size: int) -> list[int]:
    """Numbers of segments, from one to pairs of components."""
    finest = max(size // _SHORTEST, 1)
    return sorted({1, max(finest // 4, 1), finest}) if size else []


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, weighted by the root of their length."""
    starts = np.linspace(0, x.shape[1], segments + 1).astype(int)
    lengths = np.diff(starts)
    means = np.add.reduceat(x, starts[:-1], axis=1) / lengths
    squares = np.add.reduceat((x - np.repeat(means, lengths, axis=1)) ** 2, starts[:-1], axis=1)
    return np.hstack([means * np.sqrt(lengths), np.sqrt(squares)])


class _Best:
    """The k best rows so far for each query of a block, ties to smaller ids."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = query_ids, queries, k
        self.floats = queries.astype(float)
        self.levels = [(n, _statistics(self.floats, n)) for n in _levels(queries.shape[1])]
        self.least = np.full(len(query_ids), -np.inf)  # what a row must reach to be among the k best
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(query_ids)

    def _open(self, x: np.ndarray) -> np.ndarray:
        """Which rows each query must still score, by bounds from coarse to fine. A finer bound is
        only taken for queries and rows that the coarser ones leave open."""
        is_open = np.ones((len(self.ids), len(x)), bool)
        rounding = 1e-6 * (1 + np.linalg.norm(self.floats, axis=1) * np.linalg.norm(x, axis=1).max(initial=0))
        for segments, asked in self.levels:
            i, j = np.flatnonzero(is_open.any(1)), np.flatnonzero(is_open.any(0))
            bound = asked[i] @ _statistics(x[j], segments).T
            is_open[np.ix_(i, j)] &= bound >= (self.least - rounding)[i, None]
        return is_open

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        x = rows.astype(float)
        fits = np.abs(self.floats).max(initial=0) * np.abs(x).max(initial=0) * x.shape[1] < _EXACT
        exact_q, exact_x = (self.floats, x) if fits else (self.queries.astype(object), rows.astype(object))
        for i, is_open in enumerate(self._open(x)):
            rest = np.flatnonzero(is_open & (ids != self.ids[i]))
            if not len(rest):
                continue
            scores = exact_x[rest] @ exact_q[i]
            near = scores >= self.least[i]
            known_ids, known = self.found[i]
            all_ids = np.concatenate([known_ids, ids[rest[near]]])
            scores = np.concatenate([known, scores[near].astype(np.int64)])
            best = np.lexsort((all_ids, -scores))[: self.k]
            self.found[i] = all_ids[best], scores[best]
            if len(best) == self.k:
                self.least[i] = scores[best[-1]]

    def batch(self) -> pa.RecordBatch:
        ids, scores = (np.concatenate([f[n] for f in self.found]) for n in (0, 1))
        asked = np.repeat(self.ids, [len(f[0]) for f in self.found])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (asked, ids, scores)], ["query_id", "vec_id", "score"])


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, *, k: int = 20, block: int = 4096, query_block: int = 512, run: int = 8
) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the highest integer inner product
    for each row of ``queries``, but for the row of the same id: query_id, rank, vec_id, score.

    Components count as floor(64 * x). Ties go to the smaller vec_id. Vectors that are null or
    hold a null or non-finite component take no part; vectors are compared with those of their
    own length. Scores must fit into 64 bits. Both sides are packed into blocks, and every
    block of queries meets every block of rows once. It meets ``run`` blocks in the same task,
    where the scores found so far decide which rows of the next block are worth scoring.
    """
    rows, row_blocks = _packed(vectors, block)
    asked, _ = _packed(queries, query_block)
    asked = asked.select("size", F.col("b").alias("q"), F.col("ids").alias("query_ids"), F.col("data").alias("query_data"),
                         F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("b"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                task = tuple(batch.column(n)[i].as_py() for n in ("size", "q", "run"))
                query_ids, q, ids, x = (
                    batch.column(n)[i].values.to_numpy(zero_copy_only=False) for n in ("query_ids", "query_data", "ids", "data")
                )
                if task != current:
                    if best:
                        yield best.batch()
                    current, best = task, _Best(query_ids.copy(), q.reshape(len(query_ids), task[0]).copy(), k)
                best.add(ids, x.reshape(len(ids), task[0]))
        if best:
            yield best.batch()

    pairs = asked.join(rows, ["size", "b"]).withColumn("run", F.floor(F.col("b") / run))
    pairs = pairs.repartition("size", "q", "run").sortWithinPartitions("size", "q", "run")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _packed(vectors: DataFrame, block: int) -> tuple[DataFrame, int]:
    """Blocks of about ``block`` vectors of one length, and the number of blocks."""
    x = F.col("embedding")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~odd).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("v"),
    )
    count = -(-usable.count() // block) or 1
    usable = usable.withColumn("b", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    packed = usable.groupBy(F.size("v").alias("size"), "b").agg(F.collect_list(F.struct("id", "v")).alias("rows"))
    return packed.select("size", "b", F.col("rows.id").alias("ids"), F.flatten("rows.v").alias("data")), count
