"""Words and word shingles of a text as 64-bit hashes, computed on whole byte arrays.

Words are runs of bytes other than space and the controls 9 to 13, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_random = np.random.default_rng(20_100)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_BLANK] = 0
_PLACE = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word."""
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    raw = raw[starts[0] :]
    place = np.arange(len(raw)) - np.repeat(starts - starts[0], np.diff(starts, append=len(text)))
    sums = np.add.reduceat(_BYTE[raw] * _PLACE[place & 0xFFFF], starts - starts[0])
    return mix(sums), starts, ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text gives one for all of it."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : len(words) - size + 1 + i]
    return mix(out + np.uint64(size))


def map_texts(
    documents: DataFrame, function: Callable[[int, bytes], dict | None], columns: str, *more: str
) -> DataFrame:
    """Apply ``function(doc_id, utf8_text, ...)`` to every document, in Arrow batches.

    It returns a dict with a value for each of ``columns``, a list of such dicts for several
    rows, or None for none. Columns named in ``more`` are passed on as further arguments.
    """
    schema = T.StructType.fromDDL(columns)
    frame = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"), *more
    )
    return frame.mapInArrow(_Mapper(function, schema.fieldNames(), _arrow_schema(schema)), schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


class _Mapper:
    """The batch loop of ``map_texts``; output is sent on in pieces of bounded size."""

    def __init__(self, function, names, schema):
        self.function, self.names, self.schema = function, names, schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        seen = 0
        for batch in batches:
            for values in zip(*(_values(c) for c in batch.columns), strict=True):
                got = self.function(*values)
                if got is not None:
                    rows.extend(got if isinstance(got, list) else (got,))
                seen += len(values[1])
                if seen > 4_000_000 or len(rows) > 50_000:
                    yield self._batch(rows)
                    rows, seen = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[f.name] for r in rows], f.type) for f in self.schema], schema=self.schema
        )


def _values(column: pa.Array) -> Iterator:
    return (x.as_py() for x in column)
