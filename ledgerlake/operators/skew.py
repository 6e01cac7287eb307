"""Joins that stay balanced when one key holds a large share of the rows.

Guest lines share one customer key (or a NULL id) and can be a third of all lines.
A plain shuffle join sends all of them to one task. Two remedies, both one pass:

* ``salted_join``: rows of known hot keys get a salt spread over ``buckets`` values,
  and the matching dimension rows are copied once per salt (hot keys x buckets rows,
  a bounded number), so a hot key is joined by ``buckets`` tasks.
* ``spread_null_key``: for a lookup whose key can be NULL, NULL keys never match, so
  they are replaced by distinct sentinel texts spread over ``buckets`` values; the
  rows stay in the outer join's output without landing in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32

# Prefix of sentinel join keys; it never starts a real key text.
_SENTINEL = "\u0000spread:"


def _salt(buckets: int, *spread_by: Column) -> Column:
    return F.pmod(F.xxhash64(*spread_by), F.lit(buckets)).cast("int")


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    how: str = "inner",
) -> DataFrame:
    """``big.join(small, key, how)`` with the ``hot_keys`` of ``big`` split over
    ``buckets`` tasks. ``spread_by`` columns of ``big`` choose a row's salt."""
    hot = F.col(key).isin(*hot_keys)
    left = big.withColumn("_salt", F.when(hot, _salt(buckets, *[F.col(c) for c in spread_by])).otherwise(F.lit(0)))
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    right = small.withColumn("_salt", F.explode(salts))
    return left.join(right, [key, "_salt"], how).drop("_salt")


def spread_null_key(key: Column, buckets: int = DEFAULT_BUCKETS, *spread_by: Column) -> Column:
    """``key`` as text, with NULL replaced by one of ``buckets`` sentinel texts that no
    real key equals."""
    sentinel = F.concat(F.lit(_SENTINEL), _salt(buckets, *spread_by).cast("string"))
    return F.coalesce(key.cast("string"), sentinel)
