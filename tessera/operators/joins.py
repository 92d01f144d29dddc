"""Joins whose broadcast side has a checked size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every task.  Above it the join shuffles
# both sides and adaptive execution splits skewed partitions.
BROADCAST_MAX_ROWS = 2_000_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, not guessed)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is within the bound."""
    return F.broadcast(df) if small_enough(df, max_rows) else df


def join_small(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
               null_safe: bool = False, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys``, broadcasting ``small`` when its
    size is within the bound.  With ``null_safe`` a null key matches a null."""
    side = maybe_broadcast(small, max_rows)
    if not null_safe:
        return big.join(side, keys, how)
    renamed = side.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in side.columns])
    cond = reduce(lambda a, b: a & b, [big[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return big.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def shuffled_if_large(df: DataFrame, large: bool) -> DataFrame:
    """``df`` for joins that shuffle it if ``large``.  Left to itself, Spark may
    collect it on the driver again in every round of an iterative job."""
    return df.hint("merge") if large else df
