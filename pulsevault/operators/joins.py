"""Joins against dimensions and intervals.

A dimension is broadcast only when Catalyst's size estimate of its optimised
plan is under the threshold; beyond it the join stays a shuffle join, and AQE
splits skewed partitions of the large side at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for ``df``'s optimised plan, or None if unknown."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def is_small(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    size = estimated_bytes(df)
    return size is not None and size <= limit_bytes


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join a large table to a dimension, broadcasting the dimension only when it is proven small."""
    side = F.broadcast(dim) if is_small(dim, limit_bytes) else dim
    return fact.join(side, on, how)


def in_interval(value: Column, start: Column, end: Column | None) -> Column:
    """Half-open ``start <= value < end``; a NULL end is open."""
    cond = value >= start
    if end is not None:
        cond = cond & (end.isNull() | (value < end))
    return cond
